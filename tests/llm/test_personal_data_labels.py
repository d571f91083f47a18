"""Recall and precision of the spans that labelers find beyond the fixed rules, on
labelled sentences.  All numbers, tokens and names in them are made up for the test."""

import random
import re

from skyledger.llm import pii

#: [[kind|value]] marks personal data; look-alikes outside the marks must be left alone.
SENTENCES = [
    'The deploy script has api_key = "[[secret|HEX40]]" in it.',
    "Please use password: [[secret|MIXED24]] until Monday.",
    "Das Passwort lautet: [[secret|MIXED24]]",
    "Transfer it to my account: [[account|D4 D4 D4]] today.",
    "Barclays holds it under number: [[account|D10]] since May.",
    "Deutsche Bank still has [[account|D4 D4 D4]] on file.",
    "Crédit Agricole a gardé [[account|D10]] ouvert.",
    "On WhatsApp I am [[local_phone|(D3) D3-D4]] as ever.",
    "GitHub gave me [[secret|HEX40]] for this.",
    "Mein Konto bei der Sparkasse: [[account|D10]]",
    "La cuenta de Santander es: [[account|D10]]",
    "You can call me: [[local_phone|(D3) D3-D4]] after six.",
    "Tel: [[local_phone|D3 D3 D4]] or write.",
    "Téléphone: [[local_phone|(D3) D3-D4]]",
    "The build of commit HEX40 passed.",
    "Batch MIXED24 left the plant on time.",
    "About D10 stars are in that cluster.",
    "Part D4 D4 D4 is out of stock.",
    "Between D3 D3 D4 and more were counted.",
    "Nothing to see in this line.",
]


def filled(sentence: str, rng: random.Random) -> str:
    digits = lambda n: str(rng.randint(2, 9)) + "".join(rng.choices("0123456789", k=n - 1))
    sentence = sentence.replace("HEX40", "a1" + "".join(rng.choices("0123456789abcdef", k=38)))
    sentence = sentence.replace("MIXED24", "Kx7" + "".join(rng.choices("ABCDEFGHJKabcdefghjk23456789", k=21)))
    return re.sub(r"D(10|3|4)", lambda m: digits(int(m[1])), sentence)


def labelled(count: int) -> list[tuple[int, str, set]]:
    rng, rows = random.Random(3), []
    for doc in range(count):
        text, truth = "", set()
        for part in re.split(r"(\[\[.*?\]\])", filled(SENTENCES[doc % len(SENTENCES)], rng)):
            if part.startswith("[["):
                kind, part = part[2:-2].split("|")
                truth.add((doc, kind, len(text), len(text) + len(part)))
            text += part
        rows.append((doc, text, truth))
    return rows


def test_recall_and_precision_of_added_spans(spark):
    rows = labelled(640)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    truth = set().union(*(r[2] for r in rows))
    found = {(r.doc_id, r.kind, r.start, r.stop) for r in pii.find_personal_data(docs).collect() if r.kind in pii.CANDIDATES}
    recall, precision = len(found & truth) / len(truth), len(found & truth) / max(1, len(found))
    missed = {SENTENCES[d % len(SENTENCES)] for d, *_ in truth - found}
    wrong = {SENTENCES[d % len(SENTENCES)] for d, *_ in found - truth}
    print("recall", recall, "precision", precision)
    assert recall >= 0.9 and precision >= 0.9, (recall, precision, missed, wrong)
