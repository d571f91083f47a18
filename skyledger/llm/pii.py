"""Personal data in texts, in DataFrame expressions only.

Four kinds follow fixed rules: email, ip, card (Luhn checksum) and phone.  Other
spans are candidates only: long mixed tokens (``secret``), digit groups that are no
valid card (``account``) and numbers in phone notation without a country code
(``local_phone``).  Three labelers vote on each candidate: a stricter pattern, a
gazetteer of words that name such data, looked up in the text before the span, and
its context (an assignment or colon before it, or quotes around it).
Expectation-maximisation over the counts of vote patterns estimates how reliable
each labeler is, kind by kind; the resulting probabilities train a naive Bayes span
classifier on the shape of spans, which decides together with the votes.

Positions are code points, end exclusive.  Matches are leftmost and do not overlap
within a kind; a match that fails its check is dropped without a retry.  A null
text is empty.  The possessive quantifiers and the rule that a match starts at the
beginning of a run (or where the last match ended) leave the matches unchanged and
keep the search linear on very long runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import let, stored, totals_before

LOCAL = r"[A-Za-z0-9._%+-]"
BASE = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{20,}+",
    "account": r"(?<![0-9A-Za-z+.-])[0-9](?:[\x20-]?[0-9]){8,}+(?![0-9A-Za-z])",
    "local_phone": r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,4}\)?[\x20-][0-9]{3}[\x20-][0-9]{3,4}(?![0-9A-Za-z])",
}
KINDS = [*BASE, *CANDIDATES]
#: Stricter shapes of the candidates.
STRICT = {
    "secret": r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[A-Za-z0-9]{20,64})$",
    "account": r"^(?:[0-9]{9,19}|[0-9]{4}(?:[\x20-][0-9]{4}){2,3})$",
    "local_phone": r"^\([0-9]{3}\)\x20[0-9]{3}-[0-9]{4}$",
}
#: Words that name such data in English, French, German and Spanish, and who issues it:
#: banks and card companies for accounts, online services for secrets.
NAMES = {
    "secret": "token, secret, password, passwd, passphrase, credential, credentials, bearer, key, apikey, passwort, kennwort, schlüssel, "
              "clave, contraseña, mot de passe, clé, aws, azure, github, gitlab, slack, stripe, twilio, paypal, dropbox, heroku, sendgrid",
    "account": "account, iban, card, konto, kontonummer, compte, cuenta, tarjeta, carte, karte, visa, mastercard, maestro, american express, "
               "diners club, hsbc, barclays, lloyds, natwest, monzo, revolut, citibank, bank of america, wells fargo, santander, bbva, "
               "caixabank, bankinter, sabadell, bnp, crédit agricole, crédit mutuel, société générale, la banque postale, sparkasse, "
               "volksbank, postbank, commerzbank, deutsche bank, ubs, credit suisse, unicredit, rabobank, abn amro, standard chartered",
    "local_phone": "tel, phone, telephone, call, mobile, fax, hotline, whatsapp, telefon, telefonnummer, handy, anruf, anrufen, durchwahl, "
                   "téléphone, téléphoner, appeler, teléfono, móvil, celular, llamar",
}
GAZETTEER = {kind: rf"(?iu)(?<!\p{{L}})(?:{names.replace(', ', '|')})(?!\p{{L}})" for kind, names in NAMES.items()}
CONTEXT = r"[=:#]\s*[\"']?$|[\"']$"
VOTERS = ("strict", "named", "context")
BEFORE = 40


def spans(text: Column, pattern: str) -> Column:
    """Array of (start, value, before) of the matches of ``pattern``; ``before`` is the text
    in front of a match, back to the start of the match before it."""
    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))

    def placed(x: Column) -> Column:
        lengths = F.transform(x["values"], lambda v, i: F.length(v) + F.length(F.get(x["gaps"], i)))

        def span(value: Column, i: Column, starts: Column) -> Column:
            gap = F.get(x["gaps"], i)
            before = F.concat(F.right(F.coalesce(F.get(x["values"], i - 1), F.lit("")), F.lit(BEFORE)), F.right(gap, F.lit(BEFORE)))
            return F.struct((F.get(starts, i) + F.length(gap)).alias("start"), value.alias("value"), F.right(before, F.lit(BEFORE)).alias("before"))

        return let(totals_before(lengths), lambda starts: F.transform(x["values"], lambda v, i: span(v, i, starts)))

    return F.when(text.rlike(pattern), let(both, placed))


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    small = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def find_spans(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """(doc_id, kind, start, stop, value, before) of every match that passes its kind's
    check."""
    text = F.col("text")

    def named(kind: str, pattern: str) -> Column:
        return F.transform(spans(text, pattern), lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["value"].alias("value"), s["before"].alias("before")))

    each = [named(kind, pattern) for kind, pattern in patterns.items()]
    none = F.expr("cast(array() as array<struct<kind: string, start: int, value: string, before: string>>)")
    every = F.concat(*[F.coalesce(e, none) for e in each])
    return (
        docs.select("doc_id", F.explode(every).alias("s")).where(_valid(F.col("s.kind"), F.col("s.value")))
        .select("doc_id", "s.kind", "s.start", (F.col("s.start") + F.length("s.value")).alias("stop"), "s.value", "s.before")
    )


def _by_kind(kind: Column, table: dict[str, str], text: Column) -> Column:
    out = F.lit(False)
    for name, pattern in table.items():
        out = F.when(kind == name, text.rlike(pattern)).otherwise(out)
    return out


def votes(candidates: DataFrame) -> DataFrame:
    """The candidates with the labelers' votes and the classifier's shape feature."""
    kind, value, before = F.col("kind"), F.col("value"), F.col("before")
    shape = F.concat_ws(
        "/", F.least(F.length("value"), F.lit(45)).cast("string"), F.when(value.rlike("[A-Z]"), "A").otherwise("-"),
        F.when(value.rlike("[g-z]"), "z").otherwise("-"), F.when(value.rlike(r"[\x20-]"), "s").otherwise("-"),
    )
    return candidates.withColumns({
        "strict": _by_kind(kind, STRICT, value), "named": _by_kind(kind, GAZETTEER, before), "context": before.rlike(CONTEXT), "shape": shape,
    })


class SpanModel:
    """Labeler reliabilities and shape weights of one kind of span."""

    def __init__(self, rows: list[tuple[tuple[bool, ...], str, int]], rounds: int = 50):
        """``rows``: (votes, shape, count).  The start assumes labelers that are right
        more often than wrong; a labeler's rates are smoothed by one count each."""
        total = sum(n for _, _, n in rows)
        self.prior, self.hit, self.false = 0.5, [0.8] * len(VOTERS), [0.2] * len(VOTERS)
        for _ in range(rounds):
            sure = [self.probability(v) * n for v, _, n in rows]
            yes = sum(sure)
            self.prior = (yes + 1) / (total + 2)
            for k in range(len(VOTERS)):
                voted = [(p, n) for p, (v, _, n) in zip(sure, rows) if v[k]]
                self.hit[k] = (sum(p for p, _ in voted) + 1) / (yes + 2)
                self.false[k] = (sum(n - p for p, n in voted) + 1) / (total - yes + 2)
        self.shapes: dict[str, float] = {}
        for shape in {s for _, s, _ in rows}:
            yes_here = sum(self.probability(v) * n for v, s, n in rows if s == shape)
            here = sum(n for _, s, n in rows if s == shape)
            self.shapes[shape] = math.log((yes_here + 1) / (yes + 2)) - math.log((here - yes_here + 1) / (total - yes + 2))

    def log_odds(self, voted: tuple[bool, ...]) -> float:
        out = math.log(self.prior / (1 - self.prior))
        for on, hit, false in zip(voted, self.hit, self.false):
            out += math.log(hit / false) if on else math.log((1 - hit) / (1 - false))
        return out

    def probability(self, voted: tuple[bool, ...]) -> float:
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.log_odds(voted)))))


def classify(voted: DataFrame, threshold: float = 0.9) -> DataFrame:
    """The candidates that the trained classifier accepts.  At least one labeler beside
    the strict shape must vote for a span."""
    counts = voted.groupBy("kind", *VOTERS, "shape").agg(F.count(F.lit(1)).alias("n")).collect()  # as many rows as patterns and shapes
    scores = []
    for kind in CANDIDATES:
        rows = [((r.strict, r.named, r.context), r["shape"], r.n) for r in counts if r.kind == kind]
        if rows:
            model = SpanModel(rows)
            scores += [(kind, *v, s, model.log_odds(v) + model.shapes[s]) for v, s in {(v, s) for v, s, _ in rows}]
    table = voted.sparkSession.createDataFrame(scores, "kind string, strict boolean, named boolean, context boolean, shape string, score double")
    sure = math.log(threshold / (1 - threshold))
    chosen = table.where((F.col("score") >= sure) & (F.col("named") | F.col("context"))).drop("score")
    return voted.join(F.broadcast(chosen), ["kind", *VOTERS, "shape"], "left_semi")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per span: doc_id, kind, start, stop, value."""
    found = stored(find_spans(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), BASE | CANDIDATES), "spans")
    base = found.where(F.col("kind").isin(*BASE))
    others = votes(found.where(~F.col("kind").isin(*BASE)))
    taken = base.select(F.col("doc_id").alias("d"), F.col("start").alias("a"), F.col("stop").alias("b"))
    free = others.join(taken, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("start") < F.col("b")) & (F.col("a") < F.col("stop")), "left_anti")
    return base.unionByName(classify(free).select(base.columns)).drop("before")


def span_summary(docs: DataFrame, found: DataFrame) -> DataFrame:
    """One row per document: doc_id, a count per fixed kind, base_sha256 and spans, both
    of ``kind:start:end`` by start, then kind.  Rows that share an id share their spans."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    text = F.concat_ws(":", "kind", "start", "stop")
    item = F.struct("start", order.alias("order"), text.alias("text"))
    fixed = F.col("kind").isin(*BASE)
    listed = lambda c: F.concat_ws(",", F.transform(F.array_sort(c), lambda x: x["text"]))
    per_doc = found.distinct().groupBy(F.col("doc_id").alias("id")).agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in BASE],
        listed(F.collect_list(F.when(fixed, item))).alias("base"), listed(F.collect_list(item)).alias("spans"),
    )
    return docs.select("doc_id").join(per_doc, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in BASE],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
    )
