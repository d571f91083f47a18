"""Spelling groups against every pair of words compared; the words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from skyledger.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    runs = Counter(w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in runs.items() if len(w) >= 7 and k >= 2}
    close = {w: [v for v in n if near(v, w)] for w in n}
    best = {w: min(c, key=lambda v: (-n[v], v)) for w, c in close.items() if c}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(close[w]), n.get(form.get(w))) for w in n}


def texts() -> list[str | None]:
    rng = random.Random(4)
    words = []
    for common in ("Reservas", "abcdefgh", "éclairées", "passenger"):
        words += [common] * 400
        for _ in range(12):
            k, c = rng.randrange(len(common)), rng.choice("aeéxz")
            typo = rng.choice([common[:k] + common[k + 1 :], common[:k] + c + common[k:], common[:k] + c + common[k + 1 :]])
            words += [typo] * rng.choice([1, 2, 30])
            words += [typo[:2] + "q" + typo[3:]] * 3
    words += ["w" * 3000] * 2 + ["w" * 3001] * 50 + ["short"] * 9 + ["ÉCLAIRÉES"] * 5 + ["stresse", "tresses"] * 4
    rng.shuffle(words)
    return [" ".join(words[k : k + 50]) for k in range(0, len(words), 50)] + [None, "", " \n", "passenger9passengers"]


@pytest.mark.parametrize("cell", [spelling.CELL_WORDS, 5])
def test_groups_equal_all_pairs_compared(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)  # small cells are split by trees and dealt out
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts()], "text string, word string, n int")
    got = spelling.spelling_variants(docs).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected(texts())
    assert len(got) == len(expected(texts()))


def test_no_texts_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
