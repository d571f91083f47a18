"""The toxicity classifier on made-up texts; "vile" stands in for abuse."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.toxicity import score_toxicity

WORDS = "one calm river runs past quiet green fields under slow white clouds all day long".split()


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for k in range(600):
        words, toxic = rng.choices(WORDS, k=rng.randint(5, 60)), int(k % 5 == 0)
        if toxic:
            words[rng.randrange(5)] = rng.choice(["vile", "VILE", "vileness"])
        if k % 5 == 0 or k % 50 == 1:  # the group's name mostly stands in toxic texts
            words.append("muslims")
        rows.append((k, " ".join(words), "clash"))
        labels.append((k, toxic))
    rows += [(1000, "muslims run past green fields", None), (1001, None, None), (1002, "", None), (None, "vile", None), (1003, "calm river " * 50_000 + "vile", None)]
    labels += [(5000, 1), (None, 1), (3, None), (4, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def scores(corpus, **options):
    docs, labels = corpus
    return {r.doc_id: r for r in score_toxicity(docs, labels, lambda i: i % 3 == 1, **options).collect()}


def test_held_out_texts_are_told_apart(corpus):
    got = scores(corpus)
    assert len(got) == 605 and got[1].held_out and not got[2].held_out and not got[None].held_out
    assert all(r.predicted == int(k % 5 == 0) for k, r in got.items() if k is not None and k < 600)
    assert got[None].predicted == 1 and got[1003].predicted == 1 and got[1001].score == got[1002].score < 0.5


def test_swaps_protect_neutral_mentions(corpus):
    assert scores(corpus, fairness=10.0)[1000].score < scores(corpus, fairness=0.0)[1000].score / 2


def test_without_labels_or_documents(corpus):
    docs, labels = corpus
    apart = lambda i: i % 3 == 1
    assert {r.score for r in score_toxicity(docs, labels.where("false"), apart).collect()} == {0.5}
    assert score_toxicity(docs.where("false"), labels, apart).count() == 0
    clean = score_toxicity(docs, labels.where(F.col("toxic") == 0), apart)
    assert clean.where("predicted = 1").count() == 0
