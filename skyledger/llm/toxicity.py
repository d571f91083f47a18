"""Toxicity scores by a counterfactually regularised classifier.

A logistic model weighs which words, and which starts of words, a text has.  It learns
from labelled documents and, beside the usual loss, pays for every change of its score
when the identity terms of a labelled text (names of groups of people) are swapped for
others, "people" among them.  So a group's name cannot stand in for toxicity, and neutral
mentions of the group are not held against a text.

The model learns from ``PER_CLASS`` documents of each class at most, chosen by a hash of
their ids and weighted back to the shares of the classes among all labels; every document
is scored from its whole text.  Only texts enter a score.

A null text is empty and scores like any text without a telling word.  Labels without a
document and null labels teach nothing; a document labelled twice is toxic if one label
says so.  Without labels every score is 0.5.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import stored

#: Labelled documents of each class to learn from, and features to weigh, at most.
PER_CLASS, FEATURES = 20_000, 4_000
STARTS = (3, 4, 5, 6)
HELD_FEATURES, KNOWN_WORDS = 1_000_000, 400_000
#: Words for groups of people, by language; the last of each list is the neutral one.
IDENTITY_TERMS = [
    """women men girls boys muslims christians jews hindus buddhists atheists immigrants refugees foreigners africans asians arabs mexicans
    americans europeans blacks whites gays lesbians transgender disabled elderly teenagers people""".split(),
    """woman man girl boy muslim christian jewish hindu buddhist atheist immigrant refugee foreign african asian arab mexican american
    european black white gay lesbian trans blind deaf old young human""".split(),
    "femmes hommes filles garçons musulmans chrétiens juifs immigrés réfugiés étrangers africains asiatiques arabes noirs blancs homosexuels handicapés gens".split(),
    "frauen männer mädchen jungen muslime christen juden einwanderer flüchtlinge ausländer afrikaner asiaten araber schwarze weiße schwule behinderte leute".split(),
    "mujeres hombres niñas niños musulmanes cristianos judíos inmigrantes refugiados extranjeros africanos asiáticos árabes negros blancos homosexuales discapacitados gente".split(),
]


def words_of(text: str | None) -> set[str]:
    return set(re.findall(r"[^\W\d_]+", (text or "").lower()))


def parts_of(word: str) -> list[str]:
    """A word's features: the word, and its starts marked by a hyphen."""
    return [word, *[f"{word[:n]}-" for n in STARTS if n < len(word)]]


def swapped(words: set[str], shift: int) -> set[str]:
    """``words`` with every identity term replaced by the one ``shift`` places on in its list."""
    out = set(words)
    for terms in IDENTITY_TERMS:
        held = words.intersection(terms)
        out -= held
        out |= {terms[(terms.index(t) + shift) % len(terms)] for t in held}
    return out


class Encoder:
    """The numbers of the features that a set of words has; remembers words it has met."""

    def __init__(self, features: list[str]):
        self.numbers, self.known = {f: k for k, f in enumerate(features)}, {}

    def __call__(self, words: set[str]) -> list[int]:
        found: set[int] = set()
        for word in words:
            own = self.known.get(word)
            if own is None:
                if len(self.known) > KNOWN_WORDS:
                    self.known.clear()
                own = self.known[word] = tuple(self.numbers[p] for p in parts_of(word) if p in self.numbers)
            if own:
                found.update(own)
        return sorted(found)


def labelled_texts(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(text, toxic, weight) of at most ``per_class`` documents of each class.  ``labels`` has
    doc_id and toxic; the chosen ids are few enough to be broadcast."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic") > 0).alias("toxic"))
    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = known.limit(0).withColumn("weight", F.lit(1.0))
    for toxic, n in sizes.items():
        own = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = chosen.unionByName(own.withColumn("weight", F.lit(max(1.0, n / per_class))))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "weight")


def telling_features(texts: DataFrame, most: int) -> list[str]:
    """The features whose presence tells most about the label (likelihood-ratio statistic
    over documents), and all identity terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: tuple[Counter, Counter] = Counter(), Counter()

        def taken() -> pd.DataFrame:
            names = list(held[0].keys() | held[1].keys())
            out = pd.DataFrame({"feature": names, "clean": [held[0][f] for f in names], "bad": [held[1][f] for f in names]})
            held[0].clear(), held[1].clear()
            return out

        for batch in batches:
            for text, toxic in zip(batch.text, batch.toxic):
                held[bool(toxic)].update({p for w in words_of(text) for p in parts_of(w)})
                if len(held[0]) + len(held[1]) > HELD_FEATURES:
                    yield taken()
        if held[0] or held[1]:
            yield taken()

    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = sizes.get(False, 0), sizes.get(True, 0)
    counts = texts.select("text", "toxic").mapInPandas(count, "feature string, clean long, bad long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("bad").alias("bad")
    )
    share = (F.col("clean") + F.col("bad")) / (n0 + n1 or 1)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    gain = sum(
        part(F.col(c), n * share) + part(n - F.col(c), n * (1 - share)) for c, n in (("clean", n0), ("bad", n1)) if n
    ) if n0 and n1 else F.lit(0.0)
    best = counts.where("clean + bad >= 3").withColumn("gain", gain).where("gain > 6").orderBy(F.desc("gain"), "feature").limit(most)
    identity = {t for terms in IDENTITY_TERMS for t in terms}
    return sorted({r.feature for r in best.select("feature").collect()} | identity)


def encoded_texts(texts: DataFrame, features: list[str], swaps: int) -> pd.DataFrame:
    """(toxic, weight, own, others): the features of each labelled text, and those after each
    of ``swaps`` swaps if it holds an identity term."""
    identity = {t for terms in IDENTITY_TERMS for t in terms}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(features)
        for batch in batches:
            words = [words_of(t) for t in batch.text]
            yield pd.DataFrame({
                "toxic": batch.toxic, "weight": batch.weight, "own": [encoder(w) for w in words],
                "others": [[encoder(swapped(w, 1 + 5 * k)) for k in range(swaps)] if w & identity else [] for w in words],
            })

    return texts.mapInPandas(encode, "toxic boolean, weight double, own array<int>, others array<array<int>>").toPandas()


def learn_weights(
    texts: pd.DataFrame, features: int, fairness: float = 1.0, miss_cost: float = 3.0, ridge: float = 1e-3, rounds: int = 400, rate: float = 0.05
) -> tuple[np.ndarray, float]:
    """Feature weights and the base score (log odds) that minimise the logistic loss plus
    ``fairness`` times the squared changes of the score under swaps.  A toxic text missed
    costs as much as ``miss_cost`` false alarms."""
    toxic = texts.toxic.to_numpy(float)
    weight = texts.weight.to_numpy(float) * np.where(toxic > 0, miss_cost, 1.0)
    base = np.log((toxic @ weight + 1) / ((1 - toxic) @ weight + 1))
    weights = np.zeros(features)
    if not len(texts):
        return weights, base
    flat = lambda lists: (np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate([np.asarray(x, int) for x in lists] or [[]]).astype(int))
    row, col = flat(list(texts.own))
    pairs = [(own, other) for own, others in zip(texts.own, texts.others) for other in others]
    a_row, a_col = flat([a for a, _ in pairs])
    b_row, b_col = flat([b for _, b in pairs])
    mean, steps = weight / weight.sum(), np.zeros((2, features + 1))
    for t in range(1, rounds + 1):
        score = np.bincount(row, weights[col], len(texts)) + base
        error = mean * (1 / (1 + np.exp(-np.clip(score, -60, 60))) - toxic)
        slope = np.bincount(col, error[row], features) + ridge * weights / len(texts)
        if pairs:
            change = np.bincount(a_row, weights[a_col], len(pairs)) - np.bincount(b_row, weights[b_col], len(pairs))
            change *= 2 * fairness / len(pairs)
            slope += np.bincount(a_col, change[a_row], features) - np.bincount(b_col, change[b_row], features)
        slope = np.append(slope, error.sum())
        steps[0] = 0.9 * steps[0] + 0.1 * slope
        steps[1] = 0.999 * steps[1] + 0.001 * slope**2
        move = rate * (steps[0] / (1 - 0.9**t)) / (np.sqrt(steps[1] / (1 - 0.999**t)) + 1e-8)
        weights, base = weights - move[:-1], base - move[-1]
    return weights, base


def score_toxicity(
    docs: DataFrame, labels: DataFrame, held_out: Callable[[Column], Column], threshold: float = 0.7, fairness: float = 1.0,
    per_class: int = PER_CLASS,
) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from
    ``threshold`` on).  ``held_out`` tells from a doc_id whose labels not to learn from."""
    apart = lambda: F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    texts = stored(labelled_texts(docs, labels.where(~apart()), per_class), "labelled-texts")
    features = telling_features(texts, FEATURES)
    weights, base = learn_weights(encoded_texts(texts, features, swaps=3), len(features), fairness)
    used = np.flatnonzero(np.abs(weights) > 1e-6)
    kept, values = [features[k] for k in used], weights[used]

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(kept)
        for batch in batches:
            odds = np.array([base + values[encoder(words_of(t))].sum() for t in batch], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -60, 60))))

    scored = docs.select("doc_id", apart().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
