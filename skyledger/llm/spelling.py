"""Spelling variants: words one edit apart, each led to the common form.

Words are runs of letters with A-Z lower-cased, of at least ``least_length`` code points
and ``least_count`` occurrences in the whole corpus.  Two words are near if one inserted,
deleted or replaced code point turns one into the other.  Such an edit changes the
letter counts by two at most, so the neighbours of a word lie in a small box around its
counts: k-d trees over the counts, one per length, are searched for replacements within
a length and for insertions in the next one, and the letters in order decide.

Large lengths are cut into cells by a tree fitted on a bounded sample; every word is
placed in its cell and sent to all cells that its box touches, and crowded cells are
dealt out over several tasks, so no task holds more than a bounded number of words.

A word's form is its near word with the most occurrences, if it has ``ratio`` times as
many; ties go to the smallest in code-point order.  Null texts have no words, repeated
documents count each time, an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.letter_tree import CLOSED, LETTERS, OPEN, LetterTree, code_points, letter_counts, letter_numbers
from skyledger.llm.tables import stored

RUNS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 120_000
#: Words that the cells are fitted on, at most about; words and letters to a cell.
SAMPLE_WORDS, CELL_WORDS, CELL_LETTERS = 200_000, 16_384, 1 << 24
LEAF_WORDS, BLOCK_QUERIES = 12, 4096
MEMBER, SAME_LENGTH, SHORTER = 0, 1, 2
TAGGED = "length int, cell int, kind int, word string, n long, gained int, lost int"


def word_counts(docs: DataFrame, text_col: str = "text", letters: str = RUNS, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, held = re.compile(f"[{letters}]{{{least_length},}}"), Counter()

        def taken() -> pd.DataFrame:
            out = pd.DataFrame({"word": [w.encode().lower().decode() for w in held], "n": list(held.values())})
            held.clear()
            return out

        for batch in batches:
            for text in batch.text:
                if text:
                    held.update(runs.findall(text))
                if len(held) > HELD_WORDS:
                    yield taken()
        if held:
            yield taken()

    found = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def cell_size(length: int) -> int:
    return max(1, min(CELL_WORDS, CELL_LETTERS // length))


def fit_cells(words: DataFrame) -> dict[int, LetterTree]:
    """A tree for each length with more words than fit one cell, fitted on about
    ``SAMPLE_WORDS`` words chosen by a hash.  Its size is one node per cell."""
    total = words.count()
    one_in = -(-total // SAMPLE_WORDS) or 1
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0).select("word").toPandas().word
    groups = sample.groupby(sample.str.len())
    large = {length: own for length, own in groups if len(own) * one_in > cell_size(length)}
    return {k: LetterTree(letter_counts(code_points(own.tolist(), k)), cell_size(k) / one_in) for k, own in large.items()}


def dealt_words(words: DataFrame, cells: dict[int, LetterTree]) -> DataFrame:
    """Each word as a member of its cell, and as a query in every cell where words with
    one letter replaced or added may lie."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch.groupby(batch.word.str.len()):
                counts = None
                for kind, target, gained, lost in ((MEMBER, length, CLOSED, CLOSED), (SAME_LENGTH, length, OPEN, OPEN), (SHORTER, length + 1, OPEN, CLOSED)):
                    state = np.full(len(own), gained), np.full(len(own), lost)
                    row, cell = np.arange(len(own)), np.zeros(len(own), int)
                    if target in cells:
                        counts = letter_counts(code_points(own.word.tolist(), length)) if counts is None else counts
                        row, cell, *state = cells[target].reach(counts, *state)
                    yield pd.DataFrame({
                        "length": target, "cell": cell, "kind": kind, "word": own.word.to_numpy()[row], "n": own.n.to_numpy()[row],
                        "gained": state[0], "lost": state[1],
                    })

    return words.mapInPandas(deal, TAGGED)


def _one_apart(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether each row of ``longer`` is that of ``shorter`` with one letter added."""
    n = shorter.shape[1]
    head = np.logical_and.accumulate(shorter == longer[:, :n], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= n


def _one_replaced(query: np.ndarray, member: np.ndarray) -> np.ndarray:
    """Whether exactly one letter differs, the member's being the one with the higher number."""
    other = query != member
    found = np.flatnonzero(other.sum(axis=1) == 1)
    place = other[found].argmax(axis=1)
    a, b = query[found, place].astype(np.int64), member[found, place].astype(np.int64)
    out = np.zeros(len(query), bool)
    out[found] = (letter_numbers(b) << 32) + b > (letter_numbers(a) << 32) + a
    return out


def _odd_letters(counts: np.ndarray) -> np.ndarray:
    """One bit for each letter that a word holds an odd number of times."""
    bits = np.left_shift(np.uint64(1), (np.arange(LETTERS) % 64).astype(np.uint64))
    return np.bitwise_xor.reduce(np.where(counts & 1, bits, np.uint64(0)), axis=1)


def near_in_cell(length: int, rows: pd.DataFrame) -> pd.DataFrame:
    """(word, n, near, near_n), both ways, for the queries of one cell and its members."""
    members = rows[rows.kind == MEMBER]
    none = members.iloc[:0]
    found = [(none.word, none.n, none.word, none.n)]
    codes = code_points(members.word.tolist(), length)
    counts = letter_counts(codes)
    tree, odd = LetterTree(counts, LEAF_WORDS), _odd_letters(counts)
    for kind, letters, most, verify in ((SAME_LENGTH, length, 2, _one_replaced), (SHORTER, length - 1, 1, _one_apart)):
        asking = rows[rows.kind == kind]
        block = max(1, min(BLOCK_QUERIES, CELL_LETTERS // length))
        for at in range(0, len(asking), block):
            own = asking.iloc[at : at + block]
            own_codes = code_points(own.word.tolist(), letters)
            own_counts = letter_counts(own_codes)
            q, m = tree.candidates(*tree.reach(own_counts, own.gained.to_numpy(), own.lost.to_numpy())[:2])
            alike = np.bitwise_count(_odd_letters(own_counts)[q] ^ odd[m]) <= most
            q, m = q[alike], m[alike]
            for part in np.array_split(np.arange(len(q)), len(q) * length // CELL_LETTERS + 1):
                good = part[verify(own_codes[q[part]], codes[m[part]])]
                a, b = own.iloc[q[good]], members.iloc[m[good]]
                found += [(a.word, a.n, b.word, b.n), (b.word, b.n, a.word, a.n)]
    return pd.DataFrame({name: np.concatenate([f[k] for f in found]) for k, name in enumerate(("word", "n", "near", "near_n"))})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs of words one edit apart, both ways."""
    dealt = stored(dealt_words(words, fit_cells(words)), "dealt-words")
    sizes = dealt.groupBy("length", "cell").agg(F.count_if(F.col("kind") == MEMBER).alias("members"), F.count_if(F.col("kind") != MEMBER).alias("queries"))
    most = F.greatest(F.lit(1), F.least(F.lit(CELL_WORDS), F.floor(F.lit(CELL_LETTERS) / F.col("length")))).cast("long")
    parts = sizes.where("members > 0").select(
        "length", "cell", F.ceil(F.col("members") / (2 * most)).cast("int").alias("member_parts"), F.ceil(F.col("queries") / (16 * most)).cast("int").alias("query_parts")
    )
    own = lambda parts: F.pmod(F.xxhash64("word"), F.greatest(F.col(parts), F.lit(1)))
    every = lambda parts: F.sequence(F.lit(0).cast("long"), F.greatest(F.col(parts), F.lit(1)).cast("long") - 1)
    is_member = F.col("kind") == MEMBER
    rows = (
        dealt.join(parts, ["length", "cell"])
        .withColumn("member_part", F.explode(F.when(is_member, F.array(own("member_parts"))).otherwise(every("member_parts"))))
        .withColumn("query_part", F.explode(F.when(is_member, every("query_parts")).otherwise(F.array(own("query_parts")))))
    )
    search = lambda key, group: near_in_cell(int(key[0]), group)
    return rows.groupBy("length", "cell", "member_part", "query_part").applyInPandas(search, "word string, n long, near string, near_n long")


def spelling_groups(words: DataFrame, ratio: int = 10) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near, form_n.  ``root``
    follows the forms to the last one; a word without a form is its own root."""
    words = stored(words, "words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    joined = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
    ), "forms")
    # Occurrences grow by the ratio at every step, so chains are short; each round halves them.
    roots = joined.where("form is not null").select("word", F.col("form").alias("root"))
    steps = int(np.log(max(2, words.agg(F.max("n")).first()[0] or 0)) / np.log(ratio)) + 1
    for _ in range(steps.bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, **words: object) -> DataFrame:
    """:func:`spelling_groups` of the words of ``docs``; options as in :func:`word_counts`."""
    return spelling_groups(word_counts(docs, **words))
