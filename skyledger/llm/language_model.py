"""Bigram language model by deleted interpolation, trained and applied to a corpus.

The probability of a word after its predecessor mixes three estimates:

    l2 * c(previous, word) / c(previous)  +  l1 * c(word) / N  +  l0 / (V + 1)

with N training tokens of V kinds.  The weights depend on how often the predecessor
was seen (one set per power of two) and are learned by expectation-maximisation on a
tuning part of the training texts whose own counts are deleted from the estimates.

Texts become blocks of about ``BLOCK_TOKENS`` tokens, stored as indices into the
block's sorted word hashes.  Each block asks for the corpus counts of its distinct
words and word pairs once: the sorted hashes are cut by their leading bits, so a
range of hashes meets in one task with at most one entry per block however frequent
a word is, and the answers return in the same order.  No count table is ever
broadcast or collected, and nothing is pruned.

Words are what ASCII white space separates, with A-Z lower-cased; every text ends
with one end token.  A null text is empty and has just that.  A null id belongs to
the training texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import stored

BLOCK_TOKENS = 1 << 20
RANGE_KEYS = 1 << 21
TRAIN, TUNE, HELD_OUT = 0, 1, 2
WORDS, PAIRS = 0, 1
END = xxhash.xxh64_intdigest(b"")  # no word is empty
BLOCK_SCHEMA = "block long, fold int, n_tokens long, docs array<long>, sizes array<long>, tokens binary, words binary"
REQUEST_SCHEMA = "kind int, part long, block long, fold int, keys binary, counts binary"
ANSWER_SCHEMA = "kind int, part long, block long, fold int, trained binary, tuned binary"


def planes(values: np.ndarray) -> bytes:
    """Integers of zero or more, byte by byte of equal weight: how many bytes the largest
    needs, and then only those bytes of all.  Most counts take two or three instead of eight."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.view(np.uint8).reshape(-1, values.itemsize)[:, :width].T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    held = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((held.shape[1], np.dtype(kind).itemsize), np.uint8)
    out[:, : data[0]] = held.T
    return out.view(kind).reshape(-1)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences."""
    return planes(np.diff(keys, prepend=np.uint64(0)).astype("<u8"))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, "<u8"), dtype=np.uint64)


def token_hashes(text: str | None) -> np.ndarray:
    found = (text or "").encode().lower().split()
    found.append(b"")
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


def text_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of documents (doc_id, text, fold); a block has documents of one fold."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        held: dict[int, tuple[list, list, int]] = {fold: ([], [], 0) for fold in (TRAIN, TUNE, HELD_OUT)}

        def block(fold: int) -> pd.DataFrame:
            docs, hashes, size = held[fold]
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            return pd.DataFrame({
                "block": [number], "fold": [fold], "n_tokens": [size], "docs": [docs], "sizes": [[len(h) for h in hashes]],
                "tokens": [planes(tokens.astype("<u4"))], "words": [pack_keys(words)],
            })

        for batch in batches:
            for doc, text, fold in zip(batch.doc_id, batch.text, batch.fold):
                docs, hashes, size = held[fold]
                docs.append(None if pd.isna(doc) else int(doc))
                hashes.append(token_hashes(text))
                held[fold] = docs, hashes, size + len(hashes[-1])
                if held[fold][2] >= BLOCK_TOKENS:
                    yield block(fold)
                    number += 1
                    held[fold] = [], [], 0
        for fold in held:
            if held[fold][2]:
                yield block(fold)
                number += 1

    return texts.mapInPandas(build, BLOCK_SCHEMA)


def pair_hashes(tokens: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's hash with its predecessor's, and the predecessors' indices.  The
    first token of a text follows the end of another."""
    before = np.roll(tokens, 1)
    before[np.cumsum(sizes) - sizes] = np.searchsorted(words, np.uint64(END))
    mixed = words[before]
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed += words[tokens]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed, before


def corpus_counts(blocks: DataFrame, bits: int) -> DataFrame:
    """For each block, kind and range of hashes: how often the training texts (of them,
    the tuning texts) have each of the block's words or pairs.  Rows of block -1 hold
    the number of kinds of training words in their range.  A block has several times as many
    pairs as words, so pairs are cut by ``bits`` leading bits and words by two fewer."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                words, tokens = unpack_keys(r.words), from_planes(r.tokens, "<u4")
                pairs, pair_counts = np.unique(pair_hashes(tokens, words, np.asarray(r.sizes))[0], return_counts=True)
                word_counts = np.bincount(tokens, minlength=len(words))
                for kind, keys, counts, cut in ((WORDS, words, word_counts, bits - 2), (PAIRS, pairs, pair_counts, bits)):
                    part = (keys >> np.uint64(64 - cut)).astype(np.int64)
                    used, first = np.unique(part, return_index=True)
                    stops = np.append(first[1:], len(keys))
                    yield pd.DataFrame({
                        "kind": kind, "part": used, "block": r.block, "fold": r.fold,
                        "keys": [pack_keys(keys[a:b]) for a, b in zip(first, stops)],
                        "counts": [planes(counts[a:b].astype("<u4")) for a, b in zip(first, stops)],
                    })

    def answer(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        asked = [unpack_keys(k) for k in rows["keys"]]
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        places = np.split(place, np.cumsum([len(k) for k in asked])[:-1])
        trained, tuned = np.zeros(len(keys), "<i8"), np.zeros(len(keys), "<i8")
        for at, fold, counts in zip(places, rows.fold, rows.counts):
            if fold != HELD_OUT:
                trained[at] += from_planes(counts, "<u4")
            if fold == TUNE:
                tuned[at] += from_planes(counts, "<u4")
        out = pd.DataFrame({
            "kind": key[0], "part": key[1], "block": rows.block, "fold": rows.fold, "trained": [planes(trained[at]) for at in places],
            "tuned": [planes(tuned[at]) if fold == TUNE else b"" for at, fold in zip(places, rows.fold)],
        })
        kinds = np.array([(trained > 0).sum()], ">i8").tobytes()
        return pd.concat([out, pd.DataFrame({"kind": [key[0]], "part": [key[1]], "block": [-1], "fold": [TRAIN], "trained": [kinds], "tuned": [b""]})])

    return blocks.mapInPandas(ask, REQUEST_SCHEMA).groupBy("kind", "part").applyInPandas(answer, ANSWER_SCHEMA)


def _estimates(block: pd.Series, answers: pd.DataFrame, delete: bool) -> tuple[np.ndarray, ...]:
    """Per token of a block: c(word), c(previous), c(previous, word); without the tuning
    texts if ``delete``."""
    def gathered(kind: int) -> np.ndarray:
        own = answers[answers.kind == kind].sort_values("part")
        total = np.concatenate([from_planes(x, "<i8") for x in own.trained])
        return total - np.concatenate([from_planes(x, "<i8") for x in own.tuned]) if delete else total

    words, tokens = unpack_keys(block.words), from_planes(block.tokens, "<u4")
    hashes, before = pair_hashes(tokens, words, np.asarray(block.sizes))
    place = np.unique(hashes, return_inverse=True)[1]
    single = gathered(WORDS)
    return single[tokens], single[before], gathered(PAIRS)[place]


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for an unseen predecessor, else one more than the power of two of its count."""
    return np.frexp(context.astype(np.float64))[1]


def tuning_cells(blocks: DataFrame, answers: DataFrame, n: int) -> DataFrame:
    """(bucket, pair, single, n): tuning tokens by bucket and by their two estimates in
    eighths of a power of two (null at zero); as many rows as such cells exist."""

    def count(key: tuple, block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        word, context, pair = _estimates(block.iloc[0], replies, delete=True)
        step = lambda p: np.where(p > 0, np.round(8 * np.log2(np.maximum(p, 1e-300))), 1).astype(int)
        cells = pd.DataFrame({"bucket": _bucket(context), "pair": step(pair / np.maximum(context, 1)), "single": step(word / n)})
        return cells.value_counts().rename("n").reset_index()

    tuning = F.col("fold") == TUNE
    joined = blocks.where(tuning).groupBy("block").cogroup(answers.where(tuning & (F.col("block") >= 0)).groupBy("block"))
    return joined.applyInPandas(count, "bucket int, pair int, single int, n long").groupBy("bucket", "pair", "single").agg(F.sum("n").alias("n"))


def learn_weights(cells: pd.DataFrame, kinds: int, rounds: int = 30) -> np.ndarray:
    """Mixture weights (pair, word, uniform) per bucket of context counts."""
    weights = np.tile([0.3, 0.6, 0.1], (65, 1))
    weights[0] = [0.0, 0.9, 0.1]
    for bucket, own in cells.groupby("bucket"):
        p = np.stack([np.where(own[c] > 0, 0.0, 2.0 ** (own[c] / 8)) for c in ("pair", "single")] + [np.full(len(own), 1 / (kinds + 1))])
        n = own.n.to_numpy()
        for _ in range(rounds):
            share = p * weights[bucket][:, None]
            found = (share / share.sum(axis=0) * n).sum(axis=1) + [0.0 if bucket == 0 else 0.1, 0.1, 0.1]
            weights[bucket] = found / found.sum()
    return weights


def score_texts(docs: DataFrame, held_out: Column, tuning: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10, add-one unigrams) and score (log10, this model).

    ``held_out`` and ``tuning`` are conditions on ``docs``: the texts not to learn from,
    and among the others those that tune the mixture weights."""
    fold = F.when(F.coalesce(held_out, F.lit(False)), HELD_OUT).when(F.coalesce(tuning, F.lit(False)), TUNE).otherwise(TRAIN)
    blocks = stored(text_blocks(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), fold.alias("fold"))), "text-blocks")
    size = {r.fold: r.n for r in blocks.groupBy("fold").agg(F.sum("n_tokens").alias("n")).collect()}
    bits = max(3, (sum(size.values()) // RANGE_KEYS).bit_length())
    answers = stored(corpus_counts(blocks, bits), "corpus-counts")
    n, tuned = size.get(TRAIN, 0) + size.get(TUNE, 0), size.get(TUNE, 0)
    found = answers.where(f"block = -1 and kind = {WORDS}").select(F.conv(F.hex("trained"), 16, 10).cast("long").alias("kinds"))
    kinds = found.agg(F.sum("kinds")).first()[0] or 0
    cells = tuning_cells(blocks, answers, max(1, n - tuned)).toPandas()
    weights = learn_weights(cells, kinds)

    def score(key: tuple, block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        word, context, pair = _estimates(row, replies, delete=False)
        w = weights[_bucket(context)]
        mixed = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(1, n) + w[:, 2] / (kinds + 1)
        sizes = np.asarray(row["sizes"])
        sums = lambda x: np.add.reduceat(x, np.cumsum(sizes) - sizes)
        return pd.DataFrame({
            "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.docs], "Int64"), "held_out": row.fold == HELD_OUT,
            "n_tokens": sizes, "n_known": sums((word > 0).astype(np.int64)), "train_tokens": n,
            "base_score": sums(np.log10((word + 1) / (n + kinds + 1))), "score": sums(np.log10(mixed)),
        })

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInPandas(score, schema)
