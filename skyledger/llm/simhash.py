"""Near-duplicate documents by SimHash fingerprints within a few bits.

Distinct fingerprints are dealt into buckets that share one of ``max_bits + 1``
bit bands: fingerprints within ``max_bits`` bits agree on at least one band, so
no pair is missed.  A bucket that grows past ``BUCKET_LIMIT`` is dealt again by
bands of its remaining bits, which keeps every task bounded whatever the data.

Inside a bucket a hierarchical index finds the links.  Fingerprints are sorted
by Gray rank, so neighbours differ in few bits; every upper node keeps the bit
pattern its group shares.  Two groups whose shared patterns already differ in
more than ``max_bits`` bits are pruned as a whole, and two groups that vary in no
more than ``max_bits`` bits altogether are linked as a whole.  Each bucket returns
its links as stars, one row per fingerprint at most, never all pairs.

Null texts and texts without words have fingerprint zero and are linked like any
other.  Equal texts share a fingerprint; only distinct ones enter the index.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.tables import stored

BUCKET_LIMIT = 200_000
TASK_ROWS = 200_000
FAN = 4
ALL = 0xFFFFFFFFFFFFFFFF


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """Majority of the XXH64 bits over all word shingles, A-Z lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    stops = (ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]).tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        h = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)])], "<u8")
        counts += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 with links a-b: the smallest node of each one's component."""
    label = np.arange(n)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]


class GrayIndex:
    """Trees over codes sorted by Gray rank, one tree per bucket."""

    def __init__(self, buckets: np.ndarray, codes: np.ndarray):
        """``buckets`` and ``codes`` must be sorted by bucket, then Gray rank."""
        self.levels = [(codes, codes, np.arange(len(codes)), np.ones(len(codes), np.int64))]
        while True:
            ones, some, _, _ = self.levels[-1]
            new = np.concatenate(([True], buckets[1:] != buckets[:-1]))
            begin = np.flatnonzero(new)
            rank = np.arange(len(buckets)) - np.repeat(begin, np.diff(np.append(begin, len(buckets))))
            first = np.flatnonzero(rank % FAN == 0)
            self.levels.append((np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(some, first), first, np.diff(np.append(first, len(buckets)))))
            buckets = buckets[first]
            if len(np.unique(buckets)) == len(buckets):
                return

    def leaves(self, level: int, node: np.ndarray) -> np.ndarray:
        """The first code below each node."""
        for k in range(level, 0, -1):
            node = self.levels[k][2][node]
        return node

    def links(self, max_bits: int, chunk: int = 1 << 17):
        """Yields arrays (a, b) of linked codes that connect exactly what all pairs
        within ``max_bits`` bits would."""
        top = np.arange(len(self.levels[-1][0]))
        todo = [(len(self.levels) - 1, top, top)]
        while todo:
            level, a, b = todo.pop()
            if len(a) > chunk:
                todo.append((level, a[chunk:], b[chunk:]))
                a, b = a[:chunk], b[:chunk]
            ones, some, first, size = self.levels[level]
            apart = np.bitwise_count((ones[a] & ~some[b]) | (ones[b] & ~some[a])) > max_bits
            alike = np.bitwise_count((some[a] | some[b]) & ~(ones[a] & ones[b])) <= max_bits
            whole = alike & (a != b)
            yield self.leaves(level, a[whole]), self.leaves(level, b[whole])
            if level == 0:
                continue
            own = a[alike & (a == b)]  # every code below is linked to the first one
            begin, end = self.leaves(level, own), self._end(level, own)
            yield np.repeat(begin, end - begin), _ranges(begin, end - begin)
            a, b = a[~apart & ~alike], b[~apart & ~alike]
            left = np.repeat(np.arange(len(a)), size[a] * size[b])
            nth = _ranges(np.zeros(len(a), np.int64), size[a] * size[b])
            x, y = first[a[left]] + nth // size[b[left]], first[b[left]] + nth % size[b[left]]
            once = (a[left] != b[left]) | (x <= y)
            todo.append((level - 1, x[once], y[once]))

    def _end(self, level: int, node: np.ndarray) -> np.ndarray:
        """One past the last code below each node."""
        for k in range(level, 0, -1):
            _, _, first, size = self.levels[k]
            node = first[node] + size[node] - 1
        return node + 1


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """begin[0], begin[0]+1, ... for size[0] values, then the same for the next."""
    before = np.cumsum(size) - size
    return np.arange(int(size.sum())) - np.repeat(before - begin, size)


def link_codes(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Stars (a, b) over ``node`` for the codes of one or more buckets."""
    codes = rows.fp.to_numpy().view(np.uint64)
    buckets = rows.groupby(["mask", "value"]).ngroup().to_numpy()
    order = np.lexsort((gray_rank(codes), buckets))
    index, node = GrayIndex(buckets[order], codes[order]), rows.node.to_numpy()[order]
    label, held, size = np.arange(len(order)), [], 0
    for a, b in index.links(max_bits):
        held.append((label[a], label[b]))
        size += len(a)
        if size > 4_000_000:
            label, held, size = _joined(label, held), [], 0
    label = _joined(label, held)
    out = pd.DataFrame({"a": node, "b": node[label]})
    return out[out.a != out.b].drop_duplicates()


def _joined(label: np.ndarray, held: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    if not held:
        return label
    return roots(len(label), np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held]))[label]


def bands(mask: int, parts: int) -> list[int]:
    """``mask`` joined with each of ``parts`` even shares of the bits it leaves free."""
    free = [i for i in range(64) if not mask >> i & 1]
    cuts = [len(free) * k // parts for k in range(parts + 1)]
    return [mask | sum(1 << i for i in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _dealt(nodes: DataFrame, max_bits: int, limit: int) -> DataFrame:
    """(mask, value, fp, node): every fingerprint in each bucket it belongs to."""
    spark, parts = nodes.sparkSession, max_bits + 1
    masks = bands(0, parts)
    first = F.explode(F.array(*[F.lit(_signed(m)) for m in masks]))
    now = nodes.select("fp", "node", first.alias("mask")).withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))
    kept = []
    while True:
        hot = now.groupBy("mask", "value").count().where(F.col("count") > limit).select("mask", "value")
        hot = stored(hot, "hot-buckets")
        masks = [m for m in masks if bin(m).count("1") <= 64 - parts]
        if not masks or hot.isEmpty():
            kept.append(now)
            break
        kept.append(now.join(hot, ["mask", "value"], "left_anti"))
        finer = [(_signed(m), _signed(f)) for m in masks for f in bands(m, parts)]
        steps = spark.createDataFrame(finer, "mask long, finer long")  # a few hundred rows at most
        now = now.join(hot, ["mask", "value"], "left_semi").join(F.broadcast(steps), "mask").select("fp", "node", F.col("finer").alias("mask"))
        now = now.withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))
        masks = [f for m in masks for f in bands(m, parts)]
    out = kept[0]
    for more in kept[1:]:
        out = out.unionByName(more)
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """Per document: doc, fp (the 64 bits as a signed long)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).cast("long").alias("doc"), simhash(text_col).alias("fp"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id (the
    smallest id reachable over fingerprints that differ in ``max_bits`` bits or fewer)."""
    marked = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = stored(marked.groupBy("fp").agg(F.min("doc").alias("node")), "fingerprint-nodes")
    tasks = nodes.count() * (max_bits + 1) // TASK_ROWS + 8
    task = F.pmod(F.xxhash64("mask", "value"), F.lit(tasks))
    dealt = _dealt(nodes.where("node is not null"), max_bits, bucket_limit)
    edges = dealt.withColumn("task", task).groupBy("task").applyInPandas(partial(link_codes, max_bits=max_bits), "a long, b long")
    found = connected_components(edges)
    classes = nodes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(classes, "fp").select(
        F.col("doc").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
