"""Exact deduplication through a cuckoo-filter index of text digests.

Texts are equal when they are identical after all ASCII white space is deleted.
The index keeps one row per bucket of digests: a cuckoo filter, which answers
"certainly new" without a search, and beside it the bucket's digests with the
document that stays and the number of live copies.  A filter hit is verified
against those stored digests, so false positives cost a lookup and never a
document.  Digests can be inserted and removed at any time; a filter that
overflows is rebuilt at twice its size from the stored digests.

Copies are counted per digest and salt before they reach the index, so a text
that fills a third of the corpus arrives as at most ``SALTS`` rows.

Nulls: a null text counts as empty.  Rows with equal ids each count as a
document.  Empty tables give empty results.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import stored

SALTS = 64
#: Changes that one index bucket takes on average.
BUCKET_ROWS = 50_000
INDEX_SCHEMA = (
    "bucket long, filter binary, digests array<binary>, keep_ids array<long>, keep_chars array<long>, sizes array<long>"
)


class CuckooFilter:
    """16-bit fingerprints in sets of four slots, two candidate sets per digest."""

    SLOTS, KICKS = 4, 200

    def __init__(self, sets: int, table: bytes | None = None):
        self.sets = sets  # a power of two
        self.table = np.frombuffer(table, np.uint16).copy() if table else np.zeros(sets * self.SLOTS, np.uint16)
        self.table = self.table.reshape(sets, self.SLOTS)

    @classmethod
    def of(cls, digests: list[bytes]) -> CuckooFilter:
        """A filter with room for twice ``digests``, holding them all."""
        sets = 1 << max(2, math.ceil(math.log2(max(1, len(digests)) / 2 + 1)))
        while True:
            made = cls(sets)
            if all(made.insert(d) for d in digests):
                return made
            sets *= 2

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:8], "little") % self.sets
        return mark, first, self._other(first, mark)

    def _other(self, place: int, mark: int) -> int:
        return place ^ (mark * 0x5BD1E995 % self.sets)

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.table[a].tolist() or mark in self.table[b].tolist()

    def insert(self, digest: bytes) -> bool:
        """False when no slot came free; the filter must then be rebuilt larger."""
        mark, a, b = self._places(digest)
        for place in (a, b):
            if 0 in (row := self.table[place].tolist()):
                self.table[place, row.index(0)] = mark
                return True
        place = b
        for kick in range(self.KICKS):
            slot = kick % self.SLOTS
            mark, self.table[place, slot] = int(self.table[place, slot]), mark
            place = self._other(place, mark)
            if 0 in (row := self.table[place].tolist()):
                self.table[place, row.index(0)] = mark
                return True
        return False

    def remove(self, digest: bytes) -> None:
        """Forget one copy of a digest that was inserted."""
        mark, a, b = self._places(digest)
        for place in (a, b):
            if mark in (row := self.table[place].tolist()):
                self.table[place, row.index(mark)] = 0
                return


def _apply(bucket: int, held: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """One index bucket after inserts (n > 0) and removals (n = 0), in that order."""
    live: dict[bytes, tuple[int, int | None, int]] = {}
    seen = CuckooFilter(4)
    if len(held):
        row = held.iloc[0]
        live = {bytes(d): (c, None if pd.isna(k) else int(k), n) for d, k, c, n in zip(row.digests, row.keep_ids, row.keep_chars, row.sizes)}
        seen = CuckooFilter(len(row["filter"]) // (2 * CuckooFilter.SLOTS), row["filter"])
    changes = changes.sort_values("n", ascending=False)
    for digest, chars, doc, n in zip(changes.digest, changes.n_chars, changes.doc, changes.n):
        digest, doc = bytes(digest), None if pd.isna(doc) else int(doc)
        known = digest in seen and digest in live
        if n == 0:
            if known:
                seen.remove(digest)
                del live[digest]
        elif known:
            old_chars, old, size = live[digest]
            better = (-chars, doc is not None, doc or 0) < (-old_chars, old is not None, old or 0)
            live[digest] = (chars, doc, size + n) if better else (old_chars, old, size + n)
        else:
            live[digest] = (chars, doc, n)
            if not seen.insert(digest):
                seen = CuckooFilter.of(list(live))
    rows = list(live.values())
    return pd.DataFrame({
        "bucket": [bucket], "filter": [seen.table.tobytes()], "digests": [list(live)],
        "keep_ids": [[r[1] for r in rows]], "keep_chars": [[r[0] for r in rows]], "sizes": [[r[2] for r in rows]],
    })


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc, digest (SHA-256 of the text without white space), n_chars
    (code points of the text as it is)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).cast("long").alias("doc"),
        F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256)).alias("digest"),
        F.length(text).cast("long").alias("n_chars"),
    )


def counted(digested: DataFrame) -> DataFrame:
    """Documents of equal digest gathered into at most SALTS rows, each with its
    longest text's (then smallest) id and its number of documents."""
    best = F.min(F.struct((-F.col("n_chars")).alias("c"), F.col("doc").alias("d")))
    salt = F.pmod(F.xxhash64("doc"), F.lit(SALTS))
    return digested.groupBy("digest", salt.alias("salt")).agg(best.alias("best"), F.count(F.lit(1)).alias("n")).select(
        "digest", (-F.col("best.c")).alias("n_chars"), F.col("best.d").alias("doc"), "n"
    )


def update_index(index: DataFrame | None, changes: DataFrame, buckets: int | None = None) -> DataFrame:
    """The index after ``changes`` (digest, n_chars, doc, n).  Rows with n > 0 insert
    n documents; rows with n = 0 remove a digest.  ``buckets`` sets the number of
    buckets of a new index; an existing one keeps its own until they hold more than
    BUCKET_ROWS on average, and is then dealt into twice as many or more."""
    spark = changes.sparkSession
    if index is not None:
        highest, live = index.agg(F.max("bucket"), F.sum(F.size("digests"))).first()
        buckets, rows = highest + 1, live + changes.count()
        if rows > buckets * BUCKET_ROWS:
            buckets = max(2 * buckets, rows // BUCKET_ROWS + 8)
            zipped = F.explode(F.arrays_zip("digests", "keep_chars", "keep_ids", "sizes")).alias("r")
            known = index.select(zipped).select(
                F.col("r.digests").alias("digest"), F.col("r.keep_chars").alias("n_chars"), F.col("r.keep_ids").alias("doc"), F.col("r.sizes").alias("n")
            )
            index, changes = None, known.unionByName(changes.select("digest", "n_chars", "doc", "n"))
    elif buckets is None:
        buckets = changes.count() // BUCKET_ROWS + 8
    else:
        buckets = max(1, buckets)
    held = index if index is not None else spark.createDataFrame([], INDEX_SCHEMA)
    # The last bucket always exists, so that the number of buckets can be read from the index.
    last = spark.createDataFrame([(bytes(32), 0, None, 0)], "digest binary, n_chars long, doc long, n long")
    keyed = changes.select("digest", "n_chars", "doc", "n", F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"))
    keyed = keyed.unionByName(last.withColumn("bucket", F.lit(buckets - 1).cast("long")))

    def merge(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _apply(key[0], left, right)

    return held.groupBy("bucket").cogroup(keyed.groupBy("bucket")).applyInPandas(merge, INDEX_SCHEMA)


def index_rows(index: DataFrame) -> DataFrame:
    """The live digests of an index: digest, keep_id, group_size."""
    zipped = F.arrays_zip("digests", "keep_ids", "sizes")
    return index.select(F.explode(zipped).alias("r")).select(
        F.col("r.digests").alias("digest"), F.col("r.keep_ids").alias("keep_id"), F.col("r.sizes").alias("group_size")
    )


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id (the longest original text of its group,
    then the smallest id), group_size, kept, text_sha256."""
    digested = stored(digests(docs, id_col, text_col), "digests")
    index = stored(update_index(None, stored(counted(digested), "digest-counts")), "digest-index")
    return digested.join(index_rows(index), "digest").select(
        F.col("doc").alias("doc_id"), "keep_id", "group_size",
        F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
