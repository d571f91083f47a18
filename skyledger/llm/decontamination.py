"""Benchmark passages inside documents, found by a prefix-filtered set join.

An item is the set of its windows: every ``window`` consecutive words, or the
whole item if it is shorter.  A window occurs in a document only if all its words
do, so its rarest word alone is a necessary prefix.  Words are ordered by how
often the corpus uses them, each window is indexed under its rarest one, and only
document words equal to a prefix word become candidates.  The word's place in the
window fixes where the window would start: candidates that would stick out of the
document are dropped by length and position, and the rest are verified word by
word, so every reported occurrence is exact.

The benchmark is the stated query set.  It is broadcast in blocks of at most
``BLOCK`` windows, whatever its size; documents are never shuffled and their words
only leave a task as verified hits.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  A null text has no words.  Repeated rows each get a result; the hits
of rows that share an id (null included) are united.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.tables import ascii_lower, stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows broadcast at once: about 20 MB.
BLOCK = 100_000


def words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def item_windows(items: DataFrame, window: int = 10) -> DataFrame:
    """(item_id, words): the windows of every item."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return (
        items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
        .select("item_id", "w", F.explode(starts).alias("at"))
        .select("item_id", F.slice("w", F.col("at"), window).alias("words")).distinct()
    )


def _blocks(df: DataFrame, rows: int) -> list[DataFrame]:
    """``df`` in parts of about BLOCK rows at most."""
    parts = -(-rows // BLOCK) or 1
    if parts == 1:
        return [df]
    return [df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == k) for k in range(parts)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def rarity(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(word, n): how often the corpus uses each word of ``vocabulary``."""
    used = docs.select(F.explode(words(F.col("text"))).alias("word"))
    counts = [used.join(F.broadcast(part), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n")) for part in _blocks(vocabulary, vocabulary.count())]
    return vocabulary.join(_union(counts), "word", "left").select("word", F.coalesce("n", F.lit(0)).alias("n"))


def prefix_index(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """(word, at, words): each window under its rarest word and that word's place."""
    placed = windows.select("words", F.posexplode("words").alias("at", "word")).join(counts, "word")
    rarest = F.min(F.struct("n", "word", "at")).alias("r")
    return placed.groupBy("words").agg(rarest).where("r.n > 0").select("r.word", "r.at", "words")


def occurrences(docs: DataFrame, index: DataFrame) -> DataFrame:
    """(doc_id, start, words): every place of a document where a window occurs."""
    spread = docs.select("doc_id", words(F.col("text")).alias("w")).select("doc_id", "w", F.posexplode("w").alias("pos", "word"))
    start, size = F.col("pos") - F.col("at"), F.size("words")
    found = [
        spread.join(F.broadcast(part), "word")
        .where((start >= 0) & (start + size <= F.size("w")))
        .where(F.slice("w", F.greatest(start, F.lit(0)) + 1, size) == F.col("words"))
        .select("doc_id", start.alias("start"), "words")
        for part in _blocks(index, index.count())
    ]
    return _union(found)


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside an occurrence),
    n_items, items_sha256 (of the sorted, comma-joined item ids), contaminated."""
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    windows = stored(item_windows(items, window), "item-windows")
    distinct = windows.select("words").distinct()
    counts = rarity(docs, distinct.select(F.explode("words").alias("word")).distinct())
    index = stored(prefix_index(distinct, counts), "window-prefixes")
    hits = stored(occurrences(docs, index), "window-hits")

    # Words covered by the union of the occurrences: each adds what lies past the furthest end so far.
    end = F.col("start") + F.size("words")
    before = F.max(end).over(Window.partitionBy("doc_id").orderBy("start", end).rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(before, F.lit(0))))
    covered = hits.select("doc_id", fresh.alias("fresh")).groupBy("doc_id").agg(F.sum("fresh").alias("n_hit"))
    found = (
        hits.select("doc_id", "words").distinct().join(windows, "words").select("doc_id", F.col("item_id").cast("string").alias("item")).distinct()
        .groupBy("doc_id").agg(F.array_sort(F.collect_list("item")).alias("ids"), F.count(F.lit(1)).alias("n_items"))
    )
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"])
    per_doc = covered.join(found, same(covered, found)).select(
        covered["doc_id"], "n_hit", "n_items", F.concat_ws(",", "ids").alias("ids")
    )
    sizes = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return sizes.join(per_doc, same(sizes, per_doc), "left").select(
        sizes["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
    )
