"""Quality selection by importance resampling of hashed n-grams.

Two generative models are counted over hashed word unigrams and bigrams: one from
documents labelled good (the target), one from the whole corpus (the raw text).
A document's weight is the log ratio of its probability under the two.  Adding
Gumbel noise to the weights and taking the k largest draws k documents without
replacement in proportion to them; the noise comes from a hash of the document's
id, so a rerun draws the same documents.

``k`` follows from the data: as many documents as have at least the weight that
``recall`` of the labelled good documents reach.  The k-th largest key is found by
counting keys in ever finer ranges, so no task sorts the corpus.

A null or empty text has weight zero.  Labels without a document, and documents
without a label, are allowed; without any good label every document is kept.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import stored

HASH_BUCKETS = 10_000
#: Good documents that the target model is counted from, at most; their ids are broadcast.
TARGET_DOCUMENTS = 20_000


def ngram_buckets(text: str | None) -> np.ndarray:
    """The hash buckets of a text's word unigrams and bigrams, repeats included."""
    found = (text or "").encode().split()
    one = np.fromiter(map(zlib.crc32, found), np.uint64, len(found))
    two = (one[:-1] * np.uint64(2654435761) + one[1:]) >> np.uint64(7)
    return (np.concatenate((one, two)) % np.uint64(HASH_BUCKETS)).astype(np.int64)


def bucket_counts(labelled: DataFrame) -> np.ndarray:
    """Counts per hash bucket: row 0 over all texts, row 1 over those with ``good``.
    Each task sends one partial count per bucket; the result has a fixed size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, HASH_BUCKETS), np.int64)
        for batch in batches:
            for text, good in zip(batch.text, batch.good):
                own = np.bincount(ngram_buckets(text), minlength=HASH_BUCKETS)
                total[0] += own
                if good:
                    total[1] += own
        yield pd.DataFrame({"bucket": np.arange(HASH_BUCKETS), "everything": total[0], "target": total[1]})

    rows = labelled.select("text", "good").mapInPandas(count, "bucket int, everything long, target long")
    out = np.zeros((2, HASH_BUCKETS), np.int64)
    for bucket, everything, target in rows.groupBy("bucket").agg(F.sum("everything"), F.sum("target")).collect():
        out[:, bucket] = everything, target
    return out


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """log p(bucket | target) - log p(bucket | raw), with add-one smoothing."""
    smooth = counts + 1.0
    return np.log(smooth[1] / smooth[1].sum()) - np.log(smooth[0] / smooth[0].sum())


def gumbel(key: Column) -> Column:
    """Standard Gumbel noise, the same for the same key."""
    uniform = (F.pmod(F.xxhash64(key, F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, key: str, k: int, ways: int = 4096) -> float:
    """The k-th largest value of a double column, found by counting values in ranges
    and descending into the one that holds it.  Minus infinity if there are fewer."""
    low, high, n = df.agg(F.min(key), F.max(key), F.count(key)).first()
    if k > n or n == 0:
        return -math.inf
    rest = df.where(F.col(key).isNotNull())
    while k > 0 and low < high:
        width = (high - low) / ways
        if width == 0 or low + width == low or high - width == high:
            break
        slot = F.least(F.floor((F.col(key) - low) / width), F.lit(ways - 1)).alias("slot")
        slots = rest.where(F.col(key).between(low, high)).groupBy(slot).agg(F.count(F.lit(1)), F.min(key), F.max(key)).collect()
        for _, size, least, most in sorted(slots, reverse=True):
            if k <= size:
                low, high = least, most
                break
            k -= size
    return high


def quality_selection(
    docs: DataFrame, labels: DataFrame, recall: float = 0.995, id_col: str = "doc_id", text_col: str = "text", good: str = "quality = 1",
    target_documents: int = TARGET_DOCUMENTS, row_col: str | None = None,
) -> DataFrame:
    """One row per document: doc_id, log_weight, sample_key (weight plus noise), kept;
    before them ``row_col``, if given, which tells rows apart whose ids are equal.

    The target model is counted from ``target_documents`` good documents at most, chosen
    by a hash of their ids; the raw model, the weights and the cut cover everything."""
    ids = labels.where(good).select(F.col("doc_id").alias("label_id")).where("label_id is not null").distinct().withColumn("good", F.lit(True))
    row = [row_col] if row_col else []
    texts = docs.select(*row, F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    target_ids = ids.orderBy(F.xxhash64("label_id"), "label_id").limit(target_documents)
    labelled = texts.join(F.broadcast(target_ids), texts["doc_id"] == target_ids["label_id"], "left").select("doc_id", "text", F.coalesce("good", F.lit(False)).alias("good"))
    counts = bucket_counts(labelled)
    ratios = log_ratios(counts) if counts[1].any() else np.zeros(HASH_BUCKETS)

    @F.pandas_udf("double")
    def weigh(batch: pd.Series) -> pd.Series:
        return pd.Series([float(ratios[ngram_buckets(t)].sum()) for t in batch], dtype="float64")

    scored = texts.select(*row, "doc_id", weigh("text").alias("log_weight"))
    scored = stored(scored.withColumn("sample_key", F.col("log_weight") + gumbel(F.col("doc_id"))), "quality-weights")
    target = scored.join(ids, scored["doc_id"] == ids["label_id"], "left_semi")
    reach = kth_largest(target, "log_weight", math.ceil(recall * target.count()))
    cut = kth_largest(scored, "sample_key", scored.where(F.col("log_weight") >= reach).count())
    return scored.withColumn("kept", F.col("sample_key") >= cut)
