"""Documents cleaned and encoded for training, stage by stage.

``STAGES`` lists (name, function); each function takes (spark, docs, root) and
returns a DataFrame that is written as Parquet and read back for the next stage.
All but the last return documents with their columns as they came.  Each row is kept or
dropped by itself, also if its id is null or repeats.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.decontamination import contamination
from skyledger.llm.exact_dedup import exact_dedup
from skyledger.llm.jobs import tokenizer_file
from skyledger.llm.piece_sampling import encode_pieces
from skyledger.llm.quality import quality_selection
from skyledger.llm.simhash import near_duplicates
from skyledger.llm.tables import read_table, stored

#: Documents that one task may read, however few the others get.
TASK_ROWS = 10_000


def dealt_out(rows: DataFrame, key: str, source: DataFrame) -> DataFrame:
    """``rows``, or a stored copy dealt out by ``key`` where one task would read far more of
    ``source``, their files, than the others.  A row group is read by one task, so a large
    file with a single one would leave each pass over the texts to that task."""
    largest, total = source.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    if not total or largest <= max(TASK_ROWS, 2 * total / source.rdd.getNumPartitions()):
        return rows
    return stored(rows.repartition(total // TASK_ROWS + 1, key), "dealt-rows")


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of its own for each row, and the name of that column, which no
    column of ``docs`` has: the number of the row's file and its place in there, which stay
    the same at every read.  Rows that do not come straight from Parquet files are stored first."""
    names = {c.lower() for c in docs.columns}
    free = lambda name: name if name not in names else free(name + "_")
    key, file, index = free("row_key"), free("row_file"), free("row_index")

    def placed(rows: DataFrame) -> DataFrame:
        place = rows.metadataColumn("_metadata")
        return rows.select("*", place["file_path"].alias(file), place["row_index"].alias(index))

    try:
        rows = placed(docs)
    except AnalysisException:
        rows = placed(stored(docs, "numbered-rows"))
    number = F.shiftleft(F.row_number().over(Window.orderBy(file)).cast("long"), 40)
    files = stored(rows.select(file).distinct().select(file, number.alias(key)), "numbered-files")  # one row per file
    keyed = rows.join(files, file).select(*docs.columns, (F.col(key) + F.col(index)).alias(key))
    return dealt_out(keyed, key, rows.select(file)), key


def without(rows: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """``rows`` less those whose ``key`` is in ``rejected``.  The rejected keys grow with
    the corpus, so both sides are always shuffled; neither is broadcast."""
    return rows.join(rejected.select(key).hint("merge"), key, "left_anti").drop(key)


def all_but_first(order: DataFrame, groups: DataFrame) -> DataFrame:
    """The keys of ``groups`` (key, group) that are not the first of their group by ``place``
    of ``order`` (key, place), and then by key."""
    placed = order.select("key", F.struct("place", "key").alias("place")).join(groups.hint("merge"), "key")
    firsts = placed.groupBy("group").agg(F.min("place").alias("first")).select("first.key")
    return groups.join(firsts.hint("merge"), "key", "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that importance resampling towards the good labels keeps."""
    rows, key = numbered(docs)
    texts = rows.select(F.col(key).alias("key"), "doc_id", "text")
    found = quality_selection(texts, read_table(spark, root, "labels"), row_col="key")
    return without(rows, key, found.where(~F.col("kept")).select(F.col("key").alias(key)))


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text: the longest as written, then the one with the smallest id."""
    rows, key = numbered(docs)
    found = exact_dedup(rows.select(F.col(key).alias("doc_id"), "text"))
    order = rows.select(F.col(key).alias("key"), F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("less"), "doc_id").alias("place"))
    return without(rows, key, all_but_first(order, found.select(F.col("doc_id").alias("key"), F.col("keep_id").alias("group"))).select(F.col("key").alias(key)))


def distinct_groups(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates."""
    rows, key = numbered(docs)
    found = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"), shingle=4, max_bits=4)
    order = rows.select(F.col(key).alias("key"), F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id").alias("place"))
    return without(rows, key, all_but_first(order, found.select(F.col("doc_id").alias("key"), F.col("component_id").alias("group"))).select(F.col("key").alias(key)))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    rows, key = numbered(docs)
    found = contamination(rows.select(F.col(key).alias("doc_id"), "text"), read_table(spark, root, "benchmark"), window=10)
    return without(rows, key, found.where("contaminated").select(F.col("doc_id").alias(key)))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's sampled pieces, and the text decoded from them."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), decoded=True)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_texts),
    ("SimHash near-dedup", distinct_groups),
    ("benchmark decontamination", clean_of_benchmarks),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` of ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "pipeline-stage")
    return docs
