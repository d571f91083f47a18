"""Stages of the corpus pipeline on documents whose ids are null or repeat."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm.tables import stored

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def left(spark, root, stage, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = stage(spark, docs, root)
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_only_the_contaminated_row_leaves(spark, root):
    rows = [(None, f"so {PASSAGE}"), (None, "clean"), (7, "clean too"), (7, PASSAGE)]
    assert left(spark, root, corpus_pipeline.clean_of_benchmarks, rows) == [(7, "clean too"), (None, "clean")]


def test_copies_with_equal_ids_leave(spark, root):
    rows = [(3, "same text"), (3, "same text"), (2, "same text"), (None, "other"), (None, "other"), (None, "third"), (5, "a b"), (4, "ab")]
    assert left(spark, root, corpus_pipeline.distinct_texts, rows) == [(2, "same text"), (5, "a b"), (None, "other"), (None, "third")]


def test_near_copies_with_equal_ids_leave(spark, root):
    long = " ".join(f"word{k}" for k in range(400))
    rows = [(None, long), (None, long + " end"), (9, "a text of its own"), (9, "a text of its own"), (8, "a text of its own")]
    got = left(spark, root, corpus_pipeline.distinct_groups, rows)
    assert len(got) == 2 and got[0] == (8, "a text of its own") and got[1][0] is None


def test_junk_without_an_id_leaves_alone(spark, root):
    """The junk is made up for the test."""
    good = "a calm sentence about the sea and the wind over it "
    rows = [(k, good * 3) for k in range(40)] + [(None, good * 3), (None, "zq xv kj " * 60)]
    got = left(spark, root, corpus_pipeline.good_documents, rows)
    assert (None, good * 3) in got and (None, "zq xv kj " * 60) not in got


def test_rows_of_files_keep_their_keys(spark, tmp_path):
    path = str(tmp_path / "docs")
    spark.range(1000).selectExpr("id % 7 as doc_id", "string(id) as text").repartition(5).write.parquet(path)
    keys = [{r.text: r.row_key for r in corpus_pipeline.numbered(spark.read.parquet(path))[0].select(*columns).collect()} for columns in (["text", "row_key"], ["row_key", "doc_id", "text"])]
    assert keys[0] == keys[1] and len(set(keys[0].values())) == 1000


def test_one_large_row_group_is_dealt_out(spark, tmp_path):
    path, setting = str(tmp_path / "docs"), "spark.sql.files.maxPartitionBytes"
    spark.range(40_000).selectExpr("id as doc_id", "sha2(string(id), 256) as text").coalesce(1).write.parquet(path)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "256k")
    try:
        rows, key = corpus_pipeline.numbered(spark.read.parquet(path))
        tasks = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        found = {(r.doc_id, r[key] % 2**40) for r in rows.collect()}
    finally:
        spark.conf.set(setting, before)
    assert len(tasks) >= 4 and max(tasks) <= 20_000
    assert sum(tasks) == 40_000 and found == {(k, k) for k in range(40_000)}


def test_columns_of_any_name_pass_through(spark, tmp_path):
    """Names that the pipeline or Spark itself might want to use; the texts are made up."""
    names = ["row_index", "row_file", "row_key", "file_number", "key", "group", "place", "kept", "_metadata", "component_id"]
    rows = [(k, text, *[f"{name}{k}" for name in names]) for k, text in enumerate(["good words " * 20, "good words " * 20, "other calm text " * 9, None])]
    spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{name} string" for name in names]])).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "never seen " * 9)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", *names]
    assert all(r[name] == f"{name}{r.doc_id}" for r in docs.collect() for name in names) and docs.count() >= 1
