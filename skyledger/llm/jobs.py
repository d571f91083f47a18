"""One function per corpus job: ``job(spark, root)`` reads the tables under ``root``,
runs the operator over all their rows and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import contamination
from skyledger.llm.exact_dedup import exact_dedup
from skyledger.llm.language_model import score_texts
from skyledger.llm.pii import find_personal_data, span_summary
from skyledger.llm.piece_sampling import encode_pieces
from skyledger.llm.quality import quality_selection
from skyledger.llm.simhash import near_duplicates
from skyledger.llm.tables import read_table
from skyledger.llm.token_shards import read_shards, stored_documents, write_shards
from skyledger.llm.toxicity import score_toxicity


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as sampled pieces, and the text that they spell."""
    encoded = encode_pieces(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"), decoded=True)
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), "text")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as token shards and reads back where each document lies."""
    path = write_shards(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return stored_documents(read_shards(spark, path))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=4, max_bits=4)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data found in each document."""
    docs = read_table(spark, root, "documents")
    return span_summary(docs, find_personal_data(docs))


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep so that the corpus resembles those labelled good."""
    return quality_selection(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), window=10)


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the one that stays of all with its text."""
    return exact_dedup(read_table(spark, root, "documents"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of each document.  A seventh of the documents, by a checksum
    of their ids, is scored without being learned from; another tunes the model."""
    share = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    return score_texts(read_table(spark, root, "documents"), held_out=share == 2, tuning=share == 3)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is.  A third of the documents, by a checksum of their ids,
    is scored without being learned from."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return score_toxicity(docs, labels, held_out=lambda doc_id: F.crc32(doc_id.cast("string")) % 3 == 1)
