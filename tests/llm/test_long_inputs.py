"""Texts and conversations with very many parts take time in proportion; all made up."""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import functions as F

from skyledger.llm import chat_format, pii


def test_text_with_many_addresses(spark):
    n = 50_000
    parts = [f"é a{k}@example.com 10.0.{k % 300}.7" for k in range(n)]
    docs = spark.createDataFrame([(1, "\n".join(parts)), (2, None)], "doc_id long, text string")
    begun = time.monotonic()
    got = {r.doc_id: r for r in pii.span_summary(docs, pii.find_personal_data(docs)).collect()}
    assert time.monotonic() - begun < 60
    found, at = [], 0
    for k, part in enumerate(parts):
        mail = at + 2, at + part.index(" 10.")
        found += [f"email:{mail[0]}:{mail[1]}"] + [f"ip:{mail[1] + 1}:{at + len(part)}"] * (k % 300 < 256)
        at += len(part) + 1
    assert got[1].n_email == n and got[1].n_ip == sum(k % 300 < 256 for k in range(n)) and got[2].n_email == 0
    assert got[1].base_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_conversation_with_many_turns(spark):
    n = 50_000
    rows = spark.range(n).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("é<"), F.col("id").cast("string")).alias("text"))
    begun = time.monotonic()
    got = chat_format.conversation_digests(chat_format.format_conversations(rows)).first()
    assert time.monotonic() - begun < 60
    loss = "".join(f"é<{k}" for k in range(n) if k % 3)
    lines = "".join(f"{'assistant' if k % 3 else 'user'}\né<{k}\n" for k in range(n))
    assert (got.n_turns, got.loss_chars) == (n, len(loss))
    assert got.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest() and got.turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
