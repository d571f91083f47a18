"""The prefix trie of a set of conversations, with what sharing each prefix saves.

Conversations are sequences of turns (role, text).  Every distinct sequence of first
turns is a node; the root is the empty sequence.  Identical conversations are collapsed
into one weighted sequence with the list of those that end there; sequences that are
proper prefixes of others are dropped by an anti-join, which leaves the leaves; and the
prefixes of the weighted sequences are aggregated.

A node's key is the exclusive or of two 64-bit hashes of its turns and their places, so
keys come from running totals and a conversation is never held as one row: long ones are
cut into ranges, each range is summed by itself and takes over what lies before it.
Every node belongs to the sequence of its smallest member.  Along a sequence its own
nodes are the last ones, so sums over subtrees need one running total per sequence, not
a pair for each node and ancestor.

Turns are ordered by number (nulls first), then role, then text; repeated rows all stay.
A null role or text is empty.  Rows without a conversation id belong to no conversation.
Without any conversation there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.tables import stored

KEY = ["k1", "k2"]
#: How each total grows by a row, and how it is carried over.
TOTALS = {"sum": (F.sum, lambda a, b: a + b), "bit_xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b))}


def running(rows: DataFrame, order: Column, kind: str, columns: list[str], backwards: bool = False) -> DataFrame:
    """``rows`` with ``columns`` replaced by their totals up to each row of a conversation.
    ``part`` numbers ranges of rows in order; no task totals more than one of them."""
    add, carry = TOTALS[kind]
    part = F.col("part").desc() if backwards else F.col("part")
    earlier = Window.partitionBy("conv_id").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.groupBy("conv_id", "part").agg(*[add(c).alias(c) for c in columns])
    before = sums.select("conv_id", "part", *[F.coalesce(add(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns])
    totals = {c: carry(add(c).over(within), F.col(f"{c}_before")) for c in columns}
    return rows.join(before, ["conv_id", "part"]).withColumns(totals).select(*rows.columns)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, part, position, role, text): the turns in order, numbered from 1."""
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text"))
    ranges = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    dealt = stored(ranges.select(F.spark_partition_id().alias("part"), F.lit(1).cast("long").alias("position"), "*"), "turns")
    return running(dealt, F.struct("turn", "role", "text"), "sum", ["position"]).drop("turn")


def end_lists(members: DataFrame) -> DataFrame:
    """Per key the SHA-256 of its conversation ids, ascending and comma-joined.  Ids are
    joined in ranges; a checksum must see its text in order, so the joined pieces of one
    key stream through one task, which holds one piece at a time."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            one, two, ids = (batch[c].to_numpy() for c in (*KEY, "conv_id"))
            starts = np.flatnonzero(np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])]) if len(ids) else []
            names = ids.astype(str).tolist()
            texts = [",".join(names[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])]
            if texts:
                yield pd.DataFrame({"k1": one[starts], "k2": two[starts], "first": ids[starts], "ids": texts})

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held = None, None
        for batch in batches:
            out = []
            for one, two, ids in zip(batch.k1, batch.k2, batch.ids):
                if key == (one, two):
                    held.update(b"," + ids.encode())
                    continue
                if key is not None:
                    out.append((*key, held.hexdigest()))
                key, held = (one, two), hashlib.sha256(ids.encode())
            if out:
                yield pd.DataFrame(out, columns=[*KEY, "ends"])
        if key is not None:
            yield pd.DataFrame([(*key, held.hexdigest())], columns=[*KEY, "ends"])

    ranges = members.select(*KEY, "conv_id").repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
    pieces = ranges.mapInPandas(join, "k1 long, k2 long, first long, ids string")
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInPandas(digest, "k1 long, k2 long, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: conv_id (its smallest member), depth, parent_conv_id, n_convs
    (members), n_children, n_leaves (childless nodes in its subtree), saved_tokens (over
    its subtree, the code points of each node's last text times its members but one) and
    ends_sha256 (of the ids of the conversations that end at the node).

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``conversations`` may name further ids (conv_id), of conversations without turns."""
    place = ["position", "role", "text"]
    hashed = stored(numbered_turns(turns).select(
        "conv_id", "part", "position", F.xxhash64(*place).alias("k1"), F.xxhash64(*place[::-1], F.lit("second")).alias("k2"),
        F.length("text").cast("long").alias("chars"),
    ), "turn-hashes")
    whole = [F.bit_xor(k).alias(k) for k in KEY]
    members = hashed.select("conv_id", *KEY)
    if conversations is not None:
        more = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        members = members.unionByName(more.select("conv_id", *[F.lit(0).cast("long").alias(k) for k in KEY]))
    members = stored(members.groupBy("conv_id").agg(*whole), "conversation-keys")
    sequences = stored(members.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")), "sequences")

    # One conversation stands for all that are identical to it.
    kept = hashed.join(sequences.select("conv_id"), "conv_id", "left_semi")
    steps = kept.withColumns({"p1": F.col("k1"), "p2": F.col("k2")})
    paths = running(steps, F.col("position"), "bit_xor", KEY).withColumns({"p1": F.col("p1").bitwiseXOR(F.col("k1")), "p2": F.col("p2").bitwiseXOR(F.col("k2"))})
    paths = stored(paths, "prefixes")
    prefixes = paths.select(F.col("p1").alias("k1"), F.col("p2").alias("k2")).distinct()
    leaves = sequences.join(prefixes, KEY, "left_anti").select("conv_id", F.lit(1).cast("long").alias("leaf"))
    weights = sequences.select("conv_id", "n").join(leaves, "conv_id", "left").fillna(0, ["leaf"])
    nodes = stored(paths.join(weights, "conv_id").groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.min("position").alias("depth"), F.min("p1").alias("p1"), F.min("p2").alias("p2"),
        F.sum("n").alias("n_convs"), F.sum("leaf").alias("n_leaves"), ((F.sum("n") - 1) * F.min("chars")).alias("own"),
    ), "nodes")

    owned = nodes.select(*KEY, F.col("conv_id").alias("owner"), "own")
    shares = paths.join(owned, KEY).select(
        "conv_id", "part", "position", *KEY, F.when(F.col("owner") == F.col("conv_id"), F.col("own")).otherwise(0).alias("saved")
    )
    below = running(shares, F.col("position").desc(), "sum", ["saved"], backwards=True).groupBy(*KEY).agg(F.sum("saved").alias("saved"))
    zero = [F.lit(0).cast("long").alias(k) for k in KEY]
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    facts = [
        nodes.drop("own"), below, root.select(*zero, "*", F.lit(0).cast("long").alias("depth")),
        nodes.agg(F.sum("own").alias("saved")).select(*zero, "saved"), leaves.agg(F.sum("leaf").alias("n_leaves")).select(*zero, "n_leaves"),
        nodes.groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children")), end_lists(members),
    ]
    every = facts[0]
    for more in facts[1:]:
        every = every.unionByName(more, allowMissingColumns=True)
    numbers = ["conv_id", "depth", "p1", "p2", "n_convs", "n_leaves", "saved", "n_children"]
    table = stored(every.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in numbers], F.max("ends").alias("ends")).where("conv_id is not null"), "trie")
    parents = table.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    count = lambda name, alias=None: F.coalesce(name, F.lit(0)).cast("long").alias(alias or name)
    return table.join(parents, ["p1", "p2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", count("n_children"), count("n_leaves"), count("saved", "saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
