"""The prefix trie against one built node by node; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from skyledger.llm.conversation_trie import prefix_trie


def expected(turns: list[tuple], turnless: list[int]) -> dict[tuple, tuple]:
    own = defaultdict(list, {c: [] for c in turnless})
    for conv, turn, role, text in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in own.items()}
    members = defaultdict(list)
    for c, s in sequences.items():
        for d in range(len(s) + 1):
            members[s[:d]].append(c)
    out = {}
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(o[:-1] == m for o in members if o)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if sequences[c] == node)
        parent = min(members[node[:-1]]) if node else None
        out[min(convs), len(node)] = (parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(spark, turns: list[tuple], turnless: list[int]) -> dict[tuple, tuple]:
    rows = spark.createDataFrame([(*t, "clash", 7) for t in turns], "conv_id long, turn long, role string, text string, part string, k1 int")
    nodes = prefix_trie(rows, spark.createDataFrame([(c,) for c in turnless], "conv_id long")).collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in nodes}
    assert len(got) == len(nodes)
    return got


def test_trie_equals_one_built_node_by_node(spark):
    rng = random.Random(2)
    turns = [(c, k, ("user", "assistant")[k % 2], rng.choice(["yes", "no", "été"])) for c in range(60) for k in range(rng.randint(1, 5))]
    turns += [(c, k, "user", "same") for c in range(100, 140) for k in range(3)]
    turns += [(7, None, None, None), (7, 0, "user", "yes"), (7, 0, "user", "yes"), (8, 2, "user", ""), (None, 0, "user", "lost"), (-5, 0, None, "no")]
    assert found(spark, turns, [500, 501, 7]) == expected(turns, [500, 501, 7])


def test_long_conversation_spans_many_ranges(spark):
    turns = [(c, k, "user", f"turn {k}") for c in (1, 2) for k in range(400)] + [(2, 400, "user", "more")]
    assert found(spark, turns, []) == expected(turns, [])


def test_without_turns(spark):
    assert found(spark, [], []) == {}
    assert found(spark, [], [4, 2]) == expected([], [4, 2])
