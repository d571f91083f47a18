"""The constrained load against rejections spread key by key until nothing changes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrame

from skyledger.operators import constrained_load as loading
from skyledger.operators.constrained_load import BROKEN, constrained_load, judged_rows, loading_order, references
from skyledger.schema import BOOKING_TABLES, PRIMARY_KEYS
from skyledger.sources.tables import Tables, load_tables
from tests.micro import micro_rows, write_tables


def text(value: object) -> str | None:
    return None if value is None else str(value)


def collected(df: DataFrame) -> list[dict]:
    """The distinct rows of a table."""
    return [dict(r) for r in {tuple(r.asDict().items()) for r in df.collect()}]


def flat_rows(t: Tables) -> dict[str, list[dict]]:
    return {name: collected(df.drop(BROKEN)) for name, df in judged_rows(t).items()}


def loaded_rows_break_nothing(spark, rows: dict[str, list[dict]], rejected: dict[tuple, str], dest: str) -> None:
    """Keys are unique, references lead to loaded rows, and every row is loaded or in quarantine."""
    loaded = {name: spark.read.parquet(f"{dest}/{name}").collect() for name in references()}
    keys = {name: {r[PRIMARY_KEYS[name]] for r in found} for name, found in loaded.items()}
    for name, refs in references().items():
        assert len(keys[name]) == len(loaded[name])
        assert all(r[column] is None or r[column] in keys[parent] for r in loaded[name] for column, parent in refs)
        refused = collected(spark.read.parquet(f"{dest}/_quarantine/{name}"))
        assert len(refused) + len(loaded[name]) == len(rows[name])
        assert {text(r[PRIMARY_KEYS[name]]) for r in refused} == {k for table, k in rejected if table == name}
    assert len({r.passport_number for r in loaded["passenger"]}) == len(loaded["passenger"])


def test_loading_order_puts_parents_first():
    place = {name: k for k, step in enumerate(loading_order(references())) for name in step}
    assert set(BOOKING_TABLES) <= set(place) and all(place[p] < place[t] for t, refs in references().items() for _, p in refs)


def test_only_rows_of_repeated_keys_are_compared(spark, monkeypatch):
    rows = micro_rows()
    travellers = rows["reservation_passenger"]
    copied, changed = travellers[0], travellers[1]
    rows["reservation_passenger"] = [*travellers, copied, (*changed[:4], None, *changed[5:]), (None, *changed[1:6], [(7999, 301)], [])]
    rows["flight"] = []
    t = load_tables(spark, write_tables(spark, rows, tempfile.mkdtemp(prefix="load-")))
    dest = tempfile.mkdtemp(prefix="loaded-") + "/run"
    got = {(r.table_name, r.key): r.cause for r in constrained_load(t, dest).collect()}
    assert got["reservation_passenger", str(changed[0])] == "own" and got["reservation_passenger", None] == "own"
    assert got["reservation_passenger", str(copied[0])] == "parent"  # its flight is missing
    assert got["ticket", "7301"] == "parent" and got["reservation_meal", "7999"] == "parent"  # the latter held by a row without a key
    compared = spark.read.parquet(f"{dest}/_copies/reservation_passenger").collect()
    assert sorted(r.id for r in compared) == sorted([copied[0], changed[0], changed[0]])

    # However many keys there are, a task counts about KEYS_PER_TASK of them.
    monkeypatch.setattr(loading, "KEYS_PER_TASK", 10)
    keys = spark.range(95).union(spark.range(5))
    counted = loading.repeated_keys("flight", keys)
    assert counted.rdd.getNumPartitions() == 11 and {r.key for r in counted.collect()} == set(range(5))
