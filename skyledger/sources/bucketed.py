"""Travellers and legs stored together, for jobs that join them again and again.

Both tables are hashed on the leg into the same number of buckets, so Spark joins them
bucket by bucket without moving travellers, the largest table.  Each traveller is stored
once.  A Bloom filter on the person lets a search for one passenger skip the row groups
that passenger is not in.
"""

from __future__ import annotations

from hashlib import md5

from skyledger.schema import RAW_SCHEMAS
from skyledger.sources.tables import Tables

LEG_COLUMNS = {"reservation_passenger": "reservation_flight_id", "reservation_flight": "id"}
#: A dictionary of persons would hold nearly every row's value, and Parquet builds none of
#: the filters for columns that have one.
PERSON_FILTER = {
    "parquet.bloom.filter.enabled#passenger_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.enable.dictionary#passenger_id": "false",
}


def _declare(t: Tables, name: str, path: str, buckets: int) -> str:
    """Name the bucketed copy of table ``name`` in the session's catalog."""
    table, column = f"{name}_{md5(path.encode()).hexdigest()}", LEG_COLUMNS[name]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMAS[name])
    options = ", ".join(f"'{key}' '{value}'" for key, value in PERSON_FILTER.items())
    t.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet OPTIONS ({options}) "
                f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {buckets} BUCKETS LOCATION '{path}/{name}'")
    return table


def open_by_leg(t: Tables, path: str, buckets: int) -> Tables:
    """``t`` with travellers and legs read from the copy at ``path``, which was stored with
    the same number of ``buckets``."""
    copy = Tables(t.spark, t.root, t.paths, t.verify)
    copy.travellers_by_leg = True
    for name in LEG_COLUMNS:
        copy.replace_rows(name, t.spark.table(_declare(t, name, path, buckets)))
    return copy


def store_by_leg(t: Tables, path: str, buckets: int) -> Tables:
    """Store the travellers and legs of ``t`` at the new folder ``path`` and open them.

    Choose ``buckets`` so that one bucket's travellers fit into a task's memory."""
    for name, column in LEG_COLUMNS.items():
        # dealt like the buckets, so that every bucket is one file; equal rows meet there
        rows = t.raw(name).repartition(buckets, column)
        rows = rows.dropDuplicates() if name == "reservation_passenger" else rows
        rows.write.insertInto(_declare(t, name, path, buckets))
    return open_by_leg(t, path, buckets)
