"""Ingest a raw booking export into the normalised layout.

Each of the twelve raw files is read with its declared schema (a file whose
stored schema differs fails the job).  The eleven booking tables keep their
flat columns; each nested list becomes its own table carrying its parent's
id; the request feed is split into one table per request kind.  Exact repeated
rows are written once.  Row counts come from observed metrics collected while
each table is written, so no table is read twice to count it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.schema import BOOKING_TABLES, CHILDREN, RAW_TABLES
from skyledger.sources.tables import Tables, load_tables

# Request tables: kind in the feed -> table name and the columns that kind uses.
REQUEST_TABLES: dict[str, tuple[str, list[str]]] = {
    "payment": ("payment_requests", ["request_id", "reservation_id", "amount"]),
    "cancel": ("cancel_requests", ["request_id", "reservation_id"]),
    "rebook": ("rebook_requests", ["request_id", "reservation_flight_id", "flight_id"]),
    "new_leg": ("new_legs", ["request_id", "reservation_id", "flight_id"]),
    "status_change": ("status_changes", ["request_id", "reservation_id", "old_status", "new_status"]),
}
TIMES = ["requested_at", "received_at"]
# Tables written at the same time.
CONCURRENT_WRITES = 4


def normalized_tables(t: Tables) -> dict[str, DataFrame]:
    """The 29 tables of the normalised layout, exact repeats removed."""
    out: dict[str, DataFrame] = {}
    for name in BOOKING_TABLES:
        df = t.raw(name)
        flat = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.ArrayType)]
        out[name] = df.select(*flat).dropDuplicates()
    parents = {name: t.raw(name) for name in BOOKING_TABLES}
    for c in CHILDREN:
        parent = parents[c.parent]
        exploded = parent.select(F.col("id").alias(c.parent_key), F.explode(c.list_field).alias("_e")).select(
            "_e.*", c.parent_key)
        parents[c.name] = exploded
        lists = [f.name for f in exploded.schema.fields if isinstance(f.dataType, T.ArrayType)]
        out[c.name] = exploded.drop(*lists).dropDuplicates()
    feed = t.booking_request.dropDuplicates()
    for kind, (table, cols) in REQUEST_TABLES.items():
        out[table] = feed.filter(F.col("kind") == kind).select(*cols, *TIMES)
    return out


def ingest_booking_tables(spark, source: str, dest: str) -> DataFrame:
    """Read the raw export at ``source`` with declared schemas and write the 29
    normalised tables under ``dest`` (a new folder).  Returns table_name and
    row_count, the rows written."""
    t = load_tables(spark, source, verify=True)
    for name in RAW_TABLES:  # fail early on a schema mismatch
        t.raw(name)

    def write(name: str, df: DataFrame) -> tuple[str, int]:
        obs = Observation(name)
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{dest}/{name}")
        return name, int(obs.get["rows"])

    # the tables are independent jobs; a few run at once and share the cluster
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        counts = list(pool.map(lambda item: write(*item), normalized_tables(t).items()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
