"""Joins shared by many jobs.

A flight reaches its airline only through its aircraft.  ``airline`` and
``aircraft`` are fixed-size reference tables, so Catalyst's size estimate keeps
them under the broadcast threshold and these joins run map-side; ``flight``,
legs and travellers grow with the data and are joined by shuffle unless AQE
measures a side small at runtime.

Travellers (``reservation_passenger``) may be exported twice as exact copies.
Every job that counts travellers or their orders keeps one copy per id; where
the copies are removed after a selective join, the shuffle only carries the
rows that survived it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.tables import Tables


def aircraft_airline(t: Tables) -> DataFrame:
    """aircraft id -> its airline, for aircraft whose airline exists: aircraft_id, aircraft_code, airline_id, airline_name."""
    ac = t.aircraft.select(
        F.col("id").alias("aircraft_id"), F.col("code").alias("aircraft_code"), "airline_id"
    )
    al = t.airline.select(F.col("id").alias("airline_id"), F.col("name").alias("airline_name"))
    return ac.join(al, "airline_id")


def flights_with_airline(t: Tables, flights: DataFrame | None = None) -> DataFrame:
    """Flights whose aircraft has a known airline, with airline_id, airline_name and aircraft_code.

    The flight's own columns keep their names; ``id`` is the flight id.
    """
    f = t.flight if flights is None else flights
    return f.join(aircraft_airline(t), "aircraft_id")


def flight_operator(t: Tables) -> DataFrame:
    """flight id -> its aircraft's airline_id as stored (NULL when the aircraft is missing).

    Columns: flight_id, airline_id.  The airline id is copied even when it names
    no known airline.
    """
    ac = t.aircraft.select(F.col("id").alias("aircraft_id"), "airline_id")
    return t.flight.select(F.col("id").alias("flight_id"), "aircraft_id").join(
        ac, "aircraft_id", "left"
    ).select("flight_id", "airline_id")


def travellers_by_leg(t: Tables, *columns: str, parts: int | None = None) -> DataFrame:
    """One row per traveller id, hash-partitioned by its leg.

    Rows sharing a traveller id are exact copies, so they share the leg and a
    whole-row distinct keeps one per id.  On data already partitioned by leg the
    distinct needs no shuffle of its own (and, keyed on the whole row, runs as a
    hash aggregate even with list columns); the following join on the leg
    reuses that partitioning.  Travellers stored by leg are taken as they are.

    The distinct holds every row of a partition, so large tables need many: ``parts`` (see
    :func:`traveller_parts`).  What is joined on the leg should be dealt to as many.
    """
    cols = ["id", "reservation_flight_id"] + [c for c in columns if c not in ("id", "reservation_flight_id")]
    rows = t.reservation_passenger.select(*cols)
    if t.travellers_by_leg:
        return rows
    rows = rows.repartition("reservation_flight_id") if parts is None else dealt(rows, parts, "reservation_flight_id")
    return rows.dropDuplicates()


# Travellers in one of the partitions that traveller_parts counts.
TRAVELLERS_PER_PART = 250_000


def traveller_parts(t: Tables) -> int | None:
    """Into how many partitions to deal travellers for each to hold a bounded number of
    them, however large the table is; None if they are stored by leg and stay as they are."""
    return None if t.travellers_by_leg else 1 + t.reservation_passenger.count() // TRAVELLERS_PER_PART


def dealt(df: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` into ``parts`` partitions; as it is without ``parts``."""
    return df if parts is None else df.repartition(parts, *keys)


def day_range(col: Column | str, first_day, last_day) -> Column:
    """``first_day 00:00 <= col < the midnight after last_day`` on a zoneless timestamp.

    Written as a plain range on the stored column so Parquet can push it down.
    """
    c = F.col(col) if isinstance(col, str) else col
    start = F.lit(first_day).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp_ntz")
    return (c >= start) & (c < end)


def in_year(col: Column | str, year: int) -> Column:
    """The timestamp falls in calendar ``year``, as a pushable range."""
    return day_range(col, f"{year:04d}-01-01", f"{year:04d}-12-31")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000, rows_of: DataFrame | None = None) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    ``rows_of`` names a table with the same number of rows whose count is
    cheaper (a plain Parquet scan is counted from file footers).  The check
    counts at most ``max_rows + 1`` rows; beyond the bound the join is left to
    Catalyst and AQE (shuffle join).
    """
    n = (df if rows_of is None else rows_of).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# A key holding at least this many rows of a large table is treated as hot.
HOT_KEY_ROWS = 1_000_000
# A hot key's rows are spread over one salt bucket per this many rows.
ROWS_PER_SALT = 250_000
# Rows with a NULL key match nothing; they are spread over this many buckets so
# that, however many there are, they do not all hash to one shuffle partition.
NULL_KEY_SALTS = 256


def hot_keys(df: DataFrame, key: str, min_rows: int | None = None) -> DataFrame:
    """Keys of ``df`` holding at least ``min_rows`` rows (default ``HOT_KEY_ROWS``),
    with ``_salts``: how many buckets to spread each one over.

    Counted with partial aggregation on every partition, so the hot key itself
    never lands whole in one task; the result has at most rows(df) / min_rows
    keys, which is what makes it safe to broadcast.
    """
    threshold = HOT_KEY_ROWS if min_rows is None else min_rows
    per_salt = max(1, min(ROWS_PER_SALT, threshold // 4))
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") >= threshold)
        .select(key, F.ceil(F.col("_rows") / F.lit(per_salt)).cast("int").alias("_salts"))
    )


def skew_safe_lookup(big: DataFrame, lookup: DataFrame, key: str, hot: DataFrame, salt_by: str,
                     how: str = "left", parts: int | None = None) -> DataFrame:
    """Left (or inner) join of ``big`` with ``lookup`` (at most one row per key) on a skewed key.

    ``hot`` (from :func:`hot_keys`) names the hot keys and their bucket counts;
    it is broadcast (no more rows than rows(big) / threshold).  Rows of a hot
    key get a bucket from a hash of their own ``salt_by`` column (a unique,
    stable column, so a recomputed task makes the same choice), and the hot
    key's lookup row is repeated once per bucket; rows with a NULL key, which
    can never match, are spread the same way.  One shuffle join on (key,
    bucket) then gives every task a bounded share, in ``parts`` partitions if given.  The
    result equals ``big.join(lookup, key, how)``.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how}")
    hot_b = F.broadcast(hot.select(key, "_salts"))
    spread = F.coalesce(F.col("_salts"), F.when(F.col(key).isNull(), F.lit(NULL_KEY_SALTS)))
    salted_big = big.join(hot_b, key, "left").withColumn(
        "_salt", F.when(spread.isNotNull(), F.pmod(F.xxhash64(salt_by), spread)).otherwise(F.lit(0)).cast("int")
    ).drop("_salts")
    salted_lookup = lookup.join(hot_b, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1))
                           .otherwise(F.array(F.lit(0))))
    ).drop("_salts")
    salted_big, salted_lookup = (dealt(df, parts, key, "_salt") for df in (salted_big, salted_lookup))
    return salted_big.join(salted_lookup, [key, "_salt"], how).drop("_salt")


