"""Travellers stored by leg give the same answers without being moved or read in full."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skyledger.operators import bookings, pricing, reports
from skyledger.sources.bucketed import open_by_leg, store_by_leg
from skyledger.sources.tables import load_tables

BUCKETS = 32


@pytest.fixture(scope="module")
def plain(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def stored(plain):
    return store_by_leg(plain, tempfile.mkdtemp(prefix="by-leg-") + "/copy", BUCKETS)


@pytest.fixture
def shuffled_joins(spark):
    """Tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def way_to_first_join(df) -> list[str]:
    """Plan steps from the scan of the travellers up to the first join."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-*"))
    at = next(i for i, line in enumerate(lines) if "Scan parquet" in line and "travel_type" in line or "Scan parquet" in line and "reservation_passenger" in line)
    level, steps = depth(lines[at]), [lines[at]]
    for line in reversed(lines[:at]):
        if depth(line) < level:
            level = depth(line)
            steps.append(line)
            if "Join" in line:
                return steps
    raise AssertionError("the travellers are never joined")


def same(a, b) -> bool:
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_prices_and_seat_releases_do_not_move_travellers(plain, stored, shuffled_joins):
    cancelled = plain.reservation.where("id % 7 = 0").select(F.col("id").alias("reservation_id"))
    for job in (pricing.reservation_prices, lambda t: bookings.seat_releases(t, cancelled)):
        assert any("Exchange" in step for step in way_to_first_join(job(plain)))
        assert not any("Exchange" in step for step in way_to_first_join(job(stored)))
        assert same(job(plain), job(stored))


def test_one_persons_journeys_skip_row_groups_without_them(spark, plain, stored):
    person = plain.reservation_passenger.where("passenger_id > 1 and reservation_flight_id is not null").first().passenger_id
    assert same(reports.passenger_journeys(plain, person), reports.passenger_journeys(stored, person))

    def rows_read(t) -> int:
        found = t.reservation_passenger.where(F.col("passenger_id") == person)
        assert found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        found._jdf.queryExecution().executedPlan().executeCollect()
        return scan.metrics().apply("numOutputRows").value()

    with_filter = rows_read(stored)
    spark.conf.set("parquet.filter.bloom.enabled", "false")
    without = rows_read(stored)
    spark.conf.unset("parquet.filter.bloom.enabled")
    assert with_filter < without / 2


def test_a_stored_copy_can_be_opened_again(plain, stored):
    path = stored.reservation_flight.inputFiles()[0].removeprefix("file:").rsplit("/", 2)[0]
    again = open_by_leg(plain, "/" + path.lstrip("/"), BUCKETS)
    assert again.reservation_passenger.count() == plain.reservation_passenger.distinct().count()
