"""Properties that hold on any export: subtotals add up, price parts sum to the
total, replaying requests changes nothing, and a rollup never invents rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skyledger.operators import bookings, pricing, reports
from skyledger.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} export")
    return load_tables(spark, root)


def test_rollup_subtotals_add_up(tables):
    rows = reports.expected_revenue_rollup(tables).collect()
    by_level = {}
    for r in rows:
        by_level.setdefault(r.grouping_level, []).append(r)
    total = sum(r.expected_revenue for r in by_level[15])
    for level in (0, 1, 3, 7):
        assert sum(r.expected_revenue for r in by_level[level]) == total
    per_airline = {r.airline_id: r.expected_revenue for r in by_level[7]}
    detail = {}
    for r in by_level[0]:
        detail[r.airline_id] = detail.get(r.airline_id, 0) + r.expected_revenue
    assert detail == per_airline


def test_price_parts_sum_to_total(tables):
    parts = ["age_total", "fare_total", "service_total", "meal_total", "baggage_total"]
    df = pricing.reservation_prices(tables)
    bad = df.filter(sum((F.col(p) for p in parts[1:]), F.col(parts[0])) != F.col("total_price"))
    assert bad.count() == 0
    assert df.count() == tables.reservation.count()
    assert df.filter(F.col("unpriced_items") < 0).count() == 0


def test_daily_rollup_total_counts_the_day(tables):
    day = tables.flight.select(F.to_date("departure_date_time").alias("d")).first().d
    rows = reports.daily_flight_rollup(tables, day).collect()
    grand = [r.flight_count for r in rows if r.grouping_level == 7]
    assert grand and grand[0] == sum(r.flight_count for r in rows if r.grouping_level == 0)
    assert [r.grouping_level for r in rows] == sorted(r.grouping_level for r in rows)


def test_replaying_the_feed_changes_nothing(spark, tables):
    first = bookings.status_change_batch(tables, tempfile.mkdtemp() + "/s1")
    feed = tables.booking_request
    doubled = feed.unionByName(feed)
    again = bookings.status_change_batch(tables, tempfile.mkdtemp() + "/s2", doubled)
    assert sorted(tuple(r) for r in first.result.collect()) == sorted(tuple(r) for r in again.result.collect())
    paid = bookings.payment_batch(tables, tempfile.mkdtemp() + "/p1")
    replay = bookings.payment_batch(paid.tables, tempfile.mkdtemp() + "/p2", feed)
    assert replay.result.filter("accepted").count() == 0
