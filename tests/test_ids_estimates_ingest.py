import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skyledger.operators import estimates
from skyledger.sources import ingest
from skyledger.sources.tables import SchemaMismatch, load_tables


def test_estimates_are_close(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    approx = {r.airline_id: r.distinct_passengers for r in estimates.approx_distinct_travellers_by_airline(t).collect()}
    legs = t.reservation_flight.select(F.col("id").alias("reservation_flight_id"), "flight_id")
    ac = t.aircraft.select(F.col("id").alias("aircraft_id"), "airline_id").filter("airline_id is not null")
    exact = {
        r.airline_id: r.n for r in t.reservation_passenger.join(legs, "reservation_flight_id")
        .join(t.flight.select(F.col("id").alias("flight_id"), "aircraft_id"), "flight_id").join(ac, "aircraft_id")
        .groupBy("airline_id").agg(F.countDistinct("passenger_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[a] - exact[a]) <= 0.05 * exact[a] for a in exact)
    q = estimates.approx_duration_quantiles_by_destination(t).collect()
    durations = {}
    for r in t.flight.select("arrival_city_code", "duration").collect():
        durations.setdefault(r.arrival_city_code, []).append(r.duration)
    for row in q:
        values = sorted(durations[row.arrival_city_code])
        assert row.flight_count == len(values)
        for p, got in ((0.5, row.median_duration), (0.9, row.p90_duration), (0.99, row.p99_duration)):
            target = max(1, -(-int(p * 1000) * len(values) // 1000))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * len(values) + 1


def test_ingest_writes_29_tables(spark, data_dir):
    dest = tempfile.mkdtemp() + "/normalised"
    counts = {r.table_name: r.row_count for r in ingest.ingest_booking_tables(spark, os.path.join(data_dir, "sf0.001"), dest).collect()}
    assert len(counts) == 29
    assert counts["reservation_passenger"] == spark.read.parquet(os.path.join(data_dir, "sf0.001", "reservation_passenger.parquet")).distinct().count()
    assert spark.read.parquet(f"{dest}/ticket").count() == counts["ticket"]


def test_ingest_fails_on_schema_mismatch(spark):
    folder = tempfile.mkdtemp()
    spark.createDataFrame([(1, "x")], "id int, category_name string").write.parquet(f"{folder}/age_category.parquet")
    with pytest.raises(SchemaMismatch):
        load_tables(spark, folder, verify=True).raw("age_category")
