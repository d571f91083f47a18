"""Approximate statistics for large histories.

Both use Spark's mergeable sketches, so every partition builds a small partial
state and only those states are shuffled: a group that holds a third of all
rows costs one sketch, not one task's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.views import flight_operator
from skyledger.sources.tables import Tables

# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_duration_quantiles_by_destination(t: Tables) -> DataFrame:
    """Exact flight count and approximate median, 90th and 99th percentile minutes
    per arrival city code (NULL codes form one group).  Each returned value is a
    duration of the group."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return t.flight.groupBy("arrival_city_code").agg(F.count(F.lit(1)).alias("flight_count"), q.alias("_q")).select(
        "arrival_city_code", "flight_count",
        F.col("_q")[0].cast("int").alias("median_duration"),
        F.col("_q")[1].cast("int").alias("p90_duration"),
        F.col("_q")[2].cast("int").alias("p99_duration"),
    )


def approx_distinct_travellers_by_airline(t: Tables) -> DataFrame:
    """Approximate number of distinct persons flown per operating airline id.

    Repeated traveller rows and the placeholder passenger do not inflate the
    estimate: the sketch counts distinct passenger ids.
    """
    legs = t.reservation_flight.select(F.col("id").alias("reservation_flight_id"), "flight_id")
    ops = flight_operator(t).filter(F.col("airline_id").isNotNull())
    return (
        t.reservation_passenger.select("reservation_flight_id", "passenger_id")
        .join(legs, "reservation_flight_id").join(ops, "flight_id")
        .groupBy("airline_id")
        .agg(F.approx_count_distinct("passenger_id", DISTINCT_RSD).cast("double").alias("distinct_passengers"))
    )
