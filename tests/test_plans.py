"""Plan checks: the read-only jobs stay in the JVM and never pair rows blindly."""

import os
import re

import pytest

from skyledger import jobs

READ_ONLY_JOBS = [
    "direct_flights", "expected_revenue_rollup", "airline_manifest", "top_airline_on_route", "flight_age_mix",
    "revenue_by_age_category", "discounted_fares", "flights_by_duration", "flight_meals", "countries_served",
    "daily_flight_rollup", "airline_statistics", "duration_stats_by_destination", "duration_stats",
    "passenger_journeys", "unordered_meals", "passengers_by_trip_type", "unaccompanied_minors",
    "ancillary_revenue", "city_departures", "airline_flight_counts", "passport_search", "meal_schedule",
    "flight_load_factor", "cabin_load_factor", "audit_primary_keys", "audit_unique_passports", "audit_not_null", "audit_value_sizes",
    "audit_foreign_keys", "audit_flight_timing", "audit_meal_types", "audit_travel_types", "audit_free_seats",
    "reservation_prices", "reservation_prices_as_written", "price_reconciliation",
    "approx_duration_quantiles_by_destination", "approx_distinct_travellers_by_airline",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_udf_or_cartesian_product(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans a {op}"
    # A window's first spec argument is a partition key unless the window is
    # unpartitioned (then it starts with an ordering or a frame).
    for first_arg in re.findall(r"windowspecdefinition\(([^,)]*)", plan):
        assert not re.search(r"\b(ASC|DESC)\b|specifiedwindowframe", first_arg), \
            f"{name} has a window without partitioning: {first_arg}"
