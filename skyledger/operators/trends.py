"""Reports that compare months: how routes perform and whether customers come back."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.bookings import CANCELLED
from skyledger.operators.pricing import PARTS, price_parts
from skyledger.plans.views import dealt, traveller_parts, travellers_by_leg
from skyledger.sources.tables import Tables

ROUTE_MONTH = ["departure_city_code", "arrival_city_code", "month"]
REVENUE = "decimal(38,2)"


def _month_number(month: str):
    return F.year(month) * 12 + F.month(month)


def route_performance(t: Tables) -> DataFrame:
    """Flights, seats, travellers and revenue per route and month of departure, with the
    revenue of the same month a year before (NULL without a flight then).

    Bookings that are exactly 'Cancelled' bring no travellers and no revenue."""
    flights = t.flight.where("departure_city_code is not null and arrival_city_code is not null").select(
        F.col("id").alias("flight_id"), "aircraft_id", "departure_city_code", "arrival_city_code",
        F.trunc("departure_date_time", "month").alias("month"))
    sizes = t.aircraft.select(F.col("id").alias("aircraft_id"), "total_seats")
    offered = flights.join(sizes, "aircraft_id", "left").groupBy(*ROUTE_MONTH).agg(
        F.count(F.lit(1)).alias("flight_count"), F.sum(F.coalesce("total_seats", F.lit(0))).alias("seats"))

    live = t.reservation.where(F.col("status") != CANCELLED).select(F.col("id").alias("reservation_id"))
    leg = "reservation_flight_id"
    legs = t.reservation_flight.select(F.col("id").alias(leg), "reservation_id", "flight_id").join(live, "reservation_id")
    booked = legs.join(flights.select("flight_id", *ROUTE_MONTH), "flight_id").select(leg, *ROUTE_MONTH)
    # Summed straight to routes and months: few groups, however many legs and travellers there are.
    parts = traveller_parts(t)
    people = travellers_by_leg(t, parts=parts).join(dealt(booked, parts, leg), leg).groupBy(*ROUTE_MONTH).agg(F.count(F.lit(1)).alias("travellers"))
    prices = price_parts(t, booked).select(*ROUTE_MONTH, reduce(add, [F.col(part) for part in PARTS]).alias("revenue"))
    months = offered.join(people, ROUTE_MONTH, "left").join(prices, ROUTE_MONTH, "left").withColumns({
        "travellers": F.coalesce("travellers", F.lit(0)), "revenue": F.coalesce("revenue", F.lit(0)).cast(REVENUE)})
    year_before = Window.partitionBy(*ROUTE_MONTH[:2]).orderBy(_month_number("month")).rangeBetween(-12, -12)
    return months.select(*ROUTE_MONTH, "flight_count", "seats", "travellers", "revenue",
                         F.max("revenue").over(year_before).alias("revenue_year_before"))


def customer_retention(t: Tables, placeholder: int) -> DataFrame:
    """Customers by the month of their first booking and the months since in which they
    booked.  ``placeholder`` stands for unnamed group seats and is no customer."""
    customer = "reservation_made_by"
    active = t.reservation.where(F.col(customer).isNotNull() & (F.col(customer) != placeholder)).select(
        customer, F.trunc("reservation_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy(customer))
    return (
        active.withColumn("first_month", first)
        .groupBy("first_month", (_month_number("month") - _month_number("first_month")).alias("months_later"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
