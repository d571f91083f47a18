"""Reports for catering and customer service: meals to load, bookings in a state
that their records contradict, and one record per booking to look up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.timefn import boundaries_crossed
from skyledger.plans.views import aircraft_airline
from skyledger.sources.tables import Tables

REFUND_HOURS = 24


def _legs(t: Tables) -> DataFrame:
    return t.reservation_flight.select(F.col("id").alias("reservation_flight_id"), "reservation_id", "flight_id")


def flight_catering_list(t: Tables) -> DataFrame:
    """Per flight and meal, the orders of live bookings, and whether the meal stands on
    the menu of the flight's airline."""
    orders = t.reservation_passenger.where(F.size("meals") > 0).select("id", "reservation_flight_id", F.col("meals.meal_id").alias("meal_ids")).distinct()
    live = t.reservation.where("not (status <=> 'Cancelled')").select(F.col("id").alias("reservation_id"))
    flights = t.flight.select(F.col("id").alias("flight_id"), "aircraft_id")
    counted = (
        orders.join(_legs(t), "reservation_flight_id").join(live, "reservation_id")
        .select("flight_id", F.explode("meal_ids").alias("meal_id")).where("meal_id is not null")
        .groupBy("flight_id", "meal_id").agg(F.count(F.lit(1)).alias("order_count"))
    )
    menu = t.airline_meal.select(F.col("id").alias("meal_id"), F.col("name").alias("meal_name"), "meal_type", F.col("airline_id").alias("menu_of"))
    operators = aircraft_airline(t).select("aircraft_id", "airline_id")
    return counted.join(flights, "flight_id").join(operators, "aircraft_id", "left").join(menu, "meal_id", "left").select(
        "flight_id", "meal_id", "meal_name", "meal_type", "order_count", F.coalesce(F.col("menu_of") == F.col("airline_id"), F.lit(False)).alias("on_menu")
    )


def booking_state_audit(t: Tables) -> DataFrame:
    """(reservation_id, rule) for every rule that a booking breaks."""
    departures = _legs(t).join(t.flight.select(F.col("id").alias("flight_id"), "departure_date_time"), "flight_id").groupBy("reservation_id").agg(
        F.min("departure_date_time").alias("departure"))
    travellers = t.reservation_passenger.select("id", "reservation_flight_id", F.size("tickets").alias("n")).distinct()
    tickets = travellers.join(_legs(t), "reservation_flight_id").groupBy("reservation_id").agg(F.min("n").alias("fewest"), F.max("n").alias("most"))
    b = (
        t.reservation.select(F.col("id").alias("reservation_id"), "status", F.size("payments").alias("paid"), "cancellations")
        .join(departures, "reservation_id", "left").join(tickets, "reservation_id", "left")
    )
    status, departure = F.col("status"), F.col("departure")
    due = lambda c: boundaries_crossed("HOUR", c["cancellation_date"], departure) >= REFUND_HOURS
    refunded = lambda c: F.size(c["refunds"]) > 0
    known = departure.isNotNull()
    rules = {
        "confirmed_unpaid": (status == "Confirmed") & (F.col("paid") == 0),
        "pending_paid": (status == "Pending") & (F.col("paid") > 0),
        "confirmed_unticketed": (status == "Confirmed") & (F.col("fewest") == 0),
        "repeated_ticket": F.col("most") > 1,
        "cancelled_unrecorded": (status == "Cancelled") & (F.size("cancellations") == 0),
        "cancellation_ignored": (status != "Cancelled") & (F.size("cancellations") > 0),
        "refund_missing": known & F.exists("cancellations", lambda c: due(c) & ~refunded(c)),
        "refund_undue": known & F.exists("cancellations", lambda c: ~due(c) & refunded(c)),
    }
    broken = F.array_compact(F.array(*[F.when(rule, name) for name, rule in rules.items()]))
    return b.select("reservation_id", F.explode(broken).alias("rule"))


def reservation_details(t: Tables) -> DataFrame:
    """One row per booking with its booker, flights, passengers and payments."""
    flights = t.flight.select(F.col("id").alias("flight_id"), "flight_number", "departure_date_time", "arrival_date_time")
    trip = F.struct("departure_date_time", F.col("reservation_flight_id").alias("leg"), "flight_number")
    legs = _legs(t).where("reservation_id is not null")  # legs without a booking belong to no record
    flown = legs.join(flights, "flight_id").groupBy("reservation_id").agg(
        F.transform(F.array_sort(F.collect_list(trip)), lambda x: x["flight_number"]).alias("flight_numbers"),
        F.min("departure_date_time").alias("first_departure"), F.max("arrival_date_time").alias("last_arrival"))
    people = t.reservation_passenger.select("reservation_flight_id", "passenger_id").where("passenger_id is not null").join(
        legs, "reservation_flight_id").groupBy("reservation_id").agg(F.array_sort(F.collect_set("passenger_id")).alias("passenger_ids"))
    bookers = t.passenger.select(F.col("id").alias("booker"), F.concat("first_name", F.lit(" "), "last_name").alias("booker_name"))
    money = lambda x: x.cast("decimal(18,2)")
    none = lambda kind: F.expr(f"cast(array() as array<{kind}>)")
    return (
        t.reservation.join(bookers, F.col("reservation_made_by") == F.col("booker"), "left").withColumnRenamed("id", "reservation_id")
        .join(flown, "reservation_id", "left").join(people, "reservation_id", "left")
        .select(
            "reservation_id", "status", "trip_type", "booker_name", F.coalesce("flight_numbers", none("string")).alias("flight_numbers"),
            "first_departure", "last_arrival", F.coalesce("passenger_ids", none("bigint")).alias("passenger_ids"),
            F.aggregate("payments", money(F.lit(0)), lambda total, p: money(total + F.coalesce(p["amount"], F.lit(0)))).alias("paid_amount"),
            F.array_max("payments.payment_date").alias("last_payment"),
        )
    )
