"""Schedule, passenger and revenue reports.

Each report is a pure function of a :class:`~skyledger.sources.tables.Tables`
bundle and its arguments, returning a lazy DataFrame.  Filters are written on
stored columns (timestamp ranges rather than ``year()`` or ``to_date()``) so
they reach the Parquet scan.  Aggregations over travellers and orders happen
before they are priced or named, so the large side shrinks before any join
with a price list.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.timefn import rounded_mean, truncated_mean
from skyledger.plans.views import (
    day_range, flight_operator, flights_with_airline, hot_keys, in_year, skew_safe_lookup, travellers_by_leg,
)
from skyledger.sources.tables import Tables

# Cabin names whose seat counts the aircraft table stores, with the seat column.
CABIN_SEAT_COLUMNS = {
    "First Class": "first_class_seats",
    "Business": "business_class_seats",
    "Economy": "economy_class_seats",
}
UNACCOMPANIED_MINOR_SERVICE = "Unaccompanied Minor Service"
ALL_CATEGORIES = "All Categories"


# ---------------------------------------------------------------- schedules

def _until_last_second(col: str, first_day, last_day):
    """first_day 00:00 <= col <= last_day 23:59:59 (the original report's range)."""
    start = F.lit(first_day).cast("date").cast("timestamp_ntz")
    end = F.timestamp_add("SECOND", F.lit(86399), F.lit(last_day).cast("date").cast("timestamp_ntz"))
    return (F.col(col) >= start) & (F.col(col) <= end)


def direct_flights(t: Tables, origin: str, dest: str, first_day, last_day, as_written: bool = False) -> DataFrame:
    """Flights from ``origin`` to ``dest`` departing between first_day 00:00 and the
    midnight after last_day, with their airline, sorted by departure then id.

    ``as_written`` reproduces the original report: the airline is the one whose
    id equals the flight's aircraft id, and the range ends at 23:59:59 of
    last_day (a departure in its last second is missed).
    """
    if as_written:
        f = t.flight.filter(
            (F.col("departure_city_code") == origin) & (F.col("arrival_city_code") == dest)
            & _until_last_second("departure_date_time", first_day, last_day))
        al = t.airline.select(F.col("id").alias("aircraft_id"), F.col("name").alias("airline_name"))
        flights = f.join(al, "aircraft_id")
    else:
        f = t.flight.filter(
            (F.col("departure_city_code") == origin)
            & (F.col("arrival_city_code") == dest)
            & day_range("departure_date_time", first_day, last_day)
        )
        flights = flights_with_airline(t, f)
    return flights.select(
        F.col("id").alias("flight_id"), "flight_number", "airline_name", "departure_city_code",
        "arrival_city_code", "departure_date_time", "arrival_date_time", "duration", "available_seats",
    ).orderBy("departure_date_time", "flight_id")


def flights_by_duration(t: Tables, dest: str) -> DataFrame:
    """Flights into ``dest``, shortest first (ties by id), with their airline."""
    f = t.flight.filter(F.col("arrival_city_code") == dest)
    return flights_with_airline(t, f).select(
        F.col("id").alias("flight_id"), "flight_number", "airline_name", "arrival_city_code",
        "departure_city_code", "arrival_date_time", "available_seats", "duration",
    ).orderBy("duration", "flight_id")


def countries_served(t: Tables) -> DataFrame:
    """Distinct countries of the city list, whether or not a flight goes there."""
    return t.city_code.select("country").distinct()


def city_departures(t: Tables, city_name: str, year: int) -> DataFrame:
    """All flight and city columns of ``year``'s departures from the city named ``city_name``."""
    cities = t.city_code.filter(F.col("city_name") == city_name)
    f = t.flight.filter(in_year("departure_date_time", year))
    return f.join(cities, f["departure_city_code"] == cities["code"]).select(
        *[f[c] for c in t.flight.columns], cities["code"], cities["city_name"], cities["country"]
    )


def airline_flight_counts(t: Tables, year: int = 2026) -> DataFrame:
    """Flights per airline name departing in ``year``; airlines sharing a name merge."""
    f = t.flight.filter(in_year("departure_date_time", year))
    return flights_with_airline(t, f).groupBy("airline_name").agg(F.count(F.lit(1)).alias("flight_count"))


def daily_flight_rollup(t: Tables, day) -> DataFrame:
    """Flights departing on ``day`` counted and rolled up over airline name,
    ``yyyy/MM/dd`` date and flight number; details first, grand total last."""
    f = t.flight.filter(day_range("departure_date_time", day, day))
    return (
        flights_with_airline(t, f)
        .withColumn("departure_day", F.date_format("departure_date_time", "yyyy/MM/dd"))
        .rollup("airline_name", "departure_day", "flight_number")
        .agg(F.count(F.lit(1)).alias("flight_count"), F.grouping_id().cast("int").alias("grouping_level"))
        .orderBy("grouping_level", "airline_name", "departure_day", "flight_number")
    )


def duration_stats_by_destination(t: Tables) -> DataFrame:
    """Min, max and truncated mean minutes per arrival city code (NULL codes form one group)."""
    return t.flight.groupBy("arrival_city_code").agg(
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        truncated_mean("duration").alias("avg_duration"),
    )


def duration_stats(t: Tables, dest: str) -> DataFrame:
    """The same statistics for one city: always one row, all NULL when nothing matches."""
    return t.flight.filter(F.col("arrival_city_code") == dest).agg(
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        truncated_mean("duration").alias("avg_duration"),
    )


def top_airline_on_route(t: Tables, origin: str, dest: str, first_day, last_day, as_written: bool = False) -> DataFrame:
    """The airline name with the most booked legs on a route in a date range.

    Ties go to the lower name; no row when no leg counts.  Legs are counted
    per airline name before the one best row is taken, so only the small
    per-name count table is sorted.  ``as_written`` uses the original range,
    which ends at the midnight that starts last_day.
    """
    if as_written:
        start = F.lit(first_day).cast("date").cast("timestamp_ntz")
        end = F.lit(last_day).cast("date").cast("timestamp_ntz")
        in_range = F.col("departure_date_time").between(start, end)
    else:
        in_range = day_range("departure_date_time", first_day, last_day)
    f = t.flight.filter(
        (F.col("departure_city_code") == origin) & (F.col("arrival_city_code") == dest) & in_range
    )
    fa = flights_with_airline(t, f).select(F.col("id").alias("flight_id"), "airline_name")
    legs = t.reservation_flight.select("flight_id")
    return (
        legs.join(fa, "flight_id")
        .groupBy("airline_name").agg(F.count(F.lit(1)).alias("booked_legs"))
        .orderBy(F.desc("booked_legs"), F.asc("airline_name"))
        .limit(1)
    )


def airline_statistics(t: Tables, as_written: bool = False) -> DataFrame:
    """Per airline with at least one meal and one fare: flight count, mean hours,
    mean free-seat ratio, mean and max meal price, mean and max fare.

    Each measure is aggregated on its own table first and the small results are
    joined, so no table multiplies another.  ``as_written`` reproduces the
    original "hours", which read the minutes as days and so report the
    truncated mean of minutes x 24.
    """
    ac = t.aircraft.select(F.col("id").alias("aircraft_id"), "airline_id", "total_seats")
    fl = t.flight.select("aircraft_id", "duration", "available_seats").join(ac, "aircraft_id")
    hours = (truncated_mean(F.col("duration") * 24).cast("double") if as_written
             else F.avg("duration") / 60.0)
    flights = fl.groupBy("airline_id").agg(
        F.count(F.lit(1)).alias("flight_count"),
        hours.alias("avg_duration_hours"),
        F.avg(F.when(F.col("total_seats") > 0,
                     F.col("available_seats").cast("double") / F.col("total_seats"))).alias("avg_free_seat_ratio"),
    )
    meals = t.airline_meal.groupBy("airline_id").agg(
        rounded_mean("price").alias("avg_meal_price"),
        F.max("price").alias("max_meal_price"),
    )
    fares = t.airline_class.groupBy("airline_id").agg(
        rounded_mean("price").alias("avg_fare"),
        F.max("price").alias("max_fare"),
    )
    return (
        meals.join(fares, "airline_id")
        .join(flights, "airline_id", "left")
        .select(
            "airline_id",
            F.coalesce("flight_count", F.lit(0)).cast("long").alias("flight_count"),
            "avg_duration_hours", "avg_free_seat_ratio",
            "avg_meal_price", "max_meal_price", "avg_fare", "max_fare",
        )
    )


# ---------------------------------------------------------------- fares and meals

def expected_revenue_rollup(t: Tables) -> DataFrame:
    """Sold-out revenue, fare x that cabin's seats, rolled up over airline id,
    aircraft code, cabin name and cabin id.  ``grouping_level`` tells subtotal
    rows (whose rolled-up columns are NULL) from real NULLs."""
    ac = t.aircraft.select(
        "airline_id", F.col("code").alias("aircraft_code"),
        "first_class_seats", "business_class_seats", "economy_class_seats",
    )
    fares = t.airline_class.select("airline_id", F.col("class_id").alias("cabin_id"), "price")
    cabins = t.cabin_class.select(F.col("id").alias("cabin_id"), F.col("name").alias("cabin_name"))
    seats = F.lit(0)
    for name, column in reversed(list(CABIN_SEAT_COLUMNS.items())):
        seats = F.when(F.col("cabin_name") == name, F.col(column)).otherwise(seats)
    base = ac.join(fares, "airline_id").join(cabins, "cabin_id").withColumn(
        "value", (F.col("price") * seats).cast("decimal(38,2)")
    )
    return base.rollup("airline_id", "aircraft_code", "cabin_name", "cabin_id").agg(
        F.sum("value").cast("decimal(38,2)").alias("expected_revenue"),
        F.grouping_id().cast("int").alias("grouping_level"),
    )


def discounted_fares(t: Tables, cabin: str = "First Class", discount=Decimal("0.25")) -> DataFrame:
    """Per flight and fare entry of its airline for the named cabin: the fare and,
    exactly, the fare after ``discount`` at four decimals."""
    factor = Decimal(1) - Decimal(str(discount))
    cabins = t.cabin_class.filter(F.col("name") == cabin).select(F.col("id").alias("class_id"))
    fares = t.airline_class.join(cabins, "class_id").select(
        "airline_id", F.col("id").alias("fare_id"), F.col("price").alias("fare")
    )
    ac = t.aircraft.select(F.col("id").alias("aircraft_id"), "airline_id", F.col("code").alias("aircraft_code"))
    f = t.flight.select(F.col("id").alias("flight_id"), "aircraft_id")
    return f.join(ac, "aircraft_id").join(fares, "airline_id").select(
        "flight_id", "fare_id", "aircraft_code", "fare",
        (F.col("fare") * F.lit(factor)).cast("decimal(14,4)").alias("discounted_fare"),
    )


def _flight_meals_base(t: Tables, vegetarian: bool, flights: DataFrame | None = None) -> DataFrame:
    meals = t.airline_meal.filter(F.col("vegetarian") == F.lit(bool(vegetarian))).select(
        "airline_id", F.col("id").alias("meal_id"), F.col("name").alias("meal_name"), "meal_type", "vegetarian"
    )
    return flights_with_airline(t, flights).join(meals, "airline_id")


def flight_meals(t: Tables, vegetarian: bool = False) -> DataFrame:
    """Each flight paired with its airline's meals of one vegetarian kind."""
    return _flight_meals_base(t, vegetarian).select(
        F.col("id").alias("flight_id"), "meal_id", "airline_name", "meal_name", "meal_type", "vegetarian"
    )


MEAL_SCHEDULE_COLUMNS = [
    "flight_id", "flight_number", "airline_name", "departure_city_code", "arrival_city_code",
    "departure_date_time", "arrival_date_time", "meal_type", "vegetarian",
]


def meal_schedule(t: Tables, vegetarian: bool = False) -> DataFrame:
    """Each flight's number, cities and times with its airline's meal types of one
    vegetarian kind.  Two meals of one type give two equal rows."""
    return _flight_meals_base(t, vegetarian).withColumnRenamed("id", "flight_id").select(*MEAL_SCHEDULE_COLUMNS)


def unordered_meals(t: Tables) -> DataFrame:
    """Menu meals that no traveller ever ordered.

    The ordered meal ids are reduced to their distinct set first (partial
    aggregation on every partition), so the anti join only sees a set no larger
    than the menu plus stray ids.
    """
    ordered = t.reservation_passenger.select(F.explode("meals.meal_id").alias("id")).distinct()
    return t.airline_meal.join(ordered, "id", "left_anti").select(
        F.col("id").alias("meal_id"), "name", "meal_type", "price"
    )


# ---------------------------------------------------------------- passengers

def _traveller_legs(t: Tables, travellers: DataFrame, *selected: tuple[DataFrame, str]) -> DataFrame:
    """Travellers joined to their leg: adds reservation_id and flight_id.

    ``selected`` lists flights or bookings and their key; legs are joined with those
    first, so only travellers on the legs left over are kept."""
    legs = t.reservation_flight.select(
        F.col("id").alias("reservation_flight_id"), "reservation_id", "flight_id"
    )
    for rows, key in selected:
        legs = legs.join(rows, key)
    return travellers.join(legs, "reservation_flight_id")


def airline_manifest(t: Tables, airline_id: int = 1) -> DataFrame:
    """Every traveller on one airline's flights, with name, flight number and booking status."""
    ac = t.aircraft.filter(F.col("airline_id") == airline_id).select(F.col("id").alias("aircraft_id"), "airline_id")
    al = t.airline.filter(F.col("id") == airline_id).select(F.col("id").alias("airline_id"), F.col("name").alias("airline_name"))
    f = t.flight.select(F.col("id").alias("flight_id"), "aircraft_id", "flight_number").join(ac, "aircraft_id").join(al, "airline_id")
    rp = t.reservation_passenger.select(F.col("id").alias("traveller_id"), "reservation_flight_id", "passenger_id")
    res = t.reservation.select(F.col("id").alias("reservation_id"), F.col("status").alias("reservation_status"))
    pas = t.passenger.select(
        F.col("id").alias("passenger_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("passenger_name"),
    )
    on_airline = _traveller_legs(t, rp, (f, "flight_id"), (res, "reservation_id"))
    # one placeholder passenger may hold a large share of an airline's travellers
    hot = hot_keys(t.reservation_passenger, "passenger_id")
    return (
        skew_safe_lookup(on_airline, pas, "passenger_id", hot, "traveller_id", "inner")
        .dropDuplicates(["traveller_id"])
        .select("traveller_id", "passenger_id", "passenger_name", "airline_id", "airline_name",
                "flight_number", "reservation_id", "reservation_status")
    )


def flight_age_mix_as_written(t: Tables, airline_id: int, flight_number: str, day) -> DataFrame:
    """The original age-mix report: its filter runs after the outer join with the
    bands, so a band whose travellers all flew other flights vanishes instead of
    showing 0, and traveller rows (not distinct travellers) are counted."""
    ac = t.aircraft.select(F.col("id").alias("aircraft_id"), F.col("airline_id").alias("_airline"))
    al = t.airline.select(F.col("id").alias("_airline"))
    f = t.flight.select(F.col("id").alias("flight_id"), "aircraft_id", "flight_number", "departure_date_time") \
        .join(ac, "aircraft_id").join(al, "_airline")
    rp = t.reservation_passenger.select("reservation_flight_id", "passenger_id")
    pas = t.passenger.select(F.col("id").alias("passenger_id"), F.col("age_category_id").alias("band_id"))
    rows = _traveller_legs(t, rp).join(f, "flight_id").join(pas, "passenger_id")
    match = ((F.col("_airline") == airline_id) & (F.col("flight_number") == flight_number)
             & day_range("departure_date_time", day, day))
    counted = rows.groupBy("band_id").agg(
        F.sum(match.cast("long")).alias("n"), F.count(F.lit(1)).alias("_any"))
    bands = t.age_category.select(F.col("id").alias("band_id"), "category_name")
    kept = bands.join(counted, "band_id", "left").filter(F.col("_any").isNull() | (F.col("n") > 0)).select(
        "band_id", "category_name", F.coalesce("n", F.lit(0)).cast("long").alias("traveller_count"))
    total = kept.agg(F.sum("traveller_count").cast("long").alias("traveller_count")).select(
        F.lit(None).cast("long").alias("band_id"), F.lit(ALL_CATEGORIES).alias("category_name"), "traveller_count")
    return (kept.withColumn("_last", F.lit(0)).unionByName(total.withColumn("_last", F.lit(1)))
            .orderBy("_last", "category_name").select("category_name", "traveller_count"))


def flight_age_mix(t: Tables, airline_id: int, flight_number: str, day, as_written: bool = False) -> DataFrame:
    """Travellers per age band on one airline's flight number on one day, with
    zero rows for empty bands and a final ``All Categories`` total.
    ``as_written`` gives :func:`flight_age_mix_as_written`."""
    if as_written:
        return flight_age_mix_as_written(t, airline_id, flight_number, day)
    ac = t.aircraft.filter(F.col("airline_id") == airline_id).select(F.col("id").alias("aircraft_id"))
    f = (
        t.flight.filter((F.col("flight_number") == flight_number) & day_range("departure_date_time", day, day))
        .select(F.col("id").alias("flight_id"), "aircraft_id").join(ac, "aircraft_id")
    )
    rp = t.reservation_passenger.select("id", "reservation_flight_id", "passenger_id")
    pas = t.passenger.select(F.col("id").alias("passenger_id"), F.col("age_category_id").alias("band_id"))
    counted = (
        _traveller_legs(t, rp, (f, "flight_id")).distinct().join(pas, "passenger_id")
        .groupBy("band_id").agg(F.count(F.lit(1)).alias("n"))
    )
    bands = t.age_category.select(F.col("id").alias("band_id"), "category_name")
    per_band = bands.join(counted, "band_id", "left").select(
        "band_id", "category_name", F.coalesce("n", F.lit(0)).cast("long").alias("traveller_count")
    )
    total = per_band.agg(F.sum("traveller_count").cast("long").alias("traveller_count")).select(
        F.lit(None).cast("long").alias("band_id"), F.lit(ALL_CATEGORIES).alias("category_name"), "traveller_count"
    )
    return (
        per_band.withColumn("_last", F.lit(0))
        .unionByName(total.withColumn("_last", F.lit(1)))
        .orderBy("_last", "band_id")
        .select("category_name", "traveller_count")
    )


def revenue_by_age_category(t: Tables) -> DataFrame:
    """Per age band, the operating airline's age price summed over its travellers.

    Travellers are first counted per (airline, band); only that small table is
    joined with the price list.
    """
    rp = travellers_by_leg(t, "passenger_id")
    pas = t.passenger.select(F.col("id").alias("passenger_id"), F.col("age_category_id").alias("band_id"))
    # Count per (passenger, airline) before looking up bands: a passenger holding
    # a large share of all travellers shrinks to one row per airline first.
    per_person = (
        _traveller_legs(t, rp).join(flight_operator(t), "flight_id")
        .groupBy("passenger_id", "airline_id").agg(F.count(F.lit(1)).alias("n"))
    )
    counts = per_person.join(pas, "passenger_id").groupBy("airline_id", "band_id").agg(F.sum("n").alias("n"))
    prices = t.airline_age_category.select("airline_id", F.col("category_id").alias("band_id"), "price")
    revenue = counts.join(prices, ["airline_id", "band_id"]).groupBy("band_id").agg(
        F.sum(F.col("price") * F.col("n")).alias("revenue")
    )
    bands = t.age_category.select(F.col("id").alias("band_id"), "category_name")
    return bands.join(revenue, "band_id", "left").select(
        "category_name", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue")
    )


def passenger_journeys(t: Tables, passenger_id: int = 1) -> DataFrame:
    """Every leg travelled by one person, with names, departure, the booking's
    declared party size and cabin name."""
    rp = t.reservation_passenger.filter(F.col("passenger_id") == passenger_id).select(
        F.col("id").alias("traveller_id"), "reservation_flight_id", "passenger_id", "class_id"
    )
    pas = t.passenger.filter(F.col("id") == passenger_id).select(
        F.col("id").alias("passenger_id"), "first_name", "last_name"
    )
    cab = t.cabin_class.select(F.col("id").alias("class_id"), F.col("name").alias("class_name"))
    f = t.flight.select(F.col("id").alias("flight_id"), "departure_date_time")
    res = t.reservation.select(F.col("id").alias("reservation_id"), "number_of_passengers")
    return (
        _traveller_legs(t, rp).distinct().join(F.broadcast(pas), "passenger_id")  # one person's row
        .join(cab, "class_id").join(f, "flight_id").join(res, "reservation_id")
        .select("traveller_id", "first_name", "last_name",
                F.col("reservation_flight_id").alias("leg_id"), "flight_id",
                "departure_date_time", "number_of_passengers", "class_name")
    )


def passengers_by_trip_type(t: Tables, airline_name: str, booked_on, trip_type: str = "Multi-City") -> DataFrame:
    """Travellers of one airline booked on one day with one trip type, one row per
    traveller (hence per leg), with contact and flight details."""
    al = t.airline.filter(F.col("name") == airline_name).select(F.col("id").alias("airline_id"), F.col("name").alias("airline_name"))
    ac = t.aircraft.select(F.col("id").alias("aircraft_id"), "airline_id").join(al, "airline_id")
    f = t.flight.select(
        F.col("id").alias("flight_id"), "aircraft_id", "departure_date_time", "arrival_date_time",
        "departure_city_code", "arrival_city_code",
    ).join(ac, "aircraft_id")
    res = t.reservation.filter(
        day_range("reservation_date", booked_on, booked_on) & (F.col("trip_type") == trip_type)
    ).select(F.col("id").alias("reservation_id"), "trip_type")
    rp = t.reservation_passenger.select(F.col("id").alias("traveller_id"), "reservation_flight_id", "passenger_id")
    pas = t.passenger.select(
        F.col("id").alias("passenger_id"), "first_name", "last_name", "date_of_birth", "passport_number", "email"
    )
    return (
        _traveller_legs(t, rp, (res, "reservation_id"), (f, "flight_id")).distinct().join(pas, "passenger_id")
        .select("traveller_id", "passenger_id", "first_name", "last_name", "date_of_birth", "passport_number",
                "email", "airline_name", "departure_date_time", "arrival_date_time", "departure_city_code",
                "arrival_city_code", "trip_type")
    )


def unaccompanied_minors(t: Tables, day, as_written: bool = False) -> DataFrame:
    """Orders of the unaccompanied-minor service on flights departing on ``day``,
    rolled up over airline name and departure timestamp; totals sort first.

    ``as_written`` reproduces the original join, which matched service orders
    to the traveller whose id equals the travelling passenger's id, and counts
    joined rows.
    """
    svc = t.service.filter(F.col("name") == UNACCOMPANIED_MINOR_SERVICE).select(F.col("id").alias("service_id"))
    f = flights_with_airline(t, t.flight.filter(day_range("departure_date_time", day, day))).select(
        F.col("id").alias("flight_id"), "airline_name", "departure_date_time"
    )
    res = t.reservation.select(F.col("id").alias("reservation_id"))
    pas = t.passenger.select(F.col("id").alias("passenger_id"))
    all_orders = t.reservation_passenger.select(
        F.col("id").alias("_owner"), "reservation_flight_id", "passenger_id", F.explode("services").alias("s")
    ).select("_owner", "reservation_flight_id", "passenger_id",
             F.col("s.id").alias("order_id"), F.col("s.service_id").alias("service_id"))
    if as_written:
        owners = all_orders.join(svc, "service_id").select(F.col("_owner").alias("passenger_id"), "order_id").dropDuplicates(["order_id"])
        travelling = travellers_by_leg(t, "passenger_id").select("reservation_flight_id", "passenger_id")
        rows = _traveller_legs(t, travelling, (f, "flight_id")).join(res, "reservation_id").join(
            pas, "passenger_id").join(owners, "passenger_id")
    else:
        rows = (
            _traveller_legs(t, all_orders.join(svc, "service_id"), (f, "flight_id")).join(res, "reservation_id")
            .join(pas, "passenger_id").dropDuplicates(["order_id"])
        )
    return (
        rows.rollup("airline_name", "departure_date_time")
        .agg(F.count(F.lit(1)).alias("order_count"), F.grouping_id().cast("int").alias("grouping_level"))
        .orderBy(F.asc_nulls_first("airline_name"), F.asc_nulls_first("departure_date_time"))
    )


def ancillary_revenue(t: Tables, as_written: bool = False) -> DataFrame:
    """Order counts and revenue of meals and other services per age band and item.

    Meals are priced by meal id (any airline); services by the leg's operating
    airline, the lowest entry id when an airline lists a service twice.  Orders
    are counted per (band, item[, airline]) before they are priced and named.
    ``as_written`` reproduces the original service half, which counted each
    order once per airline selling the service and summed all their prices.
    """
    # exact copies share every column, so a whole-row distinct keeps one per id
    rp = travellers_by_leg(t, "passenger_id", "services", "meals")
    bands = t.age_category.select(F.col("id").alias("band_id"), "category_name")
    pas = t.passenger.select(F.col("id").alias("passenger_id"), F.col("age_category_id").alias("band_id")).join(bands, "band_id")

    # Orders are counted per passenger before bands are looked up, so a passenger
    # holding a large share of all travellers shrinks to one row per item first.
    meal_counts = (
        rp.select("passenger_id", F.explode("meals.meal_id").alias("meal_id"))
        .groupBy("passenger_id", "meal_id").agg(F.count(F.lit(1)).alias("n"))
        .join(pas, "passenger_id")
        .groupBy("band_id", "meal_id").agg(F.sum("n").alias("n"))
    )
    menu = t.airline_meal.groupBy(F.col("id").alias("meal_id")).agg(
        F.min_by("name", "airline_id").alias("item_name"), F.min_by("price", "airline_id").alias("price"))
    meals = meal_counts.join(menu, "meal_id").select("band_id", F.lit("Meal").alias("kind"), "item_name", "n", "price")

    if as_written:
        every_price = t.airline_service.select("service_id", "price")
        names = t.service.select(F.col("id").alias("service_id"), F.col("name").alias("item_name"))
        services = (
            rp.select("passenger_id", F.explode("services.service_id").alias("service_id"))
            .groupBy("passenger_id", "service_id").agg(F.count(F.lit(1)).alias("n"))
            .join(pas, "passenger_id").groupBy("band_id", "service_id").agg(F.sum("n").alias("n"))
            .join(every_price, "service_id").join(names, "service_id")
            .select("band_id", F.lit("Other").alias("kind"), "item_name", "n", "price")
        )
        return _ancillary_totals(meals.unionByName(services), bands)
    svc_orders = _traveller_legs(t, rp.select("reservation_flight_id", "passenger_id", F.explode("services.service_id").alias("service_id")))
    svc_counts = (
        svc_orders.join(flight_operator(t), "flight_id")
        .groupBy("passenger_id", "airline_id", "service_id").agg(F.count(F.lit(1)).alias("n"))
        .join(pas, "passenger_id")
        .groupBy("band_id", "airline_id", "service_id").agg(F.sum("n").alias("n"))
    )
    svc_prices = t.airline_service.groupBy("airline_id", "service_id").agg(F.min_by("price", "id").alias("price"))
    names = t.service.select(F.col("id").alias("service_id"), F.col("name").alias("item_name"))
    services = svc_counts.join(svc_prices, ["airline_id", "service_id"]).join(names, "service_id").select(
        "band_id", F.lit("Other").alias("kind"), "item_name", "n", "price")

    return _ancillary_totals(meals.unionByName(services), bands)


def _ancillary_totals(items: DataFrame, bands: DataFrame) -> DataFrame:
    return (
        items.join(bands, "band_id")
        .groupBy("category_name", "kind", "item_name")
        .agg(F.sum("n").cast("long").alias("order_count"),
             F.sum(F.col("price") * F.col("n")).cast("decimal(38,2)").alias("revenue"))
        .orderBy("category_name", F.desc("revenue"))
    )


def passport_search(t: Tables, prefix: str = "HN0") -> DataFrame:
    """Passengers whose passport number starts with ``prefix`` (case-sensitive)."""
    return t.passenger.filter(F.col("passport_number").startswith(prefix)).select(
        "id", "first_name", "last_name", "date_of_birth", "email", "passport_number"
    )


# Travel types and booking statuses as the booking desks key them; compared after
# trimming and lower-casing because the export carries variants such as 'inseat '.
LAP_TRAVEL_TYPES = ["inlap", "lap"]
CANCELLED_STATUS = "cancelled"


def flight_load_factor(t: Tables) -> DataFrame:
    """Per flight with a known aircraft: travellers on live (not cancelled) bookings,
    how many of them take a seat (lap infants do not), the aircraft's seats, the
    seated share of seats, and whether the flight is overbooked.

    Travellers are counted per flight first; only that per-flight table is
    joined with flights and aircraft.
    """
    trav = travellers_by_leg(t, "travel_type")
    legs = t.reservation_flight.select(F.col("id").alias("reservation_flight_id"), "reservation_id", "flight_id")
    live = t.reservation.filter(
        F.lower(F.trim(F.col("status"))) != CANCELLED_STATUS
    ).select(F.col("id").alias("reservation_id"))
    seated = ~F.coalesce(F.lower(F.trim(F.col("travel_type"))).isin(LAP_TRAVEL_TYPES), F.lit(False))
    per_flight = (
        trav.join(legs, "reservation_flight_id").join(live, "reservation_id")
        .groupBy("flight_id")
        .agg(F.count(F.lit(1)).alias("booked_travellers"), F.sum(seated.cast("long")).alias("seated_travellers"))
    )
    ac = t.aircraft.select(F.col("id").alias("aircraft_id"), "airline_id", "total_seats")
    flights = t.flight.select(F.col("id").alias("flight_id"), "aircraft_id").join(ac, "aircraft_id")
    out = flights.join(per_flight, "flight_id", "left").select(
        "flight_id", "airline_id", "total_seats",
        F.coalesce("booked_travellers", F.lit(0)).cast("long").alias("booked_travellers"),
        F.coalesce("seated_travellers", F.lit(0)).cast("long").alias("seated_travellers"),
    )
    return out.select(
        "*",
        F.when(F.col("total_seats") > 0, F.col("seated_travellers") / F.col("total_seats")).alias("load_factor"),
        (F.col("seated_travellers") > F.col("total_seats")).alias("overbooked"),
    )


def cabin_load_factor(t: Tables) -> DataFrame:
    """Per flight with a known aircraft and per cabin holding at least one seated
    traveller on a live booking: the cabin's seats on the aircraft (NULL for a
    cabin the aircraft table keeps no count for), the seated travellers, their
    share of those seats and whether the cabin is overbooked.

    Travellers are counted per (flight, cabin) before flights, aircraft and
    cabins are joined.
    """
    trav = travellers_by_leg(t, "class_id", "travel_type")
    legs = t.reservation_flight.select(F.col("id").alias("reservation_flight_id"), "reservation_id", "flight_id")
    live = t.reservation.filter(
        F.lower(F.trim(F.col("status"))) != CANCELLED_STATUS
    ).select(F.col("id").alias("reservation_id"))
    seated = ~F.coalesce(F.lower(F.trim(F.col("travel_type"))).isin(LAP_TRAVEL_TYPES), F.lit(False))
    per_cabin = (
        trav.filter(seated).join(legs, "reservation_flight_id").join(live, "reservation_id")
        .groupBy("flight_id", F.col("class_id").alias("cabin_id"))
        .agg(F.count(F.lit(1)).alias("seated_travellers"))
    )
    ac = t.aircraft.select(F.col("id").alias("aircraft_id"), *CABIN_SEAT_COLUMNS.values())
    flights = t.flight.select(F.col("id").alias("flight_id"), "aircraft_id").join(ac, "aircraft_id")
    cabins = t.cabin_class.select(F.col("id").alias("cabin_id"), F.col("name").alias("cabin_name"))
    seats = F.lit(None).cast("int")
    for name, column in reversed(list(CABIN_SEAT_COLUMNS.items())):
        seats = F.when(F.col("cabin_name") == name, F.col(column)).otherwise(seats)
    out = per_cabin.join(flights, "flight_id").join(cabins, "cabin_id").select(
        "flight_id", "cabin_id", "cabin_name", seats.alias("cabin_seats"),
        F.col("seated_travellers").cast("long").alias("seated_travellers"),
    )
    return out.select(
        "*",
        F.when(F.col("cabin_seats") > 0, F.col("seated_travellers") / F.col("cabin_seats")).alias("load_factor"),
        (F.col("seated_travellers") > F.col("cabin_seats")).alias("overbooked"),
    )
