"""Deliveries from other systems: new bookings and schedule changes.

Each delivery is applied as a whole.  Its decisions are written first, every change is
derived from that stored copy, and a new snapshot is committed at the end, so a
delivery takes effect completely or not at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators import layout
from skyledger.operators.bookings import CANCELLED, PENDING, BatchResult
from skyledger.operators.changes import conform
from skyledger.operators.ids import assign_ids, next_id
from skyledger.sources.snapshot import write_snapshot
from skyledger.sources.tables import Tables


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------------ new bookings

def _unknown(refs: DataFrame, parent: DataFrame) -> DataFrame:
    """order_id of orders with a reference (order_id, id) that ``parent`` lacks.  Equal
    references count once, so a person in many orders is looked up once."""
    missing = refs.select("id").where("id is not null").distinct().join(parent.select("id"), "id", "left_anti")
    return refs.join(missing, "id", "left_semi").select("order_id")


def check_new_bookings(t: Tables) -> DataFrame:
    """Per order: order_id, accepted, reason, n_legs, n_travellers.

    An order is refused when it names an unknown booker, flight, traveller or cabin, or
    when its party is larger than the airline of one of its flights allows."""
    orders = t.new_booking
    legs = orders.select("order_id", F.explode("legs.flight_id").alias("id"))
    people = orders.select("order_id", F.explode("travellers").alias("p"))
    persons = people.select("order_id", F.col("p.passenger_id").alias("id")).unionByName(
        orders.select("order_id", F.col("booked_by").alias("id")))
    unknown = (
        _unknown(legs, t.flight).unionByName(_unknown(persons, t.passenger))
        .unionByName(_unknown(people.select("order_id", F.col("p.class_id").alias("id")), t.cabin_class))
        .distinct().withColumn("_unknown", F.lit(True))
    )
    caps = t.aircraft.select(F.col("id").alias("aircraft_id"), "airline_id").join(
        t.airline.select(F.col("id").alias("airline_id"), F.col("max_passengers_per_booking").alias("cap")), "airline_id")
    tightest = (
        legs.join(t.flight.select("id", "aircraft_id"), "id").join(caps, "aircraft_id")
        .groupBy("order_id").agg(F.min("cap").alias("cap"))
    )
    reason = F.when(F.col("_unknown"), "unknown_reference").when(
        F.coalesce("number_of_passengers", F.lit(1)) > F.col("cap"), "party_size")
    size = lambda c: F.coalesce(F.array_size(c), F.lit(0)).cast("long")
    return orders.join(unknown, "order_id", "left").join(tightest, "order_id", "left").select(
        "order_id", reason.isNull().alias("accepted"), reason.alias("reason"),
        size("legs").alias("n_legs"), size("travellers").alias("n_travellers"))


def new_booking_batch(t: Tables, dest: str) -> BatchResult:
    """Enter the accepted orders as pending bookings.  Every leg gets all travellers.

    Bookings are numbered in order_id order.  The ids of a booking's legs and travellers
    follow from its own number and their places in the order, with room for the longest
    order, so they are unique without sorting the new rows."""
    decided = _stored(check_new_bookings(t), f"{dest}/_decisions/new_booking")
    numbered = _stored(
        assign_ids(decided.where("accepted").select("order_id"), "order_id", 0, "number"), f"{dest}/_decisions/booking_numbers")
    most = decided.where("accepted").agg(F.max("n_legs").alias("legs"), F.max("n_travellers").alias("travellers")).first()
    last_booking, last_leg, last_traveller = (next_id(t.raw(x)) for x in ("reservation", "reservation_flight", "reservation_passenger"))
    orders = t.new_booking.join(numbered, "order_id").withColumn("reservation_id", F.col("number") + last_booking)

    bookings = orders.select(
        F.col("reservation_id").alias("id"), F.col("ordered_at").alias("reservation_date"), F.lit(PENDING).alias("status"), "trip_type",
        F.col("booked_by").alias("reservation_made_by"), F.coalesce("number_of_passengers", F.lit(1)).alias("number_of_passengers"))
    leg_number = (F.col("number") - 1) * F.lit(most["legs"] or 0) + F.col("leg")
    legs = orders.select("*", F.posexplode("legs").alias("leg", "l")).withColumn("leg_number", leg_number)
    leg_id = F.col("leg_number") + last_leg + 1
    travellers = legs.select(leg_id.alias("reservation_flight_id"), "leg_number", F.posexplode("travellers").alias("place", "p"))
    tables = write_snapshot(t, {}, dest, added={
        "reservation": conform("reservation", bookings),
        "reservation_flight": conform("reservation_flight", legs.select(leg_id.alias("id"), "reservation_id", F.col("l.flight_id").alias("flight_id"))),
        "reservation_passenger": conform("reservation_passenger", travellers.select(
            (F.col("leg_number") * F.lit(most["travellers"] or 0) + F.col("place") + last_traveller + 1).alias("id"), "reservation_flight_id",
            "p.passenger_id", "p.class_id", F.coalesce("p.travel_type", F.lit("InSeat")).alias("travel_type"))),
    })
    added = lambda n: F.when(F.col("accepted"), n).otherwise(0).cast("long")
    result = decided.join(numbered, "order_id", "left").select(
        "order_id", "accepted", "reason", (F.col("number") + last_booking).alias("reservation_id"),
        added(F.col("n_legs")).alias("legs_added"), added(F.col("n_legs") * F.col("n_travellers")).alias("travellers_added"))
    return BatchResult(result, tables)


# ------------------------------------------------------------------ schedule changes

@dataclass
class ScheduleUpdate:
    """The snapshot with the changed flights, and where its yearly counts are stored."""

    tables: Tables
    counts_path: str


def last_changes(t: Tables) -> DataFrame:
    """The change with the highest change_id of every flight; unknown operations are ignored."""
    known = t.flight_change.where(F.col("operation").isin("insert", "update", "delete"))
    newest = F.max_by(F.struct(*known.columns), "change_id").alias("c")
    return known.groupBy("flight_id").agg(newest).select("c.*")


def changed_flights(t: Tables, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(flights after the changes, the new rows among them)."""
    new = changes.where("operation <> 'delete'").withColumn("id", F.col("flight_id")).select(*t.flight.columns)
    kept = t.flight.join(changes.select(F.col("flight_id").alias("id")), "id", "left_anti")
    return kept.select(*t.flight.columns).unionByName(new), new


def flight_change_batch(t: Tables, counts_path: str, dest: str) -> ScheduleUpdate:
    """Apply a delivery of schedule changes to the flights and to the stored yearly counts.

    ``counts_path`` holds the summary of the flights as they are; only changed flights
    are counted, unless an aircraft has moved to another airline since.  The next delivery starts from the returned snapshot and summary."""
    changes = _stored(last_changes(t), f"{dest}/_decisions/flight_change")
    flights, new = changed_flights(t, changes)
    old = t.flight.join(changes.select(F.col("flight_id").alias("id")), "id", "left_semi")
    if layout.aircraft_moved(layout.counted_aircraft(t.spark, counts_path), t.aircraft):
        counts = layout.flight_counts(t, flights)
    else:
        counts = layout.refresh_flight_counts(t, t.spark.read.parquet(counts_path), new, old)
    path = f"{dest}/_flight_counts"
    layout.store_flight_counts(t, counts, path)
    gone = changes.where("operation = 'delete'").select(F.col("flight_id").alias("id"))
    return ScheduleUpdate(write_snapshot(t, {}, dest, changed={"flight": new}, removed={"flight": gone}), path)


def withdrawn_flight_rebooking(t: Tables) -> DataFrame:
    """Per booked leg on a withdrawn flight: the next flight of the route with room for the
    leg's travellers, within a calendar year of the old one; NULL if there is none.

    Legs that need the same number of seats on the same flight are searched once."""
    changes = last_changes(t)
    flights, _ = changed_flights(t, changes)
    gone = t.flight.join(changes.where("operation = 'delete'").select(F.col("flight_id").alias("id")), "id", "left_semi")
    live = t.reservation.where(~F.col("status").eqNullSafe(F.lit(CANCELLED))).select(F.col("id").alias("reservation_id"))
    legs = (
        t.reservation_flight.select(F.col("id").alias("leg_id"), "reservation_id", F.col("flight_id").alias("old_flight_id"))
        .join(gone.select(F.col("id").alias("old_flight_id")), "old_flight_id").join(live, "reservation_id", "left_semi")
    )
    people = t.reservation_passenger.select(F.col("reservation_flight_id").alias("leg_id"), "id").join(legs.select("leg_id"), "leg_id", "left_semi")
    sized = legs.join(people.distinct().groupBy("leg_id").agg(F.count("id").alias("need")), "leg_id", "left").withColumn("need", F.coalesce("need", F.lit(0)))
    route = ["departure_city_code", "arrival_city_code"]
    wanted = sized.select(F.col("old_flight_id").alias("id"), "need").distinct().join(gone, "id").select(
        F.col("id").alias("old_flight_id"), "need", *route, F.col("departure_date_time").alias("old_departure"), F.col("arrival_date_time").alias("old_arrival"))
    found = next_flights(flights, wanted)
    return sized.join(found, ["old_flight_id", "need"], "left").select(
        "leg_id", "reservation_id", "old_flight_id", F.col("next.id").alias("new_flight_id"), F.col("next.departure_date_time").alias("new_departure"))


def next_flights(flights: DataFrame, wanted: DataFrame) -> DataFrame:
    """(old_flight_id, need, next): the first flight of the same route, as (departure, id),
    from the old one's departure on, with ``need`` free seats and both years at most one off.

    Offers and searches of a route are sorted by time together, so each search reads the
    earliest offer after it from a running minimum instead of being paired with every flight.
    There is one such run per number of seats and year of arrival that somebody asks for."""
    run = ["departure_city_code", "arrival_city_code", "arrival_year"]
    years = F.array(*[F.year("old_arrival") + d for d in (-1, 0, 1)])
    asked = wanted.withColumn("arrival_year", F.explode(years))
    offers = flights.withColumn("arrival_year", F.year("arrival_date_time")).join(asked.select(*run, "need").distinct(), run).where("available_seats >= need")
    rows = offers.select(*run, "need", F.col("departure_date_time").alias("at"), F.struct("departure_date_time", "id").alias("offer")).unionByName(
        asked.select(*run, "need", F.col("old_departure").alias("at"), "old_flight_id"), allowMissingColumns=True)
    later = Window.partitionBy(*run, "need").orderBy(F.col("at").desc())
    answers = rows.withColumn("next", F.min("offer").over(later)).where("old_flight_id is not null and year(next.departure_date_time) - year(at) <= 1")
    return answers.groupBy("old_flight_id", "need").agg(F.min("next").alias("next"))
