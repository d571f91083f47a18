"""Seats for tickets that were issued without one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.bookings import CANCELLED, NOT_ASSIGNED_SEAT, BatchResult
from skyledger.sources.snapshot import write_snapshot
from skyledger.sources.tables import Tables

ROW_LETTERS = "ABCDEF"
#: Cabin name -> the aircraft's column with its number of seats; other cabins have none.
CABIN_SEATS = {"First Class": "first_class_seats", "Business": "business_class_seats", "Economy": "economy_class_seats"}


def seat_label(number: Column) -> Column:
    """The seat of a number from 0 on: 1A to 1F, then 2A and so on."""
    row, place = F.floor(number / len(ROW_LETTERS)) + 1, F.pmod(number, F.lit(len(ROW_LETTERS))) + 1
    return F.concat(row.cast("string"), F.substring(F.lit(ROW_LETTERS), place.cast("int"), F.lit(1)))


def tickets_on_flights(t: Tables) -> DataFrame:
    """Every ticket of a flight, exact copies of a traveller once: traveller_id, ticket_id,
    seat_number, class_id, travel_type, flight_id, reservation_id."""
    travellers = t.reservation_passenger.select(
        F.col("id").alias("traveller_id"), "reservation_flight_id", "class_id", "travel_type", "tickets").dropDuplicates(["traveller_id"])
    legs = t.reservation_flight.select(F.col("id").alias("reservation_flight_id"), "reservation_id", "flight_id").where("flight_id is not null")
    return travellers.select("*", F.explode("tickets").alias("k")).join(legs, "reservation_flight_id").select(
        "traveller_id", F.col("k.id").alias("ticket_id"), F.col("k.seat_number").alias("seat_number"), "class_id", "travel_type", "flight_id", "reservation_id")


def waiting_tickets(t: Tables, tickets: DataFrame) -> DataFrame:
    """Tickets of live bookings without a seat: traveller_id, ticket_id, flight_id, class_id
    and assigned.  The seats left in a cabin go to the smallest ticket ids."""
    live = t.reservation.where(~F.col("status").eqNullSafe(F.lit(CANCELLED))).select(F.col("id").alias("reservation_id"))
    planes = t.flight.select(F.col("id").alias("flight_id"), "aircraft_id").join(
        t.aircraft.select(F.col("id").alias("aircraft_id"), *CABIN_SEATS.values()), "aircraft_id").drop("aircraft_id")
    waits = F.coalesce(F.col("seat_number") == NOT_ASSIGNED_SEAT, F.lit(False))
    held = (
        tickets.where(~F.col("travel_type").eqNullSafe(F.lit("InLap"))).join(live, "reservation_id", "left_semi")
        .join(planes, "flight_id").withColumn("waits", waits)
    )
    seats = F.lit(0)
    for cabin, column in CABIN_SEATS.items():
        seats = F.when(F.col("name") == cabin, F.coalesce(column, F.lit(0))).otherwise(seats)
    cells = held.groupBy("flight_id", "class_id", *CABIN_SEATS.values()).agg(F.count_if(~F.col("waits")).alias("used")).join(
        t.cabin_class.select(F.col("id").alias("class_id"), "name"), "class_id").select("flight_id", "class_id", (seats - F.col("used")).alias("free"))
    rank = F.row_number().over(Window.partitionBy("flight_id", "class_id").orderBy("ticket_id"))
    waiting = held.where("waits").select("traveller_id", "ticket_id", "flight_id", "class_id")
    served = waiting.join(cells.where("free > 0"), ["flight_id", "class_id"]).withColumn("rank", rank).where("rank <= free")
    return waiting.join(served.select("ticket_id", F.lit(True).alias("assigned")), "ticket_id", "left").withColumn(
        "assigned", F.coalesce("assigned", F.lit(False)))


def seats_for(waiting: DataFrame, tickets: DataFrame) -> DataFrame:
    """(ticket_id, seat_number) of the assigned tickets: the first seats of the flight that
    no ticket holds, cancelled bookings included."""
    nth = lambda by: F.row_number().over(Window.partitionBy("flight_id").orderBy(by))
    served = waiting.where("assigned").select("ticket_id", "flight_id", nth("ticket_id").alias("nth"))
    taken = tickets.select("flight_id", "seat_number").where("seat_number is not null").distinct()
    # Of as many labels as seats are wanted and taken together, enough are free.
    wanted = served.groupBy("flight_id").agg(F.count(F.lit(1)).alias("n"))
    held = taken.groupBy("flight_id").agg(F.count(F.lit(1)).alias("held"))
    numbers = F.sequence(F.lit(0).cast("long"), F.col("n") + F.coalesce("held", F.lit(0)) - 1)
    labels = wanted.join(held, "flight_id", "left").select("flight_id", F.explode(numbers).alias("number"))
    free = labels.withColumn("seat_number", seat_label(F.col("number"))).join(taken, ["flight_id", "seat_number"], "left_anti")
    return served.join(free.select("flight_id", "seat_number", nth("number").alias("nth")), ["flight_id", "nth"]).select("ticket_id", "seat_number")


def assign_seats(t: Tables, dest: str) -> BatchResult:
    """Give waiting tickets the seats left in their cabin and commit the travellers with
    their new seats.  Result: ticket_id, flight_id, class_id, assigned, seat_number."""
    tickets = tickets_on_flights(t)
    path = f"{dest}/_decisions/waiting"
    waiting_tickets(t, tickets).write.parquet(path)
    waiting = t.spark.read.parquet(path)
    path = f"{dest}/_decisions/seats"
    waiting.join(seats_for(waiting, tickets), "ticket_id", "left").write.parquet(path)
    seated = t.spark.read.parquet(path)

    new = seated.where("assigned").groupBy(F.col("traveller_id").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("ticket_id", "seat_number"))).alias("new"))
    with_seat = lambda k: k.withField("seat_number", F.coalesce(F.try_element_at("new", k["id"]), k["seat_number"]))
    travellers = t.reservation_passenger.join(new, "id").withColumn("tickets", F.transform("tickets", with_seat))
    tables = write_snapshot(t, {}, dest, changed={"reservation_passenger": travellers.select(*t.reservation_passenger.columns)})
    return BatchResult(seated.select("ticket_id", "flight_id", "class_id", "assigned", "seat_number"), tables)
