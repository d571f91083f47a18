"""Deliveries change exactly the rows they should, and seats are never given twice."""

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.operators import deliveries, seating
from skyledger.sources.tables import load_tables, open_snapshot

BOOKING = ["reservation", "reservation_flight", "reservation_passenger"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, data_dir, request):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} export")
    return load_tables(spark, root)


def test_new_bookings_arrive_with_legs_and_travellers(spark, tables):
    dest = tempfile.mkdtemp() + "/snapshot"
    result = deliveries.new_booking_batch(tables, dest).result.collect()
    after = open_snapshot(spark, dest)
    accepted = {r.order_id: r for r in result if r.accepted}
    assert accepted and len(accepted) < len(result)
    added = [after.raw(n).count() - tables.raw(n).count() for n in BOOKING]
    assert added == [len(accepted), sum(r.legs_added for r in accepted.values()), sum(r.travellers_added for r in accepted.values())]
    for name in BOOKING:
        assert after.raw(name).select("id").distinct().count() - tables.raw(name).select("id").distinct().count() == added[BOOKING.index(name)]
        assert after.path(name)[0] == tables.path(name)  # stored rows are not written again

    order = tables.new_booking.where(F.size("legs") > 1).where(F.size("travellers") > 1).where(F.col("order_id").isin(list(accepted))).first()
    booking = accepted[order.order_id].reservation_id
    legs = {r.id: r.flight_id for r in after.reservation_flight.where(F.col("reservation_id") == booking).collect()}
    assert Counter(legs.values()) == Counter(x.flight_id for x in order.legs)
    people = defaultdict(Counter)
    for r in after.reservation_passenger.where(F.col("reservation_flight_id").isin(list(legs))).collect():
        people[r.reservation_flight_id][r.passenger_id, r.class_id, r.travel_type] += 1
    party = Counter((p.passenger_id, p.class_id, p.travel_type or "InSeat") for p in order.travellers)
    assert all(people[leg] == party for leg in legs)


def test_seats_go_to_the_first_waiting_tickets(spark, tables):
    got = {r.ticket_id: r for r in seating.assign_seats(tables, tempfile.mkdtemp() + "/snapshot").result.collect()}
    legs = {r.id: r for r in tables.reservation_flight.collect()}
    status = {r.id: r.status for r in tables.reservation.collect()}
    planes = {r.id: r for r in tables.aircraft.collect()}
    flights = {r.id: planes.get(r.aircraft_id) for r in tables.flight.collect()}
    names = {r.id: r.name for r in tables.cabin_class.collect()}
    used, waiting, taken = Counter(), defaultdict(list), defaultdict(set)
    for p in {r.id: r for r in tables.reservation_passenger.collect()}.values():
        leg = legs.get(p.reservation_flight_id)
        for k in p.tickets if leg else []:
            taken[leg.flight_id].add(k.seat_number)
            if p.travel_type == "InLap" or leg.reservation_id not in status or status[leg.reservation_id] == "Cancelled" or not flights.get(leg.flight_id):
                continue
            cell = leg.flight_id, p.class_id
            if k.seat_number == "Not Assigned":
                waiting[cell].append(k.id)
            else:
                used[cell] += 1
    assert set(got) == {k for ids in waiting.values() for k in ids}
    for (flight, cabin), ids in waiting.items():
        column = seating.CABIN_SEATS.get(names.get(cabin))
        left = max(0, ((getattr(flights[flight], column) or 0) if column else 0) - used[flight, cabin])
        for place, ticket in enumerate(sorted(ids)):
            assert got[ticket].assigned == (place < left) == (got[ticket].seat_number is not None)
    given = [(r.flight_id, r.seat_number) for r in got.values() if r.assigned]
    assert given and len(set(given)) == len(given) and not any(seat in taken[flight] for flight, seat in given)


def test_new_seats_are_stored(spark, tables):
    dest = tempfile.mkdtemp() + "/snapshot"
    got = {r.ticket_id: r.seat_number for r in seating.assign_seats(tables, dest).result.where("assigned").collect()}
    seats = lambda t: {r.id: r.seat_number for r in t.reservation_passenger.select(F.explode("tickets").alias("k")).select("k.id", "k.seat_number").collect()}
    assert seats(open_snapshot(spark, dest)) == {**seats(tables), **got}
