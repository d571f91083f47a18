"""Seats taken in rounds equal seats taken order by order."""

import os
import tempfile
from collections import Counter

import pytest

from skyledger.operators.deliveries import check_new_bookings
from skyledger.operators.seat_orders import reserve_seats, settle_orders
from skyledger.sources.tables import load_tables, open_snapshot


def one_by_one(orders, free):
    """What each order (id, flights, party) gets when they are served in turn."""
    free, rows = dict(free), {}
    for order, flights, party in sorted(orders):
        need = Counter()
        for flight in flights:
            if flight is not None and party:
                need[flight] += party
        full = [flight for flight, n in need.items() if free[flight] < n]
        if not full:
            for flight, n in need.items():
                free[flight] -= n
        rows[order] = (not full, 0 if full else sum(need.values()), min(full, default=None))
    return rows, free


@pytest.mark.parametrize("export", ["sf0.01", "odd"])
def test_orders_are_served_in_turn(spark, data_dir, export):
    root = os.path.join(data_dir, export)
    if not os.path.isdir(root):
        pytest.skip(f"no {export} export")
    t, dest = load_tables(spark, root), tempfile.mkdtemp() + "/snapshot"
    served = {r.order_id for r in check_new_bookings(t).where("accepted").collect()}
    orders = [(r.order_id, [leg.flight_id for leg in r.legs], len(r.travellers)) for r in t.new_booking.collect() if r.order_id in served]
    expected, left = one_by_one(orders, {r.id: r.available_seats for r in t.flight.collect()})
    result = reserve_seats(t, dest).result.collect()
    assert {r.order_id: (r.accepted, r.seats_taken, r.full_flight_id) for r in result} == expected
    assert len(result) == len(expected)
    assert {r.id: r.available_seats for r in open_snapshot(spark, dest).flight.collect()} == left


def test_orders_competing_for_the_last_seats(spark):
    # every order needs two neighbouring flights, so each decision waits for the one before
    orders = [(i, [i % 7, (i + 1) % 7], 1 + i * 5 % 4) for i in range(60)]
    free = {flight: 9 + flight for flight in range(7)}
    needs = spark.createDataFrame([(o, f, n, free[f]) for o, flights, n in orders for f in flights], "order_id long, flight_id long, need long, free long")
    settled = settle_orders(needs, tempfile.mkdtemp())
    expected, _ = one_by_one(orders, free)
    assert 0 < sum(ok for ok, _, _ in expected.values()) < 60
    assert {r.order_id: r.accepted for r in settled.collect()} == {o: ok for o, (ok, _, _) in expected.items()}
