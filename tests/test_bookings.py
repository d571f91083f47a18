import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from skyledger.operators import bookings
from skyledger.sources.tables import load_tables, open_snapshot
from tests.micro import micro_with_requests, write_tables


@pytest.fixture(scope="module")
def feed(spark):
    return load_tables(spark, write_tables(spark, micro_with_requests(), tempfile.mkdtemp(prefix="feed-")))


def _out():
    return tempfile.mkdtemp(prefix="batch-") + "/snap"


def _by_request(df):
    return {r["request_id"]: r.asDict() for r in df.collect()}


def test_payments(feed):
    res = bookings.payment_batch(feed, _out())
    rows = _by_request(res.result)
    assert set(rows) == {1, 2, 3}
    assert rows[1]["reason"] == "not_pending" and not rows[1]["accepted"]
    assert rows[2]["accepted"] and rows[2]["reason"] is None and rows[2]["tickets_issued"] == 0
    assert rows[3]["reason"] == "not_pending"
    status = {r.id: (r.status, len(r.payments)) for r in res.tables.reservation.collect()}
    assert status[3003] == ("Confirmed", 1)
    assert status[3001] == ("Confirmed", 1)
    new_ids = [p.id for r in res.tables.reservation.collect() for p in r.payments]
    assert len(new_ids) == len(set(new_ids))
    again = bookings.payment_batch(res.tables, _out(), feed.booking_request)
    assert not any(r["accepted"] for r in _by_request(again.result).values())


def test_cancellations(feed):
    res = bookings.cancellation_batch(feed, _out())
    rows = _by_request(res.result)
    r10 = rows[10]
    assert r10["accepted"] and r10["earliest_departure"] == dt.datetime(2023, 7, 15, 8)
    assert r10["refund_amount"] == D("300.00") and r10["refund_expiration"] == dt.date(2024, 6, 15)
    assert r10["credited_account_id"] == 901 and r10["seats_released"] == 2
    assert rows[11]["reason"] == "already_cancelled" and rows[11]["seats_released"] == 0
    assert rows[12]["reason"] == "already_cancelled"
    assert rows[13]["reason"] == "no_flights"
    balances = {a.id: a.balance for p in res.tables.passenger.collect() for a in p.credit_accounts}
    assert balances == {901: D("400.00"), 902: D("150.50")}
    seats = {f.id: f.available_seats for f in res.tables.flight.collect()}
    assert seats[1001] == 152 and seats[1002] == 200
    booking = {r.id: r for r in res.tables.reservation.collect()}[3001]
    assert booking.status == "Cancelled"
    refund = booking.cancellations[-1].refunds[0]
    assert refund.passenger_id == 101 and refund.amount == D("300.00")


def test_refund_needs_24_hour_boundaries(spark, feed):
    reqs = spark.createDataFrame(
        [(60, "cancel", 3001, None, None, None, None, None, dt.datetime(2023, 7, 14, 8, 59), dt.datetime(2023, 7, 14, 9)),
         (61, "cancel", 3003, None, None, None, None, None, dt.datetime(2023, 7, 14, 9, 0), dt.datetime(2023, 7, 14, 9))],
        feed.booking_request.schema)
    rows = _by_request(bookings.decide_cancellations(feed, reqs))
    assert rows[60]["refund_amount"] == D("300.00")
    assert rows[61]["reason"] == "no_flights"


def test_rebookings(feed):
    res = bookings.rebooking_batch(feed, _out())
    rows = _by_request(res.result)
    assert rows[20]["accepted"] and rows[20]["old_flight_id"] == 1001
    assert rows[21]["reason"] == "route"
    assert rows[22]["reason"] == "route" and rows[22]["old_flight_id"] is None
    legs = {r.id: r.flight_id for r in res.tables.reservation_flight.collect()}
    assert legs[4001] == 1003


def test_new_legs_and_ids(feed):
    res, ids = bookings.new_leg_batch(feed, _out())
    rows = _by_request(res.result)
    assert rows[30]["accepted"] and rows[30]["airline_id"] == 11
    assert rows[31]["reason"] == "party_size" and rows[31]["airline_id"] == 11
    assert rows[32]["reason"] == "unknown_reference" and rows[32]["airline_id"] is None
    assert [(r.request_id, r.new_leg_id) for r in ids.collect()] == [(30, 4003)]
    assert 4003 in {r.id for r in res.tables.reservation_flight.collect()}


def test_status_changes(feed):
    res = bookings.status_change_batch(feed, _out())
    assert [tuple(r) for r in res.result.collect()] == [(1001, 2, 152)]
    images, _ = bookings.apply_status_changes(feed)
    got = {r.reservation_id: tuple(r)[1:] for r in images.collect()}
    assert got == {3001: ("Confirmed", "Cancelled", 2), 3002: ("Cancelled", "Cancelled", 1)}


def test_request_batch_commits_one_snapshot(spark, feed):
    dest = _out()
    res = bookings.request_batch(feed, dest)
    summary = {(r.kind, r.accepted, r.reason): r.request_count for r in res.result.collect()}
    assert summary[("payment", True, None)] == 1
    assert summary[("cancel", True, None)] == 1
    assert summary[("status_change", True, None)] == 1
    assert summary[("status_change", False, "no_change")] == 2
    assert not any(k[0] == "unknown_kind" for k in summary)
    reopened = open_snapshot(spark, dest)
    assert {r.id for r in reopened.reservation_flight.collect()} >= {4001, 4002, 4003}
    assert feed.reservation.filter("id = 3003").first().status == "Pending"


def test_a_batch_reads_the_travellers_of_its_bookings_once(spark, feed):
    people = feed.reservation_passenger
    odd = people.limit(1).withColumn("id", F.lit(5999).cast("long")).withColumn("reservation_flight_id", F.lit(None).cast("long"))
    feed.replace_rows("reservation_passenger", people.unionByName(people).unionByName(odd))  # everyone twice, one without a leg
    try:
        named = feed.booking_request.select("reservation_id")
        stored = bookings._materialize(bookings.booking_travellers(feed, named), _out())
        assert stored.count() == stored.select("traveller_id").distinct().count() > 0
        for decide in (bookings.decide_payments, bookings.decide_cancellations):
            decided = decide(feed, None, stored)
            assert sorted(decided.collect(), key=str) == sorted(decide(feed).collect(), key=str)
            assert not any("reservation_passenger" in path for path in decided.inputFiles())
    finally:
        feed.replace_rows("reservation_passenger", people)
