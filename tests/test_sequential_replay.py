"""Set-based payment and cancellation decisions against a sequential replay of the requests.

The replay handles one request at a time in request_id order, keeping each
booking's status as it goes, exactly as a booking desk would; the batch decides
all requests at once.  Bookings and requests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.operators import bookings
from skyledger.sources.tables import load_tables
from tests.micro import TS, micro_rows, request, write_tables

BOOKINGS = [3001, 3002, 3005, 3006, 9999]


def _rows():
    rows = micro_rows()
    rows["reservation"] += [
        (3005, TS(2023, 7, 1, 9), "Pending", "One-Way", 102, 1, [], []),                       # unpaid
        (3006, TS(2023, 7, 1, 9), "Confirmed", "One-Way", None, 1,
         [(7003, D("80.00"), TS(2023, 7, 1, 9)), (7004, D("95.00"), TS(2023, 7, 2, 9))], []),  # two payments
    ]
    rows["reservation_flight"] += [(4003, 3005, 1003, []), (4004, 3006, 1004, []), (4005, 3006, 1003, [])]
    return rows


def replay(rows, reqs):
    flights = {f[0]: f for f in rows["flight"]}
    status = {r[0]: r[2] for r in rows["reservation"]}
    payments = {r[0]: r[6] for r in rows["reservation"]}
    out = {}
    for req in sorted({r[0]: r for r in reqs}.values()):
        rid, booking, at = req[0], req[2], req[8]
        deps = [flights[leg[2]][5] for leg in rows["reservation_flight"] if leg[1] == booking and leg[2] in flights]
        if booking not in status or not deps:
            out[rid] = (False, "no_flights", None)
            continue
        if status[booking] == "Cancelled":
            out[rid] = (False, "already_cancelled", None)
            continue
        earliest = min(deps)
        hours = (earliest.replace(minute=0, second=0, microsecond=0)
                 - at.replace(minute=0, second=0, microsecond=0)).total_seconds() // 3600
        due = hours >= 24
        paid = sorted(payments[booking])
        if due and not paid:
            out[rid] = (False, "no_payment", None)
            continue
        status[booking] = "Cancelled"
        out[rid] = (True, None, paid[-1][1] if due else None)
    return out


request_list = st.lists(
    st.tuples(st.sampled_from(BOOKINGS), st.integers(min_value=-30, max_value=60), st.sampled_from([0, 1, 59])),
    min_size=1, max_size=8)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(picks=request_list)
def test_batch_decisions_equal_sequential_replay(spark, picks):
    rows = _rows()
    reqs = []
    for i, (booking, hours_before, minute) in enumerate(picks):
        # hours before the booking's first departure (or before 07-17 08:00 for unknown bookings)
        base = {3001: TS(2023, 7, 15, 8), 3002: TS(2023, 7, 16, 9), 3005: TS(2023, 7, 17, 8),
                3006: TS(2023, 7, 17, 8)}.get(booking, TS(2023, 7, 17, 8))
        at = base - dt.timedelta(hours=hours_before) + dt.timedelta(minutes=minute)
        reqs.append(request(100 + 7 * i, "cancel", booking, requested_at=at))
    reqs.append(reqs[0])  # a replayed request
    rows["booking_request"] = reqs
    t = load_tables(spark, write_tables(spark, rows, tempfile.mkdtemp(prefix="cancel-")))
    got = {r.request_id: (r.accepted, r.reason, r.refund_amount) for r in bookings.decide_cancellations(t).collect()}
    assert got == replay(rows, reqs)


def replay_payments(rows, reqs):
    status = {r[0]: r[2] for r in rows["reservation"]}
    out = {}
    for req in sorted({r[0]: r for r in reqs}.values()):
        rid, booking = req[0], req[2]
        if status.get(booking) == "Pending":
            status[booking] = "Confirmed"
            out[rid] = (True, None)
        else:
            out[rid] = (False, "not_pending")
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(picks=st.lists(st.sampled_from([3001, 3002, 3005, 9999, None]), min_size=1, max_size=8))
def test_payment_decisions_equal_sequential_replay(spark, picks):
    rows = _rows()
    reqs = [request(200 + 3 * i, "payment", booking, amount=D("10.00")) for i, booking in enumerate(picks)]
    rows["booking_request"] = reqs
    t = load_tables(spark, write_tables(spark, rows, tempfile.mkdtemp(prefix="pay-")))
    got = {r.request_id: (r.accepted, r.reason) for r in bookings.decide_payments(t).collect()}
    assert got == replay_payments(rows, reqs)
