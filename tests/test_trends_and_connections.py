"""Hand-made flights and bookings with known connections, revenues and returning customers."""

import datetime as dt
import tempfile
from decimal import Decimal as D
from skyledger.operators.trends import customer_retention, route_performance
from skyledger.plans import views
from skyledger.sources.tables import load_tables
from tests.micro import TS, micro_rows, write_tables


def flight(number, origin, city, departs, arrives):
    return (number, 21, "AF1", origin, city, departs, arrives, 60, 9)


def opened(spark, **tables):
    return load_tables(spark, write_tables(spark, micro_rows() | tables, tempfile.mkdtemp(prefix="reports-")))


def journeys(df):
    return {(r.departure_city_code, r.arrival_city_code, r.departure_day.day): (r.first_flight_id, r.second_flight_id) for r in df.collect()}


def test_revenue_is_compared_with_the_same_month_a_year_before(spark):
    rows = micro_rows()
    later = [(1005, 21, "AF100", "NYC", "LON", TS(2024, 7, 1, 8), TS(2024, 7, 1, 20), 720, 150), (1006, None, "X", "NYC", None, TS(2024, 7, 1), TS(2024, 7, 2), 1, 1)]
    t = opened(spark, flight=rows["flight"] + later)
    found = {(r.departure_city_code, r.month): tuple(r)[3:] for r in route_performance(t).collect()}
    # the two travellers of booking 3001; booking 3002 is cancelled
    assert found == {
        ("NYC", dt.date(2023, 7, 1)): (3, 500, 2, D("1142.48"), None),
        ("LON", dt.date(2023, 7, 1)): (1, 200, 0, D("0.00"), None),
        ("NYC", dt.date(2024, 7, 1)): (1, 150, 0, D("0.00"), D("1142.48")),
    }


def test_customers_return_by_calendar_month(spark):
    booked = [(101, TS(2025, 1, 31, 23)), (101, TS(2025, 2, 1)), (101, TS(2025, 2, 9)), (102, TS(2025, 1, 2)), (102, TS(2026, 1, 2)), (1, TS(2024, 1, 1)), (None, TS(2024, 1, 1))]
    t = opened(spark, reservation=[(i, when, "Cancelled", None, who, 1, [], []) for i, (who, when) in enumerate(booked)])
    january = dt.date(2025, 1, 1)
    assert {tuple(r) for r in customer_retention(t, placeholder=1).collect()} == {(january, 0, 2), (january, 1, 1), (january, 12, 1)}


def test_travellers_are_dealt_by_their_number(spark, monkeypatch):
    rows = micro_rows()
    traveller, booked_leg = rows["reservation_passenger"][0], rows["reservation_flight"][0]
    rows["reservation_passenger"] += [traveller, (5900, None, *traveller[2:]), (5901, traveller[1], None, *traveller[3:])]
    t = opened(spark, reservation_passenger=rows["reservation_passenger"], reservation_flight=[*rows["reservation_flight"], booked_leg])
    whole = sorted(map(tuple, route_performance(t).collect()), key=str)
    # A repeated traveller counts once, one without a leg not at all; a repeated leg brings its travellers twice.
    assert max(r[5] for r in whole) == 6
    monkeypatch.setattr(views, "TRAVELLERS_PER_PART", 1)
    parts = views.traveller_parts(t)
    assert parts == 1 + len(rows["reservation_passenger"])
    assert views.travellers_by_leg(t, parts=parts).rdd.getNumPartitions() == parts
    assert sorted(map(tuple, route_performance(t).collect()), key=str) == whole
