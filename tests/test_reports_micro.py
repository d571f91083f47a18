"""Reports on the hand-checked micro data."""

from decimal import Decimal as D

from skyledger.operators import reports


def test_expected_revenue_rollup(micro):
    rows = reports.expected_revenue_rollup(micro).collect()
    assert len(rows) == 17
    level7 = {r.airline_id: r.expected_revenue for r in rows if r.grouping_level == 7}
    assert level7 == {11: D("94998.50"), 12: D("114498.00")}
    assert [r.expected_revenue for r in rows if r.grouping_level == 15] == [D("209496.50")]
    cabins = {(r.airline_id, r.cabin_name): r.expected_revenue for r in rows if r.grouping_level == 1}
    assert cabins[(11, "First Class")] == D("2999.90") and cabins[(12, "Business")] == D("26999.70")


def test_direct_flights_and_top_airline(micro):
    flights = [r.flight_id for r in reports.direct_flights(micro, "NYC", "LON", "2023-07-15", "2023-07-15").collect()]
    assert flights == [1001]
    top = reports.top_airline_on_route(micro, "NYC", "LON", "2023-07-01", "2023-07-31").collect()
    assert [(r.airline_name, r.booked_legs) for r in top] == [("Atlantic Air", 1)]


def test_flight_age_mix_keeps_empty_bands(micro):
    got = [tuple(r) for r in reports.flight_age_mix(micro, 11, "AF100", "2023-07-15").collect()]
    assert got == [("Infant", 0), ("Child", 1), ("Adult", 1), ("Senior", 0), ("All Categories", 2)]
    other = dict(tuple(r) for r in reports.flight_age_mix(micro, 12, "ST200", "2023-07-16").collect())
    assert other["Child"] == 0 and other["Adult"] == 1 and other["All Categories"] == 1


def test_revenue_by_age_category(micro):
    got = dict(tuple(r) for r in reports.revenue_by_age_category(micro).collect())
    assert got == {"Adult": D("390.00"), "Child": D("180.00"), "Infant": D("0.00"), "Senior": D("0.00")}


def test_discounted_fares_are_exact(micro):
    got = {r.flight_id: r.discounted_fare for r in reports.discounted_fares(micro).collect()}
    assert got == {1001: D("224.9925"), 1003: D("224.9925"), 1002: D("187.4925"), 1004: D("187.4925")}


def test_airline_statistics(micro):
    got = {r.airline_id: r for r in reports.airline_statistics(micro).collect()}
    a = got[11]
    assert a.flight_count == 2 and a.avg_duration_hours == 24.0
    assert round(a.avg_free_seat_ratio, 4) == 1.3333
    assert (a.avg_meal_price, a.max_meal_price, a.avg_fare, a.max_fare) == (
        D("27.5000"), D("30.00"), D("633.3233"), D("999.99"))
    assert round(got[12].avg_free_seat_ratio, 4) == 1.125


def test_duration_stats(micro):
    got = {r.arrival_city_code: tuple(r)[1:] for r in reports.duration_stats_by_destination(micro).collect()}
    assert got == {"LON": (720, 2160, 1680), "NYC": (720, 720, 720)}
    assert [tuple(r) for r in reports.duration_stats(micro, "XXX").collect()] == [(None, None, None)]


def test_passenger_journeys_and_meals(micro):
    legs = {(r.leg_id, r.number_of_passengers) for r in reports.passenger_journeys(micro, 101).collect()}
    assert legs == {(4001, 2), (4002, 1)}
    assert sorted(r.meal_id for r in reports.unordered_meals(micro).collect()) == [303, 304]
    assert reports.meal_schedule(micro, False).count() == 4


def test_unaccompanied_minors_and_trip_types(micro):
    got = reports.unaccompanied_minors(micro, "2023-07-15").collect()
    assert len(got) == 3 and all(r.order_count == 1 for r in got)
    assert got[0].grouping_level == 3
    assert reports.unaccompanied_minors(micro, "2023-07-16").count() == 0
    assert reports.passengers_by_trip_type(micro, "Thames Air", "2023-07-16", "Multi-City").count() == 0
    one_way = reports.passengers_by_trip_type(micro, "Thames Air", "2023-07-16", "One-Way").collect()
    assert [r.passenger_id for r in one_way] == [101]


def test_ancillary_revenue(micro):
    got = {(r.category_name, r.item_name): (r.order_count, r.revenue) for r in reports.ancillary_revenue(micro).collect()}
    assert got == {
        ("Adult", "Salad"): (1, D("30.00")), ("Adult", "Pasta"): (1, D("25.00")),
        ("Adult", "Unaccompanied Minor Service"): (1, D("11.50")), ("Adult", "Child care"): (1, D("10.50")),
        ("Child", "Pasta"): (1, D("25.00")), ("Child", "Child care"): (1, D("10.50")),
    }


def test_city_and_passport_reports(micro):
    assert sorted(r.id for r in reports.city_departures(micro, "New York", 2023).collect()) == [1001, 1003, 1004]
    counts = dict(tuple(r) for r in reports.airline_flight_counts(micro, 2023).collect())
    assert counts == {"Atlantic Air": 2, "Thames Air": 2}
    assert reports.passport_search(micro, "P1").count() == 0
    assert reports.passport_search(micro, "").count() == 2
    assert sorted(r.country for r in reports.countries_served(micro).collect()) == ["UK", "USA"]
