"""The original report formulas, kept to reconcile old figures, on the micro data."""

import tempfile
from decimal import Decimal as D

from skyledger.operators import reports
from skyledger.sources.tables import load_tables
from tests.micro import micro_rows, write_tables


def test_direct_flights_as_written_joins_aircraft_id_to_airline(micro):
    assert reports.direct_flights(micro, "NYC", "LON", "2023-07-15", "2023-07-15", as_written=True).count() == 0
    assert reports.direct_flights(micro, "NYC", "LON", "2023-07-15", "2023-07-15").count() == 1


def test_top_airline_as_written_stops_at_last_midnight(micro):
    got = reports.top_airline_on_route(micro, "NYC", "LON", "2023-07-01", "2023-07-15", as_written=True).collect()
    assert got == []
    got = reports.top_airline_on_route(micro, "NYC", "LON", "2023-07-01", "2023-07-15").collect()
    assert [tuple(r) for r in got] == [("Atlantic Air", 1)]


def test_age_mix_as_written_drops_bands_booked_elsewhere(micro):
    got = dict(tuple(r) for r in reports.flight_age_mix(micro, 12, "ST200", "2023-07-16", as_written=True).collect())
    assert got == {"Adult": 1, "Infant": 0, "Senior": 0, "All Categories": 1}


def test_airline_statistics_as_written_hours(micro):
    got = {r.airline_id: r.avg_duration_hours for r in reports.airline_statistics(micro, as_written=True).collect()}
    assert got == {11: 34560.0, 12: 34560.0}


def test_unaccompanied_minors_as_written_matches_passenger_to_traveller_id(spark):
    rows = micro_rows()
    trav = list(rows["reservation_passenger"][0])
    trav[0] = 101  # the traveller shares its id with passenger 101
    rows["reservation_passenger"][0] = tuple(trav)
    t = load_tables(spark, write_tables(spark, rows, tempfile.mkdtemp(prefix="ids-")))
    written = reports.unaccompanied_minors(t, "2023-07-16", as_written=True).collect()
    assert len(written) == 3 and all(r.order_count == 1 for r in written)
    assert reports.unaccompanied_minors(t, "2023-07-16").count() == 0


def test_ancillary_revenue_as_written_counts_every_seller(micro):
    got = {(r.category_name, r.item_name): (r.order_count, r.revenue)
           for r in reports.ancillary_revenue(micro, as_written=True).collect()}
    assert got[("Adult", "Unaccompanied Minor Service")] == (2, D("19.00"))
    assert got[("Adult", "Child care")] == (2, D("20.00"))
    assert got[("Adult", "Salad")] == (1, D("30.00"))
