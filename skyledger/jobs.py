"""Runnable jobs: each takes a Spark session and the folder of a booking export
(or snapshot) and returns the job's result as a DataFrame.

These are the entry points a scheduler calls.  They open the tables, supply
the job's standing arguments and, for jobs that write, pick a fresh output
folder under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import audits, bookings, cascades, changes, connections, constrained_load as loading, deliveries, estimates, feed_entry, layout, pricing, recommendations, reports, seat_orders, seating, service_desk, trends
from skyledger.session import new_run_dir
from skyledger.sources import ingest
from skyledger.sources.bucketed import store_by_leg
from skyledger.sources.snapshot import write_snapshot
from skyledger.sources.tables import load_tables
from skyledger.streaming import feeds, flight_changes, request_outcomes

# Standing arguments of the scheduled reports.
HUB = "HVX"
HUB_CITY = "Markacy"
ROUTE_DEST = "JRH"
SEASON_FIRST_DAY = "2025-01-01"
SEASON_LAST_DAY = "2026-12-31"
CURRENT_YEAR = 2026
REPORT_DAY = "2026-04-14"
MANIFEST_AIRLINE = 1
AGE_MIX_AIRLINE = 34
AGE_MIX_FLIGHT_NUMBER = "BI103"
AGE_MIX_DAY = "2026-12-20"
MINORS_DAY = "2025-10-10"
TRIP_AIRLINE = "Zanven Air Express"
TRIP_BOOKED_ON = "2026-04-15"
PLACEHOLDER_PASSENGER = 1
PASSPORT_PREFIX = "HN0"
REFRESH_CUTOFF = "2026-12-01"
TRAVELLERS_PER_BUCKET = 1_000_000


def direct_flights(spark: SparkSession, root: str) -> DataFrame:
    """Direct flights on the hub route over the season, with airline, by departure time."""
    return reports.direct_flights(load_tables(spark, root), HUB, ROUTE_DEST, SEASON_FIRST_DAY, SEASON_LAST_DAY)


def expected_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sold-out revenue per aircraft and cabin, rolled up over airline, aircraft code and cabin."""
    return reports.expected_revenue_rollup(load_tables(spark, root))


def airline_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every traveller on the manifest airline's flights, with name, flight number and booking status."""
    return reports.airline_manifest(load_tables(spark, root), MANIFEST_AIRLINE)


def top_airline_on_route(spark: SparkSession, root: str) -> DataFrame:
    """The airline with the most booked legs on the hub route over the season."""
    return reports.top_airline_on_route(load_tables(spark, root), HUB, ROUTE_DEST, SEASON_FIRST_DAY, SEASON_LAST_DAY)


def flight_age_mix(spark: SparkSession, root: str) -> DataFrame:
    """Travellers per age band on one airline's flight number on one day, with a total."""
    return reports.flight_age_mix(load_tables(spark, root), AGE_MIX_AIRLINE, AGE_MIX_FLIGHT_NUMBER, AGE_MIX_DAY)


def revenue_by_age_category(spark: SparkSession, root: str) -> DataFrame:
    """Age-price revenue per band, summed over all travellers."""
    return reports.revenue_by_age_category(load_tables(spark, root))


def discounted_fares(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's First Class fare and the fare after a 25% discount."""
    return reports.discounted_fares(load_tables(spark, root))


def flights_by_duration(spark: SparkSession, root: str) -> DataFrame:
    """Flights into the hub, shortest first."""
    return reports.flights_by_duration(load_tables(spark, root), HUB)


def flight_meals(spark: SparkSession, root: str) -> DataFrame:
    """Each flight with its airline's non-vegetarian meals."""
    return reports.flight_meals(load_tables(spark, root), False)


def countries_served(spark: SparkSession, root: str) -> DataFrame:
    """Distinct countries of the city list."""
    return reports.countries_served(load_tables(spark, root))


def daily_flight_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One day's flights counted per airline, date and flight number, with subtotals."""
    return reports.daily_flight_rollup(load_tables(spark, root), REPORT_DAY)


def airline_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per airline: flights, mean hours, free-seat ratio, meal and fare statistics."""
    return reports.airline_statistics(load_tables(spark, root))


def duration_stats_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and truncated mean minutes per arrival city."""
    return reports.duration_stats_by_destination(load_tables(spark, root))


def duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and truncated mean minutes of flights into the hub."""
    return reports.duration_stats(load_tables(spark, root), HUB)


def passenger_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Every leg travelled by the group placeholder passenger."""
    return reports.passenger_journeys(load_tables(spark, root), PLACEHOLDER_PASSENGER)


def unordered_meals(spark: SparkSession, root: str) -> DataFrame:
    """Menu meals that no traveller ordered."""
    return reports.unordered_meals(load_tables(spark, root))


def passengers_by_trip_type(spark: SparkSession, root: str) -> DataFrame:
    """Multi-city travellers of one airline booked on one day, with contact details."""
    return reports.passengers_by_trip_type(load_tables(spark, root), TRIP_AIRLINE, TRIP_BOOKED_ON, "Multi-City")


def unaccompanied_minors(spark: SparkSession, root: str) -> DataFrame:
    """Unaccompanied-minor service orders on one departure day, rolled up."""
    return reports.unaccompanied_minors(load_tables(spark, root), MINORS_DAY)


def ancillary_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Meal and service order counts and revenue per age band and item."""
    return reports.ancillary_revenue(load_tables(spark, root))


def city_departures(spark: SparkSession, root: str) -> DataFrame:
    """The current year's departures from the hub city, with the city's columns."""
    return reports.city_departures(load_tables(spark, root), HUB_CITY, CURRENT_YEAR)


def airline_flight_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flights per airline name departing in the current year."""
    return reports.airline_flight_counts(load_tables(spark, root), CURRENT_YEAR)


def passport_search(spark: SparkSession, root: str) -> DataFrame:
    """Passengers whose passport starts with the search prefix."""
    return reports.passport_search(load_tables(spark, root), PASSPORT_PREFIX)


def meal_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's schedule with its airline's non-vegetarian meal types."""
    return reports.meal_schedule(load_tables(spark, root), False)


def flight_load_factor(spark: SparkSession, root: str) -> DataFrame:
    """Per flight: travellers on live bookings, seated travellers, seats and load factor."""
    return reports.flight_load_factor(load_tables(spark, root))


def cabin_load_factor(spark: SparkSession, root: str) -> DataFrame:
    """Per flight and cabin: seated travellers on live bookings against the cabin's seats."""
    return reports.cabin_load_factor(load_tables(spark, root))


# ---------------------------------------------------------------- audits

def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL keys in every table and nested list."""
    return audits.audit_primary_keys(load_tables(spark, root))


def audit_unique_passports(spark: SparkSession, root: str) -> DataFrame:
    """Passengers sharing a passport number."""
    return audits.audit_unique_passports(load_tables(spark, root))


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in required columns."""
    return audits.audit_not_null(load_tables(spark, root))


def audit_value_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Strings and decimals beyond their declared sizes."""
    return audits.audit_value_sizes(load_tables(spark, root))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References to rows that do not exist."""
    return audits.audit_foreign_keys(load_tables(spark, root))


def audit_flight_timing(spark: SparkSession, root: str) -> DataFrame:
    """Flights whose times and duration disagree or whose duration is out of range."""
    return audits.audit_flight_timing(load_tables(spark, root))


def audit_meal_types(spark: SparkSession, root: str) -> DataFrame:
    """Menu meals with a type outside the allowed four."""
    return audits.audit_meal_types(load_tables(spark, root))


def audit_travel_types(spark: SparkSession, root: str) -> DataFrame:
    """Travellers whose travel type is neither in lap nor in seat."""
    return audits.audit_travel_types(load_tables(spark, root))


def audit_free_seats(spark: SparkSession, root: str) -> DataFrame:
    """Flights with negative free seats."""
    return audits.audit_free_seats(load_tables(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """All nine audits written as one violation table."""
    return audits.write_integrity_audit(load_tables(spark, root), new_run_dir(spark, "integrity_audit"))


def constrained_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every row that breaks no constraint, quarantine the others; the rejected keys."""
    return loading.constrained_load(load_tables(spark, root), new_run_dir(spark, "constrained_load"))


# ---------------------------------------------------------------- pricing

def reservation_prices(spark: SparkSession, root: str) -> DataFrame:
    """The price of every booking, in five parts, with unpriced items counted."""
    return pricing.reservation_prices(load_tables(spark, root))


def reservation_prices_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Booking totals by the original single-booking formula."""
    return pricing.reservation_prices_as_written(load_tables(spark, root))


def price_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each booking's price against the amounts paid."""
    return pricing.price_reconciliation(load_tables(spark, root))


# ---------------------------------------------------------------- booking operations

def payment_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply the feed's payment requests and commit a new snapshot."""
    return bookings.payment_batch(load_tables(spark, root), new_run_dir(spark, "payment_batch")).result


def cancellation_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply the feed's cancellation requests and commit a new snapshot."""
    return bookings.cancellation_batch(load_tables(spark, root), new_run_dir(spark, "cancellation_batch")).result


def rebooking_batch(spark: SparkSession, root: str) -> DataFrame:
    """Check and apply the feed's rebooking requests in a new snapshot."""
    return bookings.rebooking_batch(load_tables(spark, root), new_run_dir(spark, "rebooking_batch")).result


def new_leg_batch(spark: SparkSession, root: str) -> DataFrame:
    """Check and append the feed's new-leg requests in a new snapshot."""
    outcome, _ = bookings.new_leg_batch(load_tables(spark, root), new_run_dir(spark, "new_leg_batch"))
    return outcome.result


def assign_leg_ids(spark: SparkSession, root: str) -> DataFrame:
    """The ids given to the legs appended from the feed's new-leg requests."""
    _, ids = bookings.new_leg_batch(load_tables(spark, root), new_run_dir(spark, "assign_leg_ids"))
    return ids


def status_change_batch(spark: SparkSession, root: str) -> DataFrame:
    """Release the seats of bookings cancelled by the feed's status changes."""
    return bookings.status_change_batch(load_tables(spark, root), new_run_dir(spark, "status_change_batch")).result


def apply_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed's status changes into bookings; before and after images."""
    return bookings.status_merge_batch(load_tables(spark, root), new_run_dir(spark, "apply_status_changes")).result


def request_batch(spark: SparkSession, root: str) -> DataFrame:
    """Process the whole feed in order and commit one snapshot; outcome counts per kind."""
    return bookings.request_batch(load_tables(spark, root), new_run_dir(spark, "request_batch")).result


# ---------------------------------------------------------------- recommendations

def store_request_changes(spark: SparkSession, root: str) -> DataFrame:
    """Process one delivery of the request feed by storing only what it adds and changes;
    the rows added and changed per table."""
    t = load_tables(spark, root)
    return changes.row_changes(t, bookings.request_batch(t, new_run_dir(spark, "request_changes")).tables)


def new_booking_batch(spark: SparkSession, root: str) -> DataFrame:
    """Enter delivered bookings with their legs and travellers; the outcome per order."""
    return deliveries.new_booking_batch(load_tables(spark, root), new_run_dir(spark, "new_booking_batch")).result


def flight_change_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply delivered schedule changes to flights and stored counts; this year's flights per airline."""
    t, dest = load_tables(spark, root), new_run_dir(spark, "flight_change_batch")
    counts = f"{new_run_dir(spark, 'flight_counts')}/summary"
    layout.materialize_flight_counts(t, counts)
    update = deliveries.flight_change_batch(t, counts, dest)
    return layout.flight_counts_for_year(spark, update.counts_path, CURRENT_YEAR)


def withdrawn_flight_rebooking(spark: SparkSession, root: str) -> DataFrame:
    """Where the passengers of flights withdrawn by the delivered changes may fly instead."""
    return deliveries.withdrawn_flight_rebooking(load_tables(spark, root))


def assign_seats(spark: SparkSession, root: str) -> DataFrame:
    """Give tickets without a seat those left in their cabin; the outcome per ticket."""
    return seating.assign_seats(load_tables(spark, root), new_run_dir(spark, "assign_seats")).result


def recommend_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Five new destinations for every traveller, from people with the same past ones."""
    return recommendations.recommend_destinations(load_tables(spark, root))


# ---------------------------------------------------------------- layout and derived tables

def partition_flights(spark: SparkSession, root: str) -> DataFrame:
    """Write flights partitioned by departure year; flights per year."""
    t = load_tables(spark, root)
    return layout.partition_flights(t, f"{new_run_dir(spark, 'flight_by_year')}/flight", CURRENT_YEAR)


def partitioned_city_departures(spark: SparkSession, root: str) -> DataFrame:
    """The hub city's current-year departures read from its year partition only."""
    t = load_tables(spark, root)
    path = f"{new_run_dir(spark, 'flight_by_year')}/flight"
    layout.partition_flights(t, path, CURRENT_YEAR)
    return layout.partitioned_city_departures(t, path, HUB_CITY, CURRENT_YEAR)


def materialize_flight_counts(spark: SparkSession, root: str) -> DataFrame:
    """Store flights per airline and departure year as a summary table."""
    t = load_tables(spark, root)
    return layout.materialize_flight_counts(t, f"{new_run_dir(spark, 'flight_counts')}/summary")


def refresh_flight_counts(spark: SparkSession, root: str) -> DataFrame:
    """Summary of flights before the December 2026 schedule load, refreshed with
    the flights departing from then on and with the flights withdrawn for
    negative free seats.  The result is stored as the summary's next version."""
    t, first = load_tables(spark, root), f"{new_run_dir(spark, 'flight_counts')}/summary"
    cut = F.lit(REFRESH_CUTOFF).cast("timestamp_ntz")
    old = t.flight.filter(F.col("departure_date_time") < cut)
    inserted = t.flight.filter(F.col("departure_date_time") >= cut)
    deleted = t.flight.filter(F.col("available_seats") < 0)
    stored = layout.materialize_flight_counts(t, first, old)
    refreshed = layout.refresh_flight_counts(t, stored, inserted, deleted, previous_aircraft=layout.counted_aircraft(spark, first))
    return layout.store_flight_counts(t, refreshed, f"{new_run_dir(spark, 'flight_counts')}/summary")


def stored_flight_counts(spark: SparkSession, root: str) -> DataFrame:
    """This year's flights per airline name, read from the stored summary."""
    path = f"{new_run_dir(spark, 'flight_counts')}/summary"
    layout.materialize_flight_counts(load_tables(spark, root), path)
    return layout.flight_counts_for_year(spark, path, CURRENT_YEAR)


def clustered_passport_search(spark: SparkSession, root: str) -> DataFrame:
    """Passport-prefix search over a passenger copy sorted by passport."""
    t = load_tables(spark, root)
    path = layout.cluster_passengers(t, f"{new_run_dir(spark, 'passenger_by_passport')}/passenger")
    return layout.clustered_passport_search(spark, path, PASSPORT_PREFIX)


def denormalize_flights(spark: SparkSession, root: str) -> DataFrame:
    """Write flights with their aircraft's airline id copied on."""
    t = load_tables(spark, root)
    return layout.write_denormalized_flights(t, f"{new_run_dir(spark, 'flight_wide')}/flight")


def denormalized_meal_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The meal schedule answered from the denormalised flights."""
    t = load_tables(spark, root)
    flights = layout.write_denormalized_flights(t, f"{new_run_dir(spark, 'flight_wide')}/flight")
    return layout.denormalized_meal_schedule(t, flights, False)


def denormalized_travellers(spark: SparkSession, root: str) -> DataFrame:
    """Write one wide row per traveller with leg, booking, flight and airline."""
    t = load_tables(spark, root)
    return layout.write_denormalized_travellers(t, f"{new_run_dir(spark, 'traveller_wide')}/traveller")


# ---------------------------------------------------------------- network and customers

def fastest_connections(spark: SparkSession, root: str) -> DataFrame:
    """The journey that arrives first between every pair of cities, per day, with up to 24 hours to change."""
    return connections.fastest_connections(load_tables(spark, root))


def route_performance(spark: SparkSession, root: str) -> DataFrame:
    """Flights, seats, travellers and revenue per route and month against a year before."""
    return trends.route_performance(load_tables(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers book again in the months after their first booking."""
    return trends.customer_retention(load_tables(spark, root), PLACEHOLDER_PASSENGER)


def reserve_seats(spark: SparkSession, root: str) -> DataFrame:
    """Take the seats of new bookings from their flights, first come, first served."""
    return seat_orders.reserve_seats(load_tables(spark, root), new_run_dir(spark, "reserve_seats")).result


def bucketed_reservation_prices(spark: SparkSession, root: str) -> DataFrame:
    """Store travellers together with their legs and price every booking from that copy."""
    t = load_tables(spark, root)
    buckets = 8 + t.reservation_passenger.count() // TRAVELLERS_PER_BUCKET
    return pricing.reservation_prices(store_by_leg(t, new_run_dir(spark, "travellers_by_leg"), buckets))


# ---------------------------------------------------------------- estimates and ingest

def approx_duration_quantiles_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile minutes per arrival city."""
    return estimates.approx_duration_quantiles_by_destination(load_tables(spark, root))


def approx_distinct_travellers_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct persons flown per operating airline."""
    return estimates.approx_distinct_travellers_by_airline(load_tables(spark, root))


def ingest_booking_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the 29 tables of the normalised layout; rows written per table."""
    return ingest.ingest_booking_tables(spark, root, new_run_dir(spark, "normalised"))


# ---------------------------------------------------------------- streams

def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    run = new_run_dir(spark, label)
    return f"{run}/out", f"{run}/checkpoint"


def request_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the request feed as a stream into per-kind request tables."""
    out, ckpt = _stream_dirs(spark, "request_feed")
    feed = feeds.read_stream(spark, root, "booking_request", file_glob="booking_request.parquet")
    feeds.request_feed_stream(feed, out, ckpt)
    return feeds.read_ingested(spark, out)


def flight_change_stream(spark: SparkSession, root: str) -> DataFrame:
    """Follow the delivered schedule changes as a stream; flights per airline and year."""
    t = load_tables(spark, root)
    out, ckpt = _stream_dirs(spark, "flight_changes")
    changes = feeds.read_stream(spark, root, "flight_change", file_glob="flight_change.parquet")
    flight_changes.flight_change_stream(t, changes, out, ckpt)
    return flight_changes.followed_counts(t, out)


def request_outcome_stream(spark: SparkSession, root: str) -> DataFrame:
    """Decide the whole request feed as it arrives and enter what was accepted; one row per request."""
    t = load_tables(spark, root)
    out, ckpt = _stream_dirs(spark, "request_outcomes")
    feed = feeds.read_stream(spark, root, "booking_request", file_glob="booking_request.parquet")
    request_outcomes.request_outcome_stream(t, feed, out, ckpt)
    outcomes = request_outcomes.decided_requests(t, out)
    feed_entry.enter_outcomes(t, outcomes, t.booking_request, new_run_dir(spark, "feed_entry"))
    return outcomes.select("request_id", "kind", "accepted", "reason", "refund_amount", "seats_released")


def booking_check_stream(spark: SparkSession, root: str) -> DataFrame:
    """Check rebooking and new-leg requests as they arrive on the feed."""
    out, ckpt = _stream_dirs(spark, "booking_checks")
    feed = feeds.read_stream(spark, root, "booking_request", file_glob="booking_request.parquet")
    feeds.booking_check_stream(load_tables(spark, root), feed, out, ckpt)
    return spark.read.parquet(out)


def seat_release_stream(spark: SparkSession, root: str) -> DataFrame:
    """Release seats of bookings cancelled by status changes as they arrive."""
    t = load_tables(spark, root)
    out, ckpt = _stream_dirs(spark, "seat_releases")
    feed = feeds.read_stream(spark, root, "booking_request", file_glob="booking_request.parquet")
    feeds.seat_release_stream(t, feed, out, ckpt)
    return feeds.released_seats(t, out)


def flight_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep flights per airline and year current from a stream of flights."""
    out, ckpt = _stream_dirs(spark, "flight_count_stream")
    flights = feeds.read_stream(spark, root, "flight", file_glob="flight.parquet")
    feeds.flight_count_stream(load_tables(spark, root), flights, out, ckpt)
    return feeds.current_flight_counts(spark, out)


# ---------------------------------------------------------------- customer service

def flight_catering_list(spark: SparkSession, root: str) -> DataFrame:
    """How many of each meal to load on every flight."""
    return service_desk.flight_catering_list(load_tables(spark, root))


def booking_state_audit(spark: SparkSession, root: str) -> DataFrame:
    """Bookings whose status disagrees with their payments, tickets or cancellations."""
    return service_desk.booking_state_audit(load_tables(spark, root))


def reservation_details(spark: SparkSession, root: str) -> DataFrame:
    """Writes the customer-service record of every booking."""
    path = f"{new_run_dir(spark, 'reservation_details')}/details"
    service_desk.reservation_details(load_tables(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- referential actions

def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Carry out the delivered delete requests together; rows removed per table."""
    t = load_tables(spark, root)
    removed, _ = cascades.cascade_delete(t, cascades.requested_deletes(t.delete_request), new_run_dir(spark, "cascade_delete"))
    return removed


def blocked_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Which of the delivered delete requests cannot be carried out, and what holds each back."""
    t = load_tables(spark, root)
    return cascades.blocked_deletes(t, cascades.requested_deletes(t.delete_request))


def nullify_references(spark: SparkSession, root: str) -> DataFrame:
    """Clear references to a withdrawn Infant band (id 1)."""
    t = load_tables(spark, root)
    bands = t.age_category.filter(F.col("id") == 1).select("id")
    people = t.passenger.filter(F.lit(False)).select("id")
    changes, pas, res = cascades.nullify_references(t, bands, people)
    dest = new_run_dir(spark, "nullify_references")
    write_snapshot(t, {"passenger": pas, "reservation": res}, dest)
    return changes


def cascade_key_update(spark: SparkSession, root: str) -> DataFrame:
    """Give people the ids delivered for them, wherever they are referred to; bookers are refused."""
    t = load_tables(spark, root)
    mapping = cascades.latest_key_changes(t.passenger_key_change)
    counts, _ = cascades.cascade_key_update(t, "passenger", mapping, new_run_dir(spark, "cascade_key_update"))
    return counts
