"""Set-based booking operations: payments, cancellations, rebookings, new legs
and status changes.

Each job takes a table of requests (the ``booking_request`` feed) and decides
all of them at once with joins and grouped aggregates; nothing loops over
requests on the driver.  Requests of one kind run in ``request_id`` order;
where an earlier request changes what a later one sees (paying or cancelling a
booking), the effect is computed per booking with an aggregate (the first
request that can succeed wins) instead of replaying the sequence.  A replayed
request (same ``request_id``) counts once; a refused request carries a
``reason`` and changes nothing.

A batch first writes its decisions, then derives every changed table from that
stored copy and commits a new snapshot (see :mod:`skyledger.sources.snapshot`), of which
only changed and new rows are written;
the input snapshot is never rewritten, and a lost executor recomputes the same
ids because every step is deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.timefn import add_years, boundaries_crossed
from skyledger.operators.changes import changed_rows, conform
from skyledger.operators.ids import assign_ids, next_id, next_ids
from skyledger.sources.snapshot import commit_snapshot, write_snapshot
from skyledger.sources.tables import Tables

PENDING, CONFIRMED, CANCELLED = "Pending", "Confirmed", "Cancelled"
NOT_ASSIGNED_SEAT = "Not Assigned"
REFUND_NOTICE_HOURS = 24


@dataclass
class BatchResult:
    """The per-request outcome of a batch and the snapshot it committed."""

    result: DataFrame
    tables: Tables


def requests_of_kind(t: Tables, kind: str, requests: DataFrame | None = None) -> DataFrame:
    """Requests of one kind, one row per request_id (a replay is an exact copy)."""
    r = t.booking_request if requests is None else requests
    return r.filter(F.col("kind") == kind).dropDuplicates(["request_id"])


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back: later steps depend on the stored rows only."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _leg_travellers(t: Tables, legs: DataFrame) -> DataFrame:
    """``legs`` with the travellers on them (traveller_id), exact copies once.  Copies are
    removed after the join, so only travellers on these legs are shuffled for it."""
    return (
        t.reservation_passenger.select("reservation_flight_id", F.col("id").alias("traveller_id"))
        .join(legs, "reservation_flight_id").dropDuplicates(["traveller_id"])
    )


def _booking_legs(t: Tables) -> DataFrame:
    return t.reservation_flight.select(
        F.col("id").alias("reservation_flight_id"), "reservation_id", "flight_id"
    ).filter(F.col("reservation_id").isNotNull())


def booking_travellers(t: Tables, bookings: DataFrame) -> DataFrame:
    """The travellers (traveller_id) on every leg of ``bookings`` (a reservation_id column),
    each once, with reservation_id and flight_id.

    A batch stores them once for the bookings its requests name: deciding and applying
    then read this small set instead of the leg and traveller tables again."""
    legs = _booking_legs(t).join(bookings.select("reservation_id").distinct(), "reservation_id", "left_semi")
    return _leg_travellers(t, legs)


def _stored_travellers(t: Tables, kind: str, requests: DataFrame | None, dest: str) -> DataFrame:
    named = (t.booking_request if requests is None else requests).filter(F.col("kind") == kind)
    return _materialize(booking_travellers(t, named), f"{dest}/_decisions/travellers")


# ------------------------------------------------------------------ payments

def decide_payments(t: Tables, requests: DataFrame | None = None, aboard: DataFrame | None = None) -> DataFrame:
    """Accept the first payment request of each booking that is exactly 'Pending'.
    ``aboard`` may give the bookings' travellers."""
    req = requests_of_kind(t, "payment", requests).select("request_id", "reservation_id", "amount", "requested_at")
    res = t.reservation.select(F.col("id").alias("reservation_id"), F.col("status").alias("_status"))
    first = req.filter(F.col("reservation_id").isNotNull()).groupBy("reservation_id").agg(
        F.min("request_id").alias("_first"))
    aboard = booking_travellers(t, req) if aboard is None else aboard
    tickets = aboard.groupBy("reservation_id").agg(F.count(F.lit(1)).alias("_travellers"))
    d = req.join(res, "reservation_id", "left").join(first, "reservation_id", "left").join(
        tickets, "reservation_id", "left")
    accepted = F.coalesce((F.col("_status") == PENDING) & (F.col("request_id") == F.col("_first")), F.lit(False))
    return d.select(
        "request_id", "reservation_id", accepted.alias("accepted"),
        F.when(~accepted, F.lit("not_pending")).alias("reason"),
        F.when(accepted, F.coalesce("_travellers", F.lit(0))).otherwise(0).cast("int").alias("tickets_issued"),
        "amount", "requested_at",
    )


def apply_payments(t: Tables, decided: DataFrame, aboard: DataFrame, staging: str) -> dict[str, DataFrame]:
    """Changed rows for accepted payments: new payments, Confirmed status, new tickets."""
    ok = decided.filter("accepted")
    last = next_ids(t.reservation, payment=F.col("payments.id"))["payment"]
    pays = assign_ids(ok, "request_id", last, "payment_id").select(
        "reservation_id",
        F.struct(F.col("payment_id").alias("id"), "amount", F.col("requested_at").alias("payment_date")).alias("_p"),
    )
    res = t.reservation.join(pays.withColumnRenamed("reservation_id", "id"), "id").withColumns(
        {"status": F.lit(CONFIRMED), "payments": F.concat("payments", F.array("_p"))}).select(*t.reservation.columns)
    return {"reservation": res, "reservation_passenger": issue_tickets(t, aboard.join(ok, "reservation_id", "left_semi"), staging)}


def issue_tickets(t: Tables, travellers: DataFrame, staging: str) -> DataFrame:
    """The rows of ``travellers`` (a traveller_id column), each with one new ticket (not
    checked in, seat not assigned).  New ticket ids follow every existing one.

    The travellers are stored in ``staging`` first, as numbering them reads them often."""
    travellers = _materialize(travellers.select("traveller_id"), staging)
    last_ticket = next_ids(t.reservation_passenger, ticket=F.col("tickets.id"))["ticket"]
    tickets = assign_ids(travellers, "traveller_id", last_ticket, "ticket_id").select(
        F.col("traveller_id").alias("id"),
        F.struct(F.col("ticket_id").alias("id"), F.lit(False).alias("check_in_status"),
                 F.lit(NOT_ASSIGNED_SEAT).alias("seat_number")).alias("_t"),
    )
    with_ticket = t.reservation_passenger.join(tickets, "id").withColumn("tickets", F.concat("tickets", F.array("_t")))
    return with_ticket.select(*t.reservation_passenger.columns)


PAYMENT_COLUMNS = ["request_id", "reservation_id", "accepted", "reason", "tickets_issued"]


def payment_batch(t: Tables, dest: str, requests: DataFrame | None = None) -> BatchResult:
    """Pay pending bookings, confirm them and issue a ticket to every traveller."""
    aboard = _stored_travellers(t, "payment", requests, dest)
    decided = _materialize(decide_payments(t, requests, aboard), f"{dest}/_decisions/payment")
    tables = write_snapshot(t, {}, dest, changed=apply_payments(t, decided, aboard, f"{dest}/_decisions/ticketed"))
    return BatchResult(decided.select(*PAYMENT_COLUMNS), tables)


# ------------------------------------------------------------------ cancellations

def decide_cancellations(t: Tables, requests: DataFrame | None = None, aboard: DataFrame | None = None) -> DataFrame:
    """Decide cancel requests in request_id order, per booking.

    Refusals, first that applies: ``no_flights`` (unknown booking, or no leg
    with a known flight), ``already_cancelled`` (stored status, or an earlier
    accepted request), ``no_payment`` (refund due but nothing paid).  A refund
    is due when 24 or more hour boundaries lie between the request and the
    earliest departure.  ``aboard`` may give the bookings' travellers.
    """
    req = requests_of_kind(t, "cancel", requests).select("request_id", "reservation_id", "requested_at")
    flights = t.flight.select(F.col("id").alias("flight_id"), "departure_date_time")
    named = req.select("reservation_id").distinct()
    # only the legs of bookings some request names are aggregated
    legs = _booking_legs(t).join(named, "reservation_id", "left_semi").join(flights, "flight_id")
    earliest = legs.groupBy("reservation_id").agg(F.min("departure_date_time").alias("earliest_departure"))
    aboard = booking_travellers(t, named) if aboard is None else aboard
    seats = aboard.join(flights, "flight_id", "left_semi").groupBy("reservation_id").agg(F.count(F.lit(1)).alias("_seats"))
    res = t.reservation.select(
        F.col("id").alias("reservation_id"), F.lit(True).alias("_known"), F.col("status").alias("_status"),
        F.col("reservation_made_by").alias("_booker"),
        F.array_max("payments")["amount"].alias("_last_payment"),
    )
    accounts = t.passenger.select(F.col("id").alias("_booker"), F.array_min("credit_accounts")["id"].alias("_account"))
    d = (
        req.join(res, "reservation_id", "left").join(earliest, "reservation_id", "left")
        .join(seats, "reservation_id", "left").join(accounts, "_booker", "left")
    )
    no_flights = F.col("_known").isNull() | F.col("earliest_departure").isNull()
    stored_cancelled = F.coalesce(F.col("_status") == CANCELLED, F.lit(False))
    due = F.coalesce(boundaries_crossed("HOUR", "requested_at", "earliest_departure") >= REFUND_NOTICE_HOURS, F.lit(False))
    no_payment = due & F.col("_last_payment").isNull()
    d = d.withColumn("_candidate", ~no_flights & ~stored_cancelled & ~no_payment).withColumn("_due", due)
    first = d.filter("_candidate").groupBy("reservation_id").agg(F.min("request_id").alias("_first"))
    d = d.join(first, "reservation_id", "left")
    accepted = F.coalesce(F.col("request_id") == F.col("_first"), F.lit(False))
    reason = (
        F.when(no_flights, "no_flights")
        .when(stored_cancelled | (F.col("request_id") > F.col("_first")), "already_cancelled")
        .when(~accepted, "no_payment")
    )
    refund = accepted & F.col("_due")
    return d.select(
        "request_id", "reservation_id", accepted.alias("accepted"), reason.alias("reason"),
        F.when(F.col("earliest_departure").isNotNull(), F.col("earliest_departure")).alias("earliest_departure"),
        F.when(refund, F.col("_last_payment")).cast("decimal(10,2)").alias("refund_amount"),
        F.when(refund, add_years("requested_at")).alias("refund_expiration"),
        F.when(refund, F.col("_account")).cast("long").alias("credited_account_id"),
        F.when(accepted, F.coalesce("_seats", F.lit(0))).otherwise(0).cast("int").alias("seats_released"),
        "requested_at", F.col("_booker").alias("booker_id"),
    )


def apply_cancellations(t: Tables, decided: DataFrame, aboard: DataFrame) -> dict[str, DataFrame]:
    """Changed rows: cancellations (and refunds) and Cancelled status on bookings,
    credit balances, and free seats on the flights of cancelled bookings."""
    ok = decided.filter("accepted")
    last = next_ids(
        t.reservation,
        cancellation=F.col("cancellations.id"),
        refund=F.flatten(F.transform("cancellations", lambda c: c["refunds"]["id"])),
    )
    # One numbering serves both: the k-th accepted request gets cancellation
    # last_cancellation + k and, when refunded, refund last_refund + k (unique, increasing).
    cancels = assign_ids(ok, "request_id", 0, "_rank").select(
        "*",
        (F.col("_rank") + last["cancellation"]).alias("cancellation_id"),
        F.when(F.col("refund_amount").isNotNull(), F.col("_rank") + last["refund"]).alias("refund_id"),
    )
    entries = cancels.select(
        F.col("reservation_id").alias("id"),
        F.struct(
            F.col("cancellation_id").alias("id"),
            F.col("requested_at").alias("cancellation_date"),
            F.when(F.col("refund_id").isNotNull(), F.array(F.struct(
                F.col("refund_id").alias("id"), F.col("booker_id").alias("passenger_id"),
                F.col("refund_amount").alias("amount"), F.col("refund_expiration").alias("expiration_date"),
            ))).otherwise(F.array().cast("array<struct<id:bigint,passenger_id:bigint,amount:decimal(10,2),expiration_date:date>>")).alias("refunds"),
        ).alias("_c"),
    )
    res = t.reservation.join(entries, "id").withColumns(
        {"status": F.lit(CANCELLED), "cancellations": F.concat("cancellations", F.array("_c"))}).select(*t.reservation.columns)
    pas = credit_refunds(t, ok.filter(F.col("credited_account_id").isNotNull()).select(
        F.col("credited_account_id").alias("account_id"), F.col("refund_amount").alias("amount")))
    flights = release_seats(t, aboard.join(ok, "reservation_id", "left_semi"))
    return {"reservation": res, "passenger": pas, "flight": flights}


def credit_refunds(t: Tables, refunds: DataFrame) -> DataFrame:
    """The passengers who get refunds (account_id, amount), with those credit balances raised.  Several refunds to one account add up; no account is opened."""
    credit = refunds.groupBy(F.col("account_id").alias("credited_account_id")).agg(F.sum("amount").alias("_amount"))
    credit_by_passenger = credit.join(
        t.credit_account.select(F.col("id").alias("credited_account_id"), "passenger_id"), "credited_account_id"
    ).groupBy("passenger_id").agg(F.map_from_entries(F.collect_list(F.struct("credited_account_id", "_amount"))).alias("_credit"))
    raised = lambda a: F.struct(
        a["id"].alias("id"), (a["balance"] + F.coalesce(F.try_element_at("_credit", a["id"]), F.lit(0))).cast("decimal(12,2)").alias("balance"))
    return t.passenger.join(credit_by_passenger.withColumnRenamed("passenger_id", "id"), "id").withColumn(
        "credit_accounts", F.transform("credit_accounts", raised)).select(*t.passenger.columns)


def _seats_by_flight(aboard: DataFrame) -> DataFrame:
    return aboard.groupBy("flight_id").agg(F.count(F.lit(1)).alias("seats_released"))


def seat_releases(t: Tables, bookings: DataFrame) -> DataFrame:
    """Per flight: distinct travellers on the legs of ``bookings`` (a reservation_id column)."""
    return _seats_by_flight(booking_travellers(t, bookings))


def release_seats(t: Tables, aboard: DataFrame) -> DataFrame:
    """The flights of the travellers ``aboard`` with their seats returned to the free ones
    (no cap at the aircraft's size; lap travellers count)."""
    rel = _seats_by_flight(aboard).withColumnRenamed("flight_id", "id")
    return t.flight.join(rel, "id").withColumn(
        "available_seats", (F.col("available_seats") + F.col("seats_released")).cast("int")).select(*t.flight.columns)


CANCELLATION_COLUMNS = [
    "request_id", "reservation_id", "accepted", "reason", "earliest_departure", "refund_amount",
    "refund_expiration", "credited_account_id", "seats_released",
]


def cancellation_batch(t: Tables, dest: str, requests: DataFrame | None = None) -> BatchResult:
    """Cancel bookings, release their seats, refund early cancellations to the booker."""
    aboard = _stored_travellers(t, "cancel", requests, dest)
    decided = _materialize(decide_cancellations(t, requests, aboard), f"{dest}/_decisions/cancel")
    tables = write_snapshot(t, {}, dest, changed=apply_cancellations(t, decided, aboard))
    return BatchResult(decided.select(*CANCELLATION_COLUMNS), tables)


# ------------------------------------------------------------------ rebookings and new legs

def check_rebookings(t: Tables, requests: DataFrame) -> DataFrame:
    """Route and date checks of rebook requests against the legs as stored.

    Stateless (joins with the static tables only), so it runs unchanged on a
    streaming DataFrame of requests.
    """
    req = requests.select("request_id", "reservation_flight_id", F.col("flight_id").alias("new_flight_id"))
    legs = t.reservation_flight.select(F.col("id").alias("reservation_flight_id"), F.col("flight_id").alias("old_flight_id"))
    f = t.flight.select("id", "departure_city_code", "arrival_city_code", "departure_date_time", "arrival_date_time")
    old = f.select(*[F.col(c).alias(f"old_{c}") for c in f.columns])
    new = f.select(*[F.col(c).alias(f"new_{c}") for c in f.columns])
    d = (
        req.join(legs, "reservation_flight_id", "left")
        .join(old, F.col("old_flight_id") == F.col("old_id"), "left")
        .join(new, F.col("new_flight_id") == F.col("new_id"), "left")
    )

    def differs(c: str) -> Column:
        return F.col(f"new_{c}").isNull() | ~F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}"))

    route = (
        F.col("old_id").isNull() | F.col("new_id").isNull()
        | differs("departure_city_code") | differs("arrival_city_code")
    )
    dates = (
        (F.abs(F.year("new_departure_date_time") - F.year("old_departure_date_time")) > 1)
        | (F.abs(F.year("new_arrival_date_time") - F.year("old_arrival_date_time")) > 1)
    )
    reason = F.when(route, "route").when(dates, "dates")
    return d.select(
        "request_id", "reservation_flight_id", "old_flight_id", "new_flight_id",
        reason.isNull().alias("accepted"), reason.alias("reason"),
    )


def rebooking_batch(t: Tables, dest: str, requests: DataFrame | None = None) -> BatchResult:
    """Move legs to other flights on the same route, at most a calendar year apart."""
    decided = _materialize(check_rebookings(t, requests_of_kind(t, "rebook", requests)), f"{dest}/_decisions/rebook")
    moves = decided.filter("accepted").groupBy("reservation_flight_id").agg(
        F.max_by("new_flight_id", "request_id").alias("_new_flight"))
    moved = t.reservation_flight.join(moves.withColumnRenamed("reservation_flight_id", "id"), "id").where("_new_flight <> flight_id")
    legs = moved.withColumn("flight_id", F.col("_new_flight")).select(*t.reservation_flight.columns)
    tables = write_snapshot(t, {}, dest, changed={"reservation_flight": legs})
    return BatchResult(decided, tables)


def check_new_legs(t: Tables, requests: DataFrame) -> DataFrame:
    """Party-size check of new-leg requests: the booking's declared party against
    the operating airline's cap.  Stateless, so it also runs on a stream."""
    req = requests.select("request_id", "reservation_id", "flight_id")
    res = t.reservation.select(F.col("id").alias("reservation_id"), F.lit(True).alias("_booking"), "number_of_passengers")
    f = t.flight.select(F.col("id").alias("flight_id"), F.lit(True).alias("_flight"), "aircraft_id")
    ac = t.aircraft.select(F.col("id").alias("aircraft_id"), "airline_id")
    al = t.airline.select(F.col("id").alias("airline_id"), F.col("max_passengers_per_booking").alias("_cap"))
    d = (
        req.join(res, "reservation_id", "left").join(f, "flight_id", "left")
        .join(ac, "aircraft_id", "left").join(al, "airline_id", "left")
    )
    unknown = F.col("_booking").isNull() | F.col("_flight").isNull()
    too_many = F.coalesce(F.col("number_of_passengers") > F.col("_cap"), F.lit(False))
    reason = F.when(unknown, "unknown_reference").when(too_many, "party_size")
    return d.select(
        "request_id", "reservation_id", "flight_id", F.col("airline_id").cast("long").alias("airline_id"),
        reason.isNull().alias("accepted"), reason.alias("reason"),
    )


def assign_leg_ids(t: Tables, decided: DataFrame) -> DataFrame:
    """New leg ids for accepted new-leg requests: above every existing leg id,
    consecutive, increasing with request_id."""
    ok = decided.filter("accepted").select("request_id", "reservation_id", "flight_id")
    return assign_ids(ok, "request_id", next_id(t.reservation_flight), "new_leg_id").select(
        "request_id", "new_leg_id", "reservation_id", "flight_id")


def new_leg_batch(t: Tables, dest: str, requests: DataFrame | None = None) -> tuple[BatchResult, DataFrame]:
    """Append the new legs that pass the party-size check; returns the per-request
    outcome and the ids given to the appended legs."""
    decided = _materialize(check_new_legs(t, requests_of_kind(t, "new_leg", requests)), f"{dest}/_decisions/new_leg")
    ids = _materialize(assign_leg_ids(t, decided), f"{dest}/_decisions/new_leg_ids")
    legs = conform("reservation_flight", ids.select(F.col("new_leg_id").alias("id"), "reservation_id", "flight_id"))
    tables = write_snapshot(t, {}, dest, added={"reservation_flight": legs})
    return BatchResult(decided, tables), ids


# ------------------------------------------------------------------ status changes

def cancelling_changes(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Status changes to exactly 'Cancelled' from anything else (NULL included),
    naming a known booking: request_id, reservation_id."""
    req = requests_of_kind(t, "status_change", requests)
    known = t.reservation.select(F.col("id").alias("reservation_id"))
    return req.filter(
        (F.col("new_status") == CANCELLED) & ~F.coalesce(F.col("old_status") == CANCELLED, F.lit(False))
    ).select("request_id", "reservation_id").join(known, "reservation_id", "left_semi")


def status_change_seats(t: Tables, requests: DataFrame | None = None, aboard: DataFrame | None = None) -> DataFrame:
    """Per flight: seats released by bookings newly cancelled through status changes,
    and the resulting free seats (no cap at the aircraft's size).  ``aboard`` may give
    those bookings' travellers."""
    rel = seat_releases(t, cancelling_changes(t, requests)) if aboard is None else _seats_by_flight(aboard)
    return rel.join(t.flight.select(F.col("id").alias("flight_id"), "available_seats"), "flight_id").select(
        "flight_id", F.col("seats_released").cast("int").alias("seats_released"),
        (F.col("available_seats") + F.col("seats_released")).cast("int").alias("new_available_seats"),
    )


def status_change_batch(t: Tables, dest: str, requests: DataFrame | None = None, aboard: DataFrame | None = None) -> BatchResult:
    """Release the seats of bookings whose status changes to Cancelled."""
    per_flight = _materialize(status_change_seats(t, requests, aboard), f"{dest}/_decisions/status_change")
    _, flights = changed_rows(t, "flight", per_flight.select(F.col("flight_id").alias("id"), F.col("new_available_seats").alias("available_seats")))
    tables = write_snapshot(t, {}, dest, changed={"flight": flights})
    return BatchResult(per_flight, tables)


def status_change_outcomes(t: Tables, requests: DataFrame, changes: DataFrame, aboard: DataFrame) -> DataFrame:
    """Per status-change request: accepted when it is the change that releases its
    booking's seats (the first of the cancelling ``changes`` naming the booking).
    ``aboard`` holds those bookings' travellers."""
    req = requests_of_kind(t, "status_change", requests).select("request_id")
    firsts = changes.groupBy("reservation_id").agg(F.min("request_id").alias("request_id"))
    with_seats = aboard.join(t.flight.select(F.col("id").alias("flight_id")), "flight_id", "left_semi").select("reservation_id").distinct()
    ok = firsts.join(with_seats, "reservation_id", "left_semi").select("request_id", F.lit(True).alias("_ok"))
    return req.join(ok, "request_id", "left").select(
        "request_id", F.coalesce("_ok", F.lit(False)).alias("accepted"),
        F.when(F.col("_ok").isNull(), F.lit("no_change")).alias("reason"),
    )


def apply_status_changes(t: Tables, requests: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Overwrite booking statuses from status-change requests (the highest request_id
    wins; old_status is not compared).  Returns the before/after images and the
    changed bookings."""
    req = requests_of_kind(t, "status_change", requests).filter(F.col("new_status").isNotNull())
    latest = req.groupBy(F.col("reservation_id").alias("id")).agg(
        F.max_by("new_status", "request_id").alias("status"),
        F.count(F.lit(1)).alias("changes_applied"),
    )
    images, res = changed_rows(t, "reservation", latest.select("id", "status"))
    out = images.join(latest.select("id", "changes_applied"), "id").select(
        F.col("id").alias("reservation_id"), "status_before", "status_after",
        F.col("changes_applied").cast("long").alias("changes_applied"))
    return out, res


def status_merge_batch(t: Tables, dest: str, requests: DataFrame | None = None) -> BatchResult:
    """Merge status changes into bookings and commit the changed bookings as a new snapshot."""
    images, res = apply_status_changes(t, requests)
    stored = _materialize(images, f"{dest}/_decisions/status_images")
    tables = write_snapshot(t, {}, dest, changed={"reservation": res})
    return BatchResult(stored, tables)


# ------------------------------------------------------------------ whole feed

KIND_ORDER = ["payment", "cancel", "rebook", "new_leg", "status_change"]


def request_batch(t: Tables, dest: str) -> BatchResult:
    """One delivery of the feed: payments, cancellations, rebookings, new legs and
    status changes, each on the snapshot the previous one wrote.  Only the final
    snapshot at ``dest`` is committed as the result; the steps live in staging
    folders below it."""
    feed = t.booking_request
    staged = f"{dest}/_steps"
    pay = payment_batch(t, f"{staged}/1-payment", feed)
    can = cancellation_batch(pay.tables, f"{staged}/2-cancel", feed)
    reb = rebooking_batch(can.tables, f"{staged}/3-rebook", feed)
    new, _ = new_leg_batch(reb.tables, f"{staged}/4-new_leg", feed)
    changes = _materialize(cancelling_changes(new.tables, feed), f"{staged}/cancelling_changes")
    aboard = _materialize(booking_travellers(new.tables, changes), f"{staged}/cancelled_travellers")
    sts = status_change_batch(new.tables, f"{staged}/5-status_change", feed, aboard)
    status_rows = status_change_outcomes(new.tables, feed, changes, aboard)
    outcomes = (
        pay.result.select(F.lit("payment").alias("kind"), "request_id", "accepted", "reason")
        .unionByName(can.result.select(F.lit("cancel").alias("kind"), "request_id", "accepted", "reason"))
        .unionByName(reb.result.select(F.lit("rebook").alias("kind"), "request_id", "accepted", "reason"))
        .unionByName(new.result.select(F.lit("new_leg").alias("kind"), "request_id", "accepted", "reason"))
        .unionByName(status_rows.select(F.lit("status_change").alias("kind"), "request_id", "accepted", "reason"))
    )
    summary = outcomes.groupBy("kind", "accepted", "reason").agg(F.count(F.lit(1)).alias("request_count"))
    stored = _materialize(summary, f"{dest}/_summary")
    final = commit_snapshot(t.spark, sts.tables, {}, dest)
    return BatchResult(stored, final)
