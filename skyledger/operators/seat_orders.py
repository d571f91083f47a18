"""Taking seats for new bookings, first come, first served.

Whether an order fits depends on the orders before it, on every flight it needs.  All
flights are settled together in rounds.  An order is accepted once it fits even if every
earlier undecided order gets its seats, and refused once it cannot fit beside the earlier
orders that surely do.  The first undecided order is always settled, so the rounds end;
few are needed, as only orders competing for a flight's last seats stay open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.bookings import BatchResult
from skyledger.operators.deliveries import check_new_bookings
from skyledger.sources.snapshot import write_snapshot
from skyledger.sources.tables import Tables


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _before(seats: Column | str) -> Column:
    """Sum over the earlier orders on the same flight."""
    earlier = Window.partitionBy("flight_id").orderBy("order_id").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(seats).over(earlier), F.lit(0))


def settle_orders(needs: DataFrame, folder: str) -> DataFrame:
    """order_id and accepted for every order in ``needs`` (order_id, flight_id, need and the
    flight's free seats).  Each round is stored under ``folder``."""
    rows, rounds = needs.withColumn("sure", F.lit(False)), 0
    while True:
        judged = rows.withColumns({
            "fits": _before("need") + F.col("need") <= F.col("free"),
            "full": _before(F.when(F.col("sure"), F.col("need"))) + F.col("need") > F.col("free")})
        verdicts = judged.where("not sure").groupBy("order_id").agg(F.every("fits").alias("fits"), F.some("full").alias("full"))
        settled = _stored(verdicts.where("fits or full").select("order_id", F.col("fits").alias("accepted")), f"{folder}/settled/round={rounds}")
        left = rows.join(settled, "order_id", "left").where("coalesce(accepted, true)").withColumn("sure", F.col("sure") | F.col("accepted").isNotNull())
        # flights on which nothing is open any more need no further look
        contested = F.some(~F.col("sure")).over(Window.partitionBy("flight_id"))
        rows = _stored(left.withColumn("contested", contested).where("contested").select(*rows.columns), f"{folder}/open/round={rounds}")
        rounds += 1
        if rows.isEmpty():
            return needs.sparkSession.read.schema(settled.schema).parquet(f"{folder}/settled").select("order_id", "accepted")


def reserve_seats(t: Tables, dest: str) -> BatchResult:
    """Take the seats of new bookings from their flights, in order_id order.

    An order needs a seat per traveller on each of its flights and gets all of them or
    none.  Orders that cannot be entered at all are not served.  The flights with the
    seats left are written to a new snapshot at ``dest``."""
    served = _stored(check_new_bookings(t).where("accepted").select("order_id"), f"{dest}/_decisions/served")
    free = t.flight.select(F.col("id").alias("flight_id"), F.col("available_seats").cast("long").alias("free"))
    party = t.new_booking.select("order_id", F.size("travellers").cast("long").alias("party"), F.explode("legs.flight_id").alias("flight_id"))
    needs = party.where("party > 0 and flight_id is not null").join(served, "order_id", "left_semi").groupBy(
        "order_id", "flight_id").agg(F.sum("party").alias("need")).join(free, "flight_id")
    needs = _stored(needs.select("order_id", "flight_id", "need", "free"), f"{dest}/_decisions/needs")
    settled = settle_orders(needs, f"{dest}/_decisions")

    taken = F.when(F.col("accepted"), F.col("need")).otherwise(0)
    orders = needs.join(settled, "order_id").withColumn("full", ~F.col("accepted") & (_before(taken) + F.col("need") > F.col("free")))
    outcome = orders.groupBy("order_id").agg(
        F.first("accepted").alias("accepted"), F.sum(taken).alias("seats"), F.min(F.when(F.col("full"), F.col("flight_id"))).alias("full_flight_id"))
    result = served.join(outcome, "order_id", "left").select(
        "order_id", F.coalesce("accepted", F.lit(True)).alias("accepted"), F.coalesce("seats", F.lit(0)).cast("long").alias("seats_taken"), "full_flight_id")
    result = _stored(result, f"{dest}/_decisions/seats")
    used = orders.where("accepted").groupBy(F.col("flight_id").alias("id")).agg(F.sum("need").alias("used"))
    flights = t.flight.join(used, "id").withColumn("available_seats", (F.col("available_seats") - F.col("used")).cast("int"))
    return BatchResult(result, write_snapshot(t, {}, dest, changed={"flight": flights.select(*t.flight.columns)}))
