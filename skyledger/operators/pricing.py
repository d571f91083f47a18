"""Booking prices.

A booking costs, for each traveller on each leg, the leg airline's price for
the passenger's age band, its fare for the traveller's cabin, its price for
each service ordered and the price of each meal ordered, plus for each leg the
dearest extra-baggage allowance bought for it.

All bookings are priced in one pass, without per-booking loops or cross
products:

* each airline's price lists are folded into lookup maps (one row per airline,
  lowest entry id winning when an item is listed twice); that table has one
  row per airline, and every traveller row prices its own age
  band, cabin and service orders from it with map lookups and array
  higher-order functions - no explode, no extra shuffle (the table is
  broadcast after a row-count check, and shuffled like any other beyond it);
* meal orders are priced by meal id from the menu (a fixed-size table, joined
  map-side after exploding the orders in the same pass, the traveller's own
  parts riding on its first row);
* each leg prices its baggage orders from the same maps;
* traveller and leg rows are unioned and summed per booking in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.plans.views import broadcast_if_small, dealt, flight_operator, hot_keys, skew_safe_lookup, traveller_parts, travellers_by_leg
from skyledger.sources.tables import Tables

MONEY = "decimal(18,2)"
GROUP_MONEY = "decimal(28,2)"  # sums over many bookings
PARTS = ["age_total", "fare_total", "service_total", "meal_total", "baggage_total"]


def lowest_entry_map(entries: Column, item: str) -> Column:
    """Map item id -> price from one airline's price list, the lowest entry id
    winning when the list names an item twice (entries without an item are skipped).

    Built inside the airline row with array functions, so no shuffle is needed:
    the list is sorted by (item, entry id) and the first entry of each item kept.
    """
    keyed = F.transform(F.filter(entries, lambda e: e[item].isNotNull()),
                        lambda e: F.struct(e[item].alias("k"), e["id"].alias("id"), e["price"].alias("price")))
    ordered = F.array_sort(keyed)
    firsts = F.filter(ordered, lambda x, i: (i == 0) | (F.get(ordered, i - 1)["k"] != x["k"]))
    return F.map_from_entries(F.transform(firsts, lambda x: F.struct(x["k"], x["price"])))


def airline_price_maps(t: Tables) -> DataFrame:
    """One row per airline with its four lookup maps (age band, cabin, service, baggage option)."""
    return t.airline.select(
        F.col("id").alias("airline_id"),
        lowest_entry_map(F.col("age_prices"), "category_id").alias("category_id_prices"),
        lowest_entry_map(F.col("fares"), "class_id").alias("class_id_prices"),
        lowest_entry_map(F.col("services"), "service_id").alias("service_id_prices"),
        lowest_entry_map(F.transform("baggage_options", lambda b: b.withField("option_id", b["id"])), "option_id")
        .alias("option_id_prices"),
    )


def menu_prices(t: Tables) -> DataFrame:
    """meal id -> price, over every airline's menu (one price per id)."""
    return t.airline_meal.groupBy(F.col("id").alias("meal_id")).agg(
        F.min_by("price", "airline_id").alias("meal_price"))


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _missing(c: Column) -> Column:
    return F.when(c.isNull(), 1).otherwise(0)


def _legs(t: Tables) -> DataFrame:
    """Legs that belong to a booking, with their operating airline id (NULL if unknown)."""
    return (
        t.reservation_flight.filter(F.col("reservation_id").isNotNull())
        .select(F.col("id").alias("reservation_flight_id"), "reservation_id", "flight_id", "baggage")
        .join(flight_operator(t), "flight_id", "left")
    )


def price_parts(t: Tables, groups: DataFrame | None = None) -> DataFrame:
    """The five price parts and the unpriced count per booking that has legs.

    ``groups`` (reservation_flight_id and other columns) sums them over the legs that share
    the other columns instead; legs it lacks are left out before anything is priced."""
    maps = broadcast_if_small(airline_price_maps(t), rows_of=t.airline)  # one row per airline
    legs, by, money = _legs(t), ["reservation_id"], MONEY
    parts, leg = traveller_parts(t), "reservation_flight_id"
    band = t.passenger.select(F.col("id").alias("passenger_id"), F.col("age_category_id").alias("band_id"))
    trav = travellers_by_leg(t, "passenger_id", "class_id", "services", "meals", parts=parts).join(
        dealt(legs.select(leg, "reservation_id", "airline_id"), parts, leg), leg)
    if groups is not None:
        by, money = [c for c in groups.columns if c != leg], GROUP_MONEY
        groups = dealt(groups, parts, leg)
        trav, legs = trav.join(groups, leg), dealt(legs, parts, leg).join(groups, leg)
    # Fares and services are priced before the passengers are looked up, so their lists are not shuffled for it.
    svc = F.transform("services", lambda s: F.col("service_id_prices")[s["service_id"]])
    trav = trav.join(maps.select("airline_id", "class_id_prices", "service_id_prices"), "airline_id", "left").select(
        "id", "passenger_id", "airline_id", *by, F.col("meals.meal_id").alias("meal_ids"),
        F.col("class_id_prices")[F.col("class_id")].alias("fare"),
        F.aggregate(svc, _zero(), lambda acc, x: (acc + F.coalesce(x, _zero())).cast(MONEY)).alias("service"),
        F.size(F.filter(svc, lambda x: x.isNull())).alias("unpriced_services"),
    )
    # One placeholder passenger may hold a large share of all travellers.
    trav = skew_safe_lookup(trav, band, "passenger_id", hot_keys(t.reservation_passenger, "passenger_id"), "id", parts=parts)
    priced = trav.join(maps.select("airline_id", "category_id_prices"), "airline_id", "left").select(
        *by, "fare", "service", "unpriced_services",
        F.col("category_id_prices")[F.col("band_id")].alias("age"),
        F.posexplode_outer("meal_ids").alias("_pos", "meal_id"),
    )
    # One row per meal order (one row if none); the traveller's own parts ride on the first.
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    traveller_rows = priced.join(menu_prices(t), "meal_id", "left").select(
        *by,
        F.when(first, F.coalesce("age", _zero())).otherwise(_zero()).alias("age_total"),
        F.when(first, F.coalesce("fare", _zero())).otherwise(_zero()).alias("fare_total"),
        F.when(first, F.col("service")).otherwise(_zero()).alias("service_total"),
        F.coalesce("meal_price", _zero()).alias("meal_total"),
        _zero().alias("baggage_total"),
        (F.when(first, _missing(F.col("age")) + _missing(F.col("fare")) + F.col("unpriced_services")).otherwise(0)
         + F.when(F.col("_pos").isNotNull() & F.col("meal_price").isNull(), 1).otherwise(0)
         ).cast("long").alias("unpriced_items"),
    )

    bag = legs.join(maps.select("airline_id", "option_id_prices"), "airline_id", "left").select(
        *by,
        F.transform("baggage", lambda b: F.col("option_id_prices")[b["additional_baggage_id"]]).alias("bag"),
    )
    leg_rows = bag.select(
        *by,
        *[_zero().alias(p) for p in ["age_total", "fare_total", "service_total", "meal_total"]],
        F.coalesce(F.array_max("bag"), _zero()).cast(MONEY).alias("baggage_total"),
        F.size(F.filter("bag", lambda x: x.isNull())).cast("long").alias("unpriced_items"),
    )

    return (
        traveller_rows.unionByName(leg_rows)
        .groupBy(*by)
        .agg(*[F.sum(p).cast(money).alias(p) for p in PARTS],
             F.sum("unpriced_items").cast("long").alias("unpriced_items"))
    )


def reservation_prices(t: Tables) -> DataFrame:
    """Price of every booking: the five parts, their total and the number of items
    whose price could not be found (each adds 0).  Bookings without legs cost 0."""
    parts = price_parts(t)
    res = t.reservation.select(F.col("id").alias("reservation_id"))
    out = res.join(parts, "reservation_id", "left")
    cols = [F.coalesce(p, _zero()).cast(MONEY).alias(p) for p in PARTS]
    total = sum((F.coalesce(F.col(p), _zero()) for p in PARTS[1:]), F.coalesce(F.col(PARTS[0]), _zero()))
    return out.select(
        "reservation_id", *cols, total.cast(MONEY).alias("total_price"),
        F.coalesce("unpriced_items", F.lit(0)).cast("long").alias("unpriced_items"),
    )


def price_reconciliation(t: Tables) -> DataFrame:
    """Per booking: computed price against the sum of its payments.

    ``balance_due`` is negative when the booking is overpaid.  Payments are
    summed inside each booking row (they are stored as its nested list), so
    this needs no join beyond the one with the prices.
    """
    prices = reservation_prices(t).select("reservation_id", "total_price", "unpriced_items")
    res = t.reservation.select(
        F.col("id").alias("reservation_id"), "status",
        F.aggregate("payments", _zero(), lambda acc, p: (acc + F.coalesce(p["amount"], _zero())).cast(MONEY)).alias("paid_amount"),
    )
    return res.join(prices, "reservation_id", "left").select(
        "reservation_id", "status", "total_price",
        F.col("paid_amount").cast(MONEY).alias("paid_amount"),
        (F.col("total_price") - F.col("paid_amount")).cast(MONEY).alias("balance_due"),
        "unpriced_items",
    )


def reservation_prices_as_written(t: Tables) -> DataFrame:
    """Booking totals by the original single-booking pricing formula, to reconcile
    old totals against :func:`reservation_prices`.

    The original joins every bag, meal and service order of a traveller and
    then keeps one row per (traveller, service order).  Its effect is computed
    here directly, without building that product:

    * a traveller counts only if its leg has a baggage order of the leg's
      airline, its passenger has a band with an age price and its cabin has a
      fare at that airline (inner joins);
    * per traveller: the age price and the fare once each; the sum of its
      service orders' prices (NULL if none priced); the meal of its lowest
      meal-order id, charged once per kept row, i.e. once per service order
      (once if none); and the dearest baggage of the leg;
    * per leg: sum of those over its travellers, NULL if every traveller's
      service or meal part is NULL; per booking: sum of the non-NULL legs.

    Ties in the original are resolved by the lowest meal-order id, then the
    dearest baggage, then the lowest price-list entry id.  Returns
    reservation_id and total_price (NULL when no leg survives).
    """
    maps = broadcast_if_small(airline_price_maps(t), rows_of=t.airline)  # one row per airline
    known_airline = t.airline.select(F.col("id").alias("airline_id"))
    legs = _legs(t).join(known_airline, "airline_id").join(
        maps.select("airline_id", "option_id_prices"), "airline_id", "left"
    ).withColumn(
        "bag", F.array_max(F.transform("baggage", lambda b: F.col("option_id_prices")[b["additional_baggage_id"]]))
    ).filter(F.col("bag").isNotNull()).select("reservation_flight_id", "reservation_id", "airline_id", "bag")

    bands = t.age_category.select(F.col("id").alias("band_id"))
    cabins = t.cabin_class.select(F.col("id").alias("class_id"))
    pas = t.passenger.select(F.col("id").alias("passenger_id"), F.col("age_category_id").alias("band_id")).join(bands, "band_id")
    with_legs = travellers_by_leg(t, "passenger_id", "class_id", "services", "meals").join(legs, "reservation_flight_id")
    trav = (
        skew_safe_lookup(with_legs, pas, "passenger_id", hot_keys(t.reservation_passenger, "passenger_id"), "id", "inner")
        .join(cabins, "class_id")
        .join(maps.drop("option_id_prices"), "airline_id")
        .select(
            "reservation_id", "reservation_flight_id", "bag", "services",
            F.col("category_id_prices")[F.col("band_id")].alias("age"),
            F.col("class_id_prices")[F.col("class_id")].alias("fare"),
            F.transform("services", lambda s: F.col("service_id_prices")[s["service_id"]]).alias("svc"),
            F.array_min("meals")["meal_id"].alias("first_meal_id"),
        )
        .filter(F.col("age").isNotNull() & F.col("fare").isNotNull())
    )
    per_traveller = trav.join(menu_prices(t), trav["first_meal_id"] == F.col("meal_id"), "left").select(
        "reservation_id", "reservation_flight_id", "bag", "age", "fare",
        F.when(F.size(F.filter("svc", lambda x: x.isNotNull())) > 0,
               F.aggregate(F.filter("svc", lambda x: x.isNotNull()), _zero(), lambda a, x: (a + x).cast(MONEY))).alias("service"),
        (F.col("meal_price") * F.greatest(F.size("services"), F.lit(1))).alias("meal"),
    )
    per_leg = (
        per_traveller.repartition("reservation_id")
        .groupBy("reservation_id", "reservation_flight_id")
        .agg((F.sum("age") + F.sum("fare") + F.sum("service") + F.sum("meal") + F.max("bag")).alias("leg_total"))
    )
    per_booking = per_leg.groupBy("reservation_id").agg(F.sum("leg_total").cast(MONEY).alias("total_price"))
    res = t.reservation.select(F.col("id").alias("reservation_id"))
    return res.join(per_booking, "reservation_id", "left")
