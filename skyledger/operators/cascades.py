"""Referential actions as bulk jobs: cascading deletes, set-null clearing,
restricted deletes and cascading key updates.

The booking schema declares, per foreign key, what deleting (or re-keying) the
parent does to the child: cascade (C), set NULL (N) or restrict (R).  Parquet
enforces none of it, so these jobs compute the effect of a whole set of
requests at once.  Doomed rows are found table by table in topological order
with semi joins, each carrying the requested root key it descends from, so a
restriction can be traced back to the requests it blocks.  Child lists stored
inside a parent row (an airline's price lists, a traveller's orders, a
booking's refunds) are edited in place with array functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import new_run_dir
from skyledger.sources.snapshot import write_snapshot
from skyledger.sources.tables import Tables

# Row-level cascading keys between stored tables: (child, column, parent).
CASCADE_EDGES: list[tuple[str, str, str]] = [
    ("aircraft", "airline_id", "airline"),
    ("flight", "aircraft_id", "aircraft"),
    ("reservation_flight", "reservation_id", "reservation"),
    ("reservation_flight", "flight_id", "flight"),
    ("reservation_passenger", "reservation_flight_id", "reservation_flight"),
    ("reservation_passenger", "passenger_id", "passenger"),
    ("reservation_passenger", "class_id", "cabin_class"),
]
# Tables in an order where every parent comes before its children.
TOPOLOGICAL_ORDER = [
    "airline", "city_code", "age_category", "cabin_class", "service", "passenger", "aircraft", "flight",
    "reservation", "reservation_flight", "reservation_passenger",
]
DELETABLE = set(TOPOLOGICAL_ORDER)


def _key(table: str) -> str:
    return "code" if table == "city_code" else "id"


def _kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored once in the shared work folder, for use by several later steps."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def doomed_rows(t: Tables, requests: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per table, the rows that deleting all ``requests`` together removes.

    ``requests`` maps table names to the requested keys (one column ``key``).  A row has
    ``id`` (its key) and the request it descends from: ``root_table`` and ``root``, the
    key as text; a row below several requests appears once for each."""
    unknown = set(requests) - DELETABLE
    if unknown:
        raise ValueError(f"cannot delete from {', '.join(sorted(unknown))}")
    doomed: dict[str, DataFrame] = {}
    for name in TOPOLOGICAL_ORDER:
        parts = []
        if name in requests:
            asked = requests[name].select(F.col("key").alias("id")).distinct()
            known = t.raw(name).select(F.col(_key(name)).alias("id")).join(asked, "id", "left_semi")
            parts.append(known.select("id", F.lit(name).alias("root_table"), F.col("id").cast("string").alias("root")))
        for child, column, parent in CASCADE_EDGES:
            if child == name and parent in doomed:
                above = doomed[parent].withColumnRenamed("id", "_p")
                parts.append(t.raw(name).select("id", F.col(column).alias("_p")).join(above, "_p").drop("_p"))
        if parts:
            doomed[name] = _kept(reduce(DataFrame.unionByName, parts).distinct(), f"doomed-{name}")
    return doomed


def blocked_deletes(t: Tables, requests: dict[str, DataFrame]) -> DataFrame:
    """Requested keys whose delete a restricting key forbids, as in :func:`_blocked_once`.

    Rows below a blocked key survive and may hold back others, so the check is repeated
    over the keys left until it blocks none."""
    return _settled(t, requests)[1]


def _settled(t: Tables, requests: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """What the requests that may be carried out together remove, and all blocked requests."""
    allowed, blocked = {name: keys.select("key").distinct() for name, keys in requests.items()}, []
    while True:
        doomed = doomed_rows(t, allowed)
        found = _kept(_blocked_once(t, doomed), "blocked")
        blocked.append(found)
        names = [r.table_name for r in found.select("table_name").distinct().collect()]
        if not names:
            return doomed, reduce(DataFrame.unionByName, blocked)
        for name in names:
            held = found.where(F.col("table_name") == name).select(F.col("key").alias("_b")).distinct()
            allowed[name] = _kept(allowed[name].join(held, F.col("key").cast("string") == F.col("_b"), "left_anti"), "allowed")


def _blocked_once(t: Tables, doomed: dict[str, DataFrame]) -> DataFrame:
    """Requests blocked if all ``doomed`` rows were to go.

    A delete is blocked when a row outside the whole deletion would be left pointing at a
    removed row through a restricting key: a flight at a removed city, a booking by a
    removed passenger, a removed airline's baggage option, or a surviving traveller's
    order of a removed airline's meal.  A person can thus go together with all bookings
    they made.  Columns: table_name, key, blocked_by (the restricting reference).
    """
    blocks: list[DataFrame] = []

    def survivors(name: str) -> DataFrame:
        rows = t.raw(name)
        if name in doomed:
            rows = rows.join(doomed[name].select(F.col("id").alias(_key(name))).distinct(), _key(name), "left_anti")
        return rows

    def block(rows: DataFrame, column: str, refs: DataFrame, restriction: str) -> None:
        held = rows.join(refs, column, "left_semi").select("root_table", "root").distinct()
        blocks.append(held.select(F.col("root_table").alias("table_name"), F.col("root").alias("key"), F.lit(restriction).alias("blocked_by")))

    if "city_code" in doomed:
        for column in ("departure_city_code", "arrival_city_code"):
            block(doomed["city_code"], "id", survivors("flight").select(F.col(column).alias("id")).distinct(), f"flight.{column}")
    if "passenger" in doomed:
        refs = survivors("reservation").select(F.col("reservation_made_by").alias("id")).distinct()
        block(doomed["passenger"], "id", refs, "reservation.reservation_made_by")
    if "airline" in doomed:
        block(doomed["airline"], "id", t.airline.filter(F.size("baggage_options") > 0).select("id"), "additional_checked_baggage.airline_id")
        meals = t.airline_meal.select(F.col("id").alias("meal_id"), F.col("airline_id").alias("id")).join(doomed["airline"], "id")
        ordered = survivors("reservation_passenger").select(F.explode("meals.meal_id").alias("meal_id")).distinct()
        block(meals, "meal_id", ordered, "reservation_meal.meal_id")
    if not blocks:
        return t.spark.createDataFrame([], "table_name string, key string, blocked_by string")
    return reduce(DataFrame.unionByName, blocks).distinct()


def _drop_elements_by_join(df: DataFrame, list_col: str, field: str, removed: DataFrame) -> DataFrame:
    """Remove list elements whose ``field`` is a removed key.

    The list is exploded with its position, matched against the removed keys
    with an anti join, and rebuilt per row, so the removed set may be of any size.
    """
    key = "id"
    cols = df.columns
    kept = (
        df.select(F.col(key).alias("_row"), F.posexplode(list_col).alias("_pos", "_e"))
        .join(removed.select(F.col("id").alias("_gone")), F.col("_e")[field] == F.col("_gone"), "left_anti")
        .groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("_pos", "_e"))).alias("_kept"))
    )
    empty = F.filter(F.col(list_col), lambda e: F.lit(False))
    return df.join(kept, df[key] == kept["_row"], "left").select(
        *[F.coalesce(F.transform("_kept", lambda s: s["_e"]), empty).alias(c) if c == list_col else df[c] for c in cols]
    )


def cascade_delete(t: Tables, requests: dict[str, DataFrame], dest: str) -> tuple[DataFrame, Tables]:
    """Delete the requested keys of any tables, all at once, with everything that cascades
    from them, skipping requests that a restricting key blocks.

    ``requests`` maps table names to keys (one column ``key``).  Set-null references to
    removed passengers and age bands are cleared, and
    list entries naming a removed cabin, service or age band are dropped.
    Returns per table the number of rows removed, and the new snapshot.
    """
    doomed, _ = _settled(t, requests)
    changed: dict[str, DataFrame] = {}
    removed, removed_counts = {}, []
    for name, rows in doomed.items():
        ids = removed[name] = rows.select(F.col("id").alias(_key(name))).distinct()
        removed_counts.append(
            t.raw(name).join(ids, _key(name), "left_semi").agg(F.count(F.lit(1)).alias("rows_removed"))
            .select(F.lit(name).alias("table_name"), "rows_removed"))

    def current(name: str) -> DataFrame:
        """The table's rows so far; only tables with changes beside the deletions get here."""
        rows = changed.get(name, t.raw(name))
        return rows.join(removed.pop(name), _key(name), "left_anti") if name in removed else rows

    gone = {name: rows.select("id").distinct() for name, rows in doomed.items()}
    if "cabin_class" in gone:
        changed["airline"] = _drop_elements_by_join(current("airline"), "fares", "class_id", gone["cabin_class"])
    if "service" in gone:
        changed["airline"] = _drop_elements_by_join(current("airline"), "services", "service_id", gone["service"])
        changed["reservation_passenger"] = _drop_elements_by_join(
            current("reservation_passenger"), "services", "service_id", gone["service"])
    if "age_category" in gone:
        changed["airline"] = _drop_elements_by_join(current("airline"), "age_prices", "category_id", gone["age_category"])
    if "age_category" in gone or "passenger" in gone:
        bands = gone.get("age_category", t.spark.createDataFrame([], "id bigint"))
        people = gone.get("passenger", t.spark.createDataFrame([], "id bigint"))
        pas, res = _nullified_tables(t, current("passenger"), current("reservation"), bands, people)
        changed["passenger"], changed["reservation"] = pas, res
    tables = write_snapshot(t, changed, dest, removed=removed)
    return reduce(DataFrame.unionByName, removed_counts), tables


# ---------------------------------------------------------------- set NULL

def _nullified_tables(t: Tables, passenger: DataFrame, reservation: DataFrame, bands: DataFrame,
                      people: DataFrame) -> tuple[DataFrame, DataFrame]:
    band_ids = bands.select(F.col("id").alias("_band"), F.lit(True).alias("_gone_band")).distinct()
    pas = passenger.join(band_ids, F.col("age_category_id") == F.col("_band"), "left").select(
        *[F.when(F.col("_gone_band").isNull(), F.col(c)).alias(c) if c == "age_category_id" else F.col(c)
          for c in passenger.columns]
    )
    refunds = (
        reservation.select(F.col("id").alias("_res"), F.posexplode("cancellations").alias("_ci", "_c"))
        .select("_res", "_ci", F.posexplode("_c.refunds").alias("_ri", "_r"))
        .join(people.select(F.col("id").alias("_pid")), F.col("_r.passenger_id") == F.col("_pid"), "left_semi")
        .groupBy("_res").agg(F.collect_set(F.struct("_ci", "_ri")).alias("_hits"))
    )
    res = reservation.join(refunds, reservation["id"] == refunds["_res"], "left").select(
        *[F.when(F.col("_hits").isNull(), F.col(c)).otherwise(
            F.transform(c, lambda cancel, ci: cancel.withField("refunds", F.transform(
                cancel["refunds"], lambda r, ri: F.when(
                    F.array_contains(F.col("_hits"), F.struct(ci.cast("int").alias("_ci"), ri.cast("int").alias("_ri"))),
                    r.withField("passenger_id", F.lit(None).cast("long"))).otherwise(r))))
        ).alias(c) if c == "cancellations" else reservation[c] for c in reservation.columns]
    )
    return pas, res


def nullify_references(t: Tables, deleted_bands: DataFrame, deleted_passengers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clear set-null references to deleted age bands and deleted passengers.

    ``deleted_bands`` and ``deleted_passengers`` hold one column ``id``.  Returns
    one row per cleared reference (table_name, column_name, key, old_value) and
    the rewritten passenger and reservation tables.  A deleted passenger's own
    row is not reported.
    """
    bands = deleted_bands.select("id").distinct()
    people = deleted_passengers.select("id").distinct()
    pas_changes = (
        t.passenger.select("id", "age_category_id")
        .join(people, "id", "left_anti")
        .join(bands.select(F.col("id").alias("age_category_id")), "age_category_id")
        .select(F.lit("passenger").alias("table_name"), F.lit("age_category_id").alias("column_name"),
                F.col("id").alias("key"), F.col("age_category_id").alias("old_value"))
    )
    refund_changes = (
        t.cancellation_refund.join(people.select(F.col("id").alias("passenger_id")), "passenger_id")
        .select(F.lit("cancellation_refund").alias("table_name"), F.lit("passenger_id").alias("column_name"),
                F.col("id").alias("key"), F.col("passenger_id").alias("old_value"))
    )
    pas, res = _nullified_tables(t, t.passenger, t.reservation, bands, people)
    return pas_changes.unionByName(refund_changes), pas, res


# ---------------------------------------------------------------- key updates

# References that follow a key update (C and N keys), per parent: (child, column).
UPDATE_FOLLOWERS: dict[str, list[tuple[str, str]]] = {
    "airline": [("aircraft", "airline_id")],
    "aircraft": [("flight", "aircraft_id")],
    "reservation": [("reservation_flight", "reservation_id")],
    "flight": [("reservation_flight", "flight_id")],
    "reservation_flight": [("reservation_passenger", "reservation_flight_id")],
    "passenger": [("reservation_passenger", "passenger_id")],
    "cabin_class": [("reservation_passenger", "class_id")],
    "age_category": [("passenger", "age_category_id")],
}
# Restricting references per parent: (child, column); an update of a referenced key is refused.
UPDATE_RESTRICTORS: dict[str, list[tuple[str, str]]] = {
    "city_code": [("flight", "departure_city_code"), ("flight", "arrival_city_code")],
    "passenger": [("reservation", "reservation_made_by")],
}


# References held inside nested lists that follow a key update: parent -> (table, list, field).
NESTED_FOLLOWERS: dict[str, list[tuple[str, str, str]]] = {
    "service": [("airline", "services", "service_id"), ("reservation_passenger", "services", "service_id")],
    "cabin_class": [("airline", "fares", "class_id")],
    "age_category": [("airline", "age_prices", "category_id")],
}


def _rewrite_list_field(df: DataFrame, list_col: str, field: str, ok: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rewrite ``field`` of the elements of ``list_col`` through ``ok`` (old_key, new_key).

    Only rows holding an old key are matched; each gets a small map of its own
    old -> new keys (no larger than its list) and its list is rewritten with it.
    Returns the rewritten table and the number of elements changed.
    """
    hits = df.select(F.col("id").alias("_row"), F.explode(list_col).alias("_e")).join(
        ok, F.col("_e")[field] == F.col("old_key"))
    maps = hits.groupBy("_row").agg(F.map_from_entries(F.collect_set(F.struct("old_key", "new_key"))).alias("_m"))
    joined = df.join(maps, df["id"] == maps["_row"], "left")
    out = joined.select(*[
        F.when(F.col("_m").isNull(), F.col(c)).otherwise(F.transform(
            c, lambda e: e.withField(field, F.coalesce(F.col("_m")[e[field]], e[field])))).alias(c)
        if c == list_col else df[c] for c in df.columns
    ])
    return out, hits.agg(F.count(F.lit(1)).alias("values_rewritten"))


def _rewrite_refund_passengers(reservation: DataFrame, ok: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rewrite the passenger ids of refunds (two lists deep) through ``ok``."""
    hits = (
        reservation.select(F.col("id").alias("_row"), F.explode("cancellations.refunds").alias("_rs"))
        .select("_row", F.explode("_rs").alias("_r"))
        .join(ok, F.col("_r.passenger_id") == F.col("old_key"))
    )
    maps = hits.groupBy("_row").agg(F.map_from_entries(F.collect_set(F.struct("old_key", "new_key"))).alias("_m"))
    joined = reservation.join(maps, reservation["id"] == maps["_row"], "left")
    out = joined.select(*[
        F.when(F.col("_m").isNull(), F.col(c)).otherwise(F.transform(c, lambda cancel: cancel.withField(
            "refunds", F.transform(cancel["refunds"], lambda r: r.withField(
                "passenger_id", F.coalesce(F.col("_m")[r["passenger_id"]], r["passenger_id"])))))).alias(c)
        if c == "cancellations" else reservation[c] for c in reservation.columns
    ])
    return out, hits.agg(F.count(F.lit(1)).alias("values_rewritten"))


def cascade_key_update(t: Tables, table: str, mapping: DataFrame, dest: str) -> tuple[DataFrame, Tables]:
    """Rewrite keys of ``table`` (``mapping``: old_key, new_key) in the table and in
    every row referencing them through a cascading or set-null key.

    A mapping is refused when a restricting key references the old key (a baggage
    option its airline's), when the new key is NULL, already exists or is given to
    two rows, or when one key is to become several.  References held inside nested lists follow
    too: price-list entries and service orders naming a re-keyed service,
    cabin or band, and refunds to a re-keyed passenger.  Returns per (table, column) the number of
    values rewritten, with refused mappings reported as table_name 'refused',
    and the new snapshot.
    """
    key = _key(table)
    parent = t.raw(table)
    m = _kept(mapping.select("old_key", "new_key").distinct(), "key-changes")
    shared = m.groupBy("new_key").count().where("count > 1").select("new_key")
    torn = m.groupBy("old_key").count().where("count > 1").select("old_key")
    refused_parts = [m.join(parent.select(F.col(key).alias("new_key")), "new_key", "left_semi"), m.join(shared, "new_key", "left_semi"),
                     m.where("new_key is null").select("new_key", "old_key"), m.join(torn, "old_key", "left_semi")]
    if table == "airline":
        with_bags = parent.where(F.size("baggage_options") > 0).select(F.col("id").alias("old_key"))
        refused_parts.append(m.join(with_bags, "old_key", "left_semi"))
    for child, column in UPDATE_RESTRICTORS.get(table, []):
        refs = t.raw(child).select(F.col(column).alias("old_key")).distinct()
        refused_parts.append(m.join(refs, "old_key", "left_semi"))
    refused = _kept(reduce(DataFrame.unionByName, refused_parts).select("old_key").distinct(), "refused-keys")
    ok = _kept(m.join(refused, "old_key", "left_anti"), "new-keys")

    def rewrite(df: DataFrame, column: str) -> DataFrame:
        joined = df.join(ok.withColumnRenamed("old_key", "_old"), F.col(column) == F.col("_old"), "left")
        return joined.select(*[F.coalesce("new_key", column).alias(c) if c == column else df[c] for c in df.columns])

    changed = {table: rewrite(parent, key)}
    counts = [parent.join(ok.select(F.col("old_key").alias(key)), key, "left_semi").agg(
        F.count(F.lit(1)).alias("values_rewritten")).select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "values_rewritten")]
    for child, column in UPDATE_FOLLOWERS.get(table, []):
        base = changed.get(child, t.raw(child))
        changed[child] = rewrite(base, column)
        counts.append(t.raw(child).join(ok.select(F.col("old_key").alias(column)), column, "left_semi").agg(
            F.count(F.lit(1)).alias("values_rewritten")).select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "values_rewritten"))
    for child, list_col, field in NESTED_FOLLOWERS.get(table, []):
        changed[child], n = _rewrite_list_field(changed.get(child, t.raw(child)), list_col, field, ok)
        counts.append(n.select(F.lit(child).alias("table_name"), F.lit(f"{list_col}.{field}").alias("column_name"),
                               "values_rewritten"))
    if table == "passenger":
        changed["reservation"], n = _rewrite_refund_passengers(changed.get("reservation", t.raw("reservation")), ok)
        counts.append(n.select(F.lit("reservation").alias("table_name"),
                               F.lit("cancellations.refunds.passenger_id").alias("column_name"), "values_rewritten"))
    refused_rows = refused.agg(F.count(F.lit(1)).alias("values_rewritten")).select(
        F.lit("refused").alias("table_name"), F.lit(key).alias("column_name"), "values_rewritten")
    tables = write_snapshot(t, changed, dest)
    return reduce(DataFrame.unionByName, counts + [refused_rows]), tables


def latest_key_changes(changes: DataFrame) -> DataFrame:
    """(old_key, new_key) from delivered changes of passenger ids.  Of several changes of one
    person the one with the highest change_id counts, even if its new id is NULL."""
    newest = F.max(F.struct("change_id", "new_passenger_id")).alias("c")
    return changes.groupBy(F.col("passenger_id").alias("old_key")).agg(newest).select("old_key", F.col("c.new_passenger_id").alias("new_key"))


def requested_deletes(requests: DataFrame) -> dict[str, DataFrame]:
    """Delivered delete requests as keys per table; a request names one row of one table."""
    named = ["airline", "aircraft", "flight", "passenger", "reservation"]
    return {n: requests.select(F.col(f"{n}_id").alias("key")).where("key is not null").distinct() for n in named}
