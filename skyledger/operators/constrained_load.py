"""Loading an export so that the loaded tables break no constraint.

Every row is judged before it is loaded.  It is rejected for its own sake when it breaks
a rule of its table (required values, sizes, timing, allowed types, free seats, a NULL
key), when differing rows share its key, or when an accepted passenger with a lower id
has its passport number.  It is rejected for its parent's sake when the row it is nested
in, or one it refers to, is missing or rejected itself.  References form no cycle, so the
tables are judged from parents to children and a rejection reaches every level below it.

Equal repeated rows load once.  Tables whose parents are settled are judged and written
at the same time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.audits import FOREIGN_KEY_PROBES, ROW_RULES
from skyledger.schema import BOOKING_TABLES, CHILDREN, PRIMARY_KEYS, flat_columns
from skyledger.sources.tables import Tables

OWN, PARENT = "own", "parent"
BROKEN = "_breaks_a_rule"
#: Tables judged and written at the same time.
CONCURRENT_TABLES = 4
#: Keys that one task counts to find repeated ones.
KEYS_PER_TASK = 500_000


def references() -> dict[str, list[tuple[str, str]]]:
    """Per table the columns that refer to another table, and that table; of a nested list
    the row that holds it comes first."""
    out: dict[str, list[tuple[str, str]]] = {name: [] for name in BOOKING_TABLES}
    out |= {c.name: [(c.parent_key, c.parent)] for c in CHILDREN}
    for table, column, parent, _ in FOREIGN_KEY_PROBES:
        out[table].append((column, parent))
    return out


def loading_order(refs: dict[str, list[tuple[str, str]]]) -> list[list[str]]:
    """The tables in steps; each refers only to tables of earlier steps."""
    steps, placed = [], set()
    while len(placed) < len(refs):
        step = [t for t, r in refs.items() if t not in placed and all(parent in placed for _, parent in r)]
        if not step:
            raise ValueError("the references form a cycle")
        steps.append(step)
        placed.update(step)
    return steps


def judged_rows(t: Tables) -> dict[str, DataFrame]:
    """Every table and nested list as flat rows, with a flag for rows that break a rule."""
    nested, out = {name: t.raw(name) for name in BOOKING_TABLES}, {}
    for c in CHILDREN:
        nested[c.name] = nested[c.parent].select(F.col("id").alias(c.parent_key), F.explode(c.list_field).alias("_e")).select("_e.*", c.parent_key)
    for name, df in nested.items():
        rules = [F.coalesce(broken, F.lit(False)) for rule_set in ROW_RULES for _, broken in rule_set(name, df)]
        broken = reduce(Column.__or__, rules, F.col(PRIMARY_KEYS[name]).isNull())
        out[name] = df.select(*flat_columns(df.schema), broken.alias(BROKEN))
    return out


def repeated_keys(name: str, rows: DataFrame) -> DataFrame:
    """The keys that several rows of a table have, each once.

    Almost every key is a group of its own, so the keys are dealt out by their number:
    each task counts about as many, however large the table is."""
    keys = rows.select(F.col(PRIMARY_KEYS[name]).alias("key")).where("key is not null")
    tasks = 1 + keys.count() // KEYS_PER_TASK
    return keys.repartition(tasks, "key").groupBy("key").count().where("count > 1").select("key")


def unknown_references(rows: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """The values (ref) of a column that lead to no row of ``parent``.

    They are reduced to distinct values before they are looked up, so a value that very
    many rows share costs one row per task."""
    refs = rows.select(F.col(column).alias("ref")).where("ref is not null").distinct()
    return refs.join(parent.select(F.col(key).alias("ref")), "ref", "left_anti")


def rejected_keys(name: str, rows: DataFrame, copies: DataFrame, bad_refs: dict[str, DataFrame]) -> DataFrame:
    """(key, cause) of the rows of one table that may not be loaded.  ``copies`` holds the
    differing rows of repeated keys, ``bad_refs`` per column the values (ref) of parents
    that are not loaded."""
    key = F.col(PRIMARY_KEYS[name]).alias("key")
    # A row without a key is never loaded, nor is what it holds.
    homeless = F.lit(False) if name in BOOKING_TABLES else F.col(next(iter(bad_refs))).isNull()
    found = [rows.where(F.col(BROKEN) | homeless).select(key, F.col(BROKEN).alias("own")),
             copies.groupBy(key).count().where("count > 1").select("key", F.lit(True).alias("own"))]
    for column, bad in bad_refs.items():
        held = rows.select(key, F.col(column).alias("ref"))
        found.append(held.join(bad, "ref", "left_semi").select("key", F.lit(False).alias("own")))
    return reduce(DataFrame.unionByName, found).groupBy("key").agg(F.max("own").alias("own")).select(
        "key", F.when(F.col("own"), OWN).otherwise(PARENT).alias("cause"))


def _repeated_passports(people: DataFrame) -> DataFrame:
    """(key, cause) of passengers whose passport number one with a lower id has."""
    first = people.groupBy("passport_number").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return people.join(first, "passport_number").where("id > first").select(F.col("id").alias("key"), F.lit(OWN).alias("cause")).distinct()


def constrained_load(t: Tables, dest: str) -> DataFrame:
    """Load the export ``t`` into ``dest`` (a new folder): one folder per table, with the
    rejected rows and their cause under ``_quarantine``.  Returns one row per rejected key:
    table_name, key and cause ('own' before 'parent')."""
    spark, refs, rows = t.spark, references(), judged_rows(t)
    loaded: dict[str, DataFrame] = {}
    refused: dict[str, DataFrame] = {}

    def stored(df: DataFrame, path: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def bad_references(name: str) -> dict[str, DataFrame]:
        """Per column of a table the values that lead to no loaded row.  What a nested row
        is held by exists, so it can only have been refused."""
        bad = {}
        for k, (column, parent) in enumerate(refs[name]):
            if k == 0 and name not in BOOKING_TABLES:
                bad[column] = refused[parent].select(F.col("key").alias("ref"))
            else:
                unknown = unknown_references(rows[name], column, loaded[parent], PRIMARY_KEYS[parent])
                bad[column] = stored(unknown, f"{dest}/_unknown/{name}/{column}")
        return bad

    def load(name: str) -> tuple[DataFrame, DataFrame]:
        own, key = rows[name], PRIMARY_KEYS[name]
        repeated = stored(repeated_keys(name, own), f"{dest}/_repeated/{name}").withColumnRenamed("key", key)
        copies = stored(own.drop(BROKEN).join(repeated, key, "left_semi").dropDuplicates(), f"{dest}/_copies/{name}")
        rejected = stored(rejected_keys(name, own, copies, bad_references(name)), f"{dest}/_rejected/{name}")
        good = lambda df: df.where(F.col(key).isNotNull()).join(rejected.select(F.col("key").alias(key)), key, "left_anti")
        if name == "passenger":
            rejected = stored(rejected.unionByName(_repeated_passports(good(own))), f"{dest}/_rejected/{name}_passports")
        # Only rows of repeated keys can be equal; all others pass without being compared.
        single = good(own.drop(BROKEN)).join(repeated, key, "left_anti")
        table = single.unionByName(good(copies)).select(*[c for c in own.columns if c != BROKEN])
        quarantine = own.drop(BROKEN).join(rejected, F.col(key).eqNullSafe(F.col("key"))).drop("key").dropDuplicates()
        quarantine.write.mode("errorifexists").parquet(f"{dest}/_quarantine/{name}")
        return stored(table, f"{dest}/{name}"), rejected

    results = []
    with ThreadPoolExecutor(max_workers=CONCURRENT_TABLES) as pool:
        for step in loading_order(refs):
            for name, (table, rejected) in zip(step, list(pool.map(load, step))):
                loaded[name], refused[name] = table, rejected
                results.append(rejected.select(F.lit(name).alias("table_name"), F.col("key").cast("string").alias("key"), "cause"))
    return reduce(DataFrame.unionByName, results)
