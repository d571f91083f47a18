"""Typed loading of the booking tables and their normalised children.

``Tables`` is an immutable bundle of named DataFrames.  Raw tables are read
with their declared schema; child tables (fares, meals, payments, tickets and
so on) are derived lazily by exploding the parent's nested list, carrying the
parent's id.  Nothing is read until a query asks for a table, and every scan
is column-pruned and filter-pushed by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.schema import CHILD_BY_NAME, DELIVERY_TABLES, PRIMARY_KEYS, RAW_SCHEMAS, RAW_TABLES

MANIFEST = "_manifest"
# Endings of folders that change what lies before them: whole new rows that replace those
# with the same key, and keys of rows that are gone.
CHANGED, REMOVED = ".changed.parquet", ".removed.parquet"


class SchemaMismatch(ValueError):
    """A file's stored schema differs from the declared one."""


def _strip_nullability(dt: T.DataType) -> str:
    """Type text without nullability flags, for comparing stored and declared schemas."""
    if isinstance(dt, T.StructType):
        return "struct<" + ",".join(f"{f.name}:{_strip_nullability(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"array<{_strip_nullability(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"map<{_strip_nullability(dt.keyType)},{_strip_nullability(dt.valueType)}>"
    return dt.simpleString()


def folders(path: str | list[str]) -> list[str]:
    """The folders of one table: a single one, or an older one and what was appended,
    changed and removed since, in that order of time."""
    return [path] if isinstance(path, str) else path


def read_table(spark: SparkSession, path: str | list[str], name: str, verify: bool = False) -> DataFrame:
    """Read one raw table, from one folder or several, with its declared schema.

    Changed and removed rows are merged in as they are read: each such folder takes the
    keys it names out of what lies before it.  It is small beside the table, so Spark
    broadcasts its keys and the table's own files are scanned without a shuffle.

    With ``verify`` the file's own footer schema is compared first and a
    mismatch raises ``SchemaMismatch`` instead of being cast silently.
    """
    declared = RAW_SCHEMAS[name]
    if verify:
        stored = spark.read.parquet(*[p for p in folders(path) if not p.endswith(REMOVED)]).schema
        if _strip_nullability(stored) != _strip_nullability(declared):
            raise SchemaMismatch(
                f"{name}: stored {stored.simpleString()} != declared {declared.simpleString()}"
            )
    rows, plain = None, []
    for folder in [*folders(path), None]:
        if folder and not folder.endswith((CHANGED, REMOVED)):
            plain.append(folder)
            continue
        if plain:
            read = spark.read.schema(declared).parquet(*plain)
            rows, plain = read if rows is None else rows.unionByName(read), []
        if folder:
            key = PRIMARY_KEYS[name]
            change = spark.read.schema(declared if folder.endswith(CHANGED) else T.StructType([declared[key]])).parquet(folder)
            rows = rows.join(change.select(key), key, "left_anti").select(*declared.names)
            rows = rows.unionByName(change) if folder.endswith(CHANGED) else rows
    return rows


def _explode_child(parent: DataFrame, parent_id: str, list_field: str, parent_key: str) -> DataFrame:
    """One row per list element, its fields flattened, plus the parent's id."""
    return parent.select(
        F.col(parent_id).alias(parent_key), F.explode(list_field).alias("_e")
    ).select("_e.*", parent_key)


class Tables:
    """Named DataFrames for one snapshot of the booking data.

    ``root`` is a folder holding ``<table>.parquet`` per raw table; a
    snapshot written by :mod:`skyledger.sources.snapshot` is opened with
    :func:`open_snapshot`, whose manifest maps each table to its location.
    """

    #: Whether each traveller is stored once and together with its leg's other travellers.
    travellers_by_leg = False

    def __init__(self, spark: SparkSession, root: str, paths: dict[str, str | list[str]] | None = None,
                 verify: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.verify = verify
        self.paths = dict(paths) if paths is not None else self._resolve_paths()
        self._cache: dict[str, DataFrame] = {}

    def _resolve_paths(self) -> dict[str, str]:
        return {name: f"{self.root}/{name}.parquet" for name in RAW_TABLES + DELIVERY_TABLES}

    def path(self, name: str) -> str | list[str]:
        """Where table ``name`` of this snapshot is stored."""
        return self.paths[name]

    def raw(self, name: str) -> DataFrame:
        """The table as stored, nested lists included, repeated rows included."""
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.paths[name], name, self.verify)
        return self._cache[name]

    def replace_rows(self, name: str, rows: DataFrame) -> None:
        """Read table ``name`` from ``rows``, the same rows stored in another way."""
        self._cache[name] = rows

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in RAW_SCHEMAS:
            return self.raw(name)
        if name in CHILD_BY_NAME:
            return self.child(name)
        raise AttributeError(name)

    def child(self, name: str) -> DataFrame:
        """A nested list as its own table, e.g. ``child('airline_meal')``.

        Children of ``reservation_passenger`` are taken from one copy of each
        traveller, so a traveller exported twice does not double its orders.
        """
        c = CHILD_BY_NAME[name]
        if c.grandparent is not None:
            parent = self.child(c.parent)
            return _explode_child(parent, "id", c.list_field, c.parent_key)
        parent = self.raw(c.parent)
        if c.parent == "reservation_passenger":
            parent = parent.select("id", c.list_field).dropDuplicates()  # copies are exact
        return _explode_child(parent, "id", c.list_field, c.parent_key)

    def with_tables(self, replaced: dict[str, str]) -> "Tables":
        """A bundle reading some tables from new locations."""
        paths = dict(self.paths)
        paths.update(replaced)
        return Tables(self.spark, self.root, paths, self.verify)


def open_snapshot(spark: SparkSession, root: str, verify: bool = False) -> Tables:
    """Open a committed snapshot: its manifest names where each table lives.

    The manifest is written by a Spark job, so it only becomes visible when
    that job commits; a snapshot whose writing failed cannot be opened.
    """
    rows = spark.read.schema("table_name string, place int, path string").json(f"{root.rstrip('/')}/{MANIFEST}").collect()
    found: dict[str, list[str]] = {}
    for r in sorted(rows):
        found.setdefault(r.table_name, []).append(r.path)
    return Tables(spark, root, {name: p[0] if len(p) == 1 else p for name, p in found.items()}, verify)


def load_tables(spark: SparkSession, root: str, verify: bool = False) -> Tables:
    """Open a raw booking export: one ``<table>.parquet`` per table under ``root``."""
    return Tables(spark, root, verify=verify)
