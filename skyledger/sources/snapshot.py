"""Writing new snapshots of the booking tables.

Parquet tables are immutable here: a job that changes bookings never rewrites
its input.  It writes each changed table to a new folder and then commits a
small manifest naming where every table of the new snapshot lives (unchanged
tables keep pointing at their old files; a table that grew or changed a little names its
old folder and small ones with the new rows, the changed rows and the keys removed, which
are merged on reading until :func:`compact` writes them into the table).  The manifest is written last by its
own Spark job, so a snapshot becomes visible all at once or not at all, and a
rerun writes a different folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from skyledger.schema import PRIMARY_KEYS
from skyledger.sources.tables import CHANGED, MANIFEST, REMOVED, Tables, folders


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write one table; fails if the folder already exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit_snapshot(spark: SparkSession, base: Tables, changed: dict[str, str | list[str]], dest: str) -> Tables:
    """Commit a snapshot at ``dest``: ``changed`` maps table names to their folders."""
    paths = dict(base.paths)
    paths.update(changed)
    rows = sorted((name, place, folder) for name, path in paths.items() for place, folder in enumerate(folders(path)))
    (spark.createDataFrame(rows, "table_name string, place int, path string")
     .coalesce(1).write.mode("errorifexists").json(f"{dest.rstrip('/')}/{MANIFEST}"))
    return Tables(spark, dest, paths, base.verify)


def write_snapshot(
    base: Tables, rewritten: dict[str, DataFrame], dest: str, added: dict[str, DataFrame] | None = None,
    changed: dict[str, DataFrame] | None = None, removed: dict[str, DataFrame] | None = None,
) -> Tables:
    """Write what differs from ``base`` under ``dest`` and commit the snapshot.

    ``rewritten`` holds whole tables.  Of the others only what is given gets written,
    however large the table is: ``added`` has new rows, ``changed`` whole new rows that
    replace those with the same key, ``removed`` the keys of rows to go.

    The tables are independent jobs, so they are submitted together from a
    small thread pool and share the cluster; the manifest is written only after
    every table has been written.
    """
    dest = dest.rstrip("/")
    later = [(name, removed[name].select(PRIMARY_KEYS[name]), REMOVED) for name in removed or {}]
    later += [(name, df, CHANGED) for name, df in (changed or {}).items()]
    later += [(name, df, ".parquet") for name, df in (added or {}).items()]
    jobs = [(name, df, ".parquet") for name, df in rewritten.items()] + later
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        written = list(pool.map(lambda job: write_table(job[1], f"{dest}/{job[0]}{job[2]}"), jobs))
    locations: dict[str, str | list[str]] = dict(zip(rewritten, written))
    for (name, _, _), folder in zip(later, written[len(rewritten):]):
        locations[name] = [*folders(locations.get(name, base.path(name))), folder]
    return commit_snapshot(base.spark, base, locations, dest)


def compact(t: Tables, dest: str) -> Tables:
    """A snapshot with the same rows in which every table is one folder again."""
    pieces = [name for name, path in t.paths.items() if len(folders(path)) > 1]
    return write_snapshot(t, {name: t.raw(name) for name in pieces}, dest)
