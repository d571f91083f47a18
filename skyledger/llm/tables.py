"""Intermediate tables and text columns shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read
    back: lineage ends there, and every executor can reach the copy."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged.  Text of
    ASCII characters alone takes Spark's faster lower()."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


#: Elements of a long list that are worked on together, so that the cost of copying what
#: is already done grows with the square of this and not of the list's length.
CHUNK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def chunks(items: Column) -> Column:
    """An array cut into arrays of ``CHUNK`` elements, the last one shorter."""
    def cut(held: Column) -> Column:
        firsts = F.when(F.size(held) > 0, F.sequence(F.lit(0), F.size(held) - 1, F.lit(CHUNK))).otherwise(F.expr("cast(array() as array<int>)"))
        places = lambda first: F.sequence(first, F.least(first + CHUNK, F.size(held)) - 1)
        return F.transform(firsts, lambda first: F.transform(places(first), lambda k: F.get(held, k)))

    return let(items, cut)


def _totals_before(numbers: Column) -> Column:
    zero = F.struct(F.lit(0).alias("sum"), F.expr("cast(array() as array<int>)").alias("out"))
    step = lambda s, n: F.struct((s["sum"] + n).alias("sum"), F.concat(s["out"], F.array(s["sum"])).alias("out"))
    return F.aggregate(numbers, zero, step)["out"]


def totals_before(numbers: Column) -> Column:
    """For each element of an int array the sum of those before it."""
    def joined(parts: Column) -> Column:
        sums = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b))
        return F.flatten(F.zip_with(parts, _totals_before(sums), lambda part, before: F.transform(_totals_before(part), lambda n: n + before)))

    return let(chunks(numbers), joined)
