import tempfile

from pyspark.sql import functions as F
from skyledger.sources.snapshot import compact, write_snapshot
from skyledger.sources.tables import open_snapshot


def rows(df) -> list[tuple]:
    return sorted(map(repr, df.collect()))


def test_changes_are_merged_in_order_and_compacted(spark, micro):
    base = tempfile.mkdtemp(prefix="merged-")
    seats = lambda t, ids, n: t.flight.where(F.col("id").isin(ids)).withColumn("available_seats", F.lit(n)).select(*t.flight.columns)
    one = write_snapshot(micro, {}, f"{base}/1", added={"flight": seats(micro, [1001], 1).withColumn("id", F.lit(1009).cast("long"))},
                         changed={"flight": seats(micro, [1001, 1002], 5)}, removed={"flight": micro.flight.where("id = 1003")})
    two = write_snapshot(one, {}, f"{base}/2", changed={"flight": seats(one, [1002, 1009], 7)})
    expected = {1001: 5, 1002: 7, 1004: 250, 1009: 7}
    after = open_snapshot(spark, f"{base}/2")
    assert {r.id: r.available_seats for r in after.flight.collect()} == expected and two.flight.count() == 4
    whole = compact(after, f"{base}/3")
    assert rows(whole.flight) == rows(after.flight) and isinstance(whole.path("flight"), str)
    assert after.path("flight")[0] == micro.path("flight")  # the stored files stay as they are
