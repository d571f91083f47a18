import tempfile

import pytest
from pyspark.errors import AnalysisException

from skyledger.plans.views import broadcast_if_small
from skyledger.sources.snapshot import write_snapshot, write_table
from skyledger.sources.tables import open_snapshot


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_within_the_checked_bound(spark):
    small = spark.range(10)
    assert _hinted(broadcast_if_small(small, max_rows=10))
    assert not _hinted(broadcast_if_small(small, max_rows=9))
    assert not _hinted(broadcast_if_small(small, max_rows=1_000, rows_of=spark.range(5_000)))


def test_snapshot_is_visible_only_once_committed(spark, micro):
    dest = tempfile.mkdtemp(prefix="snap-") + "/s"
    write_table(micro.flight, f"{dest}/flight.parquet")  # written, but no manifest committed
    with pytest.raises(AnalysisException):
        open_snapshot(spark, dest)
    dest2 = tempfile.mkdtemp(prefix="snap-") + "/s"
    committed = write_snapshot(micro, {"flight": micro.flight.filter("id <> 1004")}, dest2)
    reopened = open_snapshot(spark, dest2)
    assert reopened.flight.count() == 3 and committed.flight.count() == 3
    assert reopened.path("airline") == micro.path("airline")  # unchanged tables point at their old files
    assert micro.flight.count() == 4  # the input is never rewritten
