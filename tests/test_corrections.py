"""Rules that only show on inputs the exported tables seldom hold."""

from __future__ import annotations

import tempfile
from datetime import datetime
from skyledger.operators import cascades


def test_key_update_refuses_shared_and_restricted_keys(spark, micro):
    bagged = [r.id for r in micro.airline.where("size(baggage_options) > 0").collect()]
    changes = spark.createDataFrame([(k, 900 + k) for k in bagged], "old_key long, new_key long")
    _, after = cascades.cascade_key_update(micro, "airline", changes, tempfile.mkdtemp() + "/snap")
    assert {r.id for r in after.airline.collect()} == {r.id for r in micro.airline.collect()}
    legs = [r.id for r in micro.reservation_flight.limit(2).collect()]
    changes = spark.createDataFrame([(k, 99_999) for k in legs], "old_key long, new_key long")
    _, after = cascades.cascade_key_update(micro, "reservation_flight", changes, tempfile.mkdtemp() + "/snap")
    assert after.reservation_flight.where("id = 99999").isEmpty()
