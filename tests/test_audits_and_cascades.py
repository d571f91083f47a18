import tempfile

from skyledger.operators import cascades


def test_nullify_references(spark, micro):
    bands = spark.createDataFrame([(3,)], "id bigint")
    people = spark.createDataFrame([(102,)], "id bigint")
    changes, pas, res = cascades.nullify_references(micro, bands, people)
    assert sorted(tuple(r) for r in changes.collect()) == [
        ("cancellation_refund", "passenger_id", 8101, 102), ("passenger", "age_category_id", 101, 3)]
    assert {r.id: r.age_category_id for r in pas.collect()} == {101: None, 102: 2}
    refunds = [f.passenger_id for r in res.collect() for c in r.cancellations for f in c.refunds]
    assert refunds == [None]


def test_cascade_key_update_refuses_restricted_keys(spark, micro):
    mapping = spark.createDataFrame([(101, 9101), (102, 9102)], "old_key bigint, new_key bigint")
    counts, after = cascades.cascade_key_update(micro, "passenger", mapping, tempfile.mkdtemp() + "/snap")
    got = {(r.table_name, r.column_name): r.values_rewritten for r in counts.collect()}
    assert got[("refused", "id")] == 2  # both passengers booked a reservation
    mapping = spark.createDataFrame([(3, 30)], "old_key bigint, new_key bigint")
    counts, after = cascades.cascade_key_update(micro, "age_category", mapping, tempfile.mkdtemp() + "/snap")
    assert {r.id: r.age_category_id for r in after.passenger.collect()} == {101: 30, 102: 2}


def test_a_booker_cannot_be_deleted(spark, micro):
    keys = spark.createDataFrame([(101,)], "key bigint")
    blocked = [tuple(r) for r in cascades.blocked_deletes(micro, {"passenger": keys}).collect()]
    assert blocked == [("passenger", "101", "reservation.reservation_made_by")]
    removed, after = cascades.cascade_delete(micro, {"passenger": keys}, tempfile.mkdtemp() + "/snap")
    assert removed.collect() == [] or all(r.rows_removed == 0 for r in removed.collect())
    assert after.passenger.count() == 2


def test_a_blocked_request_can_block_another(spark, micro):
    """Airline 11 is held back by its baggage options, so its flight keeps New York."""
    requests = {"airline": spark.createDataFrame([(11,), (12,)], "key bigint"), "city_code": spark.createDataFrame([("NYC",)], "key string")}
    blocked = {(r.table_name, r.key) for r in cascades.blocked_deletes(micro, requests).collect()}
    assert blocked == {("airline", "11"), ("airline", "12"), ("city_code", "NYC")}


def test_repeated_key_changes_have_one_outcome(spark):
    changes = spark.createDataFrame([(1, 5, 50), (3, 5, 70), (2, 5, 60), (4, 6, 61), (5, 6, None)], "change_id long, passenger_id long, new_passenger_id long")
    assert {tuple(r) for r in cascades.latest_key_changes(changes).collect()} == {(5, 70), (6, None)}


def test_a_key_that_is_to_become_two_is_refused(spark, micro):
    mapping = spark.createDataFrame([(3, 30), (3, 31), (2, 20), (2, 20)], "old_key bigint, new_key bigint")
    counts, after = cascades.cascade_key_update(micro, "age_category", mapping, tempfile.mkdtemp() + "/snap")
    assert {r.table_name: r.values_rewritten for r in counts.collect()}["refused"] == 1
    assert {r.id for r in after.age_category.collect()} == {1, 20, 3, 4} and {r.id: r.age_category_id for r in after.passenger.collect()} == {101: 3, 102: 20}
