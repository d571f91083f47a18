"""The hot-key split join gives the same rows as a plain left join."""

import os
from collections import Counter
from skyledger.plans import views


def test_skew_safe_lookup_equals_left_join(spark):
    big_rows = [(i, 7) for i in range(200)] + [(1000 + i, i % 13) for i in range(100)] + [(5000 + i, None) for i in range(30)]
    big = spark.createDataFrame(big_rows, "row_id bigint, k bigint").repartition(6)
    lookup = spark.createDataFrame([(k, f"v{k}") for k in range(0, 13) if k != 5], "k bigint, v string")
    hot = views.hot_keys(big, "k", min_rows=50)
    assert [r.k for r in hot.collect()] == [7]
    got = views.skew_safe_lookup(big, lookup, "k", hot, "row_id")
    expected = big.join(lookup, "k", "left")
    assert Counter(tuple(r) for r in got.select(*expected.columns).collect()) == Counter(
        tuple(r) for r in expected.collect())


def test_skew_safe_inner_lookup_equals_inner_join(spark):
    big = spark.createDataFrame([(i, 3 if i < 60 else i % 5) for i in range(90)] + [(99, None)], "row_id bigint, k bigint")
    lookup = spark.createDataFrame([(k, k * 10) for k in (0, 1, 3)], "k bigint, v bigint")
    got = views.skew_safe_lookup(big, lookup, "k", views.hot_keys(big, "k", min_rows=20), "row_id", "inner")
    expected = big.join(lookup, "k", "inner")
    assert Counter(tuple(r) for r in got.select(*expected.columns).collect()) == Counter(
        tuple(r) for r in expected.collect())
