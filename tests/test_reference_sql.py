"""Each job with a reference SQL statement returns the same rows as DuckDB, on the
sf0.01 export and on the small export full of NULLs, repeated rows and repeated keys."""

import os

import pytest

from skyledger import jobs
from skyledger.operators import reference_sql, reference_sql_names
from tests.oracle import as_multiset, diff, duck_rows


@pytest.mark.parametrize("export", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_dir, name, export):
    root = os.path.join(data_dir, export)
    if not os.path.isdir(root):
        pytest.skip(f"no {export} export")
    cols, expected = duck_rows(root, reference_sql(name))
    df = getattr(jobs, name)(spark, root)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    e, a = as_multiset(expected), as_multiset(actual)
    assert e == a, f"{name}: {diff(e, a)}"
