"""Each query with a SQL equivalent returns the same multiset of rows as DuckDB running
that SQL over the same feeds, on the small data set and on the one with odd rows
(NULL keys, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from starling.plans import jobs
from starling.streaming import jobs as stream_jobs
from starling.plans.equivalent_sql import equivalent_sql
from tests.compare import diff, duckdb_rows

NAMES = sorted(equivalent_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    df = job(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, equivalent_sql()[name])
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
