"""Tests that jobs with exact results match their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from firstlight.cli import jobs
from firstlight.plans.sql import load_statements
from tests.support import assert_matches_sql

JOBS = jobs()
CASES = [
    (tables, name) for tables in ("sample_dir", "odd_dir") for name in load_statements()
]
CASES += [("empty_dir", name) for name in JOBS]


def check(spark, data_dir: str, tables: str, name: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    if tables == "empty_dir":
        assert result_df.collect() == []
    else:
        assert not result_df.isEmpty()
        assert_matches_sql(result_df, name, data_dir)
    assert result_df.sparkSession is spark


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (tables, name): pool.submit(
            check, spark, request.getfixturevalue(tables), tables, name
        )
        for tables, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job(checks, tables, name):
    checks[tables, name].result()
