"""Test each built-in report against its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_rows import make_edge_case_tables
from tests.samples import write_tables
from tests.support import assert_same_rows, run_duckdb_query
from tillwise.portable_sql import has_portable_sql, portable_sql
from tillwise.reports import REPORTS


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def run(request, spark, medium_data, tmp_path_factory):
    """Yield the scenario, its data directory and a future per report. Reports are small, so they run concurrently."""
    tables = make_edge_case_tables(seed=1) if request.param == "awkward" else {}
    data_dir = (
        medium_data
        if request.param == "ordinary"
        else write_tables(tmp_path_factory.mktemp("data"), tables)
    )
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(lambda name: REPORTS[name](spark, data_dir).toArrow(), name)
        for name in REPORTS
    }
    yield request.param, data_dir, futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
def test_report(run, name):
    scenario, data_dir, futures = run
    result = futures[name].result()
    if has_portable_sql(name):
        assert_same_rows(result, run_duckdb_query(portable_sql(name), data_dir))
    elif scenario == "empty":
        assert result.num_rows == 0
    if scenario == "ordinary":
        assert result.num_rows > 0
