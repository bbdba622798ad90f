"""Test each built-in query on sample, edge-case and empty tables, using reference SQL if any."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from portcullis.catalog import discover_queries
from tests.support import assert_matches_sql

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def compare_with_sql(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, SQL_BY_QUERY[name])
    physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in UNSCALABLE_NODES if node in physical_plan]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected SQL comparisons concurrently, since query planning is single-threaded."""
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for item in request.session.items:
        if item.function is test_query_matches_its_sql:
            name = item.callspec.params["name"]
            tables = item.callspec.params["tables"]
            data_dir = request.getfixturevalue(tables)
            futures[name, tables] = pool.submit(compare_with_sql, spark, name, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_BY_QUERY[name]])
def test_query_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL_BY_QUERY[name]])
def test_query_without_sql_handles_edge_case_and_empty_tables(
    spark, name, awkward_dir, empty_dir
):
    edge_case_df = QUERIES[name](spark, awkward_dir)
    empty_df = QUERIES[name](spark, empty_dir)
    assert edge_case_df.collect()
    assert empty_df.collect() == []
    assert empty_df.dtypes == edge_case_df.dtypes
