"""Test every named query against its SQL definition on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelshelf.plans import named_queries
from reelshelf.plans.definitions import list_defined_queries, get_sql_definition
from reelshelf.reports.standard import all_reports
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.sessions import settings

QUERIES = named_queries()


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently in a time zone with a half-hour UTC offset."""

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return df.columns, df.collect()

    tests = [test for test in request.session.items if test.module is request.module]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_defined_queries())
def test_query_matches_sql_definition(results, data_dir, name):
    columns, rows = results[name].result()
    expected = run_sql(data_dir, get_sql_definition(name), columns)
    assert_same_rows(rows, expected, ordered=name in all_reports())
