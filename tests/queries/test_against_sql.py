"""Check each named query against its DuckDB reference SQL, where one is defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import SQL_STATEMENTS


def run(tables, name):
    df = tables.query(name)
    return df.columns, df.toArrow().to_pylist()


@pytest.fixture(scope="module")
def results(request):
    """Run the selected queries concurrently, since each uses only one core, and yield their futures."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (request.getfixturevalue(params["tables"]), params["name"])
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, tables, name):
    columns, rows = results[tables, name].result()
    assert columns == tables.sql_columns(SQL_STATEMENTS[name])
    assert_same_rows(rows, tables.sql(SQL_STATEMENTS[name]))
    assert rows, "the input gives this query nothing to do"
