"""Queries must succeed on a day with no input data."""

from concurrent.futures import ThreadPoolExecutor

from fleetcells.queries.named import named_queries
from fleetcells.sources.tables import SCHEMAS
from tests.support.frames import write_parquet


def test_every_query_returns_no_rows_for_empty_tables(spark, tmp_path):
    for name in SCHEMAS:
        write_parquet(tmp_path / f"{name}.parquet", [], name)

    def count_rows(query):
        return query(spark, str(tmp_path)).count()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(count_rows, query)
            for name, query in named_queries().items()
        }
    assert {
        name: outcome
        for name, future in futures.items()
        if (outcome := future.exception() or future.result())
    } == {}
