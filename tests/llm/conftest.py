import duckdb
import pytest

from tests.support.compare import assert_same_rows


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def assert_matches_sql(corpus_dir):
    """Return a function that asserts a DataFrame matches a DuckDB query over the same tables."""
    connection = duckdb.connect()
    for table_name in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{corpus_dir}/{table_name}.parquet'"
        )

    def assert_matches(actual_df, query):
        expected = connection.sql(query)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())

    return assert_matches
