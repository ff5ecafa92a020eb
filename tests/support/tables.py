"""Query a directory of input tables with both Spark and DuckDB."""

from importlib import import_module
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from fleetcells.queries.named import named_queries
from fleetcells.sources.tables import SCHEMAS, table_path

# Reference DuckDB SQL for each named query that defines it.
SQL_STATEMENTS = {
    name: statement
    for name, query in named_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


class InputTables:
    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark, self.folder = spark, str(folder)
        self._duckdb = duckdb.connect()
        for name in SCHEMAS:
            path = Path(table_path(self.folder, name))
            self._duckdb.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )

    def query(self, name: str) -> DataFrame:
        return named_queries()[name](self.spark, self.folder)

    def sql(self, statement: str) -> list[tuple]:
        return self._duckdb.sql(statement).fetchall()

    def sql_columns(self, statement: str) -> list[str]:
        return self._duckdb.sql(statement).columns
