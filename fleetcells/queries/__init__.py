"""Named queries over a folder of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

The input tables are never modified. Queries that wrap a job execute it in a scratch warehouse seeded
from those tables. Each module has a `_sql` counterpart with the equivalent queries in DuckDB SQL, and
the tests compare their results.
"""
