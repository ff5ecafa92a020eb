"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# The library requires none of these. On a caller's session, it only sets the checkpoint directory if it is unset.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Lets Spark clean up a stream's intermediate results once their micro-batch completes.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Together these let Spark reuse generated code across jobs and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs milliseconds for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active Spark session or create one. Master and resource settings are left to `spark-submit`."""
    conf = SparkConf().setAll(list({**SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).appName(name).getOrCreate()
