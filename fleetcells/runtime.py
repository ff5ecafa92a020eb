"""Helpers for materializing intermediate results in shared storage and running Spark actions concurrently."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Self

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetcells.sources.files import FileSystemClient

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Write options for folders whose readers don't look for a `_SUCCESS` file.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if none is set.

    The setting is optional only in local mode, which falls back to a temporary folder removed at process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fleetcells-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/fleetcells-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder so the result is computed once and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate the aggregates in `metrics` in the same pass."""
    observed_df, observation = _observe_metrics(rows, metrics)
    return materialize(observed_df), observation.get


class ScratchTable:
    """A temporary Parquet copy of `rows` in the shared folder, with aggregate `metrics` collected during the write.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics. A checkpoint inherits
    its plan's size estimate, whose digit count doubles with every iteration of a self-join loop.
    The table is deleted by `discard` or on exiting a `with` block.
    """

    def __init__(self, rows: DataFrame, **metrics: Column) -> None:
        spark = rows.sparkSession
        self._files = FileSystemClient(spark, get_shared_folder(spark))
        self.folder = self._files.new_folder("fleetcells-")
        observed_df, observation = (
            _observe_metrics(rows, metrics) if metrics else (rows, None)
        )
        observed_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(self.folder)
        self.rows: DataFrame = spark.read.schema(rows.schema).parquet(self.folder)
        self.figures: dict[str, Any] = observation.get if observation else {}

    def discard(self) -> None:
        self._files.discard(self.folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as catalog entries or file names.

    The result has known size statistics and needs no Python workers.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops Spark from coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def under_settings(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield `rows` in a copy of their session with `settings` applied, so concurrent jobs are unaffected."""
    spark = rows.sparkSession
    view_name = f"fleetcells_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
