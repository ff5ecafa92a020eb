"""A subcommand for each stream. Each runs until stopped or, with `--once`, until available data is processed."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetcells.cli.parsers import (
    AddParser,
    Report,
    add_command,
    add_warehouse_argument,
)
from fleetcells.sources.tables import stream_parquet
from fleetcells.sources.text import stream_raw_folders
from fleetcells.sources.warehouse import Warehouse
from fleetcells.streaming import feed, mutations, raw_days
from fleetcells.streaming.batches import Pace

_SOURCES = {
    "--raw": stream_raw_folders,
    "--mutations": partial(stream_parquet, name="mutations"),
    "--readings": partial(stream_parquet, name="gps_readings"),
}

STREAMS = {
    raw_days.keep_day_tables: "--raw",
    mutations.keep_store: "--mutations",
    mutations.keep_index: "--mutations",
    feed.keep_positions: "--readings",
    feed.keep_line_counts: "--readings",
    feed.keep_sessions: "--readings",
}


def add_commands(add_parser: AddParser) -> None:
    for stream, flag in STREAMS.items():
        parser = add_command(
            add_parser,
            stream.__name__,
            stream.__doc__,
            partial(_run, stream, _SOURCES[flag]),
        )
        add_warehouse_argument(parser)
        parser.add_argument(
            flag,
            dest="source",
            required=True,
            metavar="FOLDER",
            help="where the files arrive",
        )
        parser.add_argument(
            "--once", action="store_true", help="work off what has arrived, then stop"
        )
        parser.add_argument(
            "--interval",
            type=int,
            default=Pace.interval_s,
            metavar="SECONDS",
            help="the time between two commits",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="the most files that one commit takes",
        )


def _run(
    stream: Callable[..., StreamingQuery],
    read: Callable[..., DataFrame],
    spark: SparkSession,
    args: Namespace,
) -> Report:
    source_df = read(spark, args.source, files_per_batch=args.files_per_batch)
    query = stream(
        Warehouse(spark, args.warehouse),
        source_df,
        Pace(once=args.once, interval_s=args.interval),
    )
    query.awaitTermination()
    return {
        "batches": [
            progress.batchId
            for progress in query.recentProgress
            if progress.numInputRows
        ]
    }
