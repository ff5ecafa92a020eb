"""Line-oriented text I/O for raw day folders, day files and directory files.

All selected days are read in a single scan. Each line gets a `line_id` that increases within and
across files, because deduplication keeps the last line for each key. Line IDs are not consecutive.
"""

import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    regexp_extract,
    replace,
    shiftright,
    url_decode,
)

from fleetcells.functions.keys import FOLDER_PREFIX_WIDTH
from fleetcells.operators.joins import MAX_BROADCAST_BYTES
from fleetcells.operators.ordered import IN_TASK, with_running_aggregates
from fleetcells.runtime import create_local_df
from fleetcells.sources.dataset import Dataset, encode_folder_name, partition_for_folder
from fleetcells.sources.files import FileSystemClient
from fleetcells.sources.manifest import Manifest, Write
from fleetcells.sources.tables import SCHEMAS, create_file_stream_reader

# Number of low bits in a line ID that hold the position within the file. The high bits hold the file index.
_PLACE_BITS = 40
# Doubling the block offset reserves enough IDs for every line in the block.
_PLACE_IN_FILE = (
    f"2 * input_file_block_start() + (monotonically_increasing_id() & {IN_TASK})"
)

MAX_LINES_PER_FILE = 4_000_000

PathParser = Callable[[list[str]], tuple[str | None, str]]


@dataclass(frozen=True)
class DayFilter:
    """Filter that includes the days in `only` (all days if None) and excludes those in `without`."""

    only: Collection[str] | None = None
    without: Collection[str] = ()

    def __contains__(self, day: str) -> bool:
        return (self.only is None or day in self.only) and day not in self.without

    def holds(self, day: Column) -> Column:
        """Return a predicate that applies this filter to the `day` column."""
        is_excluded = coalesce(day.isin(*self.without), lit(False))
        return (
            ~is_excluded if self.only is None else day.isin(*self.only) & ~is_excluded
        )


def _natural_sort_key(path: str) -> list[str | int]:
    return [
        int(token) if index % 2 else token
        for index, token in enumerate(re.split(r"([0-9]+)", path))
    ]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def _split_path(path: str) -> list[str]:
    return [segment for segment in path.split("/") if segment]


def _number_lines(text: DataFrame, origin: str, locate: PathParser) -> DataFrame:
    """Assign line IDs to a text scan. `locate` maps path segments to the `origin` and `file_name` values."""
    paths = sorted(text.inputFiles(), key=_natural_sort_key)
    files_df = create_local_df(
        text.sparkSession,
        [
            (path, index << _PLACE_BITS, *locate(_split_path(unquote(path))))
            for index, path in enumerate(paths)
        ],
        f"path string, first_id bigint, {origin} string, file_name string",
    )
    if 2 * sum(map(len, paths)) <= MAX_BROADCAST_BYTES:
        files_df = broadcast(files_df)
    lines_df = text.selectExpr(
        "input_file_name() AS path", f"{_PLACE_IN_FILE} AS place", "value"
    )
    return lines_df.join(files_df, "path").selectExpr(
        "first_id + place AS line_id", origin, "file_name", "value AS line_text"
    )


def _read_tree(
    spark: SparkSession,
    root: str,
    is_wanted: Callable[[str], bool],
    origin: str,
    locate: PathParser,
) -> DataFrame:
    """Recursively read the entries of `root` whose names pass `is_wanted`. Other entries are not traversed."""
    fs = FileSystemClient(spark, root)
    selected_paths = [
        _escape_glob(path) for name, path in fs.entries(root).items() if is_wanted(name)
    ]
    root_depth = len(_split_path(fs.root))
    text = spark.read.text(selected_paths, recursiveFileLookup=True)
    return _number_lines(
        text, origin, lambda segments: locate(segments[root_depth:] or segments[-1:])
    )


def read_raw_folders(
    spark: SparkSession, root: str, days: DayFilter = DayFilter()
) -> DataFrame:
    """Read the raw day folders under `root` with the `raw_lines` schema. Top-level files get a null `folder_name`."""

    def parse_path(names: list[str]) -> tuple[str | None, str]:
        return names[0] if len(names) > 1 else None, _relative_file_name(names)

    return _read_tree(
        spark,
        root,
        lambda name: name[FOLDER_PREFIX_WIDTH:] in days,
        "folder_name",
        parse_path,
    )


def read_day_files(
    spark: SparkSession, root: str, days: DayFilter = DayFilter()
) -> DataFrame:
    """Read a folder containing one file or subfolder per day, with the `day_lines` schema."""

    def parse_path(names: list[str]) -> tuple[str, str]:
        return partition_for_folder(names[0]), _relative_file_name(names)

    return _read_tree(
        spark,
        root,
        lambda name: partition_for_folder(name) in days,
        "day_id",
        parse_path,
    )


def read_directory_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory file, or a folder of its part files, with the `directory_lines` schema."""
    return _number_lines(
        spark.read.text(path), "origin", lambda segments: (None, segments[-1])
    ).drop("origin")


def _relative_file_name(names: list[str]) -> str:
    """Return the file's path relative to its day folder, or just its name for a top-level file."""
    return "/".join(names[1:] or names)


def stream_raw_folders(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files from the raw day folders under `root`, with the `raw_lines` schema and a null `line_id`."""
    reader = create_file_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    path_pattern = rf"\A(?:[^/]+/+){{{len(_split_path(FileSystemClient(spark, root).root))}}}(?:([^/]+)/)?(.*)"
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return reader.text(root).select(
        expr("bigint(NULL) AS line_id"),
        nullif(regexp_extract(path, path_pattern, 1), lit("")).alias("folder_name"),
        regexp_extract(path, path_pattern, 2).alias("file_name"),
        col("value").alias("line_text"),
    )


class DayFiles(Dataset):
    """Text dataset partitioned by day, with lines sorted within and across files in file name order."""

    def __init__(self, manifest: Manifest, name: str) -> None:
        super().__init__(manifest, name, SCHEMAS["day_lines"], "day_id")

    def replace_days(
        self,
        rows: DataFrame,
        text: Column,
        order: Sequence[Column | str],
        days: Collection[str] = (),
    ) -> Write:
        """Overwrite the day partitions present in `rows` or listed in `days`, writing one `text` line per row.

        A single range shuffle sorts all days. If many rows may share a sort key, end `order` with a
        unique tiebreaker so that they can be distributed across tasks.
        """
        labelled_df = rows.withColumn("part", encode_folder_name(self.part))
        sorted_df = labelled_df.repartitionByRange("part", *order).sortWithinPartitions(
            "part", *order
        )
        writer = sorted_df.select("part", text).write.partitionBy("part").format("text")
        return self._save(writer.option("maxRecordsPerFile", MAX_LINES_PER_FILE), days)

    def numbered(self, write: Write) -> DataFrame:
        """Read back the output of `write`, with `pos` as the 1-based line number within each day, in file order."""
        file_index = shiftright("line_id", _PLACE_BITS)
        lines_df = self.written(write).drop("file_name")
        df = with_running_aggregates(
            lines_df,
            ["day_id"],
            ["line_id"],
            sums={"n_before": lit(1)},
            slice_by=file_index,
        )
        return df.selectExpr("day_id", "n_before + 1 AS pos", "line_text")

    def _read_folders(self, folders: Iterable[str], *extra_columns: str) -> DataFrame:
        text = self.spark.read.text(
            list(folders), lineSep="\n", recursiveFileLookup=True
        )
        return _number_lines(
            text,
            "day_id",
            lambda segments: (partition_for_folder(segments[-2]), segments[-1]),
        )
