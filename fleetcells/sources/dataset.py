"""Partitioned Parquet datasets in a warehouse, for example with one partition per day.

Write methods only stage files. The edits they return take effect when passed to `publish`.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.types import StructType

from fleetcells.operators.cells import stamp
from fleetcells.runtime import (
    NO_SUCCESS_MARKER_OPTIONS,
    create_local_df,
    under_settings,
)
from fleetcells.sources.manifest import (
    HighWaterMark,
    Manifest,
    ProgressMarker,
    Write,
    empty_partition_entry,
)

PART_PREFIX = "part="
ONLY_PART = "all"
# Files are split across tasks only at row group boundaries, and a default-sized row group holds an entire region.
ROW_GROUP_ROWS = 500_000
# Spark sorts a task's rows by output folder unless the concurrent writer limit exceeds the number of files it writes.
_NO_FOLDER_SORT = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def encode_folder_name(value: Column) -> Column:
    """Encode a string as a safe folder name. Days come from unvalidated input and may be empty or contain a slash."""
    return when(value.rlike(r"\A[\w-]+\z"), value).otherwise(
        concat(lit("~"), F.hex(value))
    )


def partition_for_folder(name: str) -> str:
    """Decode the partition value from an output folder name."""
    encoded = name.removeprefix(PART_PREFIX)
    return (
        bytes.fromhex(encoded[1:]).decode(errors="replace")
        if encoded.startswith("~")
        else encoded
    )


class Dataset:
    """A fixed-schema dataset that supports appends and partition overwrites."""

    def __init__(
        self,
        manifest: Manifest,
        name: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self.manifest = manifest
        self.name = name
        self.schema = schema
        self.part_by = partition_by
        self.spark = manifest.spark

    def adopt(self, path: str) -> ProgressMarker:
        """Register an existing Parquet table as the initial data. It is read in place and never modified."""
        if self._adopted_path or self.manifest.parts(self.name):
            raise ValueError(f"{self.name} already has data")
        return ProgressMarker(f"{self.name}.adopted", path)

    def note_adopted_parts(self) -> ProgressMarker:
        """Record the adopted table's partitions so that later jobs don't have to scan it to discover them."""
        return ProgressMarker(
            f"{self.name}.adopted_parts", sorted(self._parts_at_adoption)
        )

    def parts(self) -> set[str]:
        """Return the partitions that contain data."""
        return set(self.folders()) | self._adopted_parts()

    def folders(
        self, partitions: Collection[str] | None = None
    ) -> dict[str, list[str]]:
        """Return each partition's current folders, for tools that read the files directly."""
        return {
            partition: [f"{self.manifest.root}/{folder}" for folder in entry["folders"]]
            for partition, entry in self.manifest.parts(self.name).items()
            if entry["folders"] and (partitions is None or partition in partitions)
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read `partitions` (default: all). Other partitions are pruned before file listing."""
        return self._with_adopted(
            [path for paths in self.folders(partitions).values() for path in paths],
            partitions,
        )

    def written(self, write: Write, *extra_columns: str) -> DataFrame:
        """Read back the files from a single write. Specify columns outside the schema as `name type`."""
        folders = [f"{self.manifest.root}/{folder}" for folder in write.added.values()]
        return self._read_folders(folders, *extra_columns)

    def write(
        self,
        rows: DataFrame,
        *,
        order: Sequence[Column | str] = (),
        replace: Collection[str] | None = None,
        file_by: Column | None = None,
    ) -> Write:
        """Write `rows` without repartitioning, sorting each file by `order`.

        Appends by default. If `replace` is given, overwrites both the partitions present in `rows` and
        those listed in `replace`, even if that leaves them empty. Rows with different `file_by` values
        are written to separate files.
        """
        return self._save(self._parquet_writer(rows, file_by, order), replace)

    def add_sorted_files(self, rows: DataFrame, file_by: Column) -> Write:
        """Append `rows` without buffering. Each task must hold the presorted rows of a single output file."""
        with under_settings(rows, _NO_FOLDER_SORT) as configured_df:
            return self._save(
                self._parquet_writer(configured_df, file_by, order=None), replace=None
            )

    def clear(self, partitions: Collection[str]) -> Write:
        """Truncate `partitions`."""
        return Write(self.name, {}, self._as_seen(partitions))

    def _parquet_writer(
        self,
        rows: DataFrame,
        file_by: Column | None,
        order: Sequence[Column | str] | None,
    ) -> DataFrameWriter:
        actual_types = dict(rows.dtypes)
        for field in self._fields:
            if actual_types.get(field.name) != field.dataType.simpleString():
                raise TypeError(
                    f"{self.name} needs {field.simpleString()}, not {actual_types.get(field.name)}"
                )
        partition_cols = {"part": encode_folder_name(self.part)} | (
            {} if file_by is None else {"file": file_by}
        )
        output_df = rows.withColumns(partition_cols)
        if order is not None:
            output_df = output_df.sortWithinPartitions(*partition_cols, *order)
        writer = output_df.write.partitionBy(*partition_cols).format("parquet")
        return writer.option("parquet.block.row.count.limit", ROW_GROUP_ROWS)

    def _save(self, writer: DataFrameWriter, replace: Collection[str] | None) -> Write:
        path = self.manifest.files.new_folder(
            f"{self.name}/{self.manifest.write_no:08d}-"
        )
        writer.options(**NO_SUCCESS_MARKER_OPTIONS).save(path)
        folder = path.removeprefix(f"{self.manifest.root}/")
        names = self.manifest.files.names(path)
        added = {
            partition_for_folder(name): f"{folder}/{name}"
            for name in names
            if name.startswith(PART_PREFIX)
        }
        return Write(
            self.name,
            added,
            {} if replace is None else self._as_seen({*replace, *added}),
        )

    def _with_adopted(
        self, folders: Sequence[str], partitions: Collection[str] | None
    ) -> DataFrame:
        """Union the rows in `folders` with the adopted rows of any `partitions` not yet overwritten."""
        sources = [self._read_folders(folders)] if folders else []
        overwritten = self._replaced_parts()
        if self._adopted_path and (partitions is None or set(partitions) - overwritten):
            adopted_df = self.spark.read.schema(self.schema).parquet(self._adopted_path)
            if partitions is not None:
                adopted_df = adopted_df.filter(
                    self._is_in(set(partitions) - overwritten)
                )
            elif overwritten:
                adopted_df = adopted_df.filter(~self._is_in(overwritten))
            sources.append(adopted_df)
        return (
            reduce(DataFrame.unionByName, sources)
            if sources
            else create_local_df(self.spark, [], self.schema)
        )

    def _is_in(self, partitions: Collection[str]) -> Column:
        return self.part.isin(*partitions)

    def _read_folders(self, folders: Iterable[str], *extra_columns: str) -> DataFrame:
        reader = self.spark.read.schema(", ".join([self.schema, *extra_columns]))
        return reader.option("recursiveFileLookup", True).parquet(*folders)

    def _as_seen(self, partitions: Collection[str]) -> dict[str, dict]:
        entries = self.manifest.parts(self.name)
        return {
            partition: entries.get(partition, empty_partition_entry())
            for partition in partitions
        }

    def _replaced_parts(self) -> set[str]:
        return {
            partition
            for partition, entry in self.manifest.parts(self.name).items()
            if entry["replacements"]
        }

    def _adopted_parts(self) -> set[str]:
        return (
            self._parts_at_adoption - self._replaced_parts()
            if self._adopted_path
            else set()
        )

    @property
    def _adopted_path(self) -> str | None:
        return self.manifest.mark(f"{self.name}.adopted")

    @cached_property
    def _parts_at_adoption(self) -> set[str]:
        if (
            recorded_partitions := self.manifest.mark(f"{self.name}.adopted_parts")
        ) is not None:
            return set(recorded_partitions)
        adopted_df = self.spark.read.schema(self.schema).parquet(self._adopted_path)
        return {
            partition
            for (partition,) in adopted_df.select(self.part).distinct().collect()
        }

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @cached_property
    def part(self) -> Column:
        """The column expression for a row's partition value."""
        return col(self.part_by) if self.part_by else lit(ONLY_PART)


class KeyedDataset(Dataset):
    """A merge-on-read dataset that supports upserts without rewriting existing data.

    An upsert appends a layer to each affected partition, so its cost scales with the size of the change
    rather than the partition. `merge` reduces the rows for each key to one row with the same schema. It
    must be commutative and associative, and a key must not span partitions. It is applied on each write,
    when reading partitions with multiple layers, and by `compact`, which persists the result.
    """

    def __init__(
        self,
        manifest: Manifest,
        name: str,
        schema: str,
        partition_by: str | None,
        merge: Callable[[DataFrame], DataFrame],
        order: Sequence[str],
    ) -> None:
        super().__init__(manifest, name, schema, partition_by)
        self.merge, self.order = merge, order

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        multi_layer = self.with_layers(2, partitions)
        if not multi_layer:
            return self.layers(partitions)
        single_layer = (
            self.parts() if partitions is None else set(partitions)
        ) - multi_layer
        merged_df = self._merged(multi_layer)
        return (
            self.layers(single_layer).unionByName(merged_df)
            if single_layer
            else merged_df
        )

    def layers(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the unmerged rows, for readers that already aggregate by key."""
        return super().read(partitions)

    def with_layers(
        self, min_layers: int, partitions: Collection[str] | None = None
    ) -> set[str]:
        """Return partitions with at least `min_layers` layers (must be >= 2). Adopted data counts as one layer."""
        return {
            partition
            for partition, folders in self.folders(partitions).items()
            if len(folders) >= min_layers
            or (len(folders) == min_layers - 1 and partition in self._adopted_parts())
        }

    def upsert(self, rows: DataFrame, *, unique: bool = False) -> Write:
        """Upsert `rows` as a new layer. If they have no duplicate keys, set `unique` to skip a shuffle."""
        return self.write(rows if unique else self.merge(rows), order=self.order)

    def compact(self, min_layers: int = 2) -> list[Write]:
        """Compact each partition with at least `min_layers` layers into a single layer."""
        targets = self.with_layers(min_layers)
        return (
            [
                self.write(
                    self.merge(self.layers(targets)), order=self.order, replace=targets
                )
            ]
            if targets
            else []
        )

    def batch_stamp(self) -> Column:
        """Return the ordering stamp for a batch write to this dataset."""
        return stamp(
            lit(self.manifest.mark(f"{self.name}.seq")), self.manifest.write_no
        )

    def reach(self, mutations: DataFrame) -> ProgressMarker:
        """Advance the `seq` high-water mark so that later batch writes take precedence over `mutations`."""
        return self.reached(mutations.agg(F.max("seq")).first()[0])

    def reached(self, last_seq: int | None) -> ProgressMarker:
        """Like `reach`, for jobs that already know the maximum `seq` of their mutations."""
        return HighWaterMark(f"{self.name}.seq", last_seq)

    def _merged(self, partitions: Collection[str]) -> DataFrame:
        return self.merge(self.layers(partitions))
