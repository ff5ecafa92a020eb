"""Jobs that write to the store with regular puts. Each job's result rows are the cells it wrote."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, struct, to_json, when

from fleetcells.operators import cells, days, feed, parse
from fleetcells.operators.cells import CELL_FIELDS, GPS_FAMILY, READING_QUALIFIERS
from fleetcells.operators.regions import Tables, has_column_family
from fleetcells.plans.delivery import delivered, stage_lines
from fleetcells.plans.result import JobResult
from fleetcells.runtime import run_concurrently
from fleetcells.sources.store import MissingFamilyError
from fleetcells.sources.warehouse import Warehouse


def put_day_files(
    warehouse: Warehouse, day_lines: DataFrame, *, version: int | None = None
) -> JobResult:
    """Put day files into their existing tables at a single `version`, which defaults to the current time.

    Lines are deduplicated by key, keeping the last. Other versions are preserved, and reruns with the
    same version are idempotent. Days without a compatible table are skipped and reported.
    """
    store = warehouse.store
    with delivered(warehouse, day_lines) as delivery:
        parsed = delivery.parsed(delivery.ready)
        store_write, rejects = run_concurrently(
            warehouse.spark,
            lambda: store.put(
                cells.from_readings(days.last_readings(parse.filter_valid(parsed))),
                version,
                unique=True,
            ),
            lambda: warehouse.quarantine.add_lines(
                "put_day_files", parse.filter_rejected(parsed)
            ),
        )
    warehouse.publish(store_write, rejects)
    report = {
        "written": sorted(delivery.ready),
        "skipped": delivery.skipped,
        "n_quarantined": rejects.n_records,
    }
    return JobResult(store.stored.written(store_write).select(*CELL_FIELDS), report)


def put_positional(
    warehouse: Warehouse,
    day_lines: DataFrame,
    *,
    headers: Sequence[str] = READING_QUALIFIERS,
    version: int | None = None,
) -> JobResult:
    """Put lines consisting of a key and positional values named by `headers`, creating missing day tables.

    Lines may have any number of values. Per key, each column takes its value from the last line that has one.
    """
    store = warehouse.store
    with stage_lines(parse.parse_keyed_values(day_lines)) as parsed:
        rows = days.to_positional_rows(parsed.rows)
        store_write, rejects = run_concurrently(
            warehouse.spark,
            lambda: store.put(
                cells.from_latest_lists(rows, GPS_FAMILY, headers), version, unique=True
            ),
            lambda: warehouse.quarantine.add_lines(
                "put_positional", parse.filter_rejected(parsed.rows)
            ),
        )
    warehouse.publish(
        store.create_missing(store_write.added, GPS_FAMILY), store_write, rejects
    )
    report = {"written": sorted(store_write.added), "n_quarantined": rejects.n_records}
    return JobResult(store.stored.written(store_write).select(*CELL_FIELDS), report)


def _put_reject_reason(tables: Tables, families: Column) -> Column:
    """Return the rejection reason if the row's table can't accept all of `families`, otherwise null."""
    reason = when(col("table_name").isin(*tables), "undeclared_family").otherwise(
        "unknown_table"
    )
    return when(
        exists(families, lambda family: ~has_column_family(tables, family)), reason
    )


def put_mutations(warehouse: Warehouse, mutations: DataFrame) -> JobResult:
    """Write the puts in `mutations`, which may span column families and specify their own versions.

    If a put targets an unknown table or an undeclared column family, the entire put is quarantined.
    Reruns are idempotent.
    """
    store = warehouse.store
    families = F.filter("entries", cells.is_complete)["family"]
    puts = mutations.filter("op = 'put'").withColumn(
        "reason", _put_reject_reason(store.tables(), families)
    )
    store_write, rejects, watermark = run_concurrently(
        warehouse.spark,
        lambda: store.put(cells.from_puts(parse.filter_valid(puts))),
        lambda: warehouse.quarantine.add_mutations(
            "put_mutations", parse.filter_rejected(puts)
        ),
        lambda: store.stored.reach(puts),
    )
    warehouse.publish(store_write, rejects, watermark)
    report = {"written": sorted(store_write.added), "n_quarantined": rejects.n_records}
    return JobResult(store.stored.written(store_write).select(*CELL_FIELDS), report)


def put_rows(
    warehouse: Warehouse,
    rows: DataFrame,
    *,
    family: str | None = None,
    headers: Sequence[str] | None = None,
    version: int | None = None,
    strict: bool = True,
) -> JobResult:
    """Put rows whose `values` are arrays, maps or nested maps, as accepted by `cells.from_rows`.

    With `strict`, a cell that targets an unknown table or an undeclared column family raises an error and
    nothing is written. Otherwise, that cell's entire row is quarantined and the remaining rows are written.
    """
    store = warehouse.store
    validated = rows.withColumn(
        "reason",
        _put_reject_reason(store.tables(), cells.non_empty_families(rows, family)),
    )
    invalid_rows = parse.filter_rejected(validated).withColumn(
        "record", to_json(struct(*rows.columns))
    )
    if strict and (row := invalid_rows.first()):
        raise MissingFamilyError(f"{row.reason}: {row.record}")
    store_write, rejects = run_concurrently(
        warehouse.spark,
        lambda: store.put(
            cells.from_rows(parse.filter_valid(validated), family, headers), version
        ),
        lambda: warehouse.quarantine.add(
            "put_rows",
            invalid_rows.dropDuplicates(["record"]),
            record=col("record"),
            origin=col("table_name"),
        ),
    )
    warehouse.publish(store_write, rejects)
    report = {"written": sorted(store_write.added), "n_quarantined": rejects.n_records}
    return JobResult(store.stored.written(store_write).select(*CELL_FIELDS), report)


def put_typed_readings(warehouse: Warehouse, readings: DataFrame) -> JobResult:
    """Put the feed's readings into the byte store as binary-encoded cells, creating missing day tables."""
    store = warehouse.byte_store
    store_write = store.put(feed.encode_typed_cells(readings), unique=True)
    warehouse.publish(store.create_missing(store_write.added, GPS_FAMILY), store_write)
    return JobResult(
        store.stored.written(store_write).select(*CELL_FIELDS),
        {"written": sorted(store_write.added)},
    )
