"""Jobs that write sorted day files."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, collect_set, lit, struct, to_json

from fleetcells.operators import days, parse
from fleetcells.plans.delivery import stage_lines
from fleetcells.plans.result import JobResult
from fleetcells.runtime import materialize, materialize_with_metrics, run_concurrently
from fleetcells.sources.warehouse import Warehouse


def order_raw_days(
    warehouse: Warehouse, raw_lines: DataFrame, *, strict: bool = False
) -> JobResult:
    """Convert raw day folders to day files of the local terminals' readings, sorted by row key and time.

    Only days present in the input are overwritten. Malformed lines are quarantined, or with `strict`
    fail the job before it writes. The result rows are the new files' lines with their `pos`.
    """
    with stage_lines(parse.parse_raw_lines(raw_lines).drop("zdbh")) as staged:
        readings = parse.filter_valid(staged.rows)
        malformed = parse.filter_malformed_raw(staged.rows)
        if strict:
            parse.raise_on_rejects(malformed)
        sort_keys = ["row_key", *parse.READING, "line_id"]
        input_days = sorted(staged.figures["days"])
        files, rejects = run_concurrently(
            warehouse.spark,
            lambda: warehouse.day_files.replace_days(
                readings, parse.day_line_text(), sort_keys, input_days
            ),
            lambda: warehouse.quarantine.add_lines("order_raw_days", malformed),
        )
    warehouse.publish(files, rejects)
    report = {"days": input_days, "n_quarantined": rejects.n_records}
    return JobResult(warehouse.day_files.numbered(files), report)


def quarantine_raw_lines(
    warehouse: Warehouse, raw_lines: DataFrame, *, strict: bool = False
) -> JobResult:
    """Quarantine all raw lines excluded from day files, including those from foreign terminals or outside day folders.

    With `strict`, a malformed line fails the job instead.
    """
    parsed = parse.parse_raw_lines(raw_lines)
    if strict:
        parse.raise_on_rejects(parse.filter_malformed_raw(parsed))
    rejects = warehouse.quarantine.add_lines(
        "quarantine_raw_lines", parse.filter_rejected(parsed)
    )
    warehouse.publish(rejects)
    return JobResult(
        warehouse.quarantine.written(rejects.write),
        {"n_quarantined": rejects.n_records},
    )


def refile_late_readings(warehouse: Warehouse, raw_lines: DataFrame) -> JobResult:
    """Merge late-arriving readings from another day's raw folder into the existing day files for their event date.

    Only affected days are rewritten, deduplicated and sorted, so the job is idempotent.
    The result rows are those days' lines, with `pos` and an `added` flag.
    """
    day_files = warehouse.day_files
    eligible_lines = days.find_late_lines(raw_lines).filter(
        col("day_id").isin(*day_files.parts())
    )
    late_lines, metrics = materialize_with_metrics(
        eligible_lines, days=collect_set("day_id")
    )
    existing_lines = day_files.read(metrics["days"]).select(*late_lines.columns)
    merged = materialize(
        late_lines.withColumn("added", lit(True))
        .union(existing_lines.withColumn("added", lit(False)))
        .groupBy(*late_lines.columns)
        .agg(bool_and("added").alias("added"))
    )
    files = day_files.replace_days(merged, col("line_text"), ["line_text"])
    warehouse.publish(files)
    lines = day_files.numbered(files).join(
        merged.filter("added"), late_lines.columns, "left"
    )
    return JobResult(lines.fillna({"added": False}), {"days": sorted(files.added)})


def export_day_files(
    warehouse: Warehouse, tables: Collection[str] | None = None
) -> JobResult:
    """Export stored tables as sorted text that round-trips through the load jobs.

    Rows that wouldn't round-trip are quarantined. The result rows are the exported lines with their `pos`.
    """
    rows = materialize(days.build_export_rows(warehouse.store.unmerged(tables)))
    days_to_replace = warehouse.exports.parts() if tables is None else tables
    record = to_json(struct("row_key", *parse.READING))
    files, rejects = run_concurrently(
        warehouse.spark,
        lambda: warehouse.exports.replace_days(
            parse.filter_valid(rows),
            parse.day_line_text(),
            ["row_key"],
            days_to_replace,
        ),
        lambda: warehouse.quarantine.add(
            "export_day_files",
            parse.filter_rejected(rows),
            record=record,
            origin=col("day_id"),
        ),
    )
    warehouse.publish(files, rejects)
    report = {
        "folders": warehouse.exports.folders(files.added),
        "n_quarantined": rejects.n_records,
    }
    return JobResult(warehouse.exports.numbered(files), report)
