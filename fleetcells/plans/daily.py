"""The daily pipeline from raw folders to loaded and indexed tables."""

from dataclasses import replace

from pyspark.sql import DataFrame

from fleetcells.functions.keys import extract_folder_day_id
from fleetcells.operators.cells import READING_COLUMNS
from fleetcells.operators.documents import DOCUMENT_ID_FIELDS
from fleetcells.operators.reads import to_wide_rows
from fleetcells.operators.regions import REGION_BYTES
from fleetcells.plans.day_files import order_raw_days
from fleetcells.plans.delivery import delivered
from fleetcells.plans.indexing import index_readings
from fleetcells.plans.loading import load_new_days
from fleetcells.plans.result import JobResult
from fleetcells.sources.manifest import ProgressMarker
from fleetcells.sources.warehouse import Warehouse

# Key of the progress marker that maps each unfinished day to its next stage.
_PROGRESS_KEY = "daily_chain"


def get_completed_days(warehouse: Warehouse) -> set[str]:
    """Return the fully processed days, whose raw folders can be skipped."""
    return warehouse.store.catalog.parts() - set(
        warehouse.manifest.mark(_PROGRESS_KEY, {})
    )


def run_daily_chain(
    warehouse: Warehouse, raw_lines: DataFrame, *, region_bytes: int = REGION_BYTES
) -> JobResult:
    """Sort, load and index the raw days that have no table yet.

    The raw text and the day files are each read once. Progress is saved after every stage, so a rerun
    after an interruption resumes each day at its pending stage. The result rows are the stored readings
    of the processed days, joined with the bus line from their index documents.
    """
    pending_stages = dict(warehouse.manifest.mark(_PROGRESS_KEY, {}))
    report = {}

    def save_progress(days: list[str], next_stage: str | None) -> None:
        pending_stages.update(dict.fromkeys(days, next_stage))
        warehouse.publish(
            ProgressMarker(
                _PROGRESS_KEY,
                {day: stage for day, stage in pending_stages.items() if stage},
            )
        )

    is_new = ~extract_folder_day_id("folder_name").isin(
        *warehouse.store.catalog.parts(), *pending_stages
    )
    if (order_report := order_raw_days(warehouse, raw_lines.filter(is_new)).report)[
        "days"
    ]:
        report["order"] = order_report
        save_progress(order_report["days"], "load")

    if batch_days := sorted(pending_stages):
        with delivered(warehouse, warehouse.day_files.read(batch_days)) as delivery:
            if days_to_load := [
                day for day in batch_days if pending_stages[day] == "load"
            ]:
                delivery_to_load = replace(
                    delivery, days=set(days_to_load) & set(delivery.days)
                )
                report["load"] = load_new_days(
                    warehouse, delivery_to_load, None, region_bytes
                ).report
                save_progress(days_to_load, "index")
            report["index"] = index_readings(warehouse, delivery.lines).report
        save_progress(batch_days, None)

    stored_rows = to_wide_rows(warehouse.store.unmerged(batch_days), READING_COLUMNS)
    readings = stored_rows.withColumnRenamed("table_name", "day_id")
    bus_lines = warehouse.index.documents(batch_days).select(
        *DOCUMENT_ID_FIELDS, "xlmc"
    )
    return JobResult(readings.join(bus_lines, list(DOCUMENT_ID_FIELDS), "left"), report)
