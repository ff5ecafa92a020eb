"""Batch jobs for the search index. Unless noted otherwise, each job's result rows are the documents it wrote."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from fleetcells.functions.keys import extract_terminal
from fleetcells.operators import cells, days, directory, documents, parse
from fleetcells.operators.documents import DOCUMENT_FIELDS, DOCUMENT_ID_FIELDS
from fleetcells.operators.joins import skew_join
from fleetcells.plans.delivery import delivered, stage_lines
from fleetcells.plans.result import JobResult
from fleetcells.runtime import materialize, run_concurrently
from fleetcells.sources.quarantine import QuarantinedBatch
from fleetcells.sources.warehouse import Warehouse


def index_day_files(
    warehouse: Warehouse, day_lines: DataFrame, terminal_lines: DataFrame | None = None
) -> JobResult:
    """Upsert one document per row key with a matching terminal record, leaving other documents unchanged.

    Terminal records are parsed from `terminal_lines` without quote handling, or default to the stored directory.
    """
    with stage_lines(
        parse.parse_day_lines(day_lines, need_terminal=True).drop("jd", "wd")
    ) as parsed:
        return index_readings(warehouse, parsed.rows, terminal_lines)


def index_readings(
    warehouse: Warehouse, readings: DataFrame, terminal_lines: DataFrame | None = None
) -> JobResult:
    """Index already parsed lines. See `index_day_files`."""
    job_name = "index_day_files"
    index = warehouse.index
    if terminal_lines is None:
        terminals, inputs = warehouse.bus_info.read(), [readings]
    else:
        parsed_terminals = parse.parse_plain_records(
            terminal_lines, directory.TERMINAL_FIELDS
        )
        terminals, inputs = parse.filter_valid(parsed_terminals), [
            readings,
            parsed_terminals,
        ]

    def quarantine_rejects() -> list[QuarantinedBatch]:
        return [
            warehouse.quarantine.add_lines(job_name, parse.filter_rejected(parsed))
            for parsed in inputs
        ]

    matched, rejects = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            documents.from_matches(parse.filter_valid(readings), terminals)
        ),
        quarantine_rejects,
    )
    index_write, n_matches = run_concurrently(
        warehouse.spark,
        lambda: index.upsert(matched),
        matched.groupBy("day_id").sum("n_matches").collect,
    )
    warehouse.publish(index_write, *rejects)
    report = {
        "n_matches": dict(sorted(n_matches)),
        "n_quarantined": sum(batch.n_records for batch in rejects),
    }
    return JobResult(matched.select(*DOCUMENT_FIELDS), report)


def index_with_default_line(
    warehouse: Warehouse, day_lines: DataFrame, *, drop_unlisted: bool = False
) -> JobResult:
    """Upsert one document per row key. Unlisted terminals are flagged, or dropped if `drop_unlisted` is set."""
    with stage_lines(parse.parse_day_lines(day_lines).drop("jd", "wd")) as parsed:
        all_docs = documents.from_lookups(
            parse.filter_valid(parsed.rows), warehouse.bus_info.read()
        )
        docs_to_index, rejects = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                all_docs.filter("listed") if drop_unlisted else all_docs
            ),
            lambda: warehouse.quarantine.add_lines(
                "index_with_default_line", parse.filter_rejected(parsed.rows)
            ),
        )
    index_write = warehouse.index.upsert(docs_to_index)
    warehouse.publish(index_write, rejects)
    return JobResult(
        docs_to_index,
        {"days": sorted(index_write.added), "n_quarantined": rejects.n_records},
    )


def index_on_put(
    warehouse: Warehouse, day_lines: DataFrame, *, version: int | None = None
) -> JobResult:
    """Put day files into their tables and index each put under its own GPS date.

    Documents of unlisted terminals keep their existing bus line. Puts whose key or timestamp is too
    short are stored but not indexed, and are quarantined with that reason.
    """
    write_no = warehouse.manifest.write_no
    with delivered(warehouse, day_lines) as delivery:
        parsed = delivery.parsed(delivery.ready)
        new_cells = cells.from_readings(days.last_readings(parse.filter_valid(parsed)))
        reason = coalesce("reason", documents.unindexable_reason(col("gpssj")))
        validated = parsed.withColumns(
            {
                "reason": reason,
                "line_text": coalesce("line_text", parse.day_line_text()),
            }
        )
        new_docs = documents.from_put_lines(
            parse.filter_valid(validated), warehouse.bus_info.read()
        )
        store_write, index_write, rejects = run_concurrently(
            warehouse.spark,
            lambda: warehouse.store.put(new_cells, version, unique=True),
            lambda: warehouse.index.upsert(new_docs, keep_line=True),
            lambda: warehouse.quarantine.add_lines(
                "index_on_put", parse.filter_rejected(validated)
            ),
        )
    warehouse.publish(store_write, index_write, rejects)
    merged = warehouse.index.documents(index_write.added, with_write_no=True)
    report = {
        "days": sorted(index_write.added),
        "skipped": delivery.skipped,
        "n_quarantined": rejects.n_records,
    }
    return JobResult(
        merged.filter(col("write_no") == write_no).drop("write_no"), report
    )


def log_index_actions(warehouse: Warehouse, mutations: DataFrame) -> JobResult:
    """Log the index upsert or delete for each mutation without applying it.

    Returns the actions for all mutations, including skipped ones.
    """
    actions = materialize(
        documents.build_index_actions(mutations, warehouse.bus_info.read()).distinct()
    )
    log_write = warehouse.index_log.upsert(
        actions.filter("index_op != 'skip'"), unique=True
    )
    warehouse.publish(log_write)
    return JobResult(actions, {"days": sorted(log_write.added)})


def replay_index_log(
    warehouse: Warehouse, tables: Collection[str] | None = None
) -> JobResult:
    """Apply the logged upserts and deletes for the given days (default: all) to the index.

    Replay is idempotent: actions that were already applied have no effect. Returns those days' documents.
    """
    index = warehouse.index
    actions = warehouse.index_log.layers(tables)
    index_write, watermark = run_concurrently(
        warehouse.spark,
        lambda: index.apply(actions),
        lambda: index.stored.reach(actions),
    )
    warehouse.publish(index_write, watermark)
    return JobResult(index.documents(tables), {"days": sorted(index_write.added)})


def rebuild_index(
    warehouse: Warehouse, tables: Collection[str] | None = None
) -> JobResult:
    """Rebuild the index for the given days (default: all) from the store, clearing days that yield no documents."""
    index = warehouse.index
    expected = documents.from_cells(
        warehouse.store.unmerged(tables), warehouse.bus_info.read()
    )
    index_write = index.replace_days(expected, tables)
    warehouse.publish(index_write)
    return JobResult(index.documents(tables), {"days": sorted(index_write.replaced)})


def reconcile_index(
    warehouse: Warehouse, tables: Collection[str] | None = None
) -> JobResult:
    """Repair documents that are inconsistent with the store or the directory, and return the mismatches."""
    expected = documents.from_cells(
        warehouse.store.unmerged(tables), warehouse.bus_info.read()
    )
    mismatches = materialize(
        documents.find_mismatches(expected, warehouse.index.documents(tables))
    )
    repairs = mismatches.withColumnsRenamed(
        {"expected_gpssj": "gpssj", "expected_xlmc": "xlmc"}
    )
    index_write = warehouse.index.upsert(
        repairs.withColumn("zdbh", extract_terminal("row_key")),
        deleted=col("problem") == "orphan",
    )
    warehouse.publish(index_write)
    return JobResult(mismatches, {"days": sorted(index_write.added)})


def reindex_changed_lines(warehouse: Warehouse, terminal_lines: DataFrame) -> JobResult:
    """Update the documents of terminals that a new terminal file assigns to a different bus line.

    The file is compared with the stored directory, so run this before loading it. Returns the
    updated documents with their old and new bus line.
    """
    current = warehouse.bus_info.read()
    incoming = parse.filter_valid(
        parse.parse_csv_records(terminal_lines, directory.TERMINAL_FIELDS)
    )
    line_changes = directory.find_changed_lines(
        current, directory.upsert_records(current, incoming, directory.TERMINAL_FIELDS)
    )
    indexed_docs = warehouse.index.documents().withColumnRenamed("xlmc", "old_xlmc")
    stale_docs = materialize(
        skew_join(indexed_docs, line_changes, ["zdbh"]).filter(
            "old_xlmc IS DISTINCT FROM new_xlmc"
        )
    )
    index_write = warehouse.index.upsert(
        stale_docs.withColumnRenamed("new_xlmc", "xlmc")
    )
    warehouse.publish(index_write)
    rows = stale_docs.select(*DOCUMENT_ID_FIELDS, "zdbh", "old_xlmc", "new_xlmc")
    return JobResult(rows, {"days": sorted(index_write.added)})


def compact_index(warehouse: Warehouse) -> JobResult:
    """Compact each day's upserts so that reads avoid a shuffle, and return all documents."""
    index_writes = warehouse.index.stored.compact()
    warehouse.publish(*index_writes)
    report = {"days": sorted(day for write in index_writes for day in write.replaced)}
    return JobResult(warehouse.index.documents(), report)
