"""Queries for the terminal and bus line directories and the search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetcells.operators import directory, documents, lookups, parse
from fleetcells.plans import directories, indexing
from fleetcells.queries.scratch import create_scratch_warehouse
from fleetcells.sources.tables import read_table, read_tables


def _read_directory_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, "directory_lines").filter(
        col("file_name") == name
    )


def load_bus_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming file into the terminal directory and return each record with its outcome."""
    lines = _read_directory_lines(spark, data_dir, directory.TERMINAL_FILE)
    return directories.load_bus_info(
        create_scratch_warehouse(spark, data_dir, "bus_info"), lines
    ).rows


def load_bus_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming file into the bus line directory and return each record with its outcome."""
    lines = _read_directory_lines(spark, data_dir, directory.LINE_FILE)
    return directories.load_bus_line(
        create_scratch_warehouse(spark, data_dir, "bus_line"), lines
    ).rows


def audit_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistencies between the two directories and the GPS feed."""
    return directory.audit(
        *read_tables(spark, data_dir, "bus_info", "bus_line", "gps_readings")
    )


def lookup_terminal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the bus line and routes for each requested terminal."""
    return directory.look_up_lines(
        *read_tables(spark, data_dir, "search_requests", "bus_info", "bus_line")
    )


def join_readings_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid reading in the daily files to all directory records for its terminal."""
    readings = parse.filter_valid(
        parse.parse_day_lines(
            read_table(spark, data_dir, "day_lines"), need_terminal=True
        )
    )
    joined = documents.match_records(readings, read_table(spark, data_dir, "bus_info"))
    return joined.select("line_id", "bus_id", *documents.DOCUMENT_FIELDS)


def index_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the daily files using the terminal file and return the full index, flagging written documents."""
    warehouse = create_scratch_warehouse(spark, data_dir, "index_docs")
    terminal_lines = _read_directory_lines(spark, data_dir, directory.TERMINAL_FILE)
    indexing.index_day_files(
        warehouse, read_table(spark, data_dir, "day_lines"), terminal_lines
    )
    index = warehouse.index.documents(with_write_no=True)
    return index.selectExpr(
        *documents.DOCUMENT_FIELDS, "write_no IS NOT NULL AS written"
    )


def index_with_default_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per row key in the daily files, using a default bus line for unlisted terminals."""
    warehouse = create_scratch_warehouse(spark, data_dir, "bus_info")
    return indexing.index_with_default_line(
        warehouse, read_table(spark, data_dir, "day_lines")
    ).rows


def index_listed_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per row key in the daily files, skipping terminals missing from the directory."""
    warehouse = create_scratch_warehouse(spark, data_dir, "bus_info")
    job = indexing.index_with_default_line(
        warehouse, read_table(spark, data_dir, "day_lines"), drop_unlisted=True
    )
    return job.rows.drop("listed")


def index_on_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily files to indexed tables as puts and return the upserted documents."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "store_tables", "bus_info", "index_docs"
    )
    return indexing.index_on_put(
        warehouse, read_table(spark, data_dir, "day_lines")
    ).rows


def index_changes_from_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index action for each put and delete."""
    warehouse = create_scratch_warehouse(spark, data_dir, "bus_info")
    return indexing.log_index_actions(
        warehouse, read_table(spark, data_dir, "mutations")
    ).rows


def replay_index_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged actions for all puts and deletes in one batch and return the updated index."""
    warehouse = create_scratch_warehouse(spark, data_dir, "bus_info", "index_docs")
    indexing.log_index_actions(warehouse, read_table(spark, data_dir, "mutations"))
    return indexing.replay_index_log(warehouse).rows


def rebuild_index_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the index from the stored tables and return its documents."""
    return indexing.rebuild_index(
        create_scratch_warehouse(spark, data_dir, "store_cells", "bus_info")
    ).rows


def reconcile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the index and return the missing, orphaned and stale documents that were repaired."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "store_cells", "index_docs", "bus_info"
    )
    return indexing.reconcile_index(warehouse).rows


def reindex_changed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex and return the documents whose bus line changed in the new terminal file."""
    warehouse = create_scratch_warehouse(spark, data_dir, "bus_info", "index_docs")
    return indexing.reindex_changed_lines(
        warehouse, _read_directory_lines(spark, data_dir, directory.TERMINAL_FILE)
    ).rows


def search_index_and_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the index for each request and fetch each hit's position from the store."""
    return lookups.search_and_fetch(
        *read_tables(spark, data_dir, "index_docs", "store_cells", "search_requests")
    )


def line_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count indexed readings and active terminals per bus line, day and hour."""
    return documents.hourly_activity(read_table(spark, data_dir, "index_docs"))
