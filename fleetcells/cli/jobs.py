"""A subcommand for each batch job, with an option for each of the job's parameters."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial
from inspect import Parameter, signature

from pyspark.sql import SparkSession

from fleetcells.cli.inputs import INPUTS
from fleetcells.cli.parsers import (
    AddParser,
    Report,
    add_command,
    add_warehouse_argument,
)
from fleetcells.operators.deletes import SCOPES
from fleetcells.plans import (
    daily,
    day_files,
    deleting,
    directories,
    indexing,
    loading,
    maintenance,
    putting,
    retention,
    searching,
    tables,
)
from fleetcells.plans.result import JobResult
from fleetcells.sources.warehouse import Warehouse

JOBS = (
    daily.run_daily_chain,
    day_files.order_raw_days,
    day_files.quarantine_raw_lines,
    day_files.refile_late_readings,
    day_files.export_day_files,
    loading.check_day_tables,
    loading.create_day_tables,
    loading.bulk_load_days,
    loading.create_and_load_days,
    loading.reload_delivered_days,
    loading.bulk_load_puts,
    putting.put_day_files,
    putting.put_positional,
    putting.put_mutations,
    putting.put_typed_readings,
    deleting.apply_deletes,
    deleting.delete_listed,
    deleting.scrub_missing_fixes,
    deleting.purge_unlisted_terminals,
    directories.load_bus_info,
    directories.load_bus_line,
    indexing.index_day_files,
    indexing.index_with_default_line,
    indexing.index_on_put,
    indexing.log_index_actions,
    indexing.replay_index_log,
    indexing.rebuild_index,
    indexing.reconcile_index,
    indexing.reindex_changed_lines,
    indexing.compact_index,
    searching.search_index,
    searching.scan_tracks,
    searching.find_positions,
    maintenance.compact_store,
    maintenance.trim_versions,
    maintenance.snapshot_tables,
    maintenance.restore_snapshot,
    maintenance.restore_snapshots,
    maintenance.split_regions,
    maintenance.merge_days_into_archive,
    retention.expire_days,
    tables.create_tables,
    tables.truncate_tables,
    tables.drop_tables,
)

# argparse settings for the non-DataFrame job parameters.
_OPTIONS = {
    "cut_off": {"metavar": "DAY", "help": "the first day to keep"},
    "drop_splits": {"action": "store_true", "help": "leave each table with one region"},
    "drop_unlisted": {
        "action": "store_true",
        "help": "leave out terminals that the directory doesn't list",
    },
    "families": {
        "nargs": "+",
        "metavar": "FAMILY",
        "help": "the families to declare, or to delete",
    },
    "family": {"help": "the family of the listed columns, if the lists don't name it"},
    "files_per_region": {
        "type": int,
        "metavar": "N",
        "help": "files to write for each region, from 1 to 32",
    },
    "headers": {
        "nargs": "+",
        "metavar": "QUALIFIER",
        "help": "the names of the values, by position",
    },
    "in_pieces": {
        "action": "store_true",
        "help": "cut the files into key ranges that are written in parallel",
    },
    "instant": {
        "type": int,
        "metavar": "MS",
        "help": "epoch milliseconds; by default the present time",
    },
    "n_regions": {"type": int, "metavar": "N", "help": "the number of regions"},
    "n_shares": {
        "type": int,
        "metavar": "N",
        "help": "a region may hold one in so many of its table's cells",
    },
    "n_versions": {
        "type": int,
        "metavar": "N",
        "help": "the number of versions that each column keeps",
    },
    "name": {"help": "the snapshot's name"},
    "names": {"nargs": "+", "metavar": "NAME", "help": "the snapshots' names"},
    "region_bytes": {
        "type": int,
        "metavar": "BYTES",
        "help": "the size that a new table's regions should have",
    },
    "scopes": {
        "nargs": "+",
        "choices": list(SCOPES),
        "help": "the kinds of deletes to apply; by default all",
    },
    "split_keys": {
        "nargs": "+",
        "metavar": "KEY",
        "help": "where the second and later regions start",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "tables": {
        "nargs": "+",
        "metavar": "TABLE",
        "help": "the tables, or days, to work on",
    },
    "up_to": {
        "type": int,
        "metavar": "MS",
        "help": "the last version to delete; by default the present time",
    },
    "version": {
        "type": int,
        "metavar": "MS",
        "help": "the version of the new cells; by default the present time",
    },
}


def _get_job_parameters(job: Callable[..., JobResult]) -> list[Parameter]:
    return [
        parameter
        for parameter in signature(job).parameters.values()
        if parameter.name != "warehouse"
    ]


def add_commands(add_parser: AddParser) -> None:
    for job in JOBS:
        parser = add_command(add_parser, job.__name__, job.__doc__, partial(_run, job))
        add_warehouse_argument(parser)
        for parameter in _get_job_parameters(job):
            name = parameter.name
            required = parameter.default is Parameter.empty
            if name in INPUTS:
                INPUTS[name].add_to(parser, name, required)
            else:
                parser.add_argument(
                    "--" + name.replace("_", "-"), required=required, **_OPTIONS[name]
                )
        is_search = "requests" in signature(job).parameters
        parser.add_argument(
            "--rows",
            required=is_search,
            metavar="FOLDER",
            help="a new folder for the job's rows",
        )
        if job is daily.run_daily_chain:
            parser.set_defaults(new_days=True)


def _run(job: Callable[..., JobResult], spark: SparkSession, args: Namespace) -> Report:
    warehouse = Warehouse(spark, args.warehouse)
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    options |= {
        name: INPUTS[name].read(warehouse, path, args)
        for name, path in options.items()
        if name in INPUTS
    }
    job_kwargs = {name: value for name, value in options.items() if value is not None}
    result = job(warehouse, **job_kwargs)
    if args.rows:
        result.rows.write.parquet(args.rows)
    return result.report
