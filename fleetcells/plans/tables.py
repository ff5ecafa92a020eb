"""Jobs that create, truncate and drop store tables by name. Each job's result rows are the updated catalog."""

from collections.abc import Collection

from fleetcells.operators.cells import GPS_FAMILY
from fleetcells.operators.regions import Table
from fleetcells.plans.result import JobResult
from fleetcells.sources.store import require_families
from fleetcells.sources.warehouse import Warehouse


def create_tables(
    warehouse: Warehouse,
    tables: Collection[str],
    *,
    families: Collection[str] = (GPS_FAMILY,),
    split_keys: Collection[str] = (),
) -> JobResult:
    """Create tables with the given column families and split keys.

    Existing tables are left unchanged, but must already declare those families.
    """
    store = warehouse.store
    existing_tables = store.tables(tables)
    require_families(existing_tables, *families)
    new_tables = {
        name: Table.of(families, split_keys)
        for name in tables
        if name not in existing_tables
    }
    warehouse.publish(store.define(new_tables))
    return JobResult(store.catalog.read(), {"created": sorted(new_tables)})


def truncate_tables(
    warehouse: Warehouse, tables: Collection[str], *, drop_splits: bool = False
) -> JobResult:
    """Truncate tables, preserving their column families and, unless `drop_splits` is set, their split keys."""
    warehouse.publish(*warehouse.store.truncate(tables, keep_splits=not drop_splits))
    return JobResult(warehouse.store.catalog.read(), {"emptied": sorted(tables)})


def drop_tables(warehouse: Warehouse, tables: Collection[str]) -> JobResult:
    """Drop tables from the store, retaining their snapshots."""
    warehouse.publish(*warehouse.store.drop(tables))
    return JobResult(warehouse.store.catalog.read(), {"dropped": sorted(tables)})
