"""Jobs that delete from the store and the index."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetcells.functions.keys import extract_terminal
from fleetcells.operators import deletes
from fleetcells.operators.cells import POSITION_COLUMNS, ROW_ID_FIELDS
from fleetcells.operators.directory import get_line_per_terminal
from fleetcells.operators.documents import DOCUMENT_ID_FIELDS
from fleetcells.operators.joins import skew_join
from fleetcells.operators.reads import to_wide_rows
from fleetcells.plans.result import JobResult
from fleetcells.runtime import materialize, run_concurrently
from fleetcells.sources.store import now_ms
from fleetcells.sources.warehouse import Warehouse

# Columns that are meaningless in a reading without a GPS fix.
FIX_COLUMNS = POSITION_COLUMNS | {"src": ("META", "SRC")}


def apply_deletes(
    warehouse: Warehouse,
    mutations: DataFrame,
    *,
    scopes: Collection[str] = tuple(deletes.SCOPES),
) -> JobResult:
    """Apply the deletes in `mutations` whose scope is in `scopes`. The result rows are the new delete markers."""
    if unknown_scopes := set(scopes) - set(deletes.SCOPES):
        raise ValueError(
            f"unknown scopes {sorted(unknown_scopes)}; there are {list(deletes.SCOPES)}"
        )
    edit = warehouse.store.delete(
        deletes.from_deletes(mutations).filter(col("scope").isin(*scopes))
    )
    warehouse.publish(edit)
    return JobResult(
        warehouse.store.markers.written(edit), {"tables": sorted(edit.added)}
    )


def delete_listed(
    warehouse: Warehouse,
    keys: DataFrame | None = None,
    column_lists: DataFrame | None = None,
    *,
    families: Collection[str] | None = None,
    family: str | None = None,
    up_to: int | None = None,
) -> JobResult:
    """Atomically delete data from the specified rows and remove those rows from the index.

    For rows in `keys`, delete `families`, or the whole row if that is None. For rows in `column_lists`, delete
    their `columns`, from one `family` or several (see `deletes.build_markers_from_lists`); a row that lists no
    columns is unchanged and stays indexed. Versions above `up_to` (default: the current time) are kept unless
    explicitly listed. The result rows are the new delete markers.
    """
    store = warehouse.store
    up_to = now_ms() if up_to is None else up_to
    marker_dfs = []
    if keys is not None and families is not None:
        marker_dfs.append(deletes.build_family_markers(keys, families, up_to))
    elif keys is not None:
        marker_dfs.append(deletes.row_markers(keys, up_to))
    if column_lists is not None:
        marker_dfs.append(deletes.build_markers_from_lists(column_lists, up_to, family))
    if not marker_dfs:
        raise ValueError("give keys, column lists or both")

    edit = store.delete(
        reduce(DataFrame.union, marker_dfs).dropna(subset=list(ROW_ID_FIELDS))
    )
    markers = store.markers.written(edit)
    warehouse.publish(
        edit,
        warehouse.index.delete(
            markers.select(*ROW_ID_FIELDS).toDF(*DOCUMENT_ID_FIELDS).distinct()
        ),
    )
    return JobResult(markers, {"tables": sorted(edit.added)})


def scrub_missing_fixes(
    warehouse: Warehouse, tables: Collection[str] | None = None
) -> JobResult:
    """Delete all versions of `FIX_COLUMNS` from rows currently at (0, 0). The result rows are the new delete markers.

    Each column is deleted up to its own latest version, so that later corrections remain visible.
    """
    store = warehouse.store
    rows_without_fix = to_wide_rows(
        store.unmerged(tables), FIX_COLUMNS, versions=True
    ).filter("jd = '0' AND wd = '0'")
    stack_args = [
        f"map('{family}', array('{name}')), {field}_version"
        for field, (family, name) in FIX_COLUMNS.items()
    ]
    column_lists = rows_without_fix.selectExpr(
        *ROW_ID_FIELDS,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (columns, newest)",
    )
    edit = store.delete(
        deletes.build_markers_from_lists(
            column_lists.filter("newest IS NOT NULL"), col("newest")
        )
    )
    warehouse.publish(edit)
    return JobResult(store.markers.written(edit), {"tables": sorted(edit.added)})


def purge_unlisted_terminals(
    warehouse: Warehouse, tables: Collection[str] | None = None
) -> JobResult:
    """Atomically delete all rows and documents of terminals that are missing from the directory.

    The result rows count the deleted rows, cell versions and documents by day and terminal.
    """
    listed_terminals = get_line_per_terminal(warehouse.bus_info.read())

    def filter_unlisted(df: DataFrame) -> DataFrame:
        return skew_join(
            df.withColumn("zdbh", extract_terminal("row_key")),
            listed_terminals,
            ["zdbh"],
            "left_anti",
        )

    cells_by_row = filter_unlisted(warehouse.store.cells(tables)).groupBy(
        *ROW_ID_FIELDS, "zdbh"
    )
    rows, documents = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            cells_by_row.agg(
                count("*").alias("n_cells"), F.max("cell_version").alias("newest")
            )
        ),
        lambda: materialize(
            filter_unlisted(
                warehouse.index.documents(tables).select(*DOCUMENT_ID_FIELDS)
            )
        ),
    )
    edits = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store.delete(deletes.row_markers(rows, col("newest"))),
        lambda: warehouse.index.delete(documents),
    )
    warehouse.publish(*edits)

    deleted_counts = rows.selectExpr(
        "table_name AS day_id", "zdbh", "1 AS n_rows", "n_cells", "0 AS n_docs"
    ).union(documents.selectExpr("day_id", "zdbh", "0", "0", "1"))
    totals = [F.sum(name).alias(name) for name in ("n_rows", "n_cells", "n_docs")]
    days = sorted({day for edit in edits for day in edit.added})
    return JobResult(
        deleted_counts.groupBy("day_id", "zdbh").agg(*totals), {"days": days}
    )
