"""Text files don't support column pruning, so each job must scan them only once. The input lines are synthetic."""

from pathlib import Path

from fleetcells.plans import daily, day_files, indexing, loading, putting
from fleetcells.sources.text import read_day_files, read_raw_folders
from tests.support.events import read_event_log_metrics, named_work
from tests.support.frames import BUS, DAY, make_day_line, make_raw_line, write_text

TIMES_OF_DAY = [f"08:00:{second:02d}" for second in range(50)]
DAY_FILE_PLANS = (
    loading.create_and_load_days,
    loading.bulk_load_days,
    loading.reload_delivered_days,
    putting.put_day_files,
    putting.put_positional,
    indexing.index_day_files,
    indexing.index_with_default_line,
    indexing.index_on_put,
)


def test_each_job_scans_day_files_once_and_cleans_up_temp_tables(
    spark, warehouse, tmp_path
):
    root = write_text(
        tmp_path / "days",
        {DAY: ["cut", *(make_day_line(BUS, time) for time in TIMES_OF_DAY)]},
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_temp_dirs = set(checkpoint_dir.glob("fleetcells-*"))
    for job in DAY_FILE_PLANS:
        with named_work(spark, f"text of {job.__name__}"):
            job(warehouse, read_day_files(spark, root)).rows.count()
    metrics = read_event_log_metrics(spark)
    assert [
        metrics[f"text of {job.__name__}"].n_text_lines_read for job in DAY_FILE_PLANS
    ] == [51] * len(DAY_FILE_PLANS)
    assert set(checkpoint_dir.glob("fleetcells-*")) == initial_temp_dirs


def test_create_day_tables_computes_counts_splits_and_sizes_in_one_scan(
    spark, warehouse, tmp_path
):
    root = write_text(
        tmp_path / "days",
        {DAY: [make_day_line(BUS, time) for time in TIMES_OF_DAY * 2]},
    )
    with named_work(spark, "text of new tables"):
        job = loading.create_day_tables(
            warehouse, read_day_files(spark, root), region_bytes=2560
        )
        n_keys = [region.n_keys for region in job.rows.collect()]
    assert (n_keys, job.report["n_lines"]) == ([10] * 5, {DAY: 100})
    assert read_event_log_metrics(spark)["text of new tables"].n_text_lines_read == 100


def test_order_raw_days_and_daily_chain_scan_each_input_once(
    spark, warehouse, tmp_path
):
    lines = ["cut", *(make_raw_line(BUS, time) for time in TIMES_OF_DAY)]
    root = write_text(tmp_path / "raw", {f"gps_history_{DAY}/gw.csv": lines})
    with named_work(spark, "text of ordering"):
        day_files.order_raw_days(warehouse, read_raw_folders(spark, root))
    with named_work(spark, "text of the chain"):
        assert (
            daily.run_daily_chain(
                warehouse, read_raw_folders(spark, root), region_bytes=2000
            ).rows.count()
            == 50
        )
    metrics = read_event_log_metrics(spark)
    assert (
        metrics["text of ordering"].n_text_lines_read,
        metrics["text of the chain"].n_text_lines_read,
    ) == (51, 51 + 50)
