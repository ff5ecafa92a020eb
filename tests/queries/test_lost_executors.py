"""Check row-numbering, boundary-sampling and streaming-count queries under repeated loss of shuffle output.

Unregistering the map outputs simulates executor loss: Spark recomputes the stages that produced them.
"""

from concurrent.futures import ThreadPoolExecutor, wait

from tests.support.compare import assert_same_rows
from tests.support.events import WORK_LABEL_PROPERTY, read_event_log_metrics
from tests.support.tables import SQL_STATEMENTS

QUERIES = [
    "order_raw_days",
    "split_keys_exact",
    "scan_key_ranges",
    "bulk_load_days",
    "stream_line_counts",
]


def test_results_are_correct_after_shuffle_output_loss(spark, awkward):
    def run_query(name):
        spark.sparkContext.setLocalProperty(WORK_LABEL_PROPERTY, __name__)
        return awkward.query(name).collect()

    spark_env = spark.sparkContext._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    with ThreadPoolExecutor(len(QUERIES)) as pool:
        futures, interval_s = {
            name: pool.submit(run_query, name) for name in QUERIES
        }, 0.2
        while wait(futures.values(), timeout=interval_s).not_done:
            spark_env.mapOutputTracker().removeOutputsOnHost(host)
            interval_s *= 1.05

    for name, future in futures.items():
        assert_same_rows(future.result(), awkward.sql(SQL_STATEMENTS[name]))
    assert read_event_log_metrics(spark)[__name__].n_failed_fetches > 0
