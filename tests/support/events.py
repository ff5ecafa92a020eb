"""Collect execution metrics for labelled workloads from the Spark event log."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

# Spark local property that labels a workload. Threads and streaming queries inherit it.
WORK_LABEL_PROPERTY = "tests.work"


@dataclass
class ExecutionMetrics:
    """Executed physical plans, per-task shuffle read counts by stage, and totals across all tasks."""

    plans: set[str] = field(default_factory=set)
    shuffled_rows: dict[int, list[int]] = field(
        default_factory=lambda: defaultdict(list)
    )
    n_failed_fetches: int = 0
    n_text_lines_read: int = 0
    n_rows_written: int = 0


@contextmanager
def named_work(spark: SparkSession, name: str) -> Iterator[None]:
    spark.sparkContext.setLocalProperty(WORK_LABEL_PROPERTY, name)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(WORK_LABEL_PROPERTY, None)


def read_event_log_metrics(spark: SparkSession) -> dict[str, ExecutionMetrics]:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    metrics_by_label = defaultdict(ExecutionMetrics)
    plans = {}
    metrics_by_stage = {}
    text_scan_stages = set()
    with log_path.open() as lines:
        for event in (json.loads(line) for line in lines if line.endswith("\n")):
            if "physicalPlanDescription" in event:
                plans[str(event["executionId"])] = event["physicalPlanDescription"]
            elif (
                event["Event"] == "SparkListenerStageSubmitted"
                and WORK_LABEL_PROPERTY in event["Properties"]
            ):
                metrics = metrics_by_stage[event["Stage Info"]["Stage ID"]] = (
                    metrics_by_label[event["Properties"][WORK_LABEL_PROPERTY]]
                )
                metrics.plans.add(
                    plans.get(event["Properties"].get("spark.sql.execution.id"), "")
                )
                if any(
                    "Scan text" in rdd.get("Scope", "")
                    for rdd in event["Stage Info"]["RDD Info"]
                ):
                    text_scan_stages.add(event["Stage Info"]["Stage ID"])
            elif event["Event"] == "SparkListenerTaskEnd" and (
                metrics := metrics_by_stage.get(event["Stage ID"])
            ):
                metrics.n_failed_fetches += (
                    event["Task End Reason"]["Reason"] == "FetchFailed"
                )
                if task_metrics := event.get("Task Metrics"):
                    metrics.shuffled_rows[event["Stage ID"]].append(
                        task_metrics["Shuffle Read Metrics"]["Total Records Read"]
                    )
                    metrics.n_rows_written += task_metrics["Output Metrics"][
                        "Records Written"
                    ]
                    if event["Stage ID"] in text_scan_stages:
                        metrics.n_text_lines_read += task_metrics["Input Metrics"][
                            "Records Read"
                        ]
    return dict(metrics_by_label)
