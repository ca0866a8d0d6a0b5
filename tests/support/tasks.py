"""Collect a job's task metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class WriteMetrics(NamedTuple):
    """Total rows written and the highest peak execution memory, in bytes, of any write task."""

    rows: int
    held_bytes: int


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> list[dict]:
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return [metrics for event in events if (metrics := event.get("Task Metrics"))]


def measure_writes(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> WriteMetrics:
    tasks = [
        WriteMetrics(
            metrics["Output Metrics"]["Records Written"],
            metrics["Peak Execution Memory"],
        )
        for metrics in collect_task_metrics(spark, log_dir, job)
    ]
    return WriteMetrics(
        sum(task.rows for task in tasks),
        max(task.held_bytes for task in tasks if task.rows),
    )
