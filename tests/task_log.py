"""Collect per-task I/O, shuffle and memory metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    rows_fetched: int
    rows_shuffled: int
    rows_written: int
    peak_bytes: int
    rows_scanned: int
    bytes_shuffled: int


@contextmanager
def logged_tasks(spark: SparkSession, log_dir: Path) -> Iterator[list[Task]]:
    """Yield a list that is filled with the block's task metrics on exit. ``log_dir`` must be empty."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    tasks = []
    conf = sc.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as log_file:
        events = map(json.loads, log_file)
        tasks += [
            _parse_task_metrics(event["Task Metrics"])
            for event in events
            if "Task Metrics" in event
        ]


def _parse_task_metrics(metrics: dict) -> Task:
    return Task(
        metrics["Shuffle Read Metrics"]["Total Records Read"],
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
        metrics["Output Metrics"]["Records Written"],
        metrics["Peak Execution Memory"],
        metrics["Input Metrics"]["Records Read"],
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
    )
