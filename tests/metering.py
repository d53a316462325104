"""Collect a job's input metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the number of rows its tasks read from tables, excluding checkpoints."""
    return sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in _collect_task_metrics(spark, job)
    )


def _collect_task_metrics(spark: SparkSession, job: Callable[[], object]) -> list[dict]:
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            job()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "job").open() as log_file:
            return [
                event["Task Metrics"]
                for event in map(json.loads, log_file)
                if "Task Metrics" in event
            ]
