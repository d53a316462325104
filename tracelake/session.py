"""Spark session helpers and shared storage for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tracelake import folders

Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries, so per-query planning and compilation overhead adds up.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended defaults. The library also works with any other session."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("tracelake").config(map=options).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in a single JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tracelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a compressed Parquet table that is deleted when the application ends.

    This allows column pruning and gives the optimizer accurate size statistics. A plain ``checkpoint``
    inherits a size estimate, which every self-join raises to a power.
    """
    spark = rows.sparkSession
    return _written(rows, folders.create_temp_dir(spark, get_shared_folder(spark)))


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``checkpoint_as_table`` variant for iterative jobs. Its tables are deleted on exit."""
    with folders.temporary(spark, get_shared_folder(spark)) as temp_dir:
        yield lambda rows: _written(rows, temp_dir)


@contextmanager
def configured(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != value:
            spark.conf.set(name, previous_value)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Ensure newly read input has at least one partition per core before expensive per-row work.

    Large inputs already have enough partitions and are not shuffled. Streams are always repartitioned
    because the partition count of their micro-batches is unknown.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.isStreaming or rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _written(rows: DataFrame, parent_dir: str) -> DataFrame:
    spark = rows.sparkSession
    table_path = f"{parent_dir}/{uuid.uuid4().hex}"
    # Once the table is written, its upstream shuffle files only waste executor disk space.
    with configured(spark, RELEASE_SHUFFLES_SETTING, "true"):
        rows.write.parquet(table_path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(table_path)
