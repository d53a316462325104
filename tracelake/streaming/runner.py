"""Helpers for starting streaming queries that write micro-batches to the store."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelake import folders
from tracelake.operators.keyed import union_all
from tracelake.session import configured, is_local
from tracelake.store.tables import Appendable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADAPTIVE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# Keep state on disk rather than on the heap, and upload only each micro-batch's changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and watermark settings for a streaming query.

    Attributes:
        checkpoint_folder: a folder on shared storage; restarting with the same folder resumes the stream.
        interval: the trigger interval, such as "10 seconds". If unset, the stream processes all
            available data and then stops.
        max_delay: the watermark delay, such as "7 days". Later rows may be dropped, and older state is
            evicted. If unset, every row is processed and state is kept indefinitely.
    """

    checkpoint_folder: str
    interval: str | None = None
    max_delay: str | None = None

    def without_copies(
        self, df: DataFrame, key: tuple[str, ...], time_col: str
    ) -> DataFrame:
        """Keep the first row per key. Duplicates share an event time, so a watermark can evict their state."""
        if self.max_delay:
            df = df.withWatermark(time_col, self.max_delay)
        return df.dropDuplicates([*key, time_col])


def start(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``sink``, which must be idempotent on replay."""
    aqe_enabled = df.sparkSession.conf.get(_ADAPTIVE_ENABLED_KEY)

    def write_with_aqe(batch: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) for stateful streams. The batch is already planned,
        # and the sink's own joins and writes need AQE to split skewed keys and large day partitions.
        with configured(batch.sparkSession, _ADAPTIVE_ENABLED_KEY, aqe_enabled):
            sink(batch, batch_id)

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_with_aqe)
        .option("checkpointLocation", settings.checkpoint_folder)
        .trigger(**trigger)
    )
    with _apply_state_defaults(df.sparkSession):
        return writer.start()


def start_deduplicated_stream(
    df: DataFrame,
    stored_keys: DataFrame,
    target: Appendable,
    sink: Callable[[DataFrame, bool], None],
    settings: StreamSettings,
    order: Sequence[str] = (),
) -> StreamingQuery:
    """Stream the first row per key to ``sink``, with a flag for whether all rows are guaranteed to be new.

    Keys are kept in the state store without a watermark, so late rows are handled and a micro-batch's cost
    depends only on its size. If ``target`` was written while the stream was stopped, the next batch seeds
    the state with ``stored_keys``. Only that batch, or one replayed after a restart, can contain keys that
    are already stored, and the sink must then check for them.

    Args:
        order: the columns that determine a key's first row within a batch, if its rows can differ.
    """
    spark = df.sparkSession
    folder = settings.checkpoint_folder
    last_started, last_committed = (
        _get_last_batch_id(spark, f"{folder}/{log}") for log in ("offsets", "commits")
    )
    seed_folder = f"{folder}/seeds"
    folders.create(spark, seed_folder)
    if target.appended_since(
        folders.get_modification_time(spark, f"{folder}/commits/{last_committed}") or 0
    ):
        stored_keys.write.mode("append").parquet(f"{seed_folder}/{last_started + 1}")
    last_batch_to_check = max(last_started, _get_last_batch_id(spark, seed_folder))
    seed_keys = spark.readStream.schema(stored_keys.schema).parquet(
        seed_folder, recursiveFileLookup=True
    )
    key = stored_keys.columns
    # dropDuplicates keeps an arbitrary row for each new key. When order matters, deduplicate only
    # the keys and let the full rows bypass the state store.
    incoming = (df.select(*key) if order else df).withColumn("is_new", F.lit(True))
    deduplicated = union_all([incoming, seed_keys]).dropDuplicates(key)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if order:
            first_row = F.min_by(
                F.struct(*df.columns), F.struct("is_new", *order)
            ).alias("row")
            batch = (
                batch.groupBy(*key)
                .agg(first_row, F.max("is_new").alias("is_new"))
                .select("row.*", "is_new")
            )
        sink(batch.filter("is_new").select(*df.columns), batch_id > last_batch_to_check)

    return start(
        union_all([deduplicated, df]) if order else deduplicated,
        process_batch,
        settings,
    )


def _get_last_batch_id(spark: SparkSession, folder: str) -> int:
    return max(
        (int(name) for name in folders.children(spark, folder) if name.isdecimal()),
        default=-1,
    )


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a starting query inherits them.

    The number of state partitions is fixed at the first start. Local mode uses one per core; a cluster
    may scale up later, so it uses at least Spark's default.
    """
    cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    )
    defaults = {**_STATE_DEFAULTS, _SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
    unset_configs = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_configs:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_configs:
            spark.conf.unset(name)
