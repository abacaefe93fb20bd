"""Run streaming jobs on live directories or on a replay of stored rows."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pitchlake.functions.clock import time_bucket
from pitchlake.session import new_workspace_path, overriding, with_default_settings
from pitchlake.sources.filesystem import file_stream_reader, tune_for_small_files

# Session config for the number of state stores in a new checkpoint; defaults to one per core.
# Spark would use the shuffle partition count, but each store adds fixed overhead to every batch.
STATE_STORES_SETTING = "spark.pitchlake.stateStores"

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# State is unbounded without a watermark, so store it off-heap and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables from a stream."""

    def track(self, stream: DataFrame) -> DataFrame:
        """Add the job's stateful operators, if any. Their updated rows are passed to ``apply``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> object:
        """Apply a micro-batch to the tables. The same batch may be redelivered after a restart."""


def run(
    job: StreamJob,
    stream: DataFrame,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> None:
    """Run ``job``, resuming from ``checkpoint_path``.

    With a ``trigger_interval`` such as ``"1 minute"``, run indefinitely. Otherwise, process the
    available data and return.
    """
    spark = stream.sparkSession
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    output_stream = job.track(stream)
    num_stores = spark.conf.get(
        STATE_STORES_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    state_conf = {_SHUFFLE_PARTITIONS_SETTING: num_stores}
    batch_conf = {
        _SHUFFLE_PARTITIONS_SETTING: spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with overriding(batch_df.sparkSession, batch_conf):
            job.apply(batch_df, batch_id)

    # The query copies the session config on start, so the caller's can be restored immediately.
    with tune_for_small_files(spark), with_default_settings(
        spark, _STATE_SETTINGS
    ), overriding(spark, state_conf):
        writer = output_stream.writeStream.foreachBatch(process_batch).trigger(
            **trigger
        )
        query = writer.start(outputMode="update", checkpointLocation=checkpoint_path)
    query.awaitTermination()


def split_into_batches(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split ``df`` by ``timestamp_col`` into consecutive batches of roughly equal size."""
    second = time_bucket(col(timestamp_col), 1)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = probabilities and df.select(second.alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    batch_index = sum(
        ((second > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return (df.where(batch_index == i) for i in range(num_batches))


def replay(job: StreamJob, df: DataFrame, timestamp_col: str, num_batches: int) -> None:
    """Replay stored rows through ``job`` as a file stream, in their original arrival order.

    The query stops after each batch and resumes from its checkpoint for the next.
    """
    work_dir = new_workspace_path(df.sparkSession)
    for batch_df in split_into_batches(df, timestamp_col, num_batches):
        batch_df.write.parquet(f"{work_dir}/inbox", mode="append")
        stream = (
            file_stream_reader(df.sparkSession)
            .schema(df.schema)
            .parquet(f"{work_dir}/inbox")
        )
        run(job, stream, f"{work_dir}/checkpoint")
