"""Shared helpers for running streaming jobs."""

import threading
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_START_LOCK = threading.Lock()


def drop_local_duplicates(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by `keys` within each Arrow batch, without a shuffle or any state.

    Unlike the batch version, streaming `dropDuplicates` does no map-side aggregation, so many
    retries of the same row would otherwise all be shuffled to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, poll_seconds: int | None
) -> None:
    """Process all available data and, if `poll_seconds` is set, keep polling until stopped.

    Progress and state are stored in `folder`/checkpoint. State never expires, so it is kept
    off-heap in RocksDB unless the session configures another state store provider.
    """
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    # A query copies the session config on start, so the config can be restored right afterwards.
    with _START_LOCK:
        configured_provider = spark.conf.get(_STATE_STORE_SETTING, None)
        spark.conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB_PROVIDER)
        try:
            query = writer.start()
        finally:
            if configured_provider is None:
                spark.conf.unset(_STATE_STORE_SETTING)
    query.awaitTermination()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    poll_seconds: int | None,
) -> None:
    """Pass each micro-batch's new or updated rows to `process_batch`, which must be idempotent."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    run_stream(stream.sparkSession, writer, folder, poll_seconds)
