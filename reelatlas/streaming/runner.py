"""Run a streaming query with a ``foreachBatch`` handler."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelatlas.sources.files import Location
from reelatlas.sources.scratch import scratch_scope
from reelatlas.sources.tables import stream_table
from reelatlas.sources.workspace import Workspace

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# State is unbounded without a watermark, so it must be kept off the executor heap.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch.
        interval: Processing-time trigger interval, such as ``1 minute``, for a stream that runs until stopped.
            If unset, the stream processes the files available at startup and then terminates (``availableNow``).
    """

    files_per_batch: int = 1000
    interval: str | None = None


def run_stream(
    workspace: Workspace,
    data_dir: str,
    table: str,
    handler: BatchHandler,
    pace: Pace,
    unique_key: str | None = None,
) -> None:
    """Pass each micro-batch of an input table to ``handler``, resuming from the checkpoint in ``workspace``.

    On restart, Spark replays the uncommitted batch with the same batch ID, so ``handler`` must be idempotent.
    If ``unique_key`` is given, rows are first deduplicated on it, with no watermark. If the input has no files yet,
    ``handler`` receives one empty batch with ID -1 so that its output tables are created.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    spark = workspace.spark
    stream_df = stream_table(spark, data_dir, table, pace.files_per_batch)
    writer = (
        (stream_df.dropDuplicates([unique_key]) if unique_key else stream_df)
        .writeStream.foreachBatch(process_batch_with_cleanup)
        .option("checkpointLocation", workspace.path("_progress"))
        .trigger(
            **(
                {"processingTime": pace.interval}
                if pace.interval
                else {"availableNow": True}
            )
        )
    )
    provider_was_unset = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    if provider_was_unset:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        query = writer.start()
    finally:
        if provider_was_unset:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not Location(spark, workspace.path("_progress/commits")).names():
        handler(spark.createDataFrame([], stream_df.schema), -1)
