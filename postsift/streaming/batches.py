"""Write a stream to a table store with exactly-once semantics for each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from postsift.sources import files
from postsift.sources.folder import BatchId, Commit, Snapshot, TableFolder

BatchHandler = Callable[[Commit, DataFrame], None]

_POLL_SECONDS = 1


def consume_stream(
    stream: DataFrame,
    folder: TableFolder,
    handler: BatchHandler,
    stream_name: str,
    trigger_interval: str | None = None,
    until: Callable[[Snapshot], bool] = lambda snapshot: False,
) -> None:
    """Call ``handler`` with each micro-batch of ``stream`` and a commit to write to.

    The batch ID is recorded in the same commit. When Spark replays a batch after a failure, it is
    skipped if and only if the first attempt was committed. The streaming checkpoint is kept inside
    the store, under ``stream_name``, because neither is valid without the other.

    The query stops as soon as ``until(folder)`` returns true.
    """
    source = f"_streams/{stream_name}"
    checkpoint_path = f"{folder.path}/{source}"
    if folder.holds(BatchId(source)) and not files.exists(
        folder.spark, checkpoint_path
    ):
        # Spark would restart batch IDs at 0, and new batches would be skipped as replays.
        raise FileNotFoundError(
            f"the stream's checkpoint {checkpoint_path} is gone; use a new folder"
        )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_id = BatchId(source, batch_number)
        if not folder.holds(batch_id) and not until(folder):
            with folder.commit(batch_id) as commit:
                handler(commit, _repartition_small_batch(batch_df))

    if until(folder):
        return
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if until(folder):
                break
    finally:
        query.stop()
    if not folder.holds(BatchId(source)):
        # No batch has ever arrived. Create empty tables so readers do not find them missing.
        with folder.commit() as commit:
            handler(commit, stream.sparkSession.createDataFrame([], stream.schema))


def _repartition_small_batch(batch_df: DataFrame) -> DataFrame:
    """Repartition a batch of a few small files across all cores."""
    cores = batch_df.sparkSession.sparkContext.defaultParallelism
    return (
        batch_df.repartition(cores)
        if batch_df.rdd.getNumPartitions() <= cores
        else batch_df
    )
