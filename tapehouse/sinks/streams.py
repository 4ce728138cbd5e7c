"""Exactly-once streaming writes to tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapehouse.sinks.commits import BatchId
from tapehouse.sinks.warehouse import Warehouse


def write_stream(
    df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_fn: Callable[[DataFrame, BatchId], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to `write_fn`, using `trigger_interval` (e.g. "1 minute") or, if unset, `availableNow`.

    On restart, Spark replays the unfinished batch with the same input and batch number, and tables skip batches
    they have already committed. The batch ID includes the checkpoint's query ID, so a stream restarted from a
    new checkpoint is not mistaken for a replay.
    """

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_fn(batch_df, BatchId(f"{job_name}/{query_id}", batch_number))

    return (
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", warehouse.checkpoint_folder(job_name))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
