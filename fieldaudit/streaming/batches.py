"""Write a stream to a store in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_micro_batch_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    store_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, which must skip already processed rows.

    The checkpoint is kept alongside the stored tables, so a restart resumes from it. With a ``trigger_interval``
    such as ``"5 minutes"``, the query runs until stopped; otherwise it processes the available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        .option("checkpointLocation", f"{store_path}/_stream")
        .trigger(**trigger)
        .start()
    )
