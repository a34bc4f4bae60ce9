"""Start streaming queries."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs indefinitely. Without one, it processes
    all available data and stops, which suits scheduled jobs; use ``awaitTermination`` to wait for completion.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
