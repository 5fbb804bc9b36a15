"""Run streaming queries with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sluicebox import storage

Sink = Callable[[DataFrame, int], None]


def start(
    stream_df: DataFrame, sink: Sink, table_path: str, every: str = ""
) -> StreamingQuery:
    """Start a query that passes data landed since the last run to ``sink``.

    With a trigger interval such as '15 minutes', the query keeps running; otherwise it stops after
    processing all available data. The checkpoint is stored next to ``table_path``, the directory
    that the sink writes to.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{table_path}_progress"
    # Without the checkpoint, batch IDs would restart and the sink would treat new batches as replays.
    if storage.exists(spark, table_path) and not storage.exists(spark, checkpoint_path):
        raise RuntimeError(
            f"{checkpoint_path} is missing: restore it, or start in a new output folder"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).start()


def run(stream_df: DataFrame, sink: Sink, table_path: str, every: str = "") -> None:
    """Start the query with :func:`start` and block until it terminates."""
    start(stream_df, sink, table_path, every).awaitTermination()
