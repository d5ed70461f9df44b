"""Run checkpointed streaming queries, either until all available data is processed or indefinitely."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

POLL_SECONDS = 1


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Pass each micro-batch to `handler`, which must be idempotent because a restart can replay a batch."""
    return stream_df.writeStream.foreachBatch(lambda batch_df, _: handler(batch_df))


class Streams:
    """Context manager that starts streaming queries and awaits them on exit. If one fails, all are stopped.

    Checkpoints are stored under `folder`. Without `every`, queries process the available data and terminate;
    with a trigger interval such as '1 minute', they keep running.
    """

    def __init__(self, folder: str, every: str | None):
        self._folder = folder
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._running: list[StreamingQuery] = []

    def start(self, name: str, writer: DataStreamWriter) -> None:
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self._folder}/progress/{name}"
        )
        self._running.append(checkpointed_writer.trigger(**self._trigger).start())

    def __enter__(self) -> "Streams":
        return self

    def __exit__(self, exc_type, *exc_details) -> None:
        try:
            while self._running and exc_type is None:
                self._running = [
                    query
                    for query in self._running
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        finally:
            for query in self._running:
                query.stop()
