"""Start checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Runner:
    """The checkpoint location and trigger of a streaming query.

    Attributes:
        interval: processing-time trigger interval, such as ``"1 minute"``, for a long-running stream. If
            omitted, the stream processes the available data and stops; the next start resumes from the checkpoint.
    """

    progress_folder: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch(batch_df, batch_id)`` per micro-batch. After a failure, the last batch is replayed."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.progress_folder).start()
