"""Shared runner for Structured Streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler and a ``read`` function for the stored output.

    The job's tables and checkpoint are both stored under ``folder``. Restarting with the same
    folder resumes from the checkpoint.
    """

    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    folder: str
    output_mode: str = "append"

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query in the background with an optional trigger, e.g. ``processingTime="10 minutes"``."""
        writer = self.stream.writeStream.foreachBatch(self.apply_batch).outputMode(
            self.output_mode
        )
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=f"{self.folder}/progress"
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()
