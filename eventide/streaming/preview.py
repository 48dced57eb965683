"""Console previews of streams and batches, for inspection while a job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_console_preview(stream: DataFrame, rows: int = 20, trigger: str | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch to the console; no checkpoint is kept."""
    writer = stream.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
