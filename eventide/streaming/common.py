"""Helpers shared by the streaming jobs: batch identities, starting and draining queries."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamIdentity:
    """Names batches ``<query id>-<batch id>``.

    Batch ids restart at 0 when a query starts on a new checkpoint, so the
    id of the query that owns the checkpoint (kept in its ``metadata`` file)
    is part of every batch identity. It is read once, at the first batch.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.checkpoint = checkpoint
        self._query_id: str | None = None

    def batch(self, batch_id: int) -> str:
        if self._query_id is None:
            meta = self.spark.read.json(f"{self.checkpoint}/metadata").first()
            self._query_id = meta["id"]
        return f"{self._query_id}-{batch_id:012d}"


class Upkeep:
    """Runs a task beside a stream, at most once at a time; a failure reaches the stream with the next batch."""

    def __init__(self, task: Callable[[], None]):
        self._task, self._pool, self._running = task, ThreadPoolExecutor(max_workers=1), None

    def after_batch(self) -> None:
        if self._running is None or self._running.done():
            if self._running is not None:
                self._running.result()
            self._running = self._pool.submit(self._task)


def start_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger: str | None = None,
    available_now: bool = False,
    name: str | None = None,
    upkeep: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handler(batch_df, batch_identity)`` on every micro-batch.

    ``upkeep`` runs after batches, while the next ones go on.
    """
    identity = StreamIdentity(stream.sparkSession, checkpoint)
    beside = Upkeep(upkeep) if upkeep else None

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, identity.batch(batch_id))
        if beside:
            beside.after_batch()

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Process everything available now, then stop; re-raises a failure of the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
