"""The offset-ledger job.

The stream resumes from positions stored in the ledger; each non-empty
batch is processed first and its end positions saved after, so a crash
between the two replays the batch rather than losing it (at-least-once for
the processing, exactly-once for the ledger, whose save is keyed by batch).
"""

from __future__ import annotations

from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventide import settings
from eventide.operators.offsets import batch_offset_ranges
from eventide.operators.records import distinct_records
from eventide.sinks.ledger_table import LedgerTable
from eventide.streaming.common import start_stream


def start_offset_job(
    records: DataFrame,
    ledger: LedgerTable,
    group: str,
    checkpoint: str,
    process: Callable[[DataFrame, str], None] | None = None,
    trigger: str = settings.OFFSET_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the job; ``process(batch_records, batch)`` is the caller's work on each batch."""

    def handle(batch_df: DataFrame, batch: str) -> None:
        batch_records = distinct_records(batch_df).persist(StorageLevel.MEMORY_AND_DISK)
        ranges = batch_offset_ranges(batch_records).persist()
        try:
            # An empty batch has no ranges: nothing to process and no position to save.
            if ranges.isEmpty():
                return
            if process is not None:
                process(batch_records, batch)
            ledger.save(ranges, group, batch, run=batch.rpartition("-")[0])
        finally:
            ranges.unpersist()
            batch_records.unpersist()

    return start_stream(records, handle, checkpoint, trigger=trigger, available_now=available_now)
