"""Archives of stream records in which every record is stored once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.records import distinct_records
from eventide.plans.event_batch import without_stored
from eventide.schemas import RECORD_KEY
from eventide.sinks import Change, Table
from eventide.sinks.table_set import spans_of


def archive_records(
    records: DataFrame, table: Table, batch: str, once: Callable[[DataFrame], DataFrame] = distinct_records, whole: bool = True
) -> None:
    """Append the records that ``table`` lacks; ``once`` leaves one row of each record in the batch.

    A batch may come in several parts, which are then not ``whole``.
    """

    def write(change: Change) -> None:
        ends = F.min("offset").alias("first"), F.max("offset").alias("last"), F.count("*").alias("rows")
        found = records.groupBy("topic", "partition").agg(*ends).collect()
        if not found:
            return
        spans = spans_of(found)
        new = without_stored(records, spans, table)
        new = once(records if new is None else new)
        # In offset order, so that a later look for copies skips most of each file.
        change.append(table, new.sortWithinPartitions(*RECORD_KEY), sum(r.rows for r in found), spans)

    table.tables.apply(batch, write, whole)
