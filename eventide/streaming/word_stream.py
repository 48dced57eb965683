"""Per-batch word counts over a text stream; counts restart at zero in every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.operators.words import record_word_counts
from eventide.sinks.batch_table import BatchTable
from eventide.streaming.common import start_stream

BATCH_WORD_COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("count", LongType())])


def batch_word_table(spark: SparkSession, path: str) -> BatchTable:
    """Word counts kept per batch (the batch identity is the partition)."""
    return BatchTable(spark, path, BATCH_WORD_COUNT_SCHEMA)


def word_count_writer(table: BatchTable):
    """A batch handler that stores one batch's word counts."""

    def handle(batch_records: DataFrame, batch: str) -> None:
        table.append(record_word_counts(batch_records), batch)

    return handle


def start_word_stream(
    records: DataFrame, table: BatchTable, checkpoint: str, trigger: str | None = None, available_now: bool = False
) -> StreamingQuery:
    return start_stream(records, word_count_writer(table), checkpoint, trigger=trigger, available_now=available_now)
