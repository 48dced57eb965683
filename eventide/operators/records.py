"""Record identity and payload text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import payload_text
from eventide.schemas import RECORD_KEY


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a record delivered twice counts once.

    Rows sharing a position are whole copies of one record, and everything
    derived from a record is a function of it, so removing equal rows is
    removing copies. Grouping on all columns lets Spark use a hash
    aggregate (no sort), and when the rows are already hash-partitioned by
    the record key no further shuffle is needed. Otherwise the shuffle is
    hashed on the offset too, so a hot partition spreads evenly. Callers
    that aggregate should project the narrow columns they need before
    calling this, so the shuffle carries only those.
    """
    return records.distinct()


def record_payload(records: DataFrame) -> DataFrame:
    """Each record's value as UTF-8 text; key and metadata dropped, equal payloads kept."""
    return distinct_records(records.select(*RECORD_KEY, "value")).select(
        payload_text(F.col("value")).alias("payload")
    )
