"""Changes of the source table behind the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.operators.envelope import decode_all_elements
from eventide.schemas import DETAIL_COLUMNS

CHANGE_KINDS = ("INSERT", "UPDATE", "DELETE")
CHANGE_MEMBERS = StructType([StructField("type", StringType()), StructField("es", LongType())])


def source_changes(records: DataFrame) -> DataFrame:
    """Every changed row of the source table, with the change's time ``es`` and its position.

    Envelopes of another kind, or without a whole number as time, change nothing, nor
    do rows without an id. Of a deleted row only the id is kept.
    """
    changes = decode_all_elements(records, CHANGE_MEMBERS).where(F.col("type").isin(*CHANGE_KINDS) & F.col("es").isNotNull() & F.col("id").isNotNull())
    deleted = F.col("type") == "DELETE"
    values = [F.when(~deleted, F.col(c)).alias(c) for c in DETAIL_COLUMNS if c != "id"]
    return changes.select("id", *values, "es", "partition", "offset", "element_index", deleted.alias("deleted"))
