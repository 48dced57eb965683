"""A current copy of a source table, kept by applying its stream of changes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from eventide.schemas import DETAIL_COLUMNS, DETAIL_SCHEMA, RECORD_SCHEMA
from eventide.sinks.table_set import Table, TableSet

CHANGE_ORDER = ["es", "partition", "offset", "element_index"]
CHANGE_SCHEMA = StructType(
    [
        *DETAIL_SCHEMA.fields,
        StructField("es", LongType()),
        RECORD_SCHEMA["partition"],
        RECORD_SCHEMA["offset"],
        StructField("element_index", IntegerType()),
        StructField("deleted", BooleanType()),
    ]
)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The last change of every id, by CHANGE_ORDER."""
    others = [c for c in CHANGE_SCHEMA.fieldNames() if c != "id"]
    last = F.max_by(F.struct(*others), F.struct(*CHANGE_ORDER)).alias("last")
    return changes.groupBy("id").agg(last).select("id", "last.*")


class MirrorTable:
    """Rows of the source table as of the last batch.

    A batch only adds the last change of each id in it, and readers take the last over
    all batches. ``fold`` rewrites the table with one row per id once a quarter has been
    added, so the cost of a batch follows its own size. Deleted ids keep a row
    without values: an older change that arrives late can't bring them back.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(TableSet(spark, path), "changes", CHANGE_SCHEMA)

    def apply(self, changes: DataFrame, batch: str) -> None:
        """Add the changes of a batch, unless the table has the batch."""

        def add(change) -> None:
            part = self._table.write(latest_changes(changes))
            change.appended[self._table.name] = [replace(part, rows=self._table.read([part]).count())]

        self._table.tables.apply(batch, add)

    def fold(self) -> None:
        """Keep files and outdated rows few; readers and new batches go on meanwhile."""
        parts = self._table.parts()
        rows = [p.rows for p in parts]
        if len(parts) > 1 and sum(rows) - max(rows) > max(rows) // 4:
            whole = self._table.write(latest_changes(self._table.read(parts)))
            whole = replace(whole, rows=self._table.read([whole]).count())
            self._table.tables.swap({self._table.name: (parts, [whole])})
        else:
            self._table.merge_small_parts(["id"])

    def current(self) -> DataFrame:
        """The source table's rows, one per id."""
        return latest_changes(self._table.read()).where(~F.col("deleted")).select(*DETAIL_COLUMNS)
