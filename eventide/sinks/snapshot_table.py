"""Tables that are replaced as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventide.sinks.table_set import Table, TableSet


class SnapshotTable:
    """Readers see the latest version, which appears at once when its write is done; it may have no rows."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._table = Table(TableSet(spark, path), "rows", schema)

    def written(self) -> bool:
        """Whether there is a version to read."""
        return self._table.exists()

    def replace(self, rows: DataFrame) -> None:
        self._table.tables.apply(None, lambda change: change.replace(self._table, rows))

    def read(self) -> DataFrame:
        return self._table.read()
