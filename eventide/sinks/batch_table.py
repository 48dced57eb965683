"""Append-only tables written one batch identity at a time."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BATCH_COLUMN = "ingest_batch"


def write_batch(df: DataFrame, path: str, batch: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as batch ``batch`` of the table at ``path``, replacing an earlier try."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), BATCH_COLUMN)
        .parquet(path)
    )


class BatchTable:
    """An append-only table: rows of a batch are added once, earlier rows never rewritten.

    ``partition_by`` adds leading partition columns (for example the event
    date of a detail table) so readers can prune by them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by or [])

    def _stored_schema(self) -> StructType:
        data = [f for f in self.schema.fields if f.name not in self.partition_by]
        parts = [self.schema[c] for c in self.partition_by]
        return StructType(data + parts + [StructField(BATCH_COLUMN, StringType())])

    def create(self) -> "BatchTable":
        """Nothing to write: a table comes into being with its first batch,
        and a table never written reads as empty."""
        return self

    def append(self, df: DataFrame, batch: str) -> None:
        write_batch(df.select(*self.schema.fieldNames()), self.path, batch, self.partition_by)

    def without(self, batch: str) -> DataFrame:
        """The rows of all other batches, for a batch that may be a repeated try."""
        return self.read(with_batch=True).where(F.col(BATCH_COLUMN) != batch).drop(BATCH_COLUMN)

    def has(self, batch: str) -> bool:
        """Whether rows of ``batch`` are stored."""
        return not self.read(with_batch=True).where(F.col(BATCH_COLUMN) == batch).isEmpty()

    def read(self, with_batch: bool = False) -> DataFrame:
        columns = self.schema.fieldNames() + ([BATCH_COLUMN] if with_batch else [])
        try:
            stored = self.spark.read.schema(self._stored_schema()).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = self.spark.createDataFrame([], self._stored_schema())
        return stored.select(*columns)
