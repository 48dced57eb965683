"""Per-batch additions to a counter, folded into one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.schemas import EVENT_COUNT_KEYS, EVENT_COUNT_SCHEMA
from eventide.sinks.snapshot_table import SnapshotTable

BATCH_KEYS = ["stream_id", "batch_id"]


class FoldedCounter:
    """Totals, and the batches in them, as one snapshot that appears at once.

    ``deltas`` are the additions of batches, numbered per stream, with the attempt
    that wrote them; only a batch's last attempt counts. A snapshot row is either
    the total of a key or, with a stream, the identity of a folded batch. Batches
    written while a fold runs are simply not in it and count as new.
    """

    def __init__(self, spark: SparkSession, path: str):
        identity = [StructField("stream_id", StringType()), StructField("batch_id", LongType())]
        self._snapshot = SnapshotTable(spark, path, StructType(identity + EVENT_COUNT_SCHEMA.fields))

    def _new(self, deltas: DataFrame, snapshot: DataFrame) -> DataFrame:
        folded = snapshot.where(F.col("stream_id").isNotNull()).select(*BATCH_KEYS)
        last = F.max("attempt").over(Window.partitionBy(*BATCH_KEYS))
        return deltas.join(folded, BATCH_KEYS, "left_anti").withColumn("_last", last).where("attempt = _last")

    def _sum(self, snapshot: DataFrame, new: DataFrame | None) -> DataFrame:
        counts = snapshot.where(F.col("stream_id").isNull()).select(*EVENT_COUNT_KEYS, "count")
        if new is not None:
            counts = counts.unionByName(new.select(*EVENT_COUNT_KEYS, "count"))
        return counts.groupBy(*EVENT_COUNT_KEYS).agg(F.sum("count").alias("count"))

    def fold(self, deltas: DataFrame) -> None:
        """Add the batches of ``deltas`` that are not folded yet."""
        snapshot = self._snapshot.read()
        new = self._new(deltas, snapshot)
        batches = snapshot.where(F.col("stream_id").isNotNull()).select(*BATCH_KEYS).unionByName(new.select(*BATCH_KEYS).distinct())
        self._snapshot.replace(self._sum(snapshot, new).unionByName(batches, allowMissingColumns=True))

    def totals(self, deltas: DataFrame | None = None) -> DataFrame:
        """One row per key, from the snapshot alone or with the batches of ``deltas`` that it lacks."""
        snapshot = self._snapshot.read()
        return self._sum(snapshot, None if deltas is None else self._new(deltas, snapshot))
