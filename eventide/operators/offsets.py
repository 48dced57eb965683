"""Stream positions: batch ranges, the ledger, start positions and lag.

A stored position is the next offset to read. Offsets rise within a
partition but may have gaps, so an exclusive end is ``max + 1``, never
``start + count``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.records import distinct_records
from eventide.schemas import LEDGER_KEYS, RECORD_KEY

ORIGIN_LEDGER = "ledger"
ORIGIN_EARLIEST = "earliest"
ORIGIN_LATEST = "latest"


def batch_record_count(records: DataFrame) -> DataFrame:
    """One row with the number of distinct records; 0 for an empty batch."""
    return records.agg(
        F.count_distinct(*[F.col(c) for c in RECORD_KEY]).cast("long").alias("record_count")
    )


def batch_offset_ranges(records: DataFrame) -> DataFrame:
    """Per partition present: smallest offset, largest offset + 1, and distinct records."""
    positions = distinct_records(records.select(*RECORD_KEY))
    return positions.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + F.lit(1)).alias("until_offset"),
        F.count(F.lit(1)).alias("record_count"),
    )


def ledger_lookup(ledger: DataFrame, group: str, topic: str) -> DataFrame:
    """Stored next offsets of one group and topic; a null stored offset reads as 0."""
    return ledger.where((F.col("groupid") == F.lit(group)) & (F.col("topic") == F.lit(topic))).select(
        "topic", "partition", F.coalesce(F.col("offset"), F.lit(0)).cast("long").alias("offset")
    )


def partition_bounds(records: DataFrame, topic: str) -> DataFrame:
    """Smallest and largest archived offset of each partition of ``topic``."""
    return (
        records.where(F.col("topic") == F.lit(topic))
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    )


def end_positions(records: DataFrame, topic: str) -> DataFrame:
    """Start positions after the last archived record of every partition (a ``latest`` start)."""
    return partition_bounds(records, topic).select(
        "topic",
        "partition",
        (F.col("max_offset") + F.lit(1)).cast("long").alias("start_offset"),
        F.lit(ORIGIN_LATEST).alias("origin"),
    )


def start_positions(records: DataFrame, ledger: DataFrame, group: str, topic: str) -> DataFrame:
    """Inclusive start offset of every partition of ``topic`` for a resumed group.

    A partition with a ledger row starts at the stored offset (origin
    ``ledger``). A partition without one starts at its earliest archived
    offset when the group has any position for the topic (replay rather
    than loss), and after its latest record when it has none.
    """
    stored = ledger_lookup(ledger, group, topic).withColumnRenamed("offset", "_stored")
    bounds = partition_bounds(records, topic)
    # Both sides hold one row per partition, so the full join and the
    # per-topic window stay as small as the partition count.
    both = bounds.join(stored, ["topic", "partition"], "full").withColumn(
        "_group_known", F.max(F.col("_stored").isNotNull()).over(Window.partitionBy("topic"))
    )
    return both.select(
        "topic",
        "partition",
        F.when(F.col("_stored").isNotNull(), F.col("_stored"))
        .when(F.col("_group_known"), F.col("min_offset"))
        .otherwise(F.col("max_offset") + F.lit(1))
        .cast("long")
        .alias("start_offset"),
        F.when(F.col("_stored").isNotNull(), F.lit(ORIGIN_LEDGER))
        .when(F.col("_group_known"), F.lit(ORIGIN_EARLIEST))
        .otherwise(F.lit(ORIGIN_LATEST))
        .alias("origin"),
    )


def from_start_positions(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset.

    ``starts`` has one row per partition of the topic, read here once; each
    becomes a filter that reaches the scan, so older records are skipped there.
    Partitions it does not list are delivered whole, as a consumer would read a
    partition it has never seen from its beginning.
    """
    for start in starts.select("topic", "partition", "start_offset").collect():
        if start.start_offset is None:
            continue
        there = (F.col("topic") == start.topic) & (F.col("partition") == start.partition)
        records = records.where(~there | (F.col("offset") >= start.start_offset))
    return records


def consumer_lag(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Per start position: the end of the archive and the records not yet read.

    ``records_behind`` counts distinct records at or after the start, so
    offset gaps do not inflate it.
    """
    keyed = starts.select("topic", "partition", "start_offset")
    positions = distinct_records(records.select(*RECORD_KEY)).join(keyed, ["topic", "partition"], "inner")
    per_partition = positions.groupBy("topic", "partition").agg(
        (F.max("offset") + F.lit(1)).alias("end_offset"),
        F.count_if(F.col("offset") >= F.col("start_offset")).alias("records_behind"),
    )
    return (
        starts.select("topic", "partition", "start_offset")
        .join(per_partition, ["topic", "partition"], "left")
        .select(
            "topic",
            "partition",
            "start_offset",
            "end_offset",
            F.coalesce(F.col("records_behind"), F.lit(0)).cast("long").alias("records_behind"),
        )
    )


def progress(starts: DataFrame, processed: DataFrame) -> DataFrame:
    """Per start position: the next offset to read, and the records accepted and rejected since.

    ``processed`` has the position of each processed record and ``good``, 1 if it was accepted and else 0.
    """
    since = processed.join(starts.select("topic", "partition", "start_offset"), ["topic", "partition"]).where("offset >= start_offset")
    counts = since.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next"), F.sum("good").alias("accepted"), F.sum(1 - F.col("good")).alias("rejected")
    )
    none = F.lit(0).cast("long")
    return starts.join(counts, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        "start_offset",
        F.coalesce("next", "start_offset").alias("next_offset"),
        F.coalesce("accepted", none).alias("accepted"),
        F.coalesce("rejected", none).alias("rejected"),
    )


def subscription_start_offsets(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and topic the document of starting offsets with which its subscription resumes.

    It lists every partition that the group has a position for or that holds
    records of the topic: a stored null reads as 0, and a partition the group has
    never read starts at its earliest record (-2).
    """
    stored = ledger.select("groupid", "topic", "partition", F.coalesce("offset", F.lit(0)).cast("long").alias("start"))
    archived = records.select("topic", "partition").distinct()
    unread = ledger.select("groupid", "topic").distinct().join(archived, "topic").withColumn("start", F.lit(None).cast("long"))
    starts = stored.unionByName(unread).groupBy("groupid", "topic", "partition").agg(F.coalesce(F.max("start"), F.lit(-2)).alias("start"))
    in_order = F.array_sort(F.collect_list(F.struct("partition", "start")))
    of_topic = F.map_from_entries(F.transform(in_order, lambda p: F.struct(p["partition"].cast("string"), p["start"])))
    documents = starts.groupBy("groupid", "topic").agg(of_topic.alias("offsets"))
    return documents.select("groupid", "topic", F.to_json(F.create_map("topic", "offsets")).alias("starting_offsets"))


def ledger_upsert(ledger: DataFrame, ranges: DataFrame, group: str) -> DataFrame:
    """The ledger after saving ``ranges``: each range's row gets its exclusive end.

    The saved value replaces the stored one even when lower (last write
    wins); rows of other groups, topics and partitions keep their values.
    """
    saved = ranges.select(
        "topic", "partition", F.lit(group).alias("groupid"), F.col("until_offset").alias("offset")
    )
    kept = ledger.select(*LEDGER_KEYS, "offset").join(saved.select(*LEDGER_KEYS), LEDGER_KEYS, "left_anti")
    return kept.unionByName(saved)
