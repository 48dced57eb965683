"""Message-stream records: archived (batch) and live (streaming).

Both forms deliver the seven columns of Spark's Kafka source, so every
operator runs unchanged on an archive, a file stream or a Kafka topic.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.schemas import RECORD_COLUMNS, RECORD_SCHEMA

BROKER = "kafka://"


def read_records(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Archived records stored as Parquet in the source schema."""
    records = spark.read.schema(RECORD_SCHEMA).parquet(path)
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    return records


def stream_path(path: str) -> str:
    """Glob form of a path for a file stream.

    A file stream treats a plain path as the base folder of partition
    discovery, which fails when the path names a single file; a glob that
    matches only that file or folder avoids it.
    """
    path = path.rstrip("/")
    head, name = posixpath.split(path)
    if not name or any(ch in name for ch in "*?[{"):
        return path
    return posixpath.join(head, f"{name[:-1]}[{name[-1]}]")


def broker_options(
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    more: dict | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for a subscription to one topic."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets}
    limits = {"maxOffsetsPerTrigger": max_offsets_per_trigger, "minPartitions": min_partitions}
    return options | {k: str(v) for k, v in limits.items() if v} | (more or {})


def is_broker(location: str) -> bool:
    """Whether records come from a broker (``kafka://host:port,...``) and not from a folder."""
    return location.startswith(BROKER)


def read_record_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    file_schema: StructType = RECORD_SCHEMA,
    kafka_servers: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    kafka_options: dict | None = None,
) -> DataFrame:
    """Records as a streaming DataFrame, from Kafka or from a folder of record files.

    With ``kafka_servers`` the topic is subscribed with string keys and values
    kept as bytes; ``starting_offsets`` is ``latest``, ``earliest`` or the
    per-partition JSON that ``operators.offsets.subscription_start_offsets`` builds, and
    it only applies when the query has no checkpoint yet; ``min_partitions``
    splits a large topic partition (a hot account all in one partition)
    over several tasks. Without it, new
    Parquet files under ``path`` are the stream; start positions for files
    are applied by ``positions.from_start_positions``.
    """
    if kafka_servers:
        options = broker_options(kafka_servers, topic, starting_offsets, max_offsets_per_trigger, min_partitions, kafka_options)
        return spark.readStream.format("kafka").options(**options).load().select(*RECORD_COLUMNS)
    if path is None:
        raise ValueError("give a record folder or Kafka servers")
    reader = spark.readStream.schema(file_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(stream_path(path))
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    return records
