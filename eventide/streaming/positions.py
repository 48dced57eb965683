"""Where a resumed stream starts.

``startingOffsets`` of a Kafka query only applies when the query has no
checkpoint, so the checkpoint wins and the ledger seeds fresh starts. The
same holds for file streams here: the start positions are computed once,
when the run starts without a checkpoint, and kept next to it, so a restart
applies exactly the same cut.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.offsets import from_start_positions, subscription_start_offsets
from eventide.sources.records import BROKER, is_broker, read_record_stream


def kept_start_positions(spark: SparkSession, path: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """Start positions stored at ``path``; computed and stored on first use."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        compute().write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)


def resumed_subscription(documents: DataFrame, group: str, topic: str, kafka_servers: str, **options) -> DataFrame:
    """The topic's stream from the group's place in ``subscription_start_offsets``.

    A group without positions gets new records only. A query that has a
    checkpoint goes on from there instead.
    """
    own = documents.where((F.col("groupid") == group) & (F.col("topic") == topic)).first()
    start = own.starting_offsets if own else "latest"
    return read_record_stream(documents.sparkSession, topic=topic, kafka_servers=kafka_servers, starting_offsets=start, **options)


def resumed_stream(
    spark: SparkSession,
    location: str,
    topic: str,
    group: str,
    starts: DataFrame,
    ledger: DataFrame,
    partitions: int = 0,
    max_records: int | None = None,
) -> DataFrame:
    """The topic's records from the group's place on, from wherever ``location`` points to.

    ``kafka://host:port,...`` is a broker, which caps batches at ``max_records`` itself;
    of its ``partitions`` those without a stored position start at their earliest
    record. Any other location is a folder of record files, read from ``starts``.
    """
    if not is_broker(location):
        return from_start_positions(read_record_stream(spark, location, topic=topic), starts)
    known = spark.range(partitions).select(F.lit(topic).alias("topic"), F.col("id").cast("int").alias("partition"))
    documents = subscription_start_offsets(ledger, known)
    return resumed_subscription(documents, group, topic, location.removeprefix(BROKER), max_offsets_per_trigger=max_records)
