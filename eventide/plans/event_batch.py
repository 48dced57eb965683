"""The event job's work on one batch: decode once, then feed every table.

The same function serves a one-off batch job and each micro-batch of the
streaming job. The batch is decoded once and kept (memory, spilling to
disk) while its tables are written side by side; a lost executor only means its
cached blocks are recomputed from the batch's source. All tables show the batch at
the same moment, so a batch that broke off has left nothing behind.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from eventide.functions.dates import utc_date
from eventide.operators.envelope import decode_distinct_records
from eventide.operators.metrics import daily_event_counts, daily_login_signup
from eventide.schemas import (
    DETAIL_COLUMNS,
    DETAIL_SCHEMA,
    EVENT_COUNT_KEYS,
    EVENT_COUNT_SCHEMA,
    LOGIN_SIGNUP_KEYS,
    LOGIN_SIGNUP_SCHEMA,
    RECORD_KEY,
    RECORD_SCHEMA,
    REJECTED_RECORD_SCHEMA,
)
from eventide.sinks import Change, CounterTable, LedgerTable, Table, TableSet
from eventide.sinks.table_set import spans_of, within

# The detail table also keeps each event's record position, so a row can be
# traced back to the message it came from, and its UTC day.
DETAIL_TABLE_SCHEMA = StructType(
    [RECORD_SCHEMA[c] for c in RECORD_KEY] + DETAIL_SCHEMA.fields + [StructField("event_date", DateType())]
)
DETAIL_ORDER = ["event_date", *RECORD_KEY]
# The quarantine keeps the message key, which names the user of a payload that can't be read.
QUARANTINE_SCHEMA = StructType([*REJECTED_RECORD_SCHEMA.fields, RECORD_SCHEMA["key"]])


def run_side_by_side(tasks: list[Callable[[], None]]) -> None:
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        for done in [pool.submit(task) for task in tasks]:
            done.result()


@dataclass
class EventTables:
    """The outputs of the event job under one folder, changed together.

    Detail rows are sorted by their UTC event date within each file, so Parquet
    statistics let a reader skip what is outside the days it asks for; folders
    per day would scatter the late events of a micro-batch over many small files.
    """

    store: TableSet
    detail: Table
    quarantine: Table
    erased: Table  # positions of records that were erased on request
    event_counts: CounterTable
    login_signup: CounterTable
    ledger: LedgerTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "EventTables":
        store = TableSet(spark, root)
        return cls(
            store=store,
            detail=Table(store, "event_detail", DETAIL_TABLE_SCHEMA),
            quarantine=Table(store, "event_quarantine", QUARANTINE_SCHEMA),
            erased=Table(store, "erased_records", StructType([RECORD_SCHEMA[c] for c in RECORD_KEY])),
            event_counts=CounterTable(spark, "event_count_day", EVENT_COUNT_SCHEMA, EVENT_COUNT_KEYS, within=store),
            login_signup=CounterTable(spark, "login_signup_day", LOGIN_SIGNUP_SCHEMA, LOGIN_SIGNUP_KEYS, within=store),
            ledger=LedgerTable(spark, "offset_ledger", within=store),
        )

    def create(
        self, event_count_seed: DataFrame | None = None, login_signup_seed: DataFrame | None = None, ledger_seed: DataFrame | None = None
    ) -> "EventTables":
        """The counters and the ledger may start from stored rows; tables that are written already stay as they are."""
        run_side_by_side([
            lambda: self.event_counts.create(event_count_seed),
            lambda: self.login_signup.create(login_signup_seed),
            lambda: self.ledger.create(ledger_seed),
        ])
        return self

    def append_details(self, events: DataFrame, change: Change, count: int | None = None, spans=()) -> None:
        """Append accepted events (record key and the 39 columns) to the detail table."""
        dated = events.select(*RECORD_KEY, *DETAIL_COLUMNS).withColumn("event_date", utc_date(F.col("event_time")))
        change.append(self.detail, dated.sortWithinPartitions("event_date"), count, spans)

    def details_between(self, first_day: str, last_day: str) -> DataFrame:
        """Events of the UTC days from ``first_day`` to ``last_day``; the filter skips files by their day statistics."""
        return self.detail.read().where(F.col("event_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).select(*DETAIL_COLUMNS)

    def details(self) -> DataFrame:
        """The detail table with its 39 event columns."""
        return self.detail.read().select(*DETAIL_COLUMNS)

    def rejected(self) -> DataFrame:
        """The quarantined records with their payload and reason."""
        return self.quarantine.read().select(*REJECTED_RECORD_SCHEMA.fieldNames())

    def merge_small_parts(self, at_least: int = 64) -> None:
        """Merge the small files that batches leave behind; readers and new batches go on meanwhile."""
        self.detail.merge_small_parts(DETAIL_ORDER, at_least)
        self.quarantine.merge_small_parts(RECORD_KEY, at_least)


def without_stored(records: DataFrame, spans, *tables: Table) -> DataFrame | None:
    """``records`` without those that ``tables`` hold, or None if they can't hold any.

    ``spans`` cover the records. Only files whose spans meet them are opened, so
    records that continue where the last batch ended cost nothing here.
    """
    near = [(table, parts) for table in tables if (parts := table.near(spans))]
    if not near:
        return None
    for table, parts in near:
        stored = table.read(parts).select(*RECORD_KEY).where(within(spans))
        records = records.join(stored, RECORD_KEY, "left_anti")
    return records


def _partitions(decoded: DataFrame) -> list[Row]:
    """One row per topic partition: first and last offset, accepted and rejected records."""
    accepted = F.count_if(F.col("reason").isNull()).alias("accepted")
    rejected = F.count_if(F.col("reason").isNotNull()).alias("rejected")
    return decoded.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"), accepted, rejected).collect()


def process_event_batch(
    records: DataFrame, tables: EventTables, batch: str, counters: bool = True, group: str | None = None, whole: bool = True
) -> None:
    """Decode ``records`` once and apply them to all tables as batch ``batch``.

    Copies of records that the tables hold or held before an erasure, and a batch that
    they hold, are left out. ``counters`` can be switched off. With ``group`` the end positions are saved
    in the ledger, at the moment at which all tables show the batch. A batch may come in
    several parts, which are then not ``whole``.
    """
    tables.store.apply(batch, lambda change: _apply_records(records, tables, change, counters, group), whole)


def _apply_records(records: DataFrame, tables: EventTables, change: Change, counters: bool, group: str | None) -> None:
    spark = records.sparkSession
    decoded = decode_distinct_records(records, carry=["key"], with_payload=True).persist(StorageLevel.MEMORY_AND_DISK)
    kept = [decoded]
    try:
        found = _partitions(decoded)  # fills the cache, from which all writes read
        new = without_stored(decoded, spans_of(found), tables.detail, tables.quarantine, tables.erased)
        if new is not None:
            decoded = new.persist(StorageLevel.MEMORY_AND_DISK)
            kept.append(decoded)
            found = _partitions(decoded)
        if not found:
            return
        spans = spans_of(found)
        n_accepted, n_rejected = sum(r.accepted for r in found), sum(r.rejected for r in found)
        accepted = decoded.where(F.col("reason").isNull()).select(*RECORD_KEY, *DETAIL_COLUMNS)
        rejected = decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())
        writes = []
        if n_accepted:
            writes.append(lambda: tables.append_details(accepted, change, n_accepted, spans))
        if n_rejected:
            writes.append(lambda: change.append(tables.quarantine, rejected.sortWithinPartitions(*RECORD_KEY), n_rejected, spans))
        if counters and n_accepted:
            writes.append(lambda: tables.event_counts.merge(daily_event_counts(accepted), change))
            writes.append(lambda: tables.login_signup.merge(daily_login_signup(accepted), change))
        if group:
            ends = spark.createDataFrame([(r.topic, r.partition, r.last + 1) for r in found], "topic string, partition int, until_offset long")
            writes.append(lambda: tables.ledger.merge(ends, group, change.stream, change))
        run_side_by_side(writes)
    finally:
        for df in kept:
            df.unpersist()
