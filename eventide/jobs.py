"""Ready-to-run jobs over a folder of the project's Parquet tables.

Each function takes a session and the folder that holds the tables
(``event_records``, ``line_records``, ``offset_ledger``, ``roster_month_end``,
``roster_month_detail``, ``event_count_day``, ``login_signup_day``, each as
``<name>.parquet``) and returns a DataFrame. Jobs that write return the written
table as read back. Streams and resumed counts continue where their last run in
``work_dir`` ended; without it, and for all other jobs, each run writes into a
fresh folder under the work root, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import settings
from eventide.functions.predicates import successful_login, successful_signup
from eventide.operators import envelope, funnel, metrics, offsets, roster, users, words
from eventide.operators.changes import source_changes
from eventide.operators.records import record_payload as payload_of_records
from eventide.plans.event_batch import EventTables
from eventide.plans.quarantine_repair import repair_quarantine
from eventide.plans.record_archive import archive_records
from eventide.plans.roster_job import RosterOutputs, quarantine_short_lines, run_match_summary, run_reconciliation, run_roster_join
from eventide.plans.user_erasure import erase_users
from eventide.schemas import (
    DELIVERY_SCHEMA,
    EVENT_COUNT_KEYS,
    EVENT_COUNT_SCHEMA,
    LOGIN_SIGNUP_KEYS,
    LOGIN_SIGNUP_SCHEMA,
    RECORD_KEY,
    RECORD_SCHEMA,
)
from eventide.session import job_dir, new_run_dir
from eventide.sinks import Change, CounterTable, FoldedCounter, LedgerTable, MirrorTable, SnapshotTable, Table, TableSet
from eventide.sinks.text_export import export_dated_text
from eventide.sources import is_broker, read_line_table, read_record_stream, read_records, read_table, read_text_lines, table_path
from eventide.streaming.bounded import position_table, processed_ranges, start_bounded_stream
from eventide.streaming.common import drain, start_stream
from eventide.streaming.event_job import start_event_job
from eventide.streaming.offset_job import start_offset_job
from eventide.streaming.positions import kept_start_positions, resumed_stream
from eventide.streaming.word_stream import batch_word_table, word_count_writer

EVENT_RECORDS = "event_records"
LINE_RECORDS = "line_records"
OFFSET_LEDGER = "offset_ledger"
MONTH_END = "roster_month_end"
MONTH_DETAIL = "roster_month_detail"
EVENT_COUNT_DAY = "event_count_day"
LOGIN_SIGNUP_DAY = "login_signup_day"
RECORD_DELIVERIES = "record_deliveries"
EVENT_COUNT_DELTAS = "event_count_deltas"


def _records(spark: SparkSession, tables_dir: str, name: str = EVENT_RECORDS) -> DataFrame:
    return read_records(spark, table_path(tables_dir, name))


def _record_stream(spark: SparkSession, tables_dir: str, name: str, topic: str) -> DataFrame:
    return read_record_stream(spark, table_path(tables_dir, name), topic=topic)


# ---------------------------------------------------------------- decoding


def record_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event record's value as text."""
    return payload_of_records(_records(spark, tables_dir))


def envelope_first_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First element of each qualifying envelope, as a member map."""
    return envelope.envelope_first_row(_records(spark, tables_dir))


def event_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed 39-column detail row of every accepted event record."""
    return envelope.event_decode(_records(spark, tables_dir))


def event_decode_all_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object element of each accepted envelope."""
    return envelope.decode_all_elements(_records(spark, tables_dir))


def event_detail_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded batch registered as the view ``event``, selected whole with SQL."""
    envelope.event_decode(_records(spark, tables_dir)).createOrReplaceTempView("event")
    return spark.sql("SELECT * FROM event")


def rejected_record_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected event records per reason."""
    return envelope.rejected_summary(envelope.rejected_records(_records(spark, tables_dir)))


def timed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events that have an event time."""
    return metrics.timed_events(envelope.event_decode(_records(spark, tables_dir)))


def successful_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events that are successful logins."""
    return envelope.event_decode(_records(spark, tables_dir)).where(successful_login())


def successful_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events that are successful sign-ups."""
    return envelope.event_decode(_records(spark, tables_dir)).where(successful_signup())


# ---------------------------------------------------------------- daily metrics


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events per UTC day, theme and kind."""
    return metrics.record_event_counts(_records(spark, tables_dir))


def daily_login_signup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful logins and sign-ups per UTC day."""
    return metrics.record_login_signup(_records(spark, tables_dir))


def batch_preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The first rows of the daily per-kind counts in key order, nulls first."""
    counts = metrics.record_event_counts(_records(spark, tables_dir))
    ordered = counts.orderBy(
        F.col("event_date").asc_nulls_first(),
        F.col("event_theme").asc_nulls_first(),
        F.col("event_id").asc_nulls_first(),
    )
    return ordered.limit(rows)


def _event_counter(spark: SparkSession, tables: TableSet, tables_dir: str) -> CounterTable:
    table = CounterTable(spark, "event_count_day", EVENT_COUNT_SCHEMA, EVENT_COUNT_KEYS, within=tables)
    return table.create(read_table(spark, tables_dir, EVENT_COUNT_DAY))


def _login_counter(spark: SparkSession, tables: TableSet, tables_dir: str) -> CounterTable:
    table = CounterTable(spark, "login_signup_day", LOGIN_SIGNUP_SCHEMA, LOGIN_SIGNUP_KEYS, within=tables)
    return table.create(read_table(spark, tables_dir, LOGIN_SIGNUP_DAY))


def event_count_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stored daily per-kind totals after adding the whole record archive as one batch."""
    table = _event_counter(spark, TableSet(spark, new_run_dir(spark, "event_count_upsert", work_dir)), tables_dir)
    table.add(metrics.record_event_counts(_records(spark, tables_dir)), EVENT_RECORDS)
    return table.totals()


def login_signup_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stored daily login and sign-up totals after adding the whole archive as one batch."""
    table = _login_counter(spark, TableSet(spark, new_run_dir(spark, "login_signup_upsert", work_dir)), tables_dir)
    table.add(metrics.record_login_signup(_records(spark, tables_dir)), EVENT_RECORDS)
    return table.totals()


def counter_backfill(
    spark: SparkSession, tables_dir: str, first_day: str = "2026-03-01", last_day: str = "2026-03-28", work_dir: str | None = None
) -> DataFrame:
    """Daily per-kind totals after the days of a range were counted again from the records.

    The daily login and sign-up totals are repaired in the same run. What was
    stored for these days goes; other days stay, with repeated keys added up.
    A later call with the same ``work_dir`` repairs the table that the last one left.
    """
    run = job_dir(spark, "counter_backfill", work_dir)
    records = _records(spark, tables_dir)
    repaired = F.coalesce(F.col("event_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")), F.lit(False))

    def repair(name: str, schema, keys: list[str], counts: DataFrame) -> DataFrame:
        table = SnapshotTable(spark, f"{run}/{name}", schema)
        measures = [F.sum(c).alias(c) for c in schema.fieldNames() if c not in keys]
        current = table.read() if table.written() else read_table(spark, tables_dir, name)
        kept = current.where(~repaired).groupBy(*keys).agg(*measures)
        table.replace(kept.unionByName(counts.where(repaired)))
        return table.read()

    repair(LOGIN_SIGNUP_DAY, LOGIN_SIGNUP_SCHEMA, LOGIN_SIGNUP_KEYS, metrics.record_login_signup(records))
    return repair(EVENT_COUNT_DAY, EVENT_COUNT_SCHEMA, EVENT_COUNT_KEYS, metrics.record_event_counts(records))


def counter_compaction(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Totals of a counter after folding the additions of all its batches into one row per key."""
    counter = FoldedCounter(spark, f"{job_dir(spark, 'counter_compaction', work_dir)}/event_counts")
    counter.fold(read_table(spark, tables_dir, EVENT_COUNT_DELTAS))
    return counter.totals()


# ---------------------------------------------------------------- users


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, which end after half an hour without an event."""
    return users.user_sessions(_records(spark, tables_dir))


def active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users active per day, in the week and in the four weeks up to it."""
    return users.active_users(_records(spark, tables_dir))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, how many viewers of products fill the cart, order and pay within seven days."""
    return funnel.purchase_funnel(_records(spark, tables_dir))


def signup_login_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who log in on the day they signed up and on each day after it."""
    return users.signup_login_retention(_records(spark, tables_dir))


# ---------------------------------------------------------------- resuming from the ledger


def start_positions(
    spark: SparkSession, tables_dir: str, group: str = settings.EVENT_GROUP, topic: str = settings.EVENT_TOPIC
) -> DataFrame:
    """Inclusive start offset of every partition for a resumed group."""
    ledger = read_table(spark, tables_dir, OFFSET_LEDGER)
    return offsets.start_positions(_records(spark, tables_dir), ledger, group, topic)


def consumer_lag(
    spark: SparkSession, tables_dir: str, group: str = settings.EVENT_GROUP, topic: str = settings.EVENT_TOPIC
) -> DataFrame:
    """How far the group's stored positions are behind the archive, per partition."""
    records = _records(spark, tables_dir)
    starts = offsets.start_positions(records, read_table(spark, tables_dir, OFFSET_LEDGER), group, topic)
    return offsets.consumer_lag(records.where(F.col("topic") == topic), starts)


def offset_ledger_lookup(
    spark: SparkSession, tables_dir: str, group: str = settings.TEXT_GROUP, topic: str = settings.TEXT_TOPIC
) -> DataFrame:
    """Stored next offsets of one group and topic."""
    return offsets.ledger_lookup(read_table(spark, tables_dir, OFFSET_LEDGER), group, topic)


def subscription_start_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The starting offsets with which every group resumes its subscriptions."""
    archived = _records(spark, tables_dir).select("topic", "partition").unionByName(
        _records(spark, tables_dir, LINE_RECORDS).select("topic", "partition")
    )
    return offsets.subscription_start_offsets(read_table(spark, tables_dir, OFFSET_LEDGER), archived)


def _resume(spark: SparkSession, tables_dir: str, name: str, counter_of, counts_of, work_dir: str | None) -> DataFrame:
    group, topic = settings.EVENT_GROUP, settings.EVENT_TOPIC
    tables = TableSet(spark, job_dir(spark, name, work_dir))
    ledger = LedgerTable(spark, "offset_ledger", within=tables).create(read_table(spark, tables_dir, OFFSET_LEDGER))
    counter = counter_of(spark, tables, tables_dir)
    records = _records(spark, tables_dir)
    starts = offsets.start_positions(records, ledger.current(), group, topic)
    pending = offsets.from_start_positions(records.where(F.col("topic") == topic), starts)

    def count(change: Change) -> None:
        counter.merge(counts_of(pending), change)
        ledger.merge(offsets.batch_offset_ranges(pending), group, f"resume-{change.base.number}", change)

    # Counts and positions appear together, so a run that broke off has counted nothing.
    tables.apply(None, count)
    return counter.totals()


def resume_daily_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily per-kind totals after counting only the records past the stored positions."""
    return _resume(spark, tables_dir, "resume_daily_counts", _event_counter, metrics.record_event_counts, work_dir)


def resume_login_signup(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily login and sign-up totals after counting only the records past the stored positions."""
    return _resume(spark, tables_dir, "resume_login_signup", _login_counter, metrics.record_login_signup, work_dir)


# ---------------------------------------------------------------- offsets of the text feed


def batch_record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records of the text feed taken as one batch."""
    return offsets.batch_record_count(_records(spark, tables_dir, LINE_RECORDS))


def batch_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range of each partition of the text feed taken as one batch."""
    return offsets.batch_offset_ranges(_records(spark, tables_dir, LINE_RECORDS))


def offset_ledger_upsert(
    spark: SparkSession, tables_dir: str, group: str = settings.TEXT_GROUP, work_dir: str | None = None
) -> DataFrame:
    """The ledger after saving the text feed's ranges for ``group``."""
    run = new_run_dir(spark, "offset_ledger_upsert", work_dir)
    ledger = LedgerTable(spark, f"{run}/offset_ledger").create(read_table(spark, tables_dir, OFFSET_LEDGER))
    ledger.save(offsets.batch_offset_ranges(_records(spark, tables_dir, LINE_RECORDS)), group, LINE_RECORDS)
    return ledger.current()


def batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the text feed taken as one batch."""
    return words.record_word_counts(_records(spark, tables_dir, LINE_RECORDS))


# ---------------------------------------------------------------- streams


def _record_archive(spark: SparkSession, run: str, schema=RECORD_SCHEMA) -> Table:
    return Table(TableSet(spark, f"{run}/archive"), "records", schema)


def _archive_stream(stream: DataFrame, table: Table, checkpoint: str, **how) -> DataFrame:
    """Take all that the stream has now into ``table``, each record once."""

    def handle(records: DataFrame, batch: str) -> None:
        archive_records(records, table, batch, **how)

    drain(start_stream(stream, handle, checkpoint, upkeep=lambda: table.merge_small_parts(RECORD_KEY)))
    return table.read()


def _resumed_stream(spark: SparkSession, tables_dir: str, run: str, name: str, group: str, topic: str) -> DataFrame:
    def compute() -> DataFrame:
        return offsets.start_positions(
            _records(spark, tables_dir, name), read_table(spark, tables_dir, OFFSET_LEDGER), group, topic
        )

    starts = kept_start_positions(spark, f"{run}/start_positions", compute)
    return offsets.from_start_positions(_record_stream(spark, tables_dir, name, topic), starts)


def record_stream_read(
    spark: SparkSession, tables_dir: str, starting: str = "earliest", work_dir: str | None = None
) -> DataFrame:
    """Event records delivered by the stream, each record once.

    ``starting`` is ``earliest`` (every archived record) or ``latest`` (only
    records after the archive's current end, so none from a closed archive).
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    run = job_dir(spark, "record_stream_read", work_dir)
    stream = _record_stream(spark, tables_dir, EVENT_RECORDS, settings.EVENT_TOPIC)
    if starting == "latest":
        starts = kept_start_positions(
            spark, f"{run}/start_positions", lambda: offsets.end_positions(_records(spark, tables_dir), settings.EVENT_TOPIC)
        )
        stream = offsets.from_start_positions(stream, starts)
    return _archive_stream(stream, _record_archive(spark, run), f"{run}/_checkpoint")


def stream_resume_from_offsets(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Text-feed records at or after the group's stored positions, read as a stream."""
    run = job_dir(spark, "stream_resume_from_offsets", work_dir)
    stream = _resumed_stream(spark, tables_dir, run, LINE_RECORDS, settings.TEXT_GROUP, settings.TEXT_TOPIC)
    return _archive_stream(stream, _record_archive(spark, run), f"{run}/_checkpoint")


def cross_batch_copy_removal(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The archive of a stream of deliveries: each record once, from the first delivery that holds it."""
    run = job_dir(spark, "cross_batch_copy_removal", work_dir)
    others = [c for c in DELIVERY_SCHEMA.fieldNames() if c not in RECORD_KEY]

    def from_first_delivery(records: DataFrame) -> DataFrame:
        return records.groupBy(*RECORD_KEY).agg(F.min_by(F.struct(*others), "delivery").alias("first")).select(*RECORD_KEY, "first.*")

    path = table_path(tables_dir, RECORD_DELIVERIES)
    stream = read_record_stream(spark, path, max_files_per_trigger=max_files, file_schema=DELIVERY_SCHEMA)
    return _archive_stream(stream, _record_archive(spark, run, DELIVERY_SCHEMA), f"{run}/_checkpoint", once=from_first_delivery)


def offset_ledger_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The ledger after resuming the text feed, counting words per batch and saving positions."""
    run = job_dir(spark, "offset_ledger_job", work_dir)
    ledger = LedgerTable(spark, f"{run}/offset_ledger").create(read_table(spark, tables_dir, OFFSET_LEDGER))
    word_table = batch_word_table(spark, f"{run}/batch_word_counts").create()
    stream = _resumed_stream(spark, tables_dir, run, LINE_RECORDS, settings.TEXT_GROUP, settings.TEXT_TOPIC)
    query = start_offset_job(stream, ledger, settings.TEXT_GROUP, f"{run}/_checkpoint", process=word_count_writer(word_table))
    drain(query)
    return ledger.current()


def stream_batch_word_count(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Word counts of each micro-batch of the text stream, with the batch they belong to."""
    run = job_dir(spark, "stream_batch_word_count", work_dir)
    table = batch_word_table(spark, f"{run}/batch_word_counts").create()
    stream = _record_stream(spark, tables_dir, LINE_RECORDS, settings.TEXT_TOPIC)
    drain(start_stream(stream, word_count_writer(table), f"{run}/_checkpoint", trigger=settings.OFFSET_TRIGGER))
    return table.read(with_batch=True).withColumnRenamed("ingest_batch", "batch").select("batch", "word", "count")


def _run_event_job(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    work_dir: str | None,
    max_files: int | None = None,
    counters: bool = True,
    max_records: int | None = None,
) -> EventTables:
    run = job_dir(spark, name, work_dir)
    tables = EventTables.at(spark, run)
    if counters:
        tables.create(read_table(spark, tables_dir, EVENT_COUNT_DAY), read_table(spark, tables_dir, LOGIN_SIGNUP_DAY))
    path = table_path(tables_dir, EVENT_RECORDS)
    stream = read_record_stream(spark, path, topic=settings.EVENT_TOPIC, max_files_per_trigger=max_files)
    drain(start_event_job(stream, tables, f"{run}/_checkpoint", counters=counters, max_records=max_records))
    return tables


def stream_cumulative_event_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running daily per-kind totals over the event stream, starting from the stored ones."""
    return _run_event_job(spark, tables_dir, "stream_cumulative_event_counts", work_dir).event_counts.totals()


def stream_cumulative_login_signup(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running daily login and sign-up totals over the event stream, starting from the stored ones."""
    return _run_event_job(spark, tables_dir, "stream_cumulative_login_signup", work_dir).login_signup.totals()


def stream_detail_append(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The detail table after appending the accepted events of every micro-batch."""
    return _run_event_job(spark, tables_dir, "stream_detail_append", work_dir, counters=False).details()


def stream_bad_records(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The quarantine after the event stream: every undecodable record with its reason."""
    return _run_event_job(spark, tables_dir, "stream_bad_records", work_dir, counters=False).rejected()


def realtime_event_job(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The whole event job over the record stream; returns the daily per-kind totals.

    With ``work_dir`` a later call continues from the last one. ``max_files`` caps
    the record files that one micro-batch takes.
    """
    return _run_event_job(spark, tables_dir, "realtime_event_job", work_dir, max_files).event_counts.totals()


def topic_event_job(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    partitions: int = 0,
    max_records: int | None = None,
    checkpoint: str = "_checkpoint",
) -> DataFrame:
    """The whole event job from the group's stored positions on, which are saved with every batch.

    ``source`` is a broker (``kafka://host:port,...``, whose topic has ``partitions``) or a
    folder of record files; without it the record archive stands for the topic. Returns
    per partition where the group began, where it goes on, and how many records it
    accepted and rejected. A later call with the same ``work_dir`` continues from its
    ``checkpoint``, or with a new one from the positions in the ledger.
    """
    group, topic = settings.EVENT_GROUP, settings.EVENT_TOPIC
    source = source or table_path(tables_dir, EVENT_RECORDS)
    run = job_dir(spark, "topic_event_job", work_dir)
    tables = EventTables.at(spark, run).create(
        read_table(spark, tables_dir, EVENT_COUNT_DAY), read_table(spark, tables_dir, LOGIN_SIGNUP_DAY), read_table(spark, tables_dir, OFFSET_LEDGER)
    )

    def compute() -> DataFrame:
        archived = spark.createDataFrame([], RECORD_SCHEMA) if is_broker(source) else read_records(spark, source)
        return offsets.start_positions(archived, tables.ledger.current(), group, topic)

    starts = kept_start_positions(spark, f"{run}/{checkpoint}-starts", compute)
    stream = resumed_stream(spark, source, topic, group, starts, tables.ledger.current(), partitions, max_records)
    drain(start_event_job(stream, tables, f"{run}/{checkpoint}", group=group, max_records=max_records))
    processed = tables.detail.read().select(*RECORD_KEY, F.lit(1).alias("good")).unionByName(
        tables.quarantine.read().select(*RECORD_KEY, F.lit(0).alias("good"))
    )
    return offsets.progress(starts, processed)


def detail_compaction(spark: SparkSession, tables_dir: str, work_dir: str | None = None, batch_records: int = 2000) -> DataFrame:
    """The detail table after many small batches of ``batch_records`` were appended and their files merged."""
    tables = _run_event_job(spark, tables_dir, "detail_compaction", work_dir, counters=False, max_records=batch_records)
    tables.merge_small_parts(at_least=2)
    return tables.details()


def quarantine_repair(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Quarantined records whose times were written in other known forms, now in the detail and counter tables."""
    return repair_quarantine(_run_event_job(spark, tables_dir, "quarantine_repair", work_dir))


def user_erasure(
    spark: SparkSession, tables_dir: str, users: tuple[str, ...] = settings.USERS_TO_ERASE, work_dir: str | None = None
) -> DataFrame:
    """The detail table after the events of users who asked for it were erased, there and in the quarantine."""
    tables = _run_event_job(spark, tables_dir, "user_erasure", work_dir, counters=False)
    erase_users(tables, users)
    return tables.details()


def source_table_mirror(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The rows of the source table behind the event feed, from its stream of inserts, updates and deletes."""
    run = job_dir(spark, "source_table_mirror", work_dir)
    mirror = MirrorTable(spark, f"{run}/mirror")
    stream = read_record_stream(spark, table_path(tables_dir, EVENT_RECORDS), topic=settings.EVENT_TOPIC, max_files_per_trigger=max_files)

    def handle(records: DataFrame, batch: str) -> None:
        mirror.apply(source_changes(records), batch)

    drain(start_stream(stream, handle, f"{run}/_checkpoint", upkeep=mirror.fold))
    return mirror.current()


def stream_bounded_batches(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_records: int = settings.MAX_RECORDS_PER_BATCH
) -> DataFrame:
    """Offset ranges over all batches of the event stream, none of which has more than ``max_records``."""
    run = job_dir(spark, "stream_bounded_batches", work_dir)
    positions = position_table(spark, f"{run}/processed")
    stream = _record_stream(spark, tables_dir, EVENT_RECORDS, settings.EVENT_TOPIC)
    drain(start_bounded_stream(stream, positions, f"{run}/_checkpoint", max_records))
    return processed_ranges(positions)


def detail_append(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The detail table after appending the whole archive as one batch to an empty table."""
    tables = EventTables.at(spark, new_run_dir(spark, "detail_append", work_dir))
    events = envelope.accepted_events(_records(spark, tables_dir))
    tables.store.apply(EVENT_RECORDS, lambda change: tables.append_details(events, change))
    return tables.details()


def detail_by_day(
    spark: SparkSession, tables_dir: str, first_day: str = "2026-03-08", last_day: str = "2026-03-14", work_dir: str | None = None
) -> DataFrame:
    """Events that happened in a range of UTC days, read from a detail table written in order of event time."""
    tables = EventTables.at(spark, new_run_dir(spark, "detail_by_day", work_dir))
    events = envelope.accepted_events(_records(spark, tables_dir)).repartitionByRange("event_time")
    tables.store.apply(EVENT_RECORDS, lambda change: tables.append_details(events, change))
    return tables.details_between(first_day, last_day)


# ---------------------------------------------------------------- roster


def roster_line_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the month-end extract, unchanged."""
    return read_line_table(spark, table_path(tables_dir, MONTH_END))


def delimited_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven fields of every decodable month-end line."""
    return roster.delimited_decode(read_line_table(spark, table_path(tables_dir, MONTH_END)))


def roster_college_filter(spark: SparkSession, tables_dir: str, college: str = settings.ROSTER_COLLEGE) -> DataFrame:
    """Decoded month-end rows of one college."""
    return roster.college_filter(roster.delimited_decode(read_line_table(spark, table_path(tables_dir, MONTH_END))), college)


def roster_left_join(spark: SparkSession, tables_dir: str, college: str = settings.ROSTER_COLLEGE) -> DataFrame:
    """Month-end rows of one college left-joined to detail rows on team, college and region."""
    left = roster.college_filter(roster.delimited_decode(read_line_table(spark, table_path(tables_dir, MONTH_END))), college)
    right = roster.delimited_decode(read_line_table(spark, table_path(tables_dir, MONTH_DETAIL)))
    return roster.left_join(left, right)


def roster_rejected_lines(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Lines of both extracts too short to decode, as written to the quarantine."""
    run = new_run_dir(spark, "roster_rejected_lines", work_dir)
    outputs = RosterOutputs.at(spark, run)
    return quarantine_short_lines(
        read_line_table(spark, table_path(tables_dir, MONTH_END)),
        read_line_table(spark, table_path(tables_dir, MONTH_DETAIL)),
        outputs.rejected,
        "roster",
    )


def _extracts(spark: SparkSession, tables_dir: str, text_folders: bool) -> list[DataFrame]:
    """Both extracts as lines, from tables or, with ``text_folders``, from folders of text named like them."""
    names = (MONTH_END, MONTH_DETAIL)
    if text_folders:
        return [read_text_lines(spark, f"{tables_dir}/{name}") for name in names]
    return [read_line_table(spark, table_path(tables_dir, name)) for name in names]


def roster_join_job(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, text_folders: bool = False
) -> DataFrame:
    """The whole roster job; returns the joined table as written."""
    run = new_run_dir(spark, "roster_join_job", work_dir)
    return run_roster_join(*_extracts(spark, tables_dir, text_folders), RosterOutputs.at(spark, run), "roster")


def roster_match_summary(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, text_folders: bool = False
) -> DataFrame:
    """Per month and college: month-end rows, those whose team is in the detail extract, and rows of their join."""
    run = new_run_dir(spark, "roster_match_summary", work_dir)
    month_end, detail = _extracts(spark, tables_dir, text_folders)
    return run_match_summary(month_end, detail, RosterOutputs.at(spark, run), f"{run}/unmatched_rows", "roster")


def roster_reconciliation(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, text_folders: bool = False
) -> DataFrame:
    """Employees per month and college that both extracts list, or only one of them.

    With ``text_folders`` the extracts are folders of text lines named like the tables.
    """
    run = new_run_dir(spark, "roster_reconciliation", work_dir)
    month_end, detail = _extracts(spark, tables_dir, text_folders)
    return run_reconciliation(month_end, detail, RosterOutputs.at(spark, run), f"{run}/unmatched_employees", "roster")


def dated_text_export(
    spark: SparkSession, tables_dir: str, run_date: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """The month-end lines written as text under the run date, read back."""
    run = new_run_dir(spark, "dated_text_export", work_dir)
    path = export_dated_text(read_line_table(spark, table_path(tables_dir, MONTH_END)), run, run_date)
    return spark.read.option("lineSep", "\n").text(path)


# ---------------------------------------------------------------- monitoring


def late_event_summary(spark: SparkSession, tables_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per event day: timed events, late arrivals and the largest delay."""
    return metrics.late_event_summary(_records(spark, tables_dir), late_after_seconds)


def rejected_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected event records per record day and reason."""
    return envelope.rejected_by_day(_records(spark, tables_dir))
