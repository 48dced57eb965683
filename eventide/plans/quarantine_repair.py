"""Recovery of quarantined events whose times are written in other known forms."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide import settings
from eventide.functions.timeparse import parse_known_time
from eventide.operators.envelope import decode_records
from eventide.operators.metrics import daily_event_counts, daily_login_signup
from eventide.plans.event_batch import EventTables
from eventide.schemas import DETAIL_SCHEMA, RECORD_KEY, RECORD_SCHEMA, TIME_COLUMNS
from eventide.sinks import Change, Table
from eventide.sinks.table_set import joined_spans

RECOVERED_SCHEMA = StructType([RECORD_SCHEMA[c] for c in RECORD_KEY] + [DETAIL_SCHEMA[c] for c in TIME_COLUMNS])


def repair_quarantine(tables: EventTables) -> DataFrame:
    """Move events with times in known forms from the quarantine to the detail table and the counters.

    All tables show the repair at once, so one that broke off can be repeated, and a
    second one finds nothing. Returns all records recovered so far with their times.
    """
    recovered = Table(tables.store, "recovered_records", RECOVERED_SCHEMA)

    def repair(change: Change) -> None:
        parts = change.base.tables.get(tables.quarantine.name, ())
        stored = tables.quarantine.read(parts)
        bad = stored.where(F.col("reason") == settings.REASON_BAD_TIMESTAMP).withColumn("value", F.col("payload").cast("binary"))
        events = decode_records(bad, time_of=parse_known_time).where(F.col("reason").isNull()).drop("reason")
        events = events.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            count = events.count()
            if not count:
                return
            spans = joined_spans(s for p in parts for s in p.spans)
            tables.append_details(events, change, count, spans)
            tables.event_counts.merge(daily_event_counts(events), change)
            tables.login_signup.merge(daily_login_signup(events), change)
            change.append(recovered, events)
            left = None if any(p.rows is None for p in parts) else sum(p.rows for p in parts) - count
            change.replace(tables.quarantine, stored.join(events.select(*RECORD_KEY), RECORD_KEY, "left_anti"), left, spans)
        finally:
            events.unpersist()

    tables.store.apply(None, repair)
    return recovered.read()
