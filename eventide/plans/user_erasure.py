"""Erasure of users' events from the stored tables when they ask for it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from eventide.functions.text import payload_text
from eventide.plans.event_batch import DETAIL_ORDER, EventTables
from eventide.schemas import RECORD_KEY
from eventide.sinks.table_set import joined_spans


def erase_users(tables: EventTables, users: Sequence[str]) -> list[str]:
    """Take the events and the quarantined records of ``users`` out of the event job's tables.

    Users compare exactly: an event names its user in ``event_subject``, a quarantined
    record in its message key. Only files with such rows are written anew, and all
    tables change at once. The positions of erased records are kept, so a record
    that is delivered again stays out. Daily totals name no user and stay.

    Old files go at once, so a query that began before may fail and has to run again.
    Files that an earlier run wrote are not removed; their names are returned.
    """
    while True:
        by_table = [
            (tables.detail, F.col("event_subject").isin(*users), DETAIL_ORDER),
            (tables.quarantine, payload_text(F.col("key")).isin(*users), RECORD_KEY),
        ]
        swaps, files = {}, []
        for table, gone, order in by_table:
            old, new, hit = table.without(gone, order)
            if old:
                erased = table.read(old).where(gone).select(*RECORD_KEY)
                positions = tables.erased.write(erased, None, joined_spans(s for p in old for s in p.spans))
                swaps[table.name] = (old, new)
                swaps[tables.erased.name] = ([], [*swaps.get(tables.erased.name, ([], []))[1], positions])
                files += hit
        if not swaps or tables.store.swap(swaps):
            return tables.store.remove_now(files)
