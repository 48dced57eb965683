"""The copy of the source table, and erasure of users' events."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventide import jobs, settings
from eventide.operators.changes import source_changes
from eventide.plans.event_batch import EventTables, process_event_batch
from eventide.plans.user_erasure import erase_users
from eventide.schemas import DETAIL_COLUMNS, RECORD_KEY
from eventide.sinks import MirrorTable
from tests.conftest import make_records


@pytest.fixture(params=["sf0.001", "odd"])
def tables(data_root, request):
    return os.path.join(data_root, request.param)


def _rows(df):
    return sorted(map(repr, df.collect()))


def _plain_mirror(spark, tables):
    envelopes = {}
    for r in spark.read.parquet(f"{tables}/event_records.parquet").select(*RECORD_KEY, F.col("value").cast("string").alias("text")).collect():
        try:
            envelopes[r.topic, r.partition, r.offset] = json.loads(r.text)
        except (TypeError, ValueError):
            pass
    last = {}
    for r in jobs.event_decode_all_elements(spark, tables).collect():
        change = envelopes[r.topic, r.partition, r.offset]
        if r.id is not None and change.get("type") in ("INSERT", "UPDATE", "DELETE") and type(change.get("es")) is int:
            at = (change["es"], r.partition, r.offset, r.element_index)
            last[r.id] = max(last.get(r.id, ((), None, None)), (at, change["type"], tuple(r[c] for c in DETAIL_COLUMNS)), key=lambda x: x[0])
    return sorted(repr(row) for _, kind, row in last.values() if kind != "DELETE")


def test_mirror(spark, tables, work_dir):
    want = _plain_mirror(spark, tables)
    assert want and sorted(repr(tuple(r)) for r in jobs.source_table_mirror(spark, tables).collect()) == want

    records = spark.read.parquet(f"{tables}/event_records.parquet")
    mirror = MirrorTable(spark, f"{work_dir}/mirror")
    for n in (2, 0, 3, 1, 0):  # in another order, and one batch twice
        mirror.apply(source_changes(records.where(F.col("offset") % 4 == n)), f"part{n}-0")
        if n != 3:
            mirror.fold()
    assert sorted(repr(tuple(r)) for r in mirror.current().collect()) == want


def test_deleted_rows_stay_deleted(spark, work_dir):
    def change(kind, es, **row):
        return json.dumps({"type": kind, "es": es, "data": [row]})

    mirror = MirrorTable(spark, f"{work_dir}/mirror")
    batches = [
        [change("INSERT", 5, id=1, event_id="a"), change("DELETE", 9, id="1"), change("INSERT", 5, id="2", event_id="b", page_id="x")],
        [change("UPDATE", 7, id="1", event_id="late"), change("UPDATE", 8, id="2", event_id="c"), change("QUERY", 99, id="2"), change("UPDATE", "99", id="2"), change("DELETE", 1.5, id="2")],
    ]
    for n, values in enumerate(batches):
        mirror.apply(source_changes(make_records(spark, [(n, k, v) for k, v in enumerate(values)])), f"s-{n}")
        mirror.fold()
    assert [(r.id, r.event_id, r.page_id) for r in mirror.current().collect()] == [("2", "c", None)]


def test_erasure(spark, tables, work_dir):
    users = settings.USERS_TO_ERASE
    kept = jobs.event_decode(spark, tables).where(F.col("event_subject").isNull() | ~F.col("event_subject").isin(*users))
    assert _rows(jobs.user_erasure(spark, tables, work_dir=work_dir)) == _rows(kept)

    after = EventTables.at(spark, f"{work_dir}/user_erasure")
    keys = spark.read.parquet(f"{tables}/event_records.parquet").where(F.col("key").cast("string").isin(*users)).select(*RECORD_KEY).distinct()
    rejected = jobs.stream_bad_records(spark, tables)
    assert _rows(after.rejected()) == _rows(rejected.join(keys, RECORD_KEY, "left_anti"))

    version = after.store.version()
    assert erase_users(after, users) == [] and after.store.version() == version
    process_event_batch(spark.read.parquet(f"{tables}/event_records.parquet"), after, "again-0", counters=False)
    assert _rows(after.details()) == _rows(kept) and _rows(after.rejected()) == _rows(rejected.join(keys, RECORD_KEY, "left_anti"))


def test_erasure_rewrites_only_files_with_the_users(spark, work_dir):
    def value(user):
        return json.dumps({"data": [{"event_subject": user, "event_id": "x"}]})

    tables = EventTables.at(spark, work_dir)
    records = make_records(spark, [(k % 3, k, value("gone" if k == 4 else "Gone" if k % 2 else None)) for k in range(30)])
    process_event_batch(records.repartition(3, "partition"), tables, "s-0", counters=False)
    process_event_batch(make_records(spark, [(5, k, value("other")) for k in range(5)]), tables, "s-1", counters=False)
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(work_dir, "event_detail").rglob("*.parquet")}
    before = files()
    holding = {r[0].split("/")[-1] for r in tables.detail.read().where("event_subject = 'gone'").select("_metadata.file_path").collect()}
    assert len(holding) == 1
    assert erase_users(tables, ["gone", "nobody"]) == []
    now = files()
    assert {p.name for p in before.keys() - now.keys()} == holding and all(now[p] == before[p] for p in before.keys() & now.keys())
    assert tables.details().count() == 34 and tables.details().where("event_subject = 'gone'").count() == 0
    assert sum(p.rows for p in tables.detail.parts()) == 34

    again = EventTables.at(spark, work_dir)  # a later run: files of the earlier one are named, not removed
    left = erase_users(again, ["other"])
    assert left and all(Path(work_dir, name).exists() for name in left) and again.details().count() == 29
