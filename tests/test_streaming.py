"""Streaming jobs: results independent of batch sizes, retries and restarts."""

from __future__ import annotations

import itertools
import json
import os
import threading

from pyspark.sql import functions as F

from conftest import make_records
from eventide.operators import envelope, metrics
from eventide.operators.envelope import event_decode
from eventide.plans.event_batch import EventTables, process_event_batch
from eventide.schemas import LEDGER_SCHEMA
from eventide.sources import read_record_stream, read_records

import pytest


def _event(i, day, kind="ztxx_dl", result="SUCCESS"):
    return json.dumps({"data": [{"id": str(i), "event_theme": "ztxx", "event_id": kind,
                                 "event_time": f"2026-03-{day:02d} 10:00:00", "extend7": result}]})


def _rows():
    # Made-up records: late events, copies, bad payloads, three partitions.
    rows = [(i % 3, 100 + i, _event(i, 1 + i % 5)) for i in range(60)]
    rows += [(0, 100, _event(0, 1))]  # the same record delivered twice
    rows += [(1, 500, "oops"), (2, 501, '{"data":[]}'), (0, 502, _event(999, 1).replace("10:00:00", "12:00"))]
    return rows


def _write_files(spark, rows, folder, parts):
    for k in range(parts):
        chunk = [r for j, r in enumerate(rows) if j % parts == k]
        make_records(spark, chunk).coalesce(1).write.parquet(f"{folder}/part{k}")


def _expected(spark, rows=None):
    records = make_records(spark, rows or _rows())
    return (
        {tuple(r) for r in metrics.record_event_counts(records).collect()},
        {tuple(r) for r in metrics.record_login_signup(records).collect()},
        event_decode(records).count(),
    )


def _totals(tables):
    return (
        {tuple(r) for r in tables.event_counts.totals().collect()},
        {tuple(r) for r in tables.login_signup.totals().collect()},
        tables.details().count(),
        {r["reason"] for r in tables.quarantine.read().collect()},
    )


def test_retried_batch_applied_once(spark, work_dir):
    tables = EventTables.at(spark, f"{work_dir}/out").create()
    records = make_records(spark, _rows())
    process_event_batch(records, tables, "q-000000000001")
    process_event_batch(records, tables, "q-000000000001")
    counts, logins, detail, _ = _totals(tables)
    assert (counts, logins, detail) == _expected(spark)
    # Each detail row keeps the position of the record it came from, once.
    keys = tables.detail.read().select("topic", "partition", "offset")
    assert keys.distinct().count() == keys.count() == detail


def test_topic_job_resumes_and_saves(spark, work_dir):
    from eventide import jobs

    rows = _rows()
    late = [(1, 600, _event(7, 3)), (0, 700, "oops")]
    _tables_with_records(spark, f"{work_dir}/in", rows)
    run = lambda checkpoint, **how: {
        r["partition"]: tuple(r)[2:] for r in jobs.topic_event_job(spark, f"{work_dir}/in", f"{work_dir}/job", checkpoint=checkpoint, **how).collect()
    }
    positions = {(p, o): text for p, o, text in rows if p or o >= 110}
    good = {(r["partition"], r["offset"]) for r in envelope.accepted_events(make_records(spark, rows)).collect()}
    want = {}
    for p, start in ((0, 110), (1, 101), (2, 102)):
        own = [k for k in positions if k[0] == p]
        want[p] = (start, max(own)[1] + 1, sum(k in good for k in own), sum(k not in good for k in own))
    assert run("a", max_records=9) == want == run("a")
    tables = EventTables.at(spark, f"{work_dir}/job/topic_event_job")
    before = tables.store.version()
    assert run("b") == {p: (end, end, 0, 0) for p, (_, end, _, _) in want.items()}  # only the ledger tells where to begin
    assert tables.store.version().tables == before.tables
    _archive(spark, f"{work_dir}/in", "event_records", late)
    assert run("b") == {0: (503, 701, 0, 1), 1: (501, 601, 1, 0), 2: (502, 502, 0, 0)}
    counted = [(p, o, text) for (p, o), text in positions.items()] + late
    assert {tuple(r) for r in tables.event_counts.totals().collect()} == {tuple(r) for r in metrics.record_event_counts(make_records(spark, counted)).collect()}


def test_source_is_one_setting(spark, monkeypatch, work_dir):
    """A broker's options are built without a broker; any other location is a folder."""
    from eventide.sources import records
    from eventide.streaming import positions

    asked = {}
    monkeypatch.setattr(positions, "read_record_stream", lambda spark, *path, **how: asked.update(how, path=path) or spark.createDataFrame([], records.RECORD_SCHEMA))
    ledger = spark.createDataFrame([("t", 1, "g", 7)], LEDGER_SCHEMA)
    starts = ledger.select("topic", "partition", F.col("offset").alias("start_offset"))
    open_at = lambda location: positions.resumed_stream(spark, location, "t", "g", starts, ledger, partitions=3, max_records=9)
    open_at("kafka://one:9092,two:9092")
    assert asked["path"] == () and asked["kafka_servers"] == "one:9092,two:9092"
    options = records.broker_options(asked["kafka_servers"], asked["topic"], asked["starting_offsets"], asked["max_offsets_per_trigger"])
    assert options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "t",
        "startingOffsets": '{"t":{"0":-2,"1":7,"2":-2}}',
        "maxOffsetsPerTrigger": "9",
    }
    open_at(work_dir)
    assert asked["path"] == (work_dir,)


def test_detail_compaction(spark, data_root):
    from eventide import jobs

    tables = os.path.join(data_root, "odd")
    rows = lambda df: sorted(map(repr, df.collect()))
    merged = jobs.detail_compaction(spark, tables, batch_records=300)
    assert rows(merged) == rows(jobs.event_decode(spark, tables))
    assert len(merged.inputFiles()) == 1


def test_record_stream_start_parameter(spark, work_dir, sf001):
    from eventide import jobs

    earliest = jobs.record_stream_read(spark, sf001, "earliest", work_dir=work_dir)
    latest = jobs.record_stream_read(spark, sf001, "latest", work_dir=f"{work_dir}/latest")
    archive = read_records(spark, f"{sf001}/event_records.parquet")
    assert earliest.count() == archive.select("topic", "partition", "offset").distinct().count()
    assert latest.count() == 0


def test_console_preview_runs(spark, work_dir, capsys):
    from eventide.streaming.preview import start_console_preview

    make_records(spark, _rows()[:5]).write.parquet(f"{work_dir}/in")
    query = start_console_preview(read_record_stream(spark, f"{work_dir}/in").select("partition", "offset"), rows=3)
    query.processAllAvailable()
    query.stop()
    assert query.exception() is None


def test_empty_batch_writes_nothing(spark, work_dir):
    tables = EventTables.at(spark, f"{work_dir}/out").create()
    process_event_batch(make_records(spark, _rows()).limit(0), tables, "q-000000000000")
    counts, logins, detail, reasons = _totals(tables)
    assert (counts, logins, detail, reasons) == (set(), set(), 0, set())


def _archive(spark, folder, name, rows):
    make_records(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _tables_with_records(spark, folder, rows):
    """Tables made up for the test: no stored totals, and one group whose position is 110 in partition 0."""
    from eventide.schemas import EVENT_COUNT_SCHEMA, LOGIN_SIGNUP_SCHEMA

    spark.createDataFrame([], EVENT_COUNT_SCHEMA).write.parquet(f"{folder}/event_count_day.parquet")
    spark.createDataFrame([], LOGIN_SIGNUP_SCHEMA).write.parquet(f"{folder}/login_signup_day.parquet")
    spark.createDataFrame([("app_events", 0, "rt_counter", 110)], LEDGER_SCHEMA).write.parquet(f"{folder}/offset_ledger.parquet")
    _archive(spark, folder, "event_records", rows)


STREAMS = ["realtime_event_job", "stream_cumulative_event_counts", "stream_cumulative_login_signup", "stream_detail_append", "stream_bad_records", "record_stream_read"]


@pytest.mark.parametrize("name", STREAMS)
def test_second_run_continues_and_ignores_copies(spark, work_dir, name):
    from eventide import jobs

    rows = _rows()
    _tables_with_records(spark, f"{work_dir}/in", rows[:40])
    run = lambda: sorted(map(repr, getattr(jobs, name)(spark, f"{work_dir}/in", work_dir=f"{work_dir}/job").collect()))
    run()
    _archive(spark, f"{work_dir}/in", "event_records", rows[30:] + rows[:5])  # ten and five copies
    continued = run()
    whole = sorted(map(repr, getattr(jobs, name)(spark, f"{work_dir}/in").collect()))
    assert continued == whole == run() and whole
