"""Every ready-to-run job runs over the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import inspect
import os

import pytest

from eventide import jobs

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables")
    df = getattr(jobs, name)(spark, tables)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))


def _rows(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_streams_equal_their_batch_forms(spark, sf001):
    assert _rows(jobs.realtime_event_job(spark, sf001)) == _rows(jobs.event_count_upsert(spark, sf001))
    assert _rows(jobs.stream_cumulative_event_counts(spark, sf001)) == _rows(jobs.event_count_upsert(spark, sf001))
    assert _rows(jobs.stream_cumulative_login_signup(spark, sf001)) == _rows(jobs.login_signup_upsert(spark, sf001))
    assert _rows(jobs.stream_detail_append(spark, sf001)) == _rows(jobs.event_decode(spark, sf001))
    assert _rows(jobs.detail_append(spark, sf001)) == _rows(jobs.event_decode(spark, sf001))
    assert _rows(jobs.event_detail_view(spark, sf001)) == _rows(jobs.event_decode(spark, sf001))
    bad = jobs.stream_bad_records(spark, sf001)
    summary = {r["reason"]: r["records"] for r in jobs.rejected_record_summary(spark, sf001).collect()}
    assert {r["reason"]: r["count"] for r in bad.groupBy("reason").count().collect()} == summary
    # Accepted and rejected records partition the distinct records exactly.
    from eventide.operators.offsets import batch_record_count
    from eventide.sources import read_records, table_path

    events = batch_record_count(read_records(spark, table_path(sf001, "event_records"))).first()[0]
    assert jobs.event_decode(spark, sf001).count() + sum(summary.values()) == events


def test_command_line_writes_a_job_result(spark, data_root, tmp_path):
    from eventide.__main__ import job_names, main

    assert set(job_names()) == set(JOBS)
    out = tmp_path / "ranges"
    main(["batch_offset_ranges", os.path.join(data_root, "odd"), "--output", str(out)])
    written = spark.read.parquet(str(out))
    assert written.columns == ["topic", "partition", "from_offset", "until_offset", "record_count"]
    assert written.count() == jobs.batch_offset_ranges(spark, os.path.join(data_root, "odd")).count()


def test_words_of_each_batch(spark, data_root, work_dir):
    """Two deliveries are two batches, and counts begin anew in the second."""
    from eventide.operators import words

    lines = spark.read.parquet(f"{data_root}/sf0.001/line_records.parquet").dropDuplicates(["topic", "partition", "offset"])
    want = []
    for part in ("offset % 2 = 0", "offset % 2 = 1"):
        chunk = lines.where(part)
        chunk.coalesce(1).write.mode("append").parquet(f"{work_dir}/in/line_records.parquet")
        got = jobs.stream_batch_word_count(spark, f"{work_dir}/in", work_dir=work_dir)
        want.append({tuple(r) for r in words.record_word_counts(chunk).collect()})
    found = {}
    for r in got.collect():
        found.setdefault(r["batch"], set()).add((r["word"], r["count"]))
    assert [found[b] for b in sorted(found)] == want


def test_rejected_records_by_day(spark, data_root):
    from collections import Counter

    tables = f"{data_root}/odd"
    times = {(r["topic"], r["partition"], r["offset"]): r["day"] for r in spark.read.parquet(f"{tables}/event_records.parquet").selectExpr("*", "to_date(timestamp) day").collect()}
    want = Counter((times[r["topic"], r["partition"], r["offset"]], r["reason"]) for r in jobs.stream_bad_records(spark, tables).collect())
    assert {tuple(r)[:2]: r["records"] for r in jobs.rejected_by_day(spark, tables).collect()} == want
