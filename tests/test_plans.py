"""Physical plans: no Python evaluation, filters and columns pushed to the scan,
one JSON parse per record, and nothing kept from files that have been replaced."""

from __future__ import annotations

import contextlib
import io
import os

from eventide import jobs, settings
from eventide.operators import envelope, metrics, offsets
from eventide.sources import read_records, table_path


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_no_python_in_event_plans(spark, sf001):
    for name in ("daily_event_counts", "daily_login_signup", "event_decode", "roster_left_join", "batch_word_count"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_json_parsed_once(spark, sf001):
    records = read_records(spark, table_path(sf001, "event_records"))
    for df in (metrics.record_event_counts(records), envelope.event_decode(records), envelope.rejected_records(records)):
        assert _plan(df).count("from_json(") == 1


def test_topic_filter_and_columns_reach_scan(spark, sf001):
    records = read_records(spark, table_path(sf001, "event_records"), topic="app_events")
    plan = _plan(metrics.record_event_counts(records))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,app_events)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_start_offsets_reach_the_scan(spark, sf001):
    records = read_records(spark, table_path(sf001, "event_records"))
    starts = spark.createDataFrame([("app_events", 0, 40)], "topic string, partition int, start_offset long")
    assert "GreaterThanOrEqual(offset,40)" in _plan(offsets.from_start_positions(records, starts))


def test_replaced_files_are_read_again(spark, work_dir):
    line = "\x01".join(["2025-07", settings.ROSTER_COLLEGE, "f", "r", "t", "g", "E1"])
    for matches in (2, 0):
        spark.createDataFrame([(line,)], "value string").write.mode("overwrite").parquet(f"{work_dir}/roster_month_end.parquet")
        spark.createDataFrame([(line,)] * matches, "value string").write.mode("overwrite").parquet(f"{work_dir}/roster_month_detail.parquet")
        joined = jobs.roster_left_join(spark, work_dir).where("college is not null")
        assert joined.count() == matches


def test_sf_dir_exists(sf001):
    assert os.path.isdir(sf001)


def test_hot_copy_group_is_pre_aggregated(spark):
    import json

    from conftest import make_records
    from eventide.operators.metrics import record_event_counts

    hot = json.dumps({"data": [{"id": "h", "event_theme": "t", "event_id": "k", "event_time": "2026-03-01 01:00:00"}]})
    rows = [(0, 1, hot)] * 3000 + [(1, i, hot) for i in range(100)]
    for records in (make_records(spark, rows).coalesce(1), make_records(spark, rows).repartition(16)):
        counts = record_event_counts(records)
        assert [tuple(r)[1:] for r in counts.collect()] == [("t", "k", 101)]
        lines = _plan(counts).splitlines()
        # Every shuffle is fed by a map-side aggregate: copies are collapsed inside each task first.
        for i, line in enumerate(lines):
            if "Exchange hashpartitioning" in line:
                assert "HashAggregate" in lines[i + 1], "\n".join(lines)
