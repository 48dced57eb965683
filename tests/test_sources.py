"""Source helpers."""

from __future__ import annotations

import json

from conftest import make_records
from eventide.operators.metrics import late_event_summary
from eventide.sources import stream_path


def test_stream_path_globs_the_last_character():
    assert stream_path("/data/t/event_records.parquet") == "/data/t/event_records.parque[t]"
    assert stream_path("/data/t/in/") == "/data/t/i[n]"
    assert stream_path("/data/t/in/*") == "/data/t/in/*"
    assert stream_path("hdfs://nn/x/part[0-9]") == "hdfs://nn/x/part[0-9]"


def test_late_event_summary_threshold(spark):
    # Made-up events; every record is produced at 2026-03-01 00:00:00 UTC.
    def payload(t):
        return json.dumps({"data": [{"id": "x", "event_time": t}]})

    records = make_records(
        spark,
        [(0, 1, payload("2026-02-28 23:30:00")), (0, 2, payload("2026-02-28 20:00:00")),
         (0, 3, payload("2026-02-27 00:00:00")), (0, 4, payload("2026-03-01 02:00:00")), (0, 5, payload(None))],
    )
    got = {tuple(r) for r in late_event_summary(records, late_after_seconds=3600).collect()}
    import datetime as dt

    assert got == {
        (dt.date(2026, 2, 28), 2, 1, 4 * 3600),
        (dt.date(2026, 2, 27), 1, 1, 48 * 3600),
        (dt.date(2026, 3, 1), 1, 0, -2 * 3600),
    }


def test_record_stream_keeps_one_topic(spark, tmp_path):
    from eventide.sources import read_record_stream
    from eventide.streaming.common import drain, start_stream

    folder = str(tmp_path / "in")
    make_records(spark, [(0, 1, "a"), (0, 2, "b")], topic="app_events").unionByName(
        make_records(spark, [(0, 1, "x")], topic="other")
    ).write.parquet(folder)
    seen = []
    stream = read_record_stream(spark, folder, topic="app_events")
    drain(start_stream(stream, lambda df, b: seen.extend((r["topic"], r["offset"]) for r in df.collect()),
                       str(tmp_path / "ck"), available_now=True))
    assert sorted(seen) == [("app_events", 1), ("app_events", 2)]
