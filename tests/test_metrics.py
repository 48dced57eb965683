"""Daily metrics and their additive merge, on hand-written events in two batches."""

from __future__ import annotations

import datetime as dt
import json

from conftest import make_records
from pyspark.sql import functions as F

from eventide import jobs
from eventide.functions.dates import utc_date
from eventide.operators import envelope, metrics

# (batch, event_time, theme, kind, extend7, spare1, spare2); made-up events.
EVENTS = [
    (0, "2024-01-01 00:00:00", "a", "ztxx_dl", "SUCCESS", None, None),
    (0, "2024-01-01 23:59:59", "a", "ztxx_dl", "success", None, None),
    (0, "2024-01-01 12:00:00", "a", "ztxx_zc", None, "SUCCESS", "SUCCESS"),
    (0, "2024-01-02 00:00:00", None, "ztxx_zc", None, "注册成功", None),
    (0, "2024-01-02 08:00:00", "b", "ztxx_zc", "SUCCESS", "FAIL", "注册成功"),
    (0, "2024-01-03 09:00:00", "o'x", "click", "SUCCESS", "SUCCESS", None),
    (0, None, "a", "ztxx_dl", "SUCCESS", None, None),
    (1, "2024-01-01 06:00:00", "a", "ztxx_dl", "SUCCESS", None, None),
    (1, "2024-01-02 10:00:00", None, "ztxx_zc", None, None, "SUCCESS"),
]


def _batch(spark, batch):
    rows = []
    for i, (b, t, theme, kind, e7, s1, s2) in enumerate(EVENTS):
        if b != batch:
            continue
        event = {"id": str(i), "event_theme": theme, "event_id": kind, "event_time": t,
                 "extend7": e7, "event_target_spare1": s1, "event_target_spare2": s2}
        rows.append((0, i, json.dumps({"data": [event]}, ensure_ascii=False)))
    return make_records(spark, rows)


D = dt.date
EXPECTED_COUNTS = {
    (D(2024, 1, 1), "a", "ztxx_dl", 3),
    (D(2024, 1, 1), "a", "ztxx_zc", 1),
    (D(2024, 1, 2), None, "ztxx_zc", 2),
    (D(2024, 1, 2), "b", "ztxx_zc", 1),
    (D(2024, 1, 3), "o'x", "click", 1),
}
EXPECTED_LOGINS = {(D(2024, 1, 1), 2, 1), (D(2024, 1, 2), 0, 2), (D(2024, 1, 3), 0, 0), (None, 1, 0)}


def test_one_pass_equals_expected(spark):
    both = _batch(spark, 0).unionByName(_batch(spark, 1))
    assert {tuple(r) for r in metrics.record_event_counts(both).collect()} == EXPECTED_COUNTS
    assert {tuple(r) for r in metrics.record_login_signup(both).collect()} == EXPECTED_LOGINS


def test_signup_branches_and_markers(spark):
    events = envelope.event_decode(_batch(spark, 0))
    from eventide.functions.predicates import successful_login, successful_signup

    assert sorted(r["id"] for r in events.where(successful_signup()).collect()) == ["2", "3"]
    assert sorted(r["id"] for r in events.where(successful_login()).collect()) == ["0", "6"]


def test_days_do_not_follow_the_session_zone(spark):
    both = _batch(spark, 0).unionByName(_batch(spark, 1))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        counts = {tuple(r) for r in metrics.record_event_counts(both).collect()}
        logins = {tuple(r) for r in metrics.record_login_signup(both).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert counts == EXPECTED_COUNTS and logins == EXPECTED_LOGINS


def test_utc_day_to_the_last_microsecond(spark):
    times = ["2400-01-01 23:59:59.999999", "9999-12-31 23:59:59.999999", "1900-01-01 00:00:00", None]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(utc_date(F.col("t").cast("timestamp")).cast("string").alias("d"))
    assert [r.d for r in df.collect()] == [t and t[:10] for t in times]


def test_preview_is_the_head_of_the_counts(spark, sf001):
    counts = [tuple(r) for r in jobs.daily_event_counts(spark, sf001).collect()]
    first = sorted(counts, key=lambda r: [(v is not None, v) for v in r[:3]])[:20]
    assert [tuple(r) for r in jobs.batch_preview(spark, sf001).collect()] == first
