"""The purchase funnel against a plain search through each user's events."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from eventide import jobs
from eventide.operators.funnel import PURCHASE_STEPS, purchase_funnel
from tests.conftest import make_records

DAY = dt.timedelta(days=1)


def _plain_funnel(events):
    by_user, users = defaultdict(list), defaultdict(int)
    for user, kind, time in events:
        by_user[user].append((time, kind))
    for own in by_user.values():
        for day in {t.date() for t, k in own if k == PURCHASE_STEPS[0]}:
            first = at = min(t for t, k in own if k == PURCHASE_STEPS[0] and t.date() == day)
            users[day, 1] += 1
            for step in (2, 3, 4):
                at = min((t for t, k in own if k == PURCHASE_STEPS[step - 1] and t >= at), default=None)
                if at is None or at > first + 7 * DAY:
                    break
                users[day, step] += 1
    return {(day, step, PURCHASE_STEPS[step - 1], users[day, step]) for day, _ in list(users) for step in (1, 2, 3, 4)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_events(spark, data_root, name):
    tables = os.path.join(data_root, name)
    events = jobs.timed_events(spark, tables).where("event_subject is not null").selectExpr("event_subject", "event_id", "unix_micros(event_time)")
    plain = [(u, k, dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=t)) for u, k, t in events.collect()]
    rows = [tuple(r) for r in jobs.purchase_funnel(spark, tables).collect()]
    assert set(rows) == _plain_funnel(plain) and len(rows) == len(set(rows)) > 0


def test_order_limit_and_ties(spark):
    view, cart, order, pay = PURCHASE_STEPS
    start = dt.datetime(2026, 3, 4, 12)
    events = [  # made up: users who just keep or miss the limit, or take the steps in another order
        ("in time", view, start), ("in time", cart, start), ("in time", order, start), ("in time", pay, start + 7 * DAY),
        ("too late", view, start), ("too late", cart, start + DAY), ("too late", order, start + 7 * DAY + dt.timedelta(seconds=1)),
        ("wrong order", view, start), ("wrong order", order, start + DAY), ("wrong order", cart, start + 2 * DAY), ("wrong order", pay, start + 3 * DAY),
        ("views again", view, start), ("views again", view, start + 5 * DAY), ("views again", cart, start + 9 * DAY), ("only pays", pay, start),
    ]
    values = [json.dumps({"data": [{"event_subject": u, "event_id": k, "event_time": t.strftime("%Y-%m-%d %H:%M:%S")}]}) for u, k, t in events]
    records = make_records(spark, [(0, n, v) for n, v in enumerate([*values, *values])])
    times = jobs.envelope.accepted_events(records).selectExpr("event_subject", "event_id", "unix_micros(event_time)").distinct().collect()
    plain = [(u, k, dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=t)) for u, k, t in times]
    found = {tuple(r) for r in purchase_funnel(records).collect()}
    assert found == _plain_funnel(plain)
    assert {r[1]: r[3] for r in found if r[0] == min(d for d, *_ in found)} == {1: 4, 2: 3, 3: 1, 4: 1}
