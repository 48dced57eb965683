"""Positional decoding of roster lines and the left join."""

from __future__ import annotations

from collections import Counter

from eventide.operators import roster

D = "设计学院"
S = "\u0001"


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "value string")


def test_decode_by_position(spark):
    lines = [
        S.join(["a", "", "\\N", '"q', "e", "f", "g"]),
        S.join(list("abcdefgh")),
        S.join(list("abcdef")) + S,
        "a" + S + "b",
        "",
        S.join(list("abcdef")) + S + "E1\r",
    ]
    df = _lines(spark, lines)
    rows = [tuple(r) for r in roster.delimited_decode(df).collect()]
    assert ("a", "", "\\N", '"q', "e", "f", "g") in rows
    assert ("a", "b", "c", "d", "e", "f", "g") in rows
    assert ("a", "b", "c", "d", "e", "f", "") in rows
    assert ("a", "b", "c", "d", "e", "f", "E1\r") in rows
    assert len(rows) == 4
    rejected = sorted((r["line"], r["field_count"]) for r in roster.rejected_lines(df, "x").collect())
    assert rejected == [("", 1), ("a" + S + "b", 2)]


def _row(ym, college, region, team):
    return S.join([ym, college, "flow", region, team, "g", "e"])


def test_left_join_case(spark):
    left = _lines(spark, [_row("2024-01", D, "r1", "t1"), _row("2024-02", D, "r1", "t2"),
                          _row("2024-03", "other", "r1", "t1"), _row("2024-04", D, "", "")])
    right = _lines(spark, [_row("2023-12", D, "r1", "t1"), _row("2024-01", D, "r1", "t1"),
                           _row("2024-01", D, "r2", "t2"), _row("2024-01", D, "", "")])
    out = roster.left_join(roster.college_filter(roster.delimited_decode(left)), roster.delimited_decode(right))
    assert Counter(tuple(r) for r in out.collect()) == Counter(
        {("2024-01", D): 2, ("2024-02", None): 1, ("2024-04", D): 1}
    )


def _pairs(left_rows, right_rows):
    """Every pair by brute force: the join as stated, one row per pair."""
    out = Counter()
    for lym, lc, lr, lt in left_rows:
        if lc != D:
            continue
        partners = [rc for _, rc, rr, rt in right_rows if (rt, rc, rr) == (lt, lc, lr)]
        for rc in partners or [None]:
            out[(lym, rc)] += 1
    return out


def test_left_join_hot_team_matches_pairs(spark, monkeypatch):
    # A pool team present on both sides many times, plus ordinary teams.
    left_rows = [(f"2025-{m:02d}", D, "华东", "TM-POOL-01") for m in range(1, 10) for _ in range(20)]
    left_rows += [("2025-01", D, "华北", f"TM-{i}") for i in range(30)]
    left_rows += [("2025-01", "商学院", "华东", "TM-POOL-01")] * 5
    right_rows = [("2025-02", D, "华东", "TM-POOL-01")] * 40 + [("2025-03", D, "华北", f"TM-{i}") for i in range(0, 30, 2)]
    left = _lines(spark, [_row(*r) for r in left_rows])
    right = _lines(spark, [_row(*r) for r in right_rows])
    for chunk in (7, 10_000):
        monkeypatch.setattr(roster, "PAIR_CHUNK", chunk)
        out = roster.left_join(roster.college_filter(roster.delimited_decode(left)), roster.delimited_decode(right))
        assert Counter(tuple(r) for r in out.collect()) == _pairs(left_rows, right_rows)


def test_null_markers_are_ordinary_strings(spark):
    left = _lines(spark, [_row("2024-05", D, "\\N", "\\N"), _row("2024-06", D, "r", "TM-1 ")])
    right = _lines(spark, [_row("2024-01", D, "\\N", "\\N"), _row("2024-01", D, "r", "TM-1")])
    out = roster.left_join(roster.college_filter(roster.delimited_decode(left)), roster.delimited_decode(right))
    # '\N' matches itself; a trailing space in the team does not match.
    assert Counter(tuple(r) for r in out.collect()) == Counter({("2024-05", D): 1, ("2024-06", None): 1})
