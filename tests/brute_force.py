"""Plain-Python statements of the decoding rules, used to check the Spark jobs.

They run on the driver over small inputs only and are written straight from
the rules, without Spark, so that the two implementations check each other.
"""

from __future__ import annotations

import datetime as dt
import json
import re

DETAIL_COLUMNS = [
    "id", "biz_sys", "terminal", "net_addr", "net_addr_spare1", "net_addr_spare2",
    "event_theme", "event_id", "event_time", "event_subject", "event_subject_spare1",
    "event_subject_spare2", "event_target", "event_target_spare1", "event_target_spare2",
    "event_target_spare3", "event_target_spare4", "extend1", "extend2", "extend3", "extend4",
    "extend5", "create_time", "update_time", "target_content", "uuid", "user_source",
    "user_location", "page_url", "net_type", "phone_model", "page_id", "app_version",
    "extend6", "extend7", "referrer", "user_agent", "device_id", "download_channel",
]
TIME_COLUMNS = ("event_time", "create_time", "update_time")

_TIME = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?",
    re.ASCII,
)


def parse_time(text):
    """UTC datetime (naive) of accepted time text, or None."""
    m = _TIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if mm > 59 or hh * 60 + mm > 18 * 60:
            return None
        local -= sign * dt.timedelta(hours=hh, minutes=mm)
    return local


def member_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def payload_of(value: bytes | None):
    return None if value is None else value.decode("utf-8", errors="replace")


def _reject_constant(name):
    raise ValueError(name)


def envelope_status(payload):
    """(reason or None, data list or None) by the structural rules."""
    if payload is None or payload == "":
        return "no_first_element", None
    try:
        doc = json.loads(payload, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    data = doc.get("data")
    if data is not None and not isinstance(data, list):
        return "malformed", None
    if data is not None and any(not (e is None or isinstance(e, dict)) for e in data):
        return "malformed", None
    if not data or data[0] is None:
        return "no_first_element", None
    return None, data


def decode_element(element):
    """(ok, row) of one event object."""
    row = {}
    ok = True
    for c in DETAIL_COLUMNS:
        v = element.get(c)
        if c in TIME_COLUMNS:
            if v is None:
                row[c] = None
            elif isinstance(v, str) and parse_time(v) is not None:
                row[c] = parse_time(v)
            else:
                ok = False
                row[c] = None
        else:
            row[c] = member_text(v)
    return ok, row


def decode_record(value: bytes | None):
    """(reason, row): reason None means accepted."""
    reason, data = envelope_status(payload_of(value))
    if reason:
        return reason, None
    ok, row = decode_element(data[0])
    return (None, row) if ok else ("bad_timestamp", None)


def decode_all(value: bytes | None):
    """[(element_index, row)] of an accepted envelope, or [] when it is rejected."""
    payload = payload_of(value)
    if payload is None or payload == "":
        return []
    try:
        doc = json.loads(payload, parse_constant=_reject_constant)
    except ValueError:
        return []
    if not isinstance(doc, dict):
        return []
    data = doc.get("data")
    if not isinstance(data, list) or any(not (e is None or isinstance(e, dict)) for e in data):
        return []
    if not any(isinstance(e, dict) for e in data):
        return []
    out = []
    for i, e in enumerate(data):
        if e is None:
            continue
        ok, row = decode_element(e)
        if not ok:
            return []
        out.append((i, row))
    return out


def first_element_map(value: bytes | None):
    """The member map of the first element, or None when the record does not qualify."""
    reason, data = envelope_status(payload_of(value))
    if reason:
        return None
    return {k: member_text(v) for k, v in data[0].items()}
