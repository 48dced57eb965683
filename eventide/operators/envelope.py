"""Decoding of JSON event envelopes ``{"data": [event, ...], ...}``.

One pass of ``from_json`` per record gives both the typed event and, for a
record that cannot be decoded, the first rejection reason that applies:

* ``no_first_element``: the value is null or empty, or ``data`` is absent,
  null, empty, or starts with a null;
* ``malformed``: the payload is not a JSON object, ``data`` is not an array,
  or an element is neither an object nor null;
* ``bad_timestamp``: a time member holds text in no accepted form, or a
  number.

Members are bound by exact, case-sensitive name; unknown ones are ignored,
missing or null ones are null, strings are kept as written and numbers as
their JSON text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, MapType, StringType, StructField, StructType

from eventide import settings
from eventide.functions.dates import utc_date
from eventide.functions.text import payload_text
from eventide.functions.timeparse import parse_event_time
from eventide.operators.records import distinct_records
from eventide.schemas import DETAIL_COLUMNS, RECORD_KEY, TIME_COLUMNS

CORRUPT_COLUMN = "_corrupt_record"

# Strict JSON: no single-quoted strings and no NaN or Infinity literals.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


# A member name that no payload can contain on purpose, new in every process.
_MARK = f"end-{uuid.uuid4().hex}"


def _with_envelope(records: DataFrame, element, members: StructType = StructType()) -> DataFrame:
    """``records`` with ``_env``, the envelope in ``_payload``; null when that is not one JSON object.

    The reader stops at the end of a JSON document, so a payload might go on after
    its object. It is therefore read as the first element of an array that only a mark
    follows. Text after the object then is an error, a further element, or closes the
    array early; in each case the mark isn't the second element.
    """
    envelope = StructType([StructField("data", ArrayType(element)), *members.fields, StructField(_MARK, BooleanType())])
    schema = StructType([StructField(_MARK, ArrayType(envelope)), StructField(CORRUPT_COLUMN, StringType())])
    marked = F.concat(F.lit(f'{{"{_MARK}":['), F.col("_payload"), F.lit(f',{{"{_MARK}":true}}]}}'))
    parsed = records.withColumn("_read", F.from_json(marked, schema, JSON_OPTIONS))
    found = F.col("_read")[_MARK]
    one = F.col("_read")[CORRUPT_COLUMN].isNull() & (F.size(found) == 2) & F.get(found, 1)[_MARK]
    return parsed.withColumn("_env", F.when(one, F.get(found, 0))).drop("_read")


def _element_schema(fields: list[str]) -> StructType:
    return StructType([StructField(f, StringType()) for f in fields])


def _with_time_fields(fields: list[str]) -> list[str]:
    """The requested members plus the time members, in table order."""
    wanted = set(fields) | set(TIME_COLUMNS)
    return [c for c in DETAIL_COLUMNS if c in wanted] + [c for c in fields if c not in DETAIL_COLUMNS]


def _structural_reason(payload: Column, envelope: Column, first: Column) -> Column:
    """Reason a record has no usable first element, or null when it has one."""
    return (
        F.when(payload.isNull() | (payload == F.lit("")), F.lit(settings.REASON_NO_FIRST_ELEMENT))
        .when(envelope.isNull(), F.lit(settings.REASON_MALFORMED))
        .when(first.isNull(), F.lit(settings.REASON_NO_FIRST_ELEMENT))
    )


def _any_bad_time(element: Column, parsed: dict[str, Column]) -> Column:
    return reduce(
        lambda a, b: a | b,
        [element[c].isNotNull() & parsed[c].isNull() for c in TIME_COLUMNS],
    )


def decode_records(
    records: DataFrame,
    fields: list[str] | None = None,
    carry: list[str] | None = None,
    with_payload: bool = False,
    time_of: Callable[[Column], Column] = parse_event_time,
) -> DataFrame:
    """Decode every record's first envelope element; rejected rows keep a reason.

    Returns ``carry`` (default: the record key), ``reason`` (null when
    accepted), optionally ``payload`` (filled on rejected rows only), and the
    requested detail members with the time members as timestamps. Decoding
    only the members a query needs keeps the parse cheap; the time members
    are always decoded because they decide acceptance. The decoded row is
    produced by a generator so that a later filter on ``reason`` cannot be
    pushed below it and parse twice.
    """
    fields = _with_time_fields(DETAIL_COLUMNS if fields is None else fields)
    carry = list(carry or RECORD_KEY)
    parsed = _with_envelope(records.select(*carry, payload_text(F.col("value")).alias("_payload")), _element_schema(fields))
    envelope = F.col("_env")
    first = F.get(envelope["data"], 0)
    # Times are parsed once into columns, then read by both the reason and the row.
    with_times = parsed.select(
        *carry,
        "_payload",
        "_env",
        *[time_of(first[c]).alias(f"_t_{c}") for c in TIME_COLUMNS],
    )
    times = {c: F.col(f"_t_{c}") for c in TIME_COLUMNS}
    reason = _structural_reason(F.col("_payload"), envelope, first)
    reason = reason.when(_any_bad_time(first, times), F.lit(settings.REASON_BAD_TIMESTAMP))
    members = [(times[c] if c in times else first[c]).alias(c) for c in fields]
    # The payload is only kept where it is needed: on rejected records.
    extra = [F.when(reason.isNotNull(), F.col("_payload")).alias("payload")] if with_payload else []
    row = F.struct(reason.alias("reason"), *extra, *members)
    return with_times.select(*carry, F.inline(F.array(row)))


def decode_distinct_records(
    records: DataFrame,
    fields: list[str] | None = None,
    carry: list[str] | None = None,
    with_payload: bool = False,
) -> DataFrame:
    """``decode_records`` over the distinct records, with one shuffle.

    Records are decoded where they are read and only the decoded columns are
    shuffled to remove copies. The copy removal is pre-aggregated map-side, so a
    record copied a great many times never sends all its copies to one task.
    """
    carry = list(dict.fromkeys(list(carry or []) + RECORD_KEY))
    return distinct_records(decode_records(records, fields, carry, with_payload))


def accepted_events(records: DataFrame, fields: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Accepted events, one per distinct record, with the record key and ``fields``."""
    fields = DETAIL_COLUMNS if fields is None else fields
    carry = list(dict.fromkeys(list(carry or []) + RECORD_KEY))
    decoded = decode_distinct_records(records, fields, carry)
    return decoded.where(F.col("reason").isNull()).select(*carry, *fields)


def event_decode(records: DataFrame) -> DataFrame:
    """The 39-column event detail row of every accepted record."""
    return accepted_events(records).select(*DETAIL_COLUMNS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with their payload text and reason."""
    decoded = decode_distinct_records(records, fields=[], with_payload=True)
    return decoded.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "payload", "reason")


def rejected_summary(rejected: DataFrame) -> DataFrame:
    """Number of rejected records per reason."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def envelope_first_row(records: DataFrame) -> DataFrame:
    """The first element of each qualifying envelope as a member-name to text map.

    Time text is not checked here; strings are unescaped, numbers kept as
    their JSON text, JSON null as null and booleans as ``true``/``false``.
    """
    payloads = distinct_records(records.select(*RECORD_KEY, "value")).select(*RECORD_KEY, payload_text(F.col("value")).alias("_payload"))
    parsed = _with_envelope(payloads, MapType(StringType(), StringType()))
    first = F.get(F.col("_env")["data"], 0)
    row = F.struct(
        _structural_reason(F.col("_payload"), F.col("_env"), first).alias("reason"),
        first.alias("first_element"),
    )
    return (
        parsed.select(*RECORD_KEY, F.inline(F.array(row)))
        .where(F.col("reason").isNull())
        .select(*RECORD_KEY, "first_element")
    )


def decode_all_elements(records: DataFrame, members: StructType = StructType()) -> DataFrame:
    """Every object element of each accepted envelope, with its 0-based position.

    ``members`` of the envelope itself come with every element; an envelope in which
    one of them has another type counts as malformed.

    A record is accepted when ``data`` holds at least one object and every
    object's time members pass the time rule; otherwise none of its elements
    appear. Null elements are skipped.
    """
    payloads = distinct_records(records.select(*RECORD_KEY, "value")).select(*RECORD_KEY, payload_text(F.col("value")).alias("_payload"))
    parsed = _with_envelope(payloads, _element_schema(DETAIL_COLUMNS), members)

    data = F.col("_env")["data"]
    structurally_ok = (
        F.col("_payload").isNotNull()
        & (F.col("_payload") != F.lit(""))
        & F.col("_env").isNotNull()
    )
    # The acceptance check reads only the time members of each element; the elements
    # of accepted records are then exploded and decoded column-wise.
    def element_ok(e: Column) -> Column:
        return e.isNull() | ~_any_bad_time(e, {c: parse_event_time(e[c]) for c in TIME_COLUMNS})

    accepted = structurally_ok & F.exists(data, lambda e: e.isNotNull()) & F.forall(data, element_ok)
    beside = [F.col("_env")[m].alias(m) for m in members.fieldNames()]
    elements = parsed.select(*RECORD_KEY, *beside, F.posexplode(F.when(accepted, data)).alias("element_index", "_e"))
    element = F.col("_e")
    return elements.where(element.isNotNull()).select(
        *RECORD_KEY,
        *members.fieldNames(),
        F.col("element_index").cast("int").alias("element_index"),
        *[(parse_event_time(element[c]) if c in TIME_COLUMNS else element[c]).alias(c) for c in DETAIL_COLUMNS],
    )


def rejected_by_day(records: DataFrame) -> DataFrame:
    """Rejected records per UTC day of their record time and reason, for quarantine monitoring."""
    decoded = decode_distinct_records(records, fields=[], carry=RECORD_KEY + ["timestamp"])
    rejected = decoded.where(F.col("reason").isNotNull())
    return rejected.groupBy(utc_date(F.col("timestamp")).alias("record_date"), "reason").agg(
        F.count(F.lit(1)).alias("records")
    )
