"""Schemas of the stream records, decoded events, roster rows and stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of one message-stream record, as a Kafka source delivers them.
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
# Archived records with the number of the folder they arrived in.
DELIVERY_SCHEMA = StructType([StructField("delivery", LongType()), *RECORD_SCHEMA.fields])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# A record is identified by its position; rows sharing it are copies.
RECORD_KEY = ["topic", "partition", "offset"]

# The 39 members of a behaviour event, in table order.
DETAIL_COLUMNS = [
    "id", "biz_sys", "terminal",
    "net_addr", "net_addr_spare1", "net_addr_spare2",
    "event_theme", "event_id", "event_time",
    "event_subject", "event_subject_spare1", "event_subject_spare2",
    "event_target", "event_target_spare1", "event_target_spare2",
    "event_target_spare3", "event_target_spare4",
    "extend1", "extend2", "extend3", "extend4", "extend5",
    "create_time", "update_time",
    "target_content", "uuid", "user_source", "user_location",
    "page_url", "net_type", "phone_model", "page_id", "app_version",
    "extend6", "extend7",
    "referrer", "user_agent", "device_id", "download_channel",
]

# Members decoded as timestamps; every other member stays text.
TIME_COLUMNS = ["event_time", "create_time", "update_time"]

DETAIL_SCHEMA = StructType(
    [
        StructField(c, TimestampType() if c in TIME_COLUMNS else StringType())
        for c in DETAIL_COLUMNS
    ]
)

# Fields of one roster line, by position.
ROSTER_COLUMNS = [
    "year_month", "college", "org_flow_type", "region", "team", "group_a", "employee_id",
]

EVENT_COUNT_KEYS = ["event_date", "event_theme", "event_id"]
EVENT_COUNT_SCHEMA = StructType(
    [
        StructField("event_date", DateType()),
        StructField("event_theme", StringType()),
        StructField("event_id", StringType()),
        StructField("count", LongType()),
    ]
)

LOGIN_SIGNUP_KEYS = ["event_date"]
LOGIN_SIGNUP_SCHEMA = StructType(
    [
        StructField("event_date", DateType()),
        StructField("login_on_num", LongType()),
        StructField("sign_up_num", LongType()),
    ]
)

LEDGER_KEYS = ["topic", "partition", "groupid"]
LEDGER_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("groupid", StringType()),
        StructField("offset", LongType()),
    ]
)

OFFSET_RANGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("from_offset", LongType()),
        StructField("until_offset", LongType()),
        StructField("record_count", LongType()),
    ]
)

REJECTED_RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("payload", StringType()),
        StructField("reason", StringType()),
    ]
)
