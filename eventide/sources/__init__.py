"""Readers for record archives, record streams, text extracts and stored tables."""

from eventide.sources.records import is_broker, read_record_stream, read_records, stream_path
from eventide.sources.tables import read_table, table_path
from eventide.sources.text_lines import read_line_table, read_text_lines

__all__ = [
    "is_broker",
    "read_record_stream",
    "read_records",
    "stream_path",
    "read_table",
    "table_path",
    "read_line_table",
    "read_text_lines",
]
