"""Spark-native processing of behaviour-event streams and warehouse roster extracts.

The package decodes JSON event envelopes from a message stream into a typed
detail table, keeps cumulative daily counters that stay correct under late
data and retried batches, tracks stream positions in a queryable ledger so
jobs can resume, and joins delimited organisational snapshots.
"""

__version__ = "0.1.0"
