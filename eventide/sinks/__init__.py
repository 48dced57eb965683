"""Tables that micro-batches and batch jobs write into, each write idempotent.

Tables that belong together form a ``TableSet``: a batch changes all of them at once
and only once. ``BatchTable`` is for outputs that are written batch by batch and
never looked up again: each batch has its own ``ingest_batch=`` folder, which a
repeat replaces.
"""

from eventide.sinks.batch_table import BatchTable
from eventide.sinks.folded_counter import FoldedCounter
from eventide.sinks.mirror_table import MirrorTable
from eventide.sinks.snapshot_table import SnapshotTable

__all__ = ["BatchTable", "FoldedCounter", "MirrorTable", "SnapshotTable"]
