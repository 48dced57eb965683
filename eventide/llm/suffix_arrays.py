"""Removal of byte passages that earlier documents contain, with suffix arrays.

The suffix array of a shard of passages is built by doubling: suffixes are sorted
by their first symbols, then by the ranks of their beginnings and of what follows
these, until as many symbols count as a window has. Neighbours in it that have a
whole window in common hold the same string.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.passages import Units, with_repeats
from eventide.sources.tables import read_table

BYTES = Units(words=False, split_above=20_000)
SHARD_BYTES = 400_000


def packed(text: np.ndarray) -> tuple[np.ndarray, int, int]:
    """For every place of ``text`` (small numbers from 0) a number that holds the symbols from there on.

    Also how many symbols it holds, and the bits of each. The end comes before any symbol.
    """
    n, bits = len(text), int(text.max() + 1).bit_length()
    width = 63 // bits
    symbols = np.zeros(n + width, np.int64)
    symbols[:n] = text
    symbols[:n] += 1
    words = symbols[:n].copy()
    for k in range(1, width):
        words <<= bits
        words |= symbols[k : k + n]
    return words, width, bits


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes of ``text`` (small numbers from 0) in ascending order; a prefix comes first.

    With ``depth``, suffixes that have so many symbols in common may come in any order.
    """
    n = len(text)
    depth = n if depth is None else depth
    keys, known, _ = packed(text)
    while True:
        order = np.argsort(keys)
        keys = keys[order]
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        if known >= depth or new.all():
            return order
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(new)
        step = min(known, depth - known)
        keys = ranks * (n + 1)
        keys[: n - step] += ranks[step:]
        known += step


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, ends: np.ndarray, most: int | None = None) -> np.ndarray:
    """In text order, the length that each of the sorted suffixes has in common with the one before it.

    Nothing counts beyond ``ends``, the end of the passage that a suffix starts in, nor
    beyond ``most`` symbols.
    """
    words, width, bits = packed(text)
    one, other = suffixes[1:], suffixes[:-1]
    limit = np.minimum(ends[one] - one, ends[other] - other)
    if most is not None:
        limit = np.minimum(limit, most)
    found, active, k = limit.copy(), np.flatnonzero(limit > 0), 0
    while len(active):
        differ = words[one[active] + k] ^ words[other[active] + k]
        apart = differ != 0
        differ = differ[apart]
        equal = sum((differ >> (bits * place) == 0).astype(np.int64) for place in range(width))
        found[active[apart]] = np.minimum(k + equal, limit[active[apart]])
        k += width
        active = active[~apart]
        active = active[limit[active] > k]
    lengths = np.zeros(len(text), np.int64)
    lengths[one] = found
    return lengths


def resolve_bytes(pieces: list[bytes], first: np.ndarray) -> list[np.ndarray]:
    sizes = np.array([len(p) + 1 for p in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int16) + 1
    ends = np.cumsum(sizes) - 1
    text[ends] = 0
    starts = np.ones(len(text), bool)  # of whole windows
    for back in range(BYTES.window):
        starts[ends - back] = False
    suffixes = suffix_array(text, BYTES.window)
    suffixes = suffixes[starts[suffixes]]
    shared = common_prefixes(text, suffixes, np.repeat(ends, sizes), BYTES.window)[suffixes] >= BYTES.window
    groups = np.flatnonzero(~shared)
    owners = np.empty(len(text), np.int64)
    least = np.minimum.reduceat(np.repeat(first, sizes)[suffixes], groups)
    owners[suffixes] = np.repeat(least, np.diff(np.append(groups, len(suffixes))))
    return [owners[end + 1 - size : end + 1 - BYTES.window] for end, size in zip(ends, sizes)]


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary) of every document.

    A byte of the UTF-8 text goes if a string of 50 bytes that covers it also
    occurs in a document with a smaller id, judged on the texts as they came.
    ``n_spans`` counts the removed runs. Null texts are empty, texts of fewer than
    50 bytes stay whole, and so do rows without an id. Rows that share an id count
    as one document. Other columns are ignored.
    """

    def report(raw: bytes, repeated: np.ndarray) -> dict:
        kept = np.frombuffer(raw, np.uint8)[~repeated].tobytes()
        spans = int(np.count_nonzero(np.diff(repeated.astype(np.int8), prepend=0) == 1))
        return {"n_bytes": len(raw), "n_removed": int(repeated.sum()), "n_spans": spans, "kept": kept}

    return with_repeats(docs, BYTES, resolve_bytes, SHARD_BYTES, report, "n_bytes long, n_removed long, n_spans long, kept binary")


def document_byte_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier documents, and a digest of the rest."""
    kept = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
