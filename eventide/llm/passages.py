"""Passages that documents share: where every window of a text occurs first.

A text is a sequence of units (words or bytes) and a window a fixed number of
them. Each window is known by its anchor, the smallest hash of the shorter
sequences in it, so equal windows have equal anchors and neighbouring windows
mostly the same; windows in a row with one anchor are a run.

Repeats are settled from the largest down. A text that an earlier document has
repeats it whole. Of the other texts, a run that an earlier document has too repeats
it whole. Where documents have different runs around one anchor, the first holder
of each run sends it to one place, where a resolver finds which windows are really
equal and in which document each occurs first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import stored

_random = np.random.default_rng(7)
BYTE_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


@lru_cache(maxsize=8)
def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, base, np.uint64))), dtype=np.uint64)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the power of 0 to ``n`` - 1, modulo 2**64."""
    return _powers(base, 1 << max(16, n.bit_length()))[:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``."""
    n = len(values) + 1
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, n)[:-1], dtype=np.uint64)))
    out = (total[ends] - total[starts]) * powers(INVERSE, n)[starts]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


class Runs(NamedTuple):
    """Runs of a text: anchor, hash of the units in it, first window, and last window plus one."""

    anchor: np.ndarray
    digest: np.ndarray
    first: np.ndarray
    last: np.ndarray


@dataclass(frozen=True)
class Units:
    """How texts are cut: into words, or else bytes. ``anchor`` units are hashed together."""

    words: bool
    window: int = 50
    anchor: int = 20
    split_above: int = 5_000  # different runs around an anchor, from which each window is followed up on its own

    def cut(self, text: str | None) -> bytes | list[bytes]:
        raw = (text or "").encode("utf-8", "replace")
        return raw.split() if self.words else raw

    def join(self, units: bytes | list[bytes]) -> bytes:
        return b" ".join(units) if self.words else units

    def hashes(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        values = BYTE_VALUES[raw]
        if not self.words:
            return values
        edges = np.flatnonzero(np.diff(np.concatenate(([True], SPACES[raw], [True])).astype(np.int8)))
        return run_hashes(values, edges[::2], edges[1::2])

    def runs(self, text: str | None) -> tuple[Runs, np.ndarray]:
        """The runs of a text, and its unit hashes."""
        units = self.hashes(text)
        windows = len(units) - self.window + 1
        if windows <= 0:
            return Runs(*[np.empty(0, np.int64)] * 4), units
        starts = np.arange(len(units) - self.anchor + 1)
        least, width = run_hashes(units, starts, starts + self.anchor), 1
        while width < self.window - self.anchor + 1:
            step = min(width, self.window - self.anchor + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        last = np.append(first[1:], windows)
        return Runs(least[first].view(np.int64), run_hashes(units, first, last + self.window - 1).view(np.int64), first, last), units


#: Gets pieces (runs, units joined) with the document of each, in ascending order of the documents, and gives the first
#: document of every window of every piece.
Resolver = Callable[[list[bytes], np.ndarray], list[np.ndarray]]


def shared_runs(docs: DataFrame, units: Units) -> DataFrame:
    """doc_id and, as lists of digests, its runs whose anchors other documents have too.

    ``whole`` are runs that an earlier document has; ``asked`` are first of their kind, but
    there are others around the anchor. Those with very many others are in ``common``.
    """

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), 200):
                ids, anchors, digests = part["doc_id"].to_numpy()[at : at + 200], [], []
                for text in part["text"].iloc[at : at + 200]:
                    runs, _ = units.runs(text)
                    digest, once = np.unique(runs.digest, return_index=True)
                    anchors.append(runs.anchor[once])
                    digests.append(digest)
                yield pd.DataFrame({"anchor": np.concatenate(anchors), "digest": np.concatenate(digests), "doc_id": np.repeat(ids, [len(d) for d in digests])})

    anchor, kind = Window.partitionBy("anchor"), Window.partitionBy("anchor", "digest")
    runs = (
        docs.mapInPandas(find, "anchor long, digest long, doc_id long")
        .repartition("anchor")  # serves both windows
        .withColumn("new", F.min("doc_id").over(kind) == F.col("doc_id"))
        .select("doc_id", "digest", "new", (F.min("doc_id").over(anchor) < F.max("doc_id").over(anchor)).alias("shared"), F.count_if("new").over(anchor).alias("kinds"))
        .where(F.col("shared") & (~F.col("new") | (F.col("kinds") > 1)))
    )
    rare = F.col("kinds") <= units.split_above
    cases = {"whole": ~F.col("new"), "asked": F.col("new") & rare, "common": F.col("new") & ~rare}
    return runs.groupBy("doc_id").agg(*[F.collect_list(F.when(case, F.col("digest"))).alias(name) for name, case in cases.items()])


def repeated_windows(docs: DataFrame, marked: DataFrame, units: Units, resolve: Resolver, batch_units: int) -> DataFrame:
    """doc_id and ``found``: for runs that were asked about, which windows an earlier document has.

    Each is (run, at, repeated): the run's digest, a place in it, and a byte per window from there on.
    """
    columns = ["anchor", "digest", "doc_id", "run", "at", "piece"]

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for doc_id, text, asked, common in part[["doc_id", "text", "asked", "common"]].itertuples(index=False):
                runs, hashes = units.runs(text)
                sequence = units.cut(text)
                digests, once = np.unique(runs.digest, return_index=True)
                for k in once[np.isin(digests, asked)].tolist():
                    piece = units.join(sequence[runs.first[k] : runs.last[k] + units.window - 1])
                    out.append((runs.anchor[k], runs.digest[k], doc_id, runs.digest[k], 0, piece))
                for k in once[np.isin(digests, common)].tolist() if len(common) else ():
                    starts = np.arange(runs.first[k], runs.last[k])
                    keys = run_hashes(hashes[starts[0] : starts[-1] + units.window], starts - starts[0], starts - starts[0] + units.window)
                    out += [(key, runs.anchor[k], doc_id, runs.digest[k], at, None) for at, key in enumerate(keys.view(np.int64).tolist())]
                if len(out) >= 20_000:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)

    def settle(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for part in parts:
            single = part["piece"].isna()
            again = part[single & (part["first"] < part["doc_id"])]
            yield again[["doc_id", "run", "at"]].assign(repeated=b"\1")
            waiting.append(part[~single])
            size += sum(map(len, waiting[-1]["piece"])) // (6 if units.words else 1)
            if size >= batch_units:
                rows = pd.concat(waiting)
                whole = int(np.searchsorted(rows["anchor"], rows["anchor"].iloc[-1]))  # the last anchor may go on
                if whole:
                    yield compared(rows.iloc[:whole])
                waiting = [rows.iloc[whole:]]
                size = sum(map(len, waiting[0]["piece"])) // (6 if units.words else 1) if whole else 0
        if sum(map(len, waiting)):
            yield compared(pd.concat(waiting))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        ids = rows["doc_id"].to_numpy()
        owners = resolve(list(rows["piece"]), ids)
        rows = rows[["doc_id", "run", "at"]].assign(repeated=[(own < doc_id).tobytes() for own, doc_id in zip(owners, ids)])
        return rows[[b"\1" in r for r in rows["repeated"]]]

    marked = marked.where("size(asked) + size(common) > 0").withColumnRenamed("doc_id", "id")
    joined = docs.join(marked, F.col("doc_id") == F.col("id")).select("doc_id", "text", "asked", "common")
    pieces = joined.mapInPandas(cut, "anchor long, digest long, doc_id long, run long, at int, piece binary").repartition("anchor")
    in_order = pieces.withColumn("first", F.min("doc_id").over(Window.partitionBy("anchor", "digest"))).sortWithinPartitions("anchor")
    found = in_order.mapInPandas(settle, "doc_id long, run long, at int, repeated binary")
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("run", "at", "repeated")).alias("found"))


def repeated_units(text: str | None, n: int, whole: list | None, found: list | None, units: Units) -> np.ndarray:
    """Which of a text's ``n`` units are in a window that occurs in an earlier document."""
    if whole is None and found is None:
        return np.zeros(n, bool)
    runs, _ = units.runs(text)
    windows = np.repeat(np.isin(runs.digest, [] if whole is None else whole), runs.last - runs.first)
    order = np.argsort(runs.digest, kind="stable")
    for place in found if found is not None else ():
        repeated = np.frombuffer(place["repeated"], bool)
        a, b = (np.searchsorted(runs.digest, place["run"], side, sorter=order) for side in ("left", "right"))
        for k in order[a:b]:
            at = runs.first[k] + place["at"]
            windows[at : at + len(repeated)] |= repeated
    change = np.zeros(n + 1, np.int64)
    starts = np.flatnonzero(windows)
    change[starts] += 1
    change[starts + units.window] -= 1
    return np.cumsum(change[:-1]) > 0


def copied_documents(docs: DataFrame) -> DataFrame:
    """doc_id of documents whose text an earlier one has; where rows share an id, only if that holds for all of them."""
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.sha2("text", 256).alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    repeats = texts.join(stored(first, "equal-texts"), "digest", "left")
    return repeats.groupBy("doc_id").agg(F.every(F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))).alias("copy")).where("copy").select("doc_id")


def with_repeats(docs: DataFrame, units: Units, resolve: Resolver, batch_units: int, report: Callable[[list, np.ndarray], dict], schema: str) -> DataFrame:
    """One row per document: doc_id and what ``report`` makes of its units and the mask of repeated ones."""
    docs = docs.select("doc_id", "text")
    copies = stored(copied_documents(docs), "copies")
    # Copies are few ids, which can be sent to where the texts are read.
    new = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti")
    marked = stored(shared_runs(new, units), "shared-runs")
    found = repeated_windows(docs, marked, units, resolve, batch_units)

    def judge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for text, copy, whole, places in part[["text", "copy", "whole", "found"]].itertuples(index=False):
                own = units.cut(text)
                repeated = np.full(len(own), len(own) >= units.window) if copy else repeated_units(text, len(own), whole, places, units)
                rows.append(report(own, repeated))
            yield pd.DataFrame({"doc_id": part["doc_id"]} | {k: [r[k] for r in rows] for k in rows[0]} if rows else {"doc_id": []})

    # Ids pass through as text: pandas would round large ones beside a null.
    marks = marked.select("doc_id", "whole", F.lit(False).alias("copy")).join(found, "doc_id", "left")
    marks = marks.unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    marks = stored(marks, "repeats").withColumnRenamed("doc_id", "id")
    joined = docs.join(marks, F.col("doc_id") == F.col("id"), "left")
    joined = joined.select(F.col("doc_id").cast("string"), "text", F.coalesce("copy", F.lit(False)).alias("copy"), "whole", "found")
    judged = joined.mapInPandas(judge, f"doc_id string, {schema}")
    return judged.withColumn("doc_id", F.col("doc_id").cast("long"))
