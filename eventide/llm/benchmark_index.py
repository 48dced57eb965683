"""Benchmark passages in training documents, found through a positional inverted index.

The index keeps, for shards of documents, the positions of every word that test
items use. A passage is looked up from its rarest word in the shard: the other
words' position lists, shifted by their place in the passage, are intersected
with it one after the other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.sources.tables import read_table

WINDOW, SLOP = 10, 2
GAP = WINDOW + 2 * SLOP + 1  # free positions between documents, so that no match spans two
SHARD_WORDS, BLOCK_WORDS = 1_000_000, 500_000
#: Byte by byte: ASCII letters in lower case, digits and all other bytes from 128 kept, the rest spaces.
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
INDEX = "docs array<long>, starts array<int>, lengths array<int>, terms array<int>, counts array<int>, positions array<int>"


def index_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case; null has none."""
    return (text or "").encode("utf-8", "replace").translate(PLAIN).split()


def build_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Positional postings of the words in ``vocabulary``, one row per shard of documents.

    A shard holds whole documents, about SHARD_WORDS words of them. ``positions``
    has the positions of each word in ``terms`` in turn, ``counts`` how many.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def shard(ids: list, found: list[np.ndarray]) -> pd.DataFrame:
        lengths = np.array([len(f) for f in found])
        starts = np.cumsum(lengths + GAP) - lengths - GAP
        words = np.concatenate(found)
        at = np.arange(len(words)) + np.repeat(np.arange(len(found)) * GAP, lengths)
        order = np.argsort(words, kind="stable")
        order = order[words[order] >= 0]
        terms, counts = np.unique(words[order], return_counts=True)
        row = {"docs": ids, "starts": starts, "lengths": lengths, "terms": terms, "counts": counts, "positions": at[order]}
        return pd.DataFrame({k: [v if k == "docs" else v.astype(np.int32)] for k, v in row.items()})

    def build(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, found, size = [], [], 0
        for part in parts:
            for doc_id, text in zip(part["doc_id"], part["text"]):
                words = index_words(text)
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                found.append(np.fromiter((known.value.get(w, -1) for w in words), np.int32, len(words)))
                size += len(words) + GAP
                if size >= SHARD_WORDS:
                    yield shard(ids, found)
                    ids, found, size = [], [], 0
        if ids:
            yield shard(ids, found)

    # Ids come as text: pandas would round large ones beside a null.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(build, INDEX)


def find_phrase(postings: dict[int, np.ndarray], phrase: tuple[int, ...], slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase may start, and how far its words are from their places there, at most ``slop`` each."""
    order = sorted(range(len(phrase)), key=lambda k: len(postings.get(phrase[k], ())))
    none = np.empty(0, np.int64)
    if phrase[order[0]] not in postings:
        return none, none
    starts = postings[phrase[order[0]]] - order[0]
    off = np.zeros(len(starts), np.int64)
    for k in order[1:]:
        places = postings[phrase[k]]
        right = np.searchsorted(places, starts + k)
        away = np.minimum(
            np.abs(places[np.minimum(right, len(places) - 1)] - starts - k), np.abs(places[np.maximum(right - 1, 0)] - starts - k)
        )
        near = away <= slop
        starts, off = starts[near], np.maximum(off, away)[near]
        if not len(starts):
            break
    return starts, off


def search_index(index: DataFrame, phrases: dict[tuple[int, ...], list[int]]) -> DataFrame:
    """doc_id, n_words, hits, items and near_items of every indexed document.

    ``phrases`` gives the item ids of each phrase. ``hits`` are the positions of
    words inside exact occurrences, ``items`` the items with one; ``near_items``
    also have occurrences with every word within SLOP positions of its place.
    """
    wanted = index.sparkSession.sparkContext.broadcast(phrases)

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples(index=False):
                lists = np.split(row.positions.astype(np.int64), np.cumsum(row.counts)[:-1]) if len(row.terms) else []
                postings = dict(zip(row.terms.tolist(), lists))
                hits, items, near = defaultdict(set), defaultdict(set), defaultdict(set)
                for phrase, own in wanted.value.items():
                    for start, off in zip(*find_phrase(postings, phrase, SLOP)):
                        doc = int(np.searchsorted(row.starts, start + SLOP, side="right")) - 1
                        near[doc].update(own)
                        if not off:
                            items[doc].update(own)
                            hits[doc].update(range(start - row.starts[doc], start - row.starts[doc] + len(phrase)))
                docs = range(len(row.docs))
                yield pd.DataFrame({"doc_id": pd.array(row.docs, "Int64"), "n_words": row.lengths} | {k: [sorted(v.get(d, ())) for d in docs] for k, v in (("hits", hits), ("items", items), ("near_items", near))})

    return index.mapInPandas(search, "doc_id long, n_words long, hits array<int>, items array<long>, near_items array<long>")


def item_blocks(items: DataFrame) -> Iterator[tuple[dict[bytes, int], dict[tuple[int, ...], list[int]]]]:
    """Vocabulary and phrases of the test items, in blocks of about BLOCK_WORDS words.

    A phrase is WINDOW consecutive words, or a whole item of fewer.
    """
    vocabulary, phrases, size = {}, defaultdict(list), 0
    for item in items.where("item_id is not null").select("item_id", "text").toLocalIterator():
        words = [vocabulary.setdefault(w, len(vocabulary)) for w in index_words(item.text)]
        size += len(words)
        for k in range(max(1, len(words) - WINDOW + 1) if words else 0):
            phrases[tuple(words[k : k + WINDOW])].append(item.item_id)
        if size >= BLOCK_WORDS:
            yield vocabulary, dict(phrases)
            vocabulary, phrases, size = {}, defaultdict(list), 0
    yield vocabulary, dict(phrases)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, items and near_items of every document.

    ``docs`` has the columns doc_id and text, ``items`` item_id and text; others
    are ignored. Null texts have no words, items without an id are left out, and
    rows that share a doc_id (null too) are reported together. The items are
    taken in blocks of bounded size, each over all documents.
    """
    found = [search_index(stored(build_index(docs, vocabulary), "postings"), phrases) for vocabulary, phrases in item_blocks(items)]
    merged = {k: F.sort_array(F.array_distinct(F.flatten(F.collect_list(k)))) for k in ("hits", "items", "near_items")}
    return (
        reduce(DataFrame.unionAll, found)
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), *(v.alias(k) for k, v in merged.items()))
        .select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), "items", "near_items")
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in each document, with a digest of their ids."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )
