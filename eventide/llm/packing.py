"""Packing of documents into training sequences of a fixed number of tokens.

Bins are sequences. A grouping genetic algorithm works on whole bins: a child
takes well-filled bins from one parent, drops the other parent's bins that share
documents with them, and puts the displaced documents where they fit best.
Blocks of documents are packed by several islands each, whose best packings
migrate; bins that stay loose are packed again together with those of other blocks.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.storage import stored
from eventide.sources.tables import read_table

CAPACITY, END_ID = 4096, 1
BLOCK_ITEMS, ISLANDS, MIGRATIONS, POPULATION, CHILDREN = 4000, 3, 2, 4, 12
TIGHT = 0.995  # share of a bin's tokens from which it is left as it is
WORD_CACHE = 600_000
MARKS, SPECIAL = b".,;:!?#$%&*|)", b"<|"


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file at ``path``, or the word tokenizer in the folder named by TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


_encoders: dict[int, tuple[Tokenizer, dict[bytes, bytes]]] = {}


def only_letters(word: bytes) -> bool:
    """Whether a word has letters alone, also in lower case."""
    return word.decode().lower().isalpha()


def token_bytes(text: str | None, vocabulary: str) -> bytes:
    """Token ids of a text as little-endian 32-bit numbers, for a tokenizer that drops white space.

    Such a tokenizer treats what stands between ASCII white space on its own and
    ignores case, so words are looked up among those already encoded by this
    process; ASCII letters and the marks after them are encoded apart. Only special
    tokens depend on case.
    """
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = Tokenizer.from_str(vocabulary), {}
    tokenizer, seen = _encoders[key]
    raw = (text or "").encode("utf-8", "replace")
    words = (raw if SPECIAL in raw else raw.lower()).split()
    new = set(words).difference(seen)
    if len(seen) + len(new) > WORD_CACHE:
        seen.clear()
        new = set(words)
    stems = {w: stem if only_letters(stem := w.rstrip(MARKS)) else w for w in new}
    letters = [p for p in {*stems.values()}.difference(seen) if only_letters(p)]
    found = tokenizer.encode(b" ".join(letters).decode(), add_special_tokens=False)
    ids, of_word = np.array(found.ids, "<u4"), np.array(found.word_ids, np.int64)
    edges = (4 * np.searchsorted(of_word, np.arange(len(letters) + 1))).tolist()
    joined = ids.tobytes()
    seen.update((p, joined[a:b]) for p, a, b in zip(letters, edges, edges[1:]))
    for part in {*stems.values(), *(w[len(stem) :] for w, stem in stems.items())}.difference(seen):
        seen[part] = np.array(tokenizer.encode(part.decode(), add_special_tokens=False).ids, "<u4").tobytes()
    seen.update((w, seen[stem] + seen[w[len(stem) :]]) for w, stem in stems.items() if w not in seen)
    return b"".join([seen[w] for w in words])


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every document's pieces.

    A document is its token ids and END_ID; only documents of more than
    ``capacity`` tokens are cut, and only their last piece is shorter. Null and
    empty texts are END_ID alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                ids = token_bytes(text, shared.value) + END_ID.to_bytes(4, "little")
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, crc32(piece)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # Ids pass through as text: pandas would round large ones beside a null.
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, "doc_id string, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def best_fit(bins: list[list[int]], items: list[int], sizes: list[int], capacity: int) -> list[list[int]]:
    """Put each item, largest first, into the bin that it fills most, or into a new one."""
    free = sorted((capacity - sum(sizes[i] for i in own), k) for k, own in enumerate(bins))
    for item in sorted(items, key=lambda i: -sizes[i]):
        at = bisect_left(free, (sizes[item], -1))
        left, k = free.pop(at) if at < len(free) else (capacity, len(bins))
        if k == len(bins):
            bins.append([])
        bins[k].append(item)
        insort(free, (left - sizes[item], k))
    return bins


def fills(bins: list[list[int]], sizes: list[int]) -> np.ndarray:
    return np.array([sum(sizes[i] for i in own) for own in bins])


def fitness(bins: list[list[int]], sizes: list[int], capacity: int) -> float:
    """Mean squared fill: fewer bins, and among as many those that leave room in one place."""
    return float(((fills(bins, sizes) / capacity) ** 2).mean())


def crossover(mother: list[list[int]], father: list[list[int]], sizes: list[int], capacity: int, random: np.random.Generator) -> list[list[int]]:
    filled = fills(father, sizes)
    good = np.flatnonzero(filled >= np.quantile(filled, random.uniform(0.2, 0.8)))
    injected = [father[k] for k in random.permutation(good)[: max(1, len(good) // 2)]]
    taken = {i for own in injected for i in own}
    kept = [own for own in mother if taken.isdisjoint(own)]
    displaced = [i for own in mother if not taken.isdisjoint(own) for i in own if i not in taken]
    return best_fit([list(own) for own in injected + kept], displaced, sizes, capacity)


def evolve(sizes: list[int], population: list[list[list[int]]], seed: int, capacity: int = CAPACITY) -> list[list[list[int]]]:
    """The best packings after one period on an island, best first."""
    random = np.random.default_rng(seed)
    while len(population) < POPULATION:
        order = random.permutation(len(sizes)).tolist()
        loose = len(order) // 10 * len(population)  # the first is plain best fit
        population.append(best_fit(best_fit([], order[:loose], sizes, capacity), order[loose:], sizes, capacity))
    ranked = [(fitness(bins, sizes, capacity), k, bins) for k, bins in enumerate(population)]
    for k in range(CHILDREN):
        mother, father = random.permutation(len(ranked))[:2]
        child = crossover(ranked[mother][2], ranked[father][2], sizes, capacity, random)
        ranked = sorted([*ranked, (fitness(child, sizes, capacity), -1 - k, child)], reverse=True)[:POPULATION]
    return [bins for _, _, bins in ranked]


def pack_blocks(items: DataFrame, blocks: int) -> DataFrame:
    """doc_id, piece, length, block, bin and fill (tokens in the bin) of the items, packed in ``blocks`` blocks."""
    item = F.struct("doc_id", "piece", "length")
    islands = (
        items.groupBy(F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).alias("block"))
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
        .select("block", "items", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
        .withColumn("population", F.array().cast("array<array<int>>"))
        .repartition("block", "island")
    )

    def period(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples(index=False):
                sizes = [int(i["length"]) for i in row.items]
                population = []
                for places in row.population:
                    population.append([[] for _ in range(max(places) + 1)])
                    for i, k in enumerate(places):
                        population[-1][k].append(i)
                best = evolve(sizes, population, int(row.block) * ISLANDS + int(row.island))
                places = [np.zeros(len(sizes), np.int32) for _ in best]
                for own, bins in zip(places, best):
                    for k, members in enumerate(bins):
                        own[members] = k
                yield pd.DataFrame({"block": [row.block], "island": [row.island], "items": [list(row.items)], "population": [places], "fitness": [fitness(best[0], sizes, CAPACITY)]})

    schema = "block long, island int, items array<struct<doc_id: long, piece: int, length: long>>, population array<array<int>>, fitness double"
    for _ in range(MIGRATIONS):
        evolved = stored(islands.mapInPandas(period, schema), "islands")
        elite = evolved.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.slice("population", 1, 1).alias("elite"))
        islands = evolved.join(elite, ["block", "island"]).withColumn("population", F.concat("population", "elite")).drop("elite", "fitness")
    best = evolved.groupBy("block").agg(F.max_by(F.struct("items", F.element_at("population", 1).alias("bins")), F.struct("fitness", "island")).alias("best"))
    placed = best.select("block", F.explode(F.arrays_zip(F.col("best.items").alias("item"), F.col("best.bins").alias("bin"))).alias("at"))
    placed = placed.select("at.item.*", "block", "at.bin")
    filled = placed.groupBy("block", "bin").agg(F.sum("length").alias("fill"))
    return stored(placed.join(filled, ["block", "bin"]), "packed")


def pack(pieces: DataFrame) -> DataFrame:
    """``pieces`` (doc_id, piece, length and others) with sequence_id and offset.

    Every sequence holds at most CAPACITY tokens, without gaps. Pieces are told
    apart by doc_id and piece (null is an id like any other); of repeated ones
    each row names the same place. An empty table gives an empty result.
    """
    items = pieces.select("doc_id", "piece", "length").dropDuplicates(["doc_id", "piece"])
    full = items.where(F.col("length") >= CAPACITY).withColumn("sequence_id", -1 - F.monotonically_increasing_id())
    placed, left, level, before = [stored(full, "full")], items.where(F.col("length") < CAPACITY), 0, None
    while n := left.count():
        blocks = -(-n // BLOCK_ITEMS)
        packed = pack_blocks(left, blocks)
        last = blocks == 1 or (before is not None and n > before // 2)
        ready = F.lit(last) | (F.col("fill") >= TIGHT * CAPACITY)
        number = (F.col("block") * BLOCK_ITEMS * 2 + F.col("bin")) * 64 + level
        placed.append(packed.where(ready).select("doc_id", "piece", "length", number.alias("sequence_id")))
        left, level, before = packed.where(~ready).select("doc_id", "piece", "length"), level + 1, n
    own = Window.partitionBy("sequence_id").orderBy("doc_id", "piece")
    places = reduce(DataFrame.unionAll, placed).select(
        F.col("doc_id").alias("id"), F.col("piece").alias("part"), "sequence_id", (F.sum("length").over(own) - F.col("length")).alias("offset")
    )
    same = pieces["doc_id"].eqNullSafe(places["id"]) & (pieces["piece"] == places["part"])
    return pieces.join(places, same).drop(places["id"], places["part"])


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    docs = read_table(spark, tables_dir, "documents")
    return pack(stored(token_pieces(docs, read_vocabulary(vocabulary_path)), "pieces"))
