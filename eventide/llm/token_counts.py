"""Token counts of documents under a byte-level BPE tokenizer.

Such a tokenizer first splits a text into pieces, which it then encodes one by one.
Pieces are looked up where the text is read: first in a small table of the commonest
ones, sent to every executor, then in a cache that each worker process keeps. Only
pieces in neither are encoded, and no piece is ever shuffled.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.sources.tables import read_table

# How byte-level BPE splits a text.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Scripts whose letters and digits are the same in every version of Unicode that a library may follow.
SETTLED = regex.compile("[\\x00-\\u052F\\u2010-\\u205E\\u3000-\\u9FA5\\uAC00-\\uD7A3]*")
SAMPLE_DOCS, FREQUENT, CACHED, PIECE_CHARS = 4000, 50_000, 1_000_000, 40
LIMIT = 1024


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file at ``path``, or the byte-level one in the folder named by TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


class TokenCounter:
    """Counts tokens of texts, keeping the lengths of pieces that ``frequent`` lacks."""

    def __init__(self, vocabulary: str, frequent: dict[str, int]):
        self.tokenizer, self.frequent, self.seen = Tokenizer.from_str(vocabulary), frequent, {}
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encoded(self, pieces: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]

    def count(self, text: str) -> int:
        """As the tokenizer counts: texts with added tokens, or in scripts that are still growing, are encoded whole."""
        if any(token in text for token in self.added) or not SETTLED.fullmatch(text):
            return self.encoded([text])[0]
        pieces = PIECES.findall(text)
        frequent, seen = self.frequent.get, self.seen.get
        known = [frequent(p) or seen(p) or 0 for p in pieces]
        if all(known):
            return sum(known)
        times = Counter(p for p, n in zip(pieces, known) if not n)
        lengths = dict(zip(times, self.encoded(list(times))))
        if len(self.seen) > CACHED:
            self.seen.clear()
        self.seen.update((p, n) for p, n in lengths.items() if len(p) <= PIECE_CHARS)
        return sum(known) + sum(n * lengths[p] for p, n in times.items())


_counters: dict[str, TokenCounter] = {}


def worker_counter(key: str, shared: Broadcast) -> TokenCounter:
    """The counter that this process keeps for the vocabulary and table in ``shared``."""
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(*shared.value)
    return _counters[key]


def frequent_pieces(docs: DataFrame, vocabulary: str, sample_docs: int = SAMPLE_DOCS, size: int = FREQUENT) -> dict[str, int]:
    """Token counts of at most ``size`` pieces, the commonest in a sample of about ``sample_docs`` documents.

    The table only saves work: counts are the same whatever is in it.
    """

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for part in parts:
            for text in part["text"]:
                found.update(p for p in PIECES.findall(text) if len(p) <= PIECE_CHARS)
        yield pd.DataFrame(found.most_common(size), columns=["piece", "times"])

    texts = docs.select("text").where("text is not null").sample(min(1.0, sample_docs / max(1, docs.count())), seed=7)
    times = texts.mapInPandas(count, "piece string, times long").groupBy("piece").agg(F.sum("times").alias("times"))
    pieces = [r.piece for r in times.orderBy(F.desc("times"), "piece").limit(size).collect()]
    return dict(zip(pieces, TokenCounter(vocabulary, {}).encoded(pieces)))


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_bytes (of the text in UTF-8) and n_tokens, one row per row of ``docs``.

    ``vocabulary`` is the text of a byte-level BPE tokenizer file. Tokens are counted
    as the tokenizer gives them, without any that it would put around the text. Null
    texts count as empty. Ids are passed on as they are, missing and repeated ones
    too; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, frequent_pieces(docs, vocabulary)))
    key = uuid.uuid4().hex

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(worker_counter(key, shared).count).astype("int64")

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))


def document_lengths(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they are more than a context of 1,024."""
    counts = token_counts(read_table(spark, tables_dir, "documents"), read_vocabulary(vocabulary_path))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
