"""Removal of word passages that earlier documents contain, with suffix automata.

The automaton of a shard of reference passages accepts every run of words in
them. Texts are streamed through it for their matching statistics, the longest
known run that ends at each word; runs of the window's length or more are
repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.passages import Units, with_repeats
from eventide.sources.tables import read_table

WORDS = Units(words=True, anchor=10)
SHARD_WORDS = 150_000


class SuffixAutomaton:
    """All runs of the sequences added so far, each with the owner of the first sequence that has it."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.owner = [-1], [0], [-1]

    def _state(self, transitions: dict, link: int, length: int, owner: int) -> int:
        self.next.append(transitions)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(owner)
        return len(self.next) - 1

    def _target(self, p: int, word: bytes) -> int:
        """The state after ``word`` from ``p`` that holds no longer runs than those of ``p`` and the word."""
        q = self.next[p][word]
        if self.length[p] + 1 == self.length[q]:
            return q
        clone = self._state(dict(self.next[q]), self.link[q], self.length[p] + 1, self.owner[q])
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def add(self, words: list[bytes], owner: int) -> None:
        """Add a sequence; owners must not decrease from one to the next."""
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._target(last, word)
                continue
            state = self._state({}, 0, self.length[last] + 1, owner)
            p = last
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = state
                p = self.link[p]
            if p >= 0:
                self.link[state] = self._target(p, word)
            last = state

    def owners(self, words: list[bytes], window: int) -> np.ndarray:
        """For every window of ``words``, the owner of its first occurrence; -1 where there is none."""
        state, matched, out = 0, 0, np.full(len(words) - window + 1, -1, np.int64)
        for k, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while state and self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if matched >= window:
                out[k - window + 1] = self.owner[state]
        return out


def resolve_words(pieces: list[bytes], first: np.ndarray) -> list[np.ndarray]:
    automaton, sequences = SuffixAutomaton(), [p.split(b" ") for p in pieces]
    for words, owner in zip(sequences, first.tolist()):
        automaton.add(words, owner)
    return [automaton.owners(words, WORDS.window) for words in sequences]


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every document.

    Words stand between ASCII white space. A word goes if a window of 50 words
    that covers it also occurs in a document with a smaller id, judged on the
    texts as they came; what stays is joined by single spaces. Null texts have no
    words, texts of fewer than 50 stay whole, and so do rows without an id. Rows
    that share an id count as one document. Other columns are ignored.
    """

    def report(words: list[bytes], repeated: np.ndarray) -> dict:
        kept = b" ".join([w for w, gone in zip(words, repeated.tolist()) if not gone]) if repeated.any() else b" ".join(words)
        return {"n_words": len(words), "n_removed": int(repeated.sum()), "kept_text": kept.decode("utf-8", "replace")}

    return with_repeats(docs, WORDS, resolve_words, SHARD_WORDS, report, "n_words long, n_removed long, kept_text string")


def document_word_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of the rest."""
    kept = remove_repeated_words(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
