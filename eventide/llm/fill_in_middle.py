"""Fill-in-the-middle examples: a text is cut in three, and the middle part moves to the end.

Cuts fall between units, single code points or the matches of a pattern. A Fenwick
tree over blocks of the text holds how many units begin in each block and how many
code points they take. Descending it finds the block of a cut; only that block is
then read to find the place.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_CHARS = 1024
PLAIN_FROM, SUFFIX_FIRST_BELOW = 90, 20  # of 100


class UnitBlocks:
    """The units of a text, counted by blocks of ``block`` code points.

    A unit reaches to the start of the next one; what stands before the first
    belongs to it. Without ``unit``, a pattern, every code point is a unit.
    """

    def __init__(self, text: str, unit: re.Pattern | None = None, block: int = BLOCK_CHARS):
        self.text, self.unit = text, unit
        n_blocks = -(-len(text) // block)
        if unit is None:
            ends = np.minimum(np.arange(1, n_blocks + 1) * block, len(text))
            before = np.stack([ends, ends])
            self.n_units = len(text)
        else:
            starts = np.fromiter((m.start() for m in unit.finditer(text)), np.int64)
            starts[:1] = 0
            units = np.searchsorted(starts, np.arange(1, n_blocks + 1) * block)
            before = np.stack([units, np.append(starts, len(text))[units]])
            self.n_units = len(starts)
        # Slot i sums up the blocks that end with it, as many as its lowest set bit says.
        sums = np.pad(before, ((0, 0), (1, 0)))
        slots = np.arange(n_blocks + 1)
        self._units, self._chars = (sums - sums[:, slots - (slots & -slots)]).tolist()

    def end_of(self, count: int) -> int:
        """Code points in the first ``count`` units."""
        if count >= self.n_units:
            return len(self.text)
        slot = units = chars = 0
        step = 1 << len(self._units).bit_length()
        while step := step >> 1:
            if slot + step < len(self._units) and units + self._units[slot + step] <= count:
                slot += step
                units += self._units[slot]
                chars += self._chars[slot]
        if self.unit is None or units == count:
            return chars + count - units
        return next(islice(self.unit.finditer(self.text, chars), count - units, None)).start()


@dataclass(frozen=True)
class Example:
    n: int
    form: str
    output: str
    prefix_chars: int | None = None
    middle_chars: int | None = None


def rearranged(text: str, draws: tuple[int, int, int, int], unit: re.Pattern | None = None) -> Example:
    """The example made of a text: two ``draws`` place the cuts, the others choose the form."""
    blocks = UnitBlocks(text, unit)
    n = blocks.n_units
    if not n or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= PLAIN_FROM:
        return Example(n, "plain", text)
    first, second = (blocks.end_of(k) for k in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < SUFFIX_FIRST_BELOW:
        return Example(n, "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", first, second - first)
    return Example(n, "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", first, second - first)


def fill_in_middle(docs: DataFrame, unit: str | None = None, seed: int = 1) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output, one row per row of ``docs``.

    ``n`` is the number of units: code points, or matches of the pattern ``unit``. The
    draws of a document depend on ``seed`` and its id alone, so repeated ids are cut
    alike and all rows without an id share one draw. ``form`` is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix first) or ``plain``, an unchanged text: one without
    units, one that contains a mark, and one in ten of the others. Null texts count as
    empty. Other columns are ignored.
    """
    pattern = re.compile(unit) if unit else None

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def example(texts: pd.Series, *draws: pd.Series) -> pd.DataFrame:
        made = [rearranged(text, own, pattern) for text, own in zip(texts, zip(*draws))]
        found = pd.DataFrame(made, columns=["n", "form", "output", "prefix_chars", "middle_chars"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})[["n", "form", "prefix_chars", "middle_chars", "output"]]

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    made = docs.select("doc_id", example(F.coalesce("text", F.lit("")), *draws).alias("made"))
    return made.select("doc_id", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The text from which an example was made."""

    def between(start: str, end: str | None) -> Column:
        after = F.locate(start, output) + len(start)
        return F.substring(output, after, F.locate(end, output) - after if end else F.char_length(output))

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def document_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut at code points, with hashes of the example and of the text restored from it."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    back = restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")
    )
