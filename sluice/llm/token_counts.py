"""Exact token counts at every prefix of a text, by dynamic programming.

Byte-level BPE never merges across a space that a word follows, so the count at the end of a
unit (a word with the space before it, or a run of white space) is the count at the end of the
unit before it plus its own tokens.  ``PrefixCounts`` keeps these running totals.  They answer
how many tokens any prefix has, looking up one started unit at most, and how much of a text
fits a budget, without encoding the text again.

Defined cases: a NULL or empty text has no tokens.  Strings of special tokens inside a text
count as the tokenizer's library counts them.  Repeated rows each get their counts; an empty
table gives an empty table.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import whole_text
from sluice.llm.unit_tokens import UnitTokens, cutter, local_path, shared_file

#: Where byte-level BPE can be cut: before a word's space, and around runs of white space.
UNITS = cutter(r" ?[^{s}]+|[{s}]+(?![^{s}])|[{s}]+")


class PrefixCounts:
    """Token counts at the prefixes of one text: ``ends`` and ``totals`` hold each unit's end and the tokens up to it."""

    def __init__(self, counter: PrefixCounter, text: str, units: list[str], tokens: np.ndarray):
        self._counter, self._text = counter, text
        self.ends = np.cumsum(np.fromiter(map(len, units), np.int64, len(units)))
        self.totals = np.cumsum(tokens)

    @property
    def total(self) -> int:
        return int(self.totals[-1]) if len(self.totals) else 0

    def at(self, length: int) -> int:
        """Tokens of the first ``length`` characters, exactly as if they were encoded alone."""
        k = int(np.searchsorted(self.ends, length, "right"))
        while k and self._text[self.ends[k - 1] - 1].isspace():  # white space is cut differently where a text ends
            k -= 1
        start, before = (int(self.ends[k - 1]), int(self.totals[k - 1])) if k else (0, 0)
        return before + self._counter.count(self._text[start:length])

    def fitting(self, budget: int) -> int:
        """Characters up to the last unit that ends within ``budget`` tokens."""
        k = int(np.searchsorted(self.totals, budget, "right"))
        return int(self.ends[k - 1]) if k else 0


class PrefixCounter:
    """Counts tokens with a byte-level BPE file for the ``tokenizers`` library."""

    def __init__(self, path: str):
        self._tokens = UnitTokens(path, "\n")
        special = self._tokens.special
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _cut(self, text: str) -> list[str]:
        if self._special is None or not self._special.search(text):
            return UNITS.findall(text)
        out: list[str] = []
        for i, part in enumerate(self._special.split(text)):
            out += [part] if i % 2 else UNITS.findall(part)
        return out

    def count(self, text: str) -> int:
        return self.prefixes([text])[0].total

    def prefixes(self, texts: list[str]) -> list[PrefixCounts]:
        cut = [self._cut(t) for t in texts]
        known = self._tokens.learn(cut)
        tokens = (np.fromiter(map(len, map(known.__getitem__, units)), np.int64, len(units)) // 2 for units in cut)
        return [PrefixCounts(self, *x) for x in zip(texts, cut, tokens)]


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """One counter per worker and file."""
    return PrefixCounter(path)


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars``.

    ``fitting_chars`` is how much of the text fits ``limit`` tokens when it is cut between words.
    """
    name = shared_file(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("n_tokens long, fitting_chars long")
    def counted(texts: pa.Array) -> pa.Array:
        found = counter(local_path(name)).prefixes(texts.to_pylist())
        tokens, fitting = [p.total for p in found], [p.fitting(limit) for p in found]
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(fitting, pa.int64())], ["n_tokens", "fitting_chars"])

    text = whole_text(text_col)
    return docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), counted(text).alias("c")).select(
        id_col, "n_bytes", "c.n_tokens", (F.col("c.n_tokens") > limit).alias("over_limit"), "c.fitting_chars"
    )
