"""Token ids of white-space-delimited units, each distinct word encoded once per worker.

Byte-pair tokenizers never merge across the pieces that they first cut a text into, and
white space always ends a piece.  So the ids of a text are the ids of its units in a row.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable
from operator import add

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Unicode's White_Space characters; Python's \s also holds four control characters.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
#: Words of Latin letters and the punctuation after them, which tokenizers that cut there encode apart.
#: Apostrophes stay out, as the letters after them can belong to them.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = f"[{re.escape(string.punctuation.replace("'", ''))}]"
_WORD = re.compile(f" ?[{_LETTERS}]+")
_WORD_AND_MARKS = re.compile(f"({_WORD.pattern})({_MARKS}*)")
#: A letter or digit, the punctuation after it, and a character that does not join that punctuation, in Arrow's syntax.
MARKS_AFTER_WORD = rf"([{_LETTERS}0-9])({_MARKS}+)([{_LETTERS}0-9\s]|$)"
_NOTHING = re.compile(r"(?!)")
#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED = 120_000
#: Units in one text given to the tokenizer; longer texts take more time a unit.
ENCODED_AT_ONCE = 100


def shared_file(spark: SparkSession, path: str) -> str:
    """Send a file that the driver can read to every executor; returns the name it has there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def local_path(name: str) -> str:
    """Where this worker finds a file sent with ``shared_file``."""
    return SparkFiles.get(name)


class UnitTokens:
    """Ids of units as bytes, two for each id, found with a file of the ``tokenizers`` library.

    ``separator`` is a text that always becomes one token, the same between any two units.
    """

    def __init__(self, path: str, separator: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError(f"{path} has ids that do not fit two bytes")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._separator = separator
        (self._separator_id,) = self.encode(separator)
        self._mark = separator.strip(" ")
        self._known: dict[str, bytes] = {}
        self._units: dict[str, bytes] = {}
        self.cuts_marks = apart = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str("ab,1")] == ["ab", ",", "1"]
        self._word, self._word_and_marks = (_WORD, _WORD_AND_MARKS) if apart else (_NOTHING, _NOTHING)
        suffix, normalizer = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.normalizer
        self._words: Tokenizer | None = None  # encodes words that are in lower case already
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        if apart and suffix and self.lowers:
            self._words = Tokenizer.from_file(path)
            self._words.normalizer = None
            vocabulary = self._words.get_vocab(with_added_tokens=False)
            self._word_ends = _marked(i for token, i in vocabulary.items() if token.endswith(suffix))

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2")

    def learn(self, texts: Iterable[list[str]]) -> dict[str, bytes]:
        """Ids of at least all units of some texts, two little-endian bytes an id."""
        units = set().union(*texts)
        new = list(units.difference(self._units))
        if len(self._units) + len(new) > REMEMBERED:
            self._units = {u: self._units[u] for u in units.intersection(self._units)}
        case = str.lower if self._words is not None else str
        cut = [(case(m[1]), m[2]) if m else (u, "") for u, m in zip(new, map(self._word_and_marks.fullmatch, new))]
        parts = self._remember(set().union(*cut))
        self._units.update((u, parts[w] + parts[m]) for u, (w, m) in zip(new, cut))
        return self._units

    def _remember(self, parts: set[str]) -> dict[str, bytes]:
        """Ids of at least these parts, of which those that this worker does not know yet are encoded."""
        known = self._known
        new = parts.difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = parts
        known[""] = b""
        new.discard("")
        if self._words is not None:
            words = [u for u in new if self._word.fullmatch(u)]
            self._encode_apart(self._words, words, " ", self._word_ends, 2)
            new = new.difference(words)
        plain = [u for u in new if self._mark not in u and not u.isspace()]
        for u in new.difference(plain):
            known[u] = self.encode(u).tobytes()
        self._encode_apart(self.tokenizer, plain, self._separator, _marked([self._separator_id]), 0)
        return known

    def _encode_apart(self, tokenizer: Tokenizer, units: list[str], between: str, last: np.ndarray, kept: int) -> None:
        """Encode units many at a time; an id marked in ``last`` ends each, and ``kept`` of its two bytes belong to it."""
        groups = [units[i : i + ENCODED_AT_ONCE] for i in range(0, len(units), ENCODED_AT_ONCE)]
        texts = [between.join(g) + between for g in groups]
        for group, found in zip(groups, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u2")
            data, at = ids.tobytes(), 0
            for u, end in zip(group, (2 * np.flatnonzero(last[ids])).tolist(), strict=True):
                self._known[u] = data[at : end + kept]
                at = end + 2


def _marked(ids: Iterable[int]) -> np.ndarray:
    """For each two-byte id, whether it is among ``ids``."""
    marked = np.zeros(1 << 16, bool)
    marked[list(ids)] = True
    return marked


def cutter(pattern: str) -> re.Pattern[str]:
    """A pattern in which ``{s}`` stands for the white space characters of a class."""
    return re.compile(pattern.replace("{s}", WHITE_SPACE))
