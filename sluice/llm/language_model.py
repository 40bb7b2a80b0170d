"""Language-model scores of texts from an n-gram trie counted over the whole corpus.

Words are lower-cased runs without white space; each text ends with an end token, which is also the
context of its first word.  Every word is counted.  Longer n-grams are kept from ``min_count``
occurrences on, which can be 1; what the others leave, and a discount on those kept, goes to the next shorter
context, so the probabilities after any context add up to one.  They are kept as whole steps of
their logarithm.

Each level is counted by grouping the numbers that the level below gives to the two overlapping
shorter n-grams, so a level of any order costs one pass over the texts.

Defined cases: NULL and empty texts are just an end token.  Repeated rows are counted and scored
each.  Without training texts every token has the same probability.  An empty table gives an
empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import SPACE_BYTES, ascii_lower_table, discard, staged, whole_text
from sluice.llm.ngram_trie import as_counts, level, write_level

ORDER = 3
MIN_COUNT = 2
DISCOUNT = 0.6
#: Steps in which logarithms to base 10 are kept.
STEP = 2e-4

_WORDS = ascii_lower_table(SPACE_BYTES)
#: Stands for the end token; no word has this number.
END = 0
#: Words are told apart by the upper 52 bits of their hashes.
HASH_SHIFT = 12


def stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with an end token before the first text and after each, and each text's tokens."""
    digest, hashes, sizes = xxhash.xxh64_intdigest, [END], []
    for t in texts:
        words = t.as_buffer().to_pybytes().translate(_WORDS).split()
        hashes += [(digest(w) >> HASH_SHIFT) or 1 for w in words]
        hashes.append(END)
        sizes.append(len(words) + 1)
    return np.array(hashes, np.int64), np.array(sizes, np.int64)


def to_steps(logarithm: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-logarithm / STEP), 65535).astype("<u2")


def from_steps(steps: np.ndarray) -> np.ndarray:
    return steps.astype(np.float64) * -STEP


@dataclass(frozen=True)
class NgramModel:
    """Names of the files of the trie's levels on the workers, the sizes of its levels, and the training tokens."""

    words: tuple[str, ...] | None
    grams: tuple[tuple[str, ...], ...]
    contexts: tuple[tuple[str, ...], ...]
    sizes: tuple[int, ...]
    tokens: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of words by their counts alone."""
        distinct = self.sizes[0] if self.sizes else 0
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (distinct + 1)))

    def numbered(self, hashes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """For each place of a stream, the numbers of the n-grams that end there by length, the word's count, and log10 probability."""
        if self.words is None:
            none = np.zeros(len(hashes), np.int64)
            return [none - 1], none, self.base(none)
        distinct, back = np.unique(hashes, return_inverse=True)
        number, count = (x[back] for x in level(self.words).find(distinct, 0))
        found, logs = [number], self.base(count)
        for name, contexts, size in zip(self.grams, self.contexts, self.sizes):
            keys = joined(found[-1], hashes, size, len(found))
            known = np.flatnonzero(keys >= 0)
            here, steps = np.full(len(keys), -1, np.int64), np.zeros(len(keys))
            here[known], steps[known] = level(name).find(keys[known], 0)
            before = np.flatnonzero(context_numbers(found[-1], hashes, len(found)) >= 0)
            logs[before] += from_steps(level(contexts).find(found[-1][before - 1], 0)[1])  # what is left to shorter contexts
            logs = np.where(here >= 0, from_steps(steps), logs)
            found.append(here)
        return found, count, logs


def context_numbers(shorter: np.ndarray, hashes: np.ndarray, length: int) -> np.ndarray:
    """At each place, the number of the ``length`` tokens before it, or -1; contexts do not reach into the text before."""
    out = np.concatenate(([-1], shorter[:-1]))
    if length > 1:
        out[1:][hashes[:-1] == END] = -1
    return out


def joined(shorter: np.ndarray, hashes: np.ndarray, size: int, length: int) -> np.ndarray:
    """Key of the n-gram one token longer than ``length`` that ends at each place, or -1."""
    context = context_numbers(shorter, hashes, length)
    return np.where((context >= 0) & (shorter >= 0), context * size + shorter, -1)


def _counted(docs: DataFrame, model: NgramModel | None, min_count: int = 1) -> DataFrame:
    """``key``, ``amount``: how often each n-gram one longer than those of ``model``, or each word, occurs; at least ``min_count`` times."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, _ = stream(batch.column(0))
            if model is None:
                keys = hashes[1:]
            else:
                found, seen, _ = model.numbered(hashes)
                keys = joined(found[-1], hashes, model.sizes[-1], len(found))
                often = seen >= min_count  # an n-gram is no more frequent than its words
                keys = keys[(keys >= 0) & often & np.concatenate(([False], often[:-1]))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(keys, return_counts=True)], ["key", "amount"])

    found = docs.mapInArrow(counts, "key long, amount long").groupBy("key").agg(F.sum("amount").alias("amount"))
    return staged(found if min_count == 1 else found.where(F.col("amount") >= min_count), "ngram-counts")


def check_keys(size: int) -> None:
    """Refuse a level of ``size`` n-grams if keys made of two of their numbers would not fit 64 bits."""
    if size * size >= 1 << 63:
        raise ValueError(f"{size} n-grams of one length are too many for longer ones; raise min_count or lower order")


def train(docs: DataFrame, text_col: str = "text", order: int = ORDER, min_count: int = MIN_COUNT) -> NgramModel:
    """Count a model of ``order`` over all rows of ``docs``, with n-grams of two or more words from ``min_count`` occurrences on."""
    texts = docs.select(whole_text(text_col).cast("binary").alias("text"))
    rows = _counted(texts, None)
    size, tokens = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("amount"), F.lit(0))).first()
    if not size:
        return NgramModel(None, (), (), (), 0)
    words = write_level(rows, size, lambda keys, amounts: [as_counts(amounts)], "words")
    discard(rows)
    model = NgramModel(words, (), (), (size,), tokens)
    for n in range(2, order + 1):
        check_keys(model.sizes[-1])
        rows = _counted(texts, model, min_count)
        longer, shorter = rows.count(), model.sizes[-1]
        if not longer:
            break
        below = model.grams[-1] if model.grams else words
        column = 1 if model.grams else 0

        def left(contexts: np.ndarray, mass: np.ndarray, below=below, column=column) -> list[np.ndarray]:
            return [to_steps(np.log10(1 - mass / level(below).value(contexts, column)))]

        contexts = rows.groupBy(F.expr(f"key div {shorter}").alias("key"))
        masses = staged(contexts.agg((F.sum("amount") - DISCOUNT * F.count(F.lit(1))).alias("amount")), "contexts")
        backs = write_level(masses, masses.count(), left, "contexts")

        def logs(keys: np.ndarray, amounts: np.ndarray, model=model, backs=backs, below=below, column=column, shorter=shorter, more=n < order) -> list[np.ndarray]:
            context, suffix = keys // shorter, keys % shorter
            lower = from_steps(level(below).value(suffix, 0)) if model.grams else model.base(level(below).value(suffix, 0))
            back = from_steps(level(backs).find(context, 0)[1])
            own = (amounts - DISCOUNT) / level(below).value(context, column)
            return [to_steps(np.log10(own + 10 ** (back + lower))), *([as_counts(amounts)] if more else [])]

        grams = write_level(rows, longer, logs, "ngrams")
        for table in (rows, masses):
            discard(table)
        model = NgramModel(words, (*model.grams, grams), (*model.contexts, backs), (*model.sizes, longer), tokens)
    return model


def model_scores(text: Column, model: NgramModel) -> Column:
    """``n_tokens``, ``n_known``, ``base_score`` and ``score`` of a text column: log10 probabilities of whole texts."""
    names = ["n_tokens", "n_known", "base_score", "score"]

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.StructArray.from_arrays([pa.array([], k) for k in (pa.int64(), pa.int64(), pa.float64(), pa.float64())], names)
        hashes, sizes = stream(texts)
        _, counts, logs = model.numbered(hashes)
        starts = np.cumsum(sizes) - sizes
        per_text = [np.add.reduceat(x[1:], starts) for x in ((counts > 0).astype(np.int64), model.base(counts), logs)]
        return pa.StructArray.from_arrays([pa.array(x) for x in (sizes, *per_text)], names)

    return scored(text)
