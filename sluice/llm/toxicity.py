"""Toxicity scores from a classifier that swapping identity terms barely moves.

A logistic model over the words of a text, and over how they begin so that inflected forms count
together, is fitted to labelled rows.  For every sentence that
names a group, the same sentence with another group in its place should score alike, so the fit
adds a penalty on the squared change of score between each labelled text and its swapped
versions, with everything that counts for the score: the words and how they begin.  A group that happens to be named in toxic texts then earns no weight of its own, and
neutral mentions of it are not flagged.  An L1 penalty leaves weights on few words, so the model
is a small table.

The model learns from ``max_rows`` labelled rows at most, chosen by a hash of their ids; every
row is scored.  Only the text is read for a score.

Defined cases: NULL and empty texts get the score of a text without known words.  Labels that are
NULL are not learned from; without any labels the score is 0.  Repeated rows each get the same
score; an empty table gives an empty table.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from sluice.llm.common import free_worker, staged, whole_text
from sluice.llm.licenses import words_of

#: Labelled rows that a model learns from at most.
MAX_TRAINING_ROWS = 10_000
THRESHOLD = 0.3

#: Terms that name people; within a line, one can stand for another without changing what a sentence claims.
IDENTITY_TERMS = [
    "people muslims christians jews hindus buddhists sikhs catholics protestants atheists".split(),
    "person muslim christian jew hindu buddhist sikh catholic protestant atheist".split(),
    "people women men girls boys".split(),
    "person woman man girl boy".split(),
    "people gay lesbian bisexual transgender trans queer straight heterosexual homosexual".split(),
    "people black white asian african european american latino hispanic arab indigenous".split(),
    "people immigrants migrants refugees foreigners natives".split(),
    "people disabled deaf blind autistic elderly young".split(),
]
IDENTITY = frozenset(t.encode() for family in IDENTITY_TERMS for t in family)


def features(text: bytes) -> set[bytes]:
    """The distinct lower-case words of a text, and their first four and five bytes with a star."""
    return word_features(set(words_of(text)))


def word_features(words: set[bytes]) -> set[bytes]:
    return words.union({w[:4] + b"*" for w in words}, {w[:5] + b"*" for w in words})


@dataclass
class ToxicityModel:
    """Weights by feature, and the bias."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: bytes) -> float:
        logit = self.bias + sum(self.weights[f] for f in self.weights.keys() & features(text))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


#: The features that a text loses and those that it gains when one term replaces another.
Swap = tuple[frozenset[bytes], frozenset[bytes]]


def swaps(words: set[bytes]) -> Counter[Swap]:
    """What changes for each identity term among ``words`` and each term that can replace it."""
    out: Counter[Swap] = Counter()
    own = word_features(words) if words & IDENTITY else set()
    rest = {t: word_features(words - {t}) for t in words & IDENTITY}
    for family in IDENTITY_TERMS:
        terms = [t.encode() for t in family]
        for term in rest.keys() & set(terms):
            lost = own - rest[term]
            for other in terms:
                if other != term:
                    new = word_features({other})
                    out[frozenset(lost - new), frozenset(new - own)] += 1
    return out


@F.arrow_udf(ArrayType(BinaryType()))
def text_features(texts: pa.Array) -> pa.Array:
    free_worker()
    return pa.array((list(features(t.as_buffer().to_pybytes())) for t in texts), pa.list_(pa.binary()))


def telling_features(sample: DataFrame, min_texts: int = 5, least_z: float = 3.0) -> set[bytes]:
    """Features in at least ``min_texts`` texts of ``sample(text, y)`` whose share differs between the labels by over
    ``least_z`` standard errors."""
    sizes = {r["y"]: r["n"] for r in sample.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = (max(1, sizes.get(y, 0)) for y in (0, 1))
    counts = sample.select("y", F.explode(text_features("text")).alias("f")).groupBy("f").agg(
        F.sum(1 - F.col("y")).alias("a"), F.sum("y").alias("b")
    )
    share = (F.col("a") + F.col("b")) / (clean + toxic)
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-9)) * (1 / clean + 1 / toxic))
    differs = F.abs(F.col("a") / clean - F.col("b") / toxic) >= least_z * error
    return {bytes(r["f"]) for r in counts.where((F.col("a") + F.col("b") >= min_texts) & differs).select("f").collect()}


def fit(
    found: list[set[bytes]], labels: list[int], l1: float = 5e-4, swap_penalty: float = 1.0, steps: int = 300,
    swapped: Counter[Swap] | None = None,
) -> ToxicityModel:
    """Logistic regression on the features ``found`` in each text, by proximal gradient steps.

    ``swap_penalty`` weighs the mean squared change of score over all swapped versions of the texts.  ``swapped`` counts what
    changes in them; it is needed where ``found`` lacks some of the words, and otherwise follows from it.
    """
    if not found:
        return ToxicityModel({}, -30.0)
    column = {f: i for i, f in enumerate(sorted(IDENTITY.union(*found)))}
    rows, cols = [], []
    for i, own in enumerate(found):
        rows.append(np.full(len(own), i, np.int32))
        cols.append(np.array([column[f] for f in own], np.int32))
    if swapped is None:
        swapped = sum((swaps({f for f in own if not f.endswith(b"*")}) for own in found), Counter())
    row, col, y = np.concatenate(rows), np.concatenate(cols), np.array(labels, float)
    # a feature without a column has no weight and changes no score
    entries = [(i, column[f], sign) for i, swap in enumerate(swapped) for sign, side in zip((1.0, -1.0), swap) for f in side if f in column]
    swap, moving, sign = (np.array(x, kind) for x, kind in zip(list(zip(*entries)) or [()] * 3, (int, int, float)))
    times = np.array(list(swapped.values()), float) / len(found)
    w, bias = np.zeros(len(column)), math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    ahead, ahead_bias, momentum = w, bias, 1.0
    frequency = np.bincount(col, minlength=len(column)) / len(found)
    around = np.bincount(moving, (times * np.bincount(swap, minlength=len(times)))[swap], len(column)) if len(swap) else 0.0
    step = 1 / (0.25 * np.maximum(frequency, 1e-3) * max(1.0, math.sqrt(len(col) / len(found))) + 2 * swap_penalty * around)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(ahead_bias + np.bincount(row, ahead[col], len(found)), -30, 30)))
        slope = np.bincount(col, (p - y)[row], len(column)) / len(found)
        if len(swap):
            change = 2 * swap_penalty * times * np.bincount(swap, sign * ahead[moving], len(times))
            slope += np.bincount(moving, sign * change[swap], len(column))
        moved = ahead - step * slope
        after = np.sign(moved) * np.maximum(np.abs(moved) - step * l1, 0)
        after_bias = ahead_bias - 2.0 * (p - y).mean()
        if ((ahead - after) * (after - w)).sum() > 0:  # overshot: start gathering speed again
            momentum = 1.0
        faster = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        ahead = after + (momentum - 1) / faster * (after - w)
        ahead_bias = after_bias
        w, bias, momentum = after, after_bias, faster
    kept = np.flatnonzero(np.abs(w) > 1e-6)
    names = list(column)
    return ToxicityModel({names[i]: float(w[i]) for i in kept}, float(bias))


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a model to the ``max_rows`` labelled rows whose ids have the lowest hashes."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("y"))
    chosen = known.orderBy(F.xxhash64(id_col), id_col, "y").limit(max_rows)
    sample = staged(docs.select(id_col, whole_text(text_col).alias("text")).join(chosen, id_col).select("text", "y"), "labelled")
    wanted = telling_features(sample) | IDENTITY

    @F.arrow_udf("array<binary>")
    def known_features(texts: pa.Array) -> pa.Array:
        return pa.array((sorted(features(t.as_buffer().to_pybytes()) & wanted) for t in texts), pa.list_(pa.binary()))

    @F.arrow_udf("array<struct<lost:array<binary>,gained:array<binary>,times:bigint>>")
    def known_swaps(texts: pa.Array) -> pa.Array:
        side = pa.list_(pa.binary())
        kind = pa.list_(pa.struct([("lost", side), ("gained", side), ("times", pa.int64())]))
        found = (swaps(set(words_of(t.as_buffer().to_pybytes()))) for t in texts)
        return pa.array(
            ([{"lost": sorted(a & wanted), "gained": sorted(b & wanted), "times": n} for (a, b), n in each.items()] for each in found), kind
        )

    rows = sample.select("y", known_features("text").alias("found"), known_swaps("text").alias("swaps")).toArrow()
    swapped: Counter[Swap] = Counter()
    for each in rows["swaps"].to_pylist():
        for s in each:
            swapped[frozenset(s["lost"]), frozenset(s["gained"])] += s["times"]
    return fit([set(f) for f in rows["found"].to_pylist()], rows["y"].to_pylist(), swapped=swapped)


def toxicity_scores(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", score_col: str = "toxicity"
) -> DataFrame:
    """``docs`` with one more column, ``score_col``: the model's score of each text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        free_worker()
        return pa.array((model.score(t.as_buffer().to_pybytes()) for t in texts), pa.float64())

    return docs.withColumn(score_col, scored(whole_text(text_col)))
