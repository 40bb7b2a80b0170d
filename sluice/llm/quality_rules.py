"""Text quality as a short list of weighted rules over statistics of a text.

A random forest is grown on the statistics of labelled texts.  Every path from a root to a node becomes a
rule, a conjunction of bounds such as ``upper > 0.4 AND words <= 80``.  A logistic regression with a lasso penalty then gives most
rules no weight at all; the few that are left are the model.  They are compiled into one Spark column over the statistics,
and can be read, changed and stored as text.

The model learns from ``max_rows`` labelled rows at most, chosen by a hash of their ids; every row is scored.
Only the text is read for a score.

Defined cases: all statistics of a NULL or empty text are 0, and it gets the score that follows from them.  Labels that are NULL are not
learned from; without two different labels the score is the share of good ones, or 0.5 without any.  Long texts are read whole.
Repeated rows each get the same score, other columns stay as they are, and an empty table gives an empty table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import staged, whole_text

#: Labelled rows that a model learns from at most.
MAX_TRAINING_ROWS = 10_000
TREES = 24
DEPTH = 3
LASSO = 0.002
THRESHOLD = 0.5

#: Shares of a text's bytes, by the class they belong to.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:!?'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "spaces": b" \t\n\r\x0b\x0c",
    "lines": b"\n",
    "marks": b"!?",
}
STATISTICS = [*BYTE_CLASSES, "words", "word_bytes", "distinct_words", "same_as_before", "distinct_lines"]
_CLASS_OF = np.array([[b in members for members in BYTE_CLASSES.values()] for b in range(256)], float)


def statistics(text: bytes) -> list[float]:
    """The values of ``STATISTICS`` for a text."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF / len(text)
    lines = text.split(b"\n")
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    return [
        *shares.tolist(), float(len(words)), sum(map(len, words)) / len(words), len(set(words)) / len(words), repeated / len(words),
        len(set(lines)) / len(lines),
    ]


def with_statistics(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with a struct of their texts' statistics, ``stats``."""

    @F.arrow_udf(f"struct<{','.join(f'{s}:double' for s in STATISTICS)}>")
    def measured(texts: pa.Array) -> pa.Array:
        values = np.array([statistics(t.as_buffer().to_pybytes()) for t in texts], float).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(c) for c in values.T], STATISTICS)

    return docs.withColumn("stats", measured(whole_text(text_col)))


@dataclass(frozen=True)
class Rule:
    """Bounds that statistics must keep: ``above < statistic <= upto`` for each entry of ``bounds``."""

    bounds: tuple[tuple[str, float, float], ...]

    def column(self) -> Column:
        sides = []
        for name, above, upto in self.bounds:
            value = F.col("stats")[name]
            sides += [value > above] if above > -math.inf else []
            sides += [value <= upto] if upto < math.inf else []
        return reduce(Column.__and__, sides)

    def within(self, feature: str, above: float = -math.inf, upto: float = math.inf) -> Rule:
        """This rule with one more bound."""
        own = {name: (low, high) for name, low, high in self.bounds}
        low, high = own.get(feature, (-math.inf, math.inf))
        own[feature] = max(low, above), min(high, upto)
        return Rule(tuple((name, *sides) for name, sides in sorted(own.items())))


@dataclass
class RuleModel:
    """Weighted rules and a bias."""

    weights: dict[Rule, float]
    bias: float

    def column(self) -> Column:
        """The score as an expression over ``stats``."""
        parts = [F.when(rule.column(), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, parts, F.lit(self.bias))))


def tree_rules(node, rule: Rule = Rule(())) -> set[Rule]:
    """A rule for each node below the root of a fitted tree."""
    if node.subtreeDepth() == 0:
        return set()
    name, at = STATISTICS[node.split().featureIndex()], node.split().threshold()
    out: set[Rule] = set()
    for child, own in ((node.leftChild(), rule.within(name, upto=at)), (node.rightChild(), rule.within(name, above=at))):
        out |= {own} | tree_rules(child, own)
    return out


def fit(sample: DataFrame, seed: int = 7) -> RuleModel:
    """A model from ``sample(stats, y)``, which is small."""
    sizes = {r["y"]: r["count"] for r in sample.groupBy("y").count().collect()}
    if len(sizes) < 2:
        share = 0.5 if not sizes else next(iter(sizes))
        return RuleModel({}, math.log((share + 1e-3) / (1 - share + 1e-3)))
    assembled = VectorAssembler(inputCols=[f"stats.{s}" for s in STATISTICS], outputCol="features").transform(sample)
    forest = RandomForestClassifier(labelCol="y", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=seed).fit(assembled)
    found = set().union(*(tree_rules(t._java_obj.rootNode()) for t in forest.trees))
    if not found:
        share = sizes.get(1, 0) / sum(sizes.values())
        return RuleModel({}, math.log(share / (1 - share)))
    rules = sorted(found, key=lambda r: r.bounds)
    held = sample.select("y", *[r.column().cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(labelCol="y", regParam=LASSO, elasticNetParam=1.0, standardization=False, maxIter=100).fit(held)
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleModel({r: w for r, w in weights if abs(w) > 1e-6}, lasso.intercept)


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> RuleModel:
    """Fit a model to the ``max_rows`` labelled rows whose ids have the lowest hashes."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("y"))
    chosen = known.orderBy(F.xxhash64(id_col), id_col, "y").limit(max_rows)
    rows = with_statistics(docs.select(id_col, text_col).join(chosen, id_col), text_col)
    # one sorted partition, so that the forest draws the same rows each time
    return fit(staged(rows.select(id_col, "stats", "y").coalesce(1).sortWithinPartitions(id_col, "y"), "labelled").select("stats", "y"))


def quality_scores(docs: DataFrame, model: RuleModel, text_col: str = "text") -> DataFrame:
    """``docs`` with one more column, ``quality``: the model's score of each text."""
    columns = [F.col(f"row.`{c}`") for c in docs.columns if c != "quality"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    return with_statistics(rows, "text").select(*columns, model.column().alias("quality"))
