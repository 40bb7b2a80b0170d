"""From raw documents to packed training sequences, as a chain of stages.

Each stage is a function of the session, the documents its predecessor kept, and the folder that
holds the tables.  ``run`` writes every stage's result to the shared folder and hands the rows
read back from there to the next, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import exact_dedup, mixing, packing, simhash_dedup, toxicity
from sluice.llm.common import staged

#: Target weights of sources are their documents to this power, so that a source that holds most of them does not drown out the rest.
SOURCE_POWER = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, fitted to the folder's labels, does not take for toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    score = "toxicity score of this stage"  # no column of the documents has this name
    scored = toxicity.toxicity_scores(docs, toxicity.train(docs, labels), score_col=score)
    return scored.where(scored[score] < toxicity.THRESHOLD).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.distinct_rows(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their ``position`` in an order that keeps every source at its target weight until one runs out."""
    return mixing.placed(docs, mixing.even_weights(docs, SOURCE_POWER))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of the documents that fill training sequences, whose sources take turns by tokens as they are mixed."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), order_col="position")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns what the last one returns."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
