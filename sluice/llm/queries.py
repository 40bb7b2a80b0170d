"""The corpus operations applied to the ``documents`` table of a folder, with production settings.

Every function takes a session and the folder that holds the tables as Parquet, reads every row
and the whole of every text, and returns one row for each document unless it says otherwise.
Tokenizer files lie in the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    exact_dedup, fingerprints, language_model, licenses, mixing, quality_rules, repeated_spans, simhash_dedup,
    source_divergence, token_counts, toxicity,
)
from sluice.llm.common import crc_bucket, hex64, read_texts, whole_text

LABEL_FOLDS, HELD_OUT_LABELS = 4, 2
TEXT_FOLDS, HELD_OUT_TEXTS = 5, 1
QUALITY_FOLDS, HELD_OUT_QUALITY = 3, 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_texts(spark, f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they and the next document are.

    ``n_near`` counts the documents within three bits, for each hundredth id.
    """
    found = fingerprints.near_counts(fingerprints.edit_fingerprints(_table(spark, tables_dir, "documents")))
    own, edited, following = (F.col(c) for c in ("fp", "edited_fp", "next_fp"))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", hex64(own).alias("fingerprint"), hex64(edited).alias("edited_fingerprint"),
        fingerprints.likeness(own, edited).alias("near_edited"), fingerprints.likeness(own, following).alias("near_next"), "n_near",
    )


def remove_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages that an earlier document has are removed."""
    return repeated_spans.remove_repeated_spans(_table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, from a model that never saw the held-out quarter's labels."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = crc_bucket("doc_id", LABEL_FOLDS) == HELD_OUT_LABELS
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.toxicity_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of each document under an n-gram model that never saw the held-out fifth."""
    docs = _table(spark, tables_dir, "documents")
    held_out = crc_bucket("doc_id", TEXT_FOLDS) == HELD_OUT_TEXTS
    model = language_model.train(docs.where(~held_out))
    scores = language_model.model_scores(whole_text("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), scores.alias("s")).select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score"
    )


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE tokens of each document, and how much of it fits 512 of them."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), limit=512)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names, and where."""
    return licenses.license_scan(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by fingerprints at most three bits apart."""
    found = simhash_dedup.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", hex64(F.col("fp")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the copy of its text that stays."""
    found = exact_dedup.duplicate_groups(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's slot in a stream that keeps every source's share at all times."""
    return mixing.mix_schedule(_table(spark, tables_dir, "documents"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, from a model that never saw the held-out third's labels."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = crc_bucket("doc_id", QUALITY_FOLDS) == HELD_OUT_QUALITY
    model = quality_rules.train(docs, labels.where(~held_out))
    return quality_rules.quality_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= quality_rules.THRESHOLD).cast("int").alias("predicted"),
    )


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each source's most telling words."""
    return source_divergence.source_divergence(_table(spark, tables_dir, "documents"))
