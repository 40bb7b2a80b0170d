"""Deciding which inputs to load: new, changed, retry, or skip.

An input's current delivery is its latest by ``modified_at`` (ties: higher
``file_id``).  Its ledger state is its last event by ``seq``.  Decision:
``new`` without an event; ``changed`` when the ledger hash is NULL or
differs (ignoring case) from the current content hash; ``retry`` when the
last status is not ``completed``; else ``skip``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_deliveries(files: DataFrame) -> DataFrame:
    """One row per path: its latest delivery, hash lower-cased."""
    latest = files.groupBy("path").agg(
        F.max_by(F.struct(*[c for c in files.columns if c != "path"]), F.struct("modified_at", "file_id")).alias("d")
    )
    return latest.select("path", "d.*").withColumn("content_sha256", F.lower("content_sha256"))


def load_decisions(current: DataFrame, state: DataFrame) -> DataFrame:
    """Join current deliveries with ledger state and classify each path."""
    s = state.select(
        F.col("input").alias("path"), F.col("content_hash").alias("__h"), F.col("status").alias("last_status"), F.lit(True).alias("__seen")
    )
    j = current.join(s, on="path", how="left")
    decision = (
        F.when(F.col("__seen").isNull(), "new")
        .when(F.col("__h").isNull() | (F.lower("__h") != F.col("content_sha256")), "changed")
        .when(F.coalesce(F.col("last_status"), F.lit("")) != "completed", "retry")
        .otherwise("skip")
    )
    return j.select("path", "file_id", "content_sha256", "last_status", decision.alias("decision"))
