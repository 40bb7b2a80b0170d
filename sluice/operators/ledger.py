"""The append-only run ledger and the questions asked of it.

Every state change of an input's run is one appended event ``(input,
content_hash, status, event_ts, error, attempt, seq)``; events are never
rewritten.  An input's state is its event with the highest ``seq``, found
with ``max_by`` in a grouped aggregate (partial per partition, so an input
with a huge history costs one combined row per partition, not one task).
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from sluice.sinks.tables import table_exists

LEDGER_SCHEMA = StructType(
    [
        StructField("input", StringType()),
        StructField("content_hash", StringType()),
        StructField("status", StringType()),
        StructField("event_ts", TimestampType()),
        StructField("error", StringType()),
        StructField("attempt", IntegerType()),
        StructField("seq", LongType()),
    ]
)

_last_seq = 0


def next_seq() -> int:
    """A strictly increasing event number for this writer (microsecond clock)."""
    global _last_seq
    now = time.time_ns() // 1000
    _last_seq = max(now, _last_seq + 1)
    return _last_seq


def append_events(spark: SparkSession, ledger: str, events: list[tuple]) -> None:
    """Append ``(input, content_hash, status, error, attempt)`` events in order."""
    rows = []
    for input_name, content_hash, status, error, attempt in events:
        rows.append(
            (input_name, content_hash, status, datetime.now(timezone.utc), error, int(attempt), next_seq())
        )
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    if not table_exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def latest_state(events: DataFrame, key: str = "input") -> DataFrame:
    """Each input's last event by ``seq``, with ``events``, its number of distinct events.

    Identical repeated events count once.
    """
    distinct = events.dropDuplicates()
    payload = [c for c in events.columns if c not in (key, "seq")]
    agg = distinct.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col("seq")).alias("__last"),
        F.count(F.lit(1)).alias("events"),
    )
    return agg.select(key, *[F.col(f"__last.{c}").alias(c) for c in payload], "events")
