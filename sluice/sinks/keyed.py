"""Catalog tables that hold each key's latest rows, kept right while loads arrive in any order.

Every change rewrites only the partitions that lose or gain a row.  Keys compare as exact values, and NULL keys form one key.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.history import latest_rows
from sluice.operators.merge import align_to
from sluice.sinks.tables import in_partitions, replace_table, rewrite_partitions, table_exists, touched_partitions, write_overwrite
from sluice.workspace import fresh_dir, remove_own_dir


@contextmanager
def stored_once(df: DataFrame, tag: str) -> Iterator[DataFrame]:
    """``df`` written to the shared folder and read back, for as long as the block runs."""
    path = fresh_dir(df.sparkSession, tag)
    df.write.parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        remove_own_dir(df.sparkSession, path)


def distinct_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The keys of ``rows``, each once, under names that ``same_key`` knows."""
    return rows.select(*[F.col(k).alias(f"__key_{k}") for k in keys]).distinct()


def same_key(keys: list[str]) -> Column:
    """Joins rows to ``distinct_keys``."""
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys])


def replace_keys(rows: DataFrame, target: str, replaced: DataFrame, keys: list[str], partition_by: list[str]) -> int:
    """Put ``rows`` in place of all stored rows whose key is among ``replaced``; returns the number of partitions rewritten.

    A table without partitions is written anew as a whole.  ``rows`` must not read the table itself.
    """
    spark = rows.sparkSession
    stored = spark.table(target)
    new, on = align_to(rows, stored), same_key(keys)
    if not partition_by:
        replace_table(stored.join(replaced, on, "left_anti").unionByName(new), target)
        return 1
    leaving = stored.select(*dict.fromkeys([*keys, *partition_by])).join(replaced, on, "left_semi")
    touched = touched_partitions(leaving.select(*partition_by).unionByName(new.select(*partition_by)), partition_by)
    staying = stored.filter(in_partitions(partition_by, touched)).join(replaced, on, "left_anti")
    rewrite_partitions(staying.unionByName(new), target, partition_by, touched)
    return len(touched)


def news(latest: DataFrame, stored: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """The rows of ``latest`` whose key is not stored yet, or only at an earlier position."""
    held = stored.groupBy(F.col(key).alias(f"__key_{key}")).agg(F.max(F.struct(*order_cols)).alias("__held"))
    newer = F.col("__held").isNull() | (F.struct(*order_cols) > F.col("__held"))
    return latest.join(held, same_key([key]), "left").filter(newer).select(*latest.columns)


def keep_latest(batch: DataFrame, target: str, key: str, order_cols: list[str], partition_by: list[str]) -> int:
    """Bring the rows of one or more loads into a table of each key's latest rows; returns the number of partitions rewritten.

    A load that comes late replaces only what earlier loads brought.  Bringing a load again changes nothing.  An absent table is
    created.
    """
    spark: SparkSession = batch.sparkSession
    latest = latest_rows(batch, key, order_cols)
    if not table_exists(spark, target):
        write_overwrite(latest, target, partition_by)
        return len(touched_partitions(spark.table(target), partition_by)) if partition_by else 1
    with stored_once(news(latest, spark.table(target), key, order_cols), "newer-rows") as rows:
        return 0 if rows.isEmpty() else replace_keys(rows, target, distinct_keys(rows, [key]), [key], partition_by)


def drop_partitions(spark: SparkSession, target: str, partition_by: list[str], values: list[tuple]) -> None:
    """Take partitions, with their folders, out of a catalog table."""
    for value in values:
        spec = ", ".join(f"`{c}` = '{str(v).replace(chr(92), chr(92) * 2).replace(chr(39), chr(92) + chr(39))}'" for c, v in zip(partition_by, value))
        spark.sql(f"ALTER TABLE {target} DROP IF EXISTS PARTITION ({spec})")


def trim_history(spark: SparkSession, target: str, oldest: int, key: str, order_cols: list[str], partition_by: list[str], load_col: str = "load_id") -> int:
    """Drop row versions that no state from load ``oldest`` on can show; returns the number of partitions changed.

    Of the loads up to ``oldest`` only each key's latest rows stay, once; later loads keep every row.  No data file holds a removed
    row afterwards, and partitions left without rows disappear.
    """
    stored = spark.table(target)
    early = F.col(load_col) <= F.lit(oldest)
    with stored_once(latest_rows(stored.filter(early), key, order_cols), "latest-rows") as kept:
        sizes = stored.filter(early).select(*partition_by, F.lit(1).alias("n")).unionByName(kept.select(*partition_by, F.lit(-1).alias("n")))
        changed = sizes.groupBy(*partition_by).agg(F.sum("n").alias("n")).filter(F.col("n") > 0)
        touched = touched_partitions(changed, partition_by)
        if not touched:
            return 0
        rows = stored.filter(in_partitions(partition_by, touched) & ~early).unionByName(kept.filter(in_partitions(partition_by, touched)))
        left = set(touched_partitions(rows, partition_by))
        rewrite_partitions(rows, target, partition_by, [t for t in touched if t in left])
        drop_partitions(spark, target, partition_by, [t for t in touched if t not in left])
        return len(touched)
