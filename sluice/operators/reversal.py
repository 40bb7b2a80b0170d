"""Undoing one load in a table that keeps each key's latest rows.

Only keys whose stored rows came from that load change.  Their rows are taken again from the other
loads of the raw table, which keeps everything; a key that no other load has disappears.  Keys with a later version are not
read again, and partitions that neither lose nor gain a row keep their files.  NULL keys form one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.history import latest_rows
from sluice.sinks.keyed import stored_once
from sluice.sinks.tables import in_partitions, read_stored, rewrite_partitions, touched_partitions


def revert_load(
    spark: SparkSession, raw: DataFrame, target: str, load: int, key: str, order_cols: list[str], partition_by: list[str], load_col: str = "load_id"
) -> int:
    """Take ``load`` out of the stored table ``target``; returns the number of partitions rewritten.

    Doing it again changes nothing, as no stored row of the load is left.
    """
    stored = read_stored(spark, target)
    bad = F.col(load_col) == F.lit(load)
    others = raw.filter(~bad)
    # stored first, the few keys of a load have a known size, so that Spark need not shuffle the whole raw table to find their rows
    with stored_once(stored.filter(bad).select(F.col(key).alias("__key")).distinct(), "reverted-keys") as keys:
        rows = others.join(keys, others[key].eqNullSafe(F.col("__key")), "left_semi")
        with stored_once(latest_rows(rows, key, order_cols).select(*stored.columns), "earlier-rows") as earlier:
            touched = touched_partitions(stored.filter(bad).select(*partition_by).unionByName(earlier.select(*partition_by)), partition_by)
            rows = stored.filter(in_partitions(partition_by, touched) & ~bad).unionByName(earlier)
            rewrite_partitions(rows, target, partition_by, touched)
            return len(touched)
