"""Versions of keyed tables: what changed between two of them, and every version of an account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.cdc import VALUE_FIELDS


def row_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or holds with other values, as ``insert`` or ``update``.

    ``changed_columns`` names the columns that differ (NULL equals NULL); it is empty for an insert.
    Keys are unique on both sides.
    """
    values = [c for c in new.columns if c != key]
    before = old.select(key, F.struct(*values).alias("before"))
    inserted = F.col("before").isNull()
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(values)])
    )
    changed = F.when(inserted, F.array().cast("array<string>")).otherwise(differing)
    return (
        new.join(before, key, "left")
        .select(key, F.when(inserted, "insert").otherwise("update").alias("change"), changed.alias("changed_columns"), *values)
        .filter((F.col("change") == "insert") | (F.size("changed_columns") > 0))
    )


def account_versions(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each account with the time span in which it held.

    Version 0 is the account's row in ``accounts``; each change, in order of ``change_seq``, adds the
    next one.  A delete of an account that does not exist yet adds none.
    """
    delete = F.col("op") == "D"
    none = F.lit(None)
    first = accounts.select(
        "account_id", none.cast("bigint").alias("change_seq"), none.cast("bigint").alias("change_id"), none.cast("string").alias("op"),
        none.cast("timestamp").alias("valid_from"), *VALUE_FIELDS,
    )
    later = changes.dropDuplicates(["change_id"]).select(
        "account_id", "change_seq", "change_id", "op", F.col("changed_at").alias("valid_from"),
        *[F.when(~delete, F.col(c)).alias(c) for c in VALUE_FIELDS if c != "is_active"],
        F.when(delete, False).otherwise(F.col("is_active")).alias("is_active"),
    )
    # NULLs sort first, so the stored row comes before all changes.
    in_order = Window.partitionBy("account_id").orderBy("change_seq", "change_id")
    stored = F.col("op").isNull()
    exists = F.max(stored | ~delete).over(in_order)
    return (
        first.unionByName(later)
        .withColumn("exists", F.coalesce(exists, F.lit(False)))
        .filter("exists")
        .select(
            "account_id",
            (F.row_number().over(in_order) - F.max(stored.cast("int")).over(in_order)).cast("int").alias("version"),
            "change_seq", "op",
            *[F.last(c, ignorenulls=True).over(in_order).alias(c) for c in VALUE_FIELDS],
            "valid_from",
            F.lead("valid_from").over(in_order).alias("valid_to"),
            F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
        )
    )
