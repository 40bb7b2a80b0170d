"""Keyed upsert (SQL ``MERGE`` update-all / insert-all) as DataFrame joins.

Semantics, for key columns ``K`` compared with ``=``:

* a stored row whose key no batch row has is kept unchanged;
* a stored row whose key a batch row has is replaced by that batch row, every
  column included, NULLs too (repeated stored keys give repeated copies);
* a batch row whose key no stored row has is inserted (repeated ones too);
* a NULL in any key column never matches, so such batch rows are inserted;
* two batch rows matching one stored row is an error and nothing changes.

The result is a left outer join of the stored rows with the batch plus the
batch rows anti-joined against the stored keys.  Both joins let adaptive
execution split a skewed stored side, and neither forces a broadcast: the
optimiser broadcasts the batch only when its measured size is under the
session threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.errors import MergeCardinalityError

_MATCH = "__matched"


def align_to(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with ``like``'s columns, order and types; missing columns are an error."""
    missing = [c for c in like.columns if c not in df.columns]
    if missing:
        raise ValueError(f"batch lacks stored column(s): {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])


def non_null_keys(df: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def repeated_matched_keys(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Batch keys held by two or more batch rows that also occur in the stored rows."""
    counted = (
        source.filter(non_null_keys(source, keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > 1)
        .select(*keys)
    )
    return counted.join(target.select(*keys), on=keys, how="left_semi")


def check_merge_cardinality(target: DataFrame, source: DataFrame, keys: list[str]) -> None:
    bad = repeated_matched_keys(target, source, keys)
    first = bad.limit(1).collect()
    if first:
        raise MergeCardinalityError(
            f"merge on {keys}: several batch rows match one stored row, e.g. key {tuple(first[0])}"
        )


def merge_rows(target: DataFrame, source: DataFrame, keys: list[str], check: bool = True) -> DataFrame:
    """Upserted rows of ``target`` with ``source`` on ``keys`` (see module doc)."""
    source = align_to(source, target)
    if check:
        check_merge_cardinality(target, source, keys)
    others = [c for c in target.columns if c not in keys]
    s = source.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in others]).withColumn(_MATCH, F.lit(True))
    joined = target.join(s, on=keys, how="left")
    kept_or_updated = joined.select(
        *[
            (F.col(c) if c in keys else F.when(F.col(_MATCH), F.col(f"__s_{c}")).otherwise(F.col(c))).alias(c)
            for c in target.columns
        ]
    )
    inserted = source.join(target.select(*keys), on=keys, how="left_anti")
    return kept_or_updated.unionByName(inserted)


def merge_counts(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """``updated`` (stored rows replaced) and ``inserted`` (batch rows added), one row."""
    source = align_to(source, target)
    tkeys = target.filter(non_null_keys(target, keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("__t"))
    skeys = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("__s"))
    j = skeys.join(tkeys, on=keys, how="left")
    return j.agg(
        F.coalesce(F.sum(F.when(F.col("__t").isNotNull(), F.col("__t"))), F.lit(0)).cast("bigint").alias("updated"),
        F.coalesce(F.sum(F.when(F.col("__t").isNull(), F.col("__s"))), F.lit(0)).cast("bigint").alias("inserted"),
    )


# ----------------------------------------------------------------------------
# Replaying many batches


def resolve_rejections(loads: list[int], depends: dict[int, set[int]], seeded: set[int]) -> set[int]:
    """Which loads a sequential replay rejects.

    A load is rejected when one of its repeated keys already sits in the
    table: in the stored rows before the replay (``seeded``) or in an earlier
    load that was itself accepted (``depends[load]``).  This walks loads in
    order over small per-load facts only.
    """
    rejected: set[int] = set()
    accepted: set[int] = set()
    for load in sorted(loads):
        if load in seeded or any(d in accepted for d in depends.get(load, ())):
            rejected.add(load)
        else:
            accepted.add(load)
    return rejected


def replay_merges(
    target: DataFrame | None,
    batches: DataFrame,
    keys: list[str],
    load_col: str,
):
    """Final table and per-load outcome of merging each load of ``batches`` in order.

    Equivalent to running :func:`merge_rows` once per distinct ``load_col``
    value in ascending order, a rejected load leaving the table as it was,
    but computed in one set-based pass: two grouped counts and one join
    instead of one table rewrite per load.

    Returns ``(table, outcome)``; ``outcome`` has one row per load with
    ``source_rows, updated, inserted, target_before, rejected``.
    """
    spark = batches.sparkSession
    cols = batches.columns
    ordinal = "__ord"
    b = batches.withColumn(ordinal, F.col(load_col).cast("long"))
    if target is not None:
        t = align_to(target, batches).withColumn(ordinal, F.lit(None).cast("long"))
    else:
        t = None
    keyed_b = b.filter(non_null_keys(b, keys))

    # Rows per (key, load); small per-load dependency facts for rejections.
    per_key_load = keyed_b.groupBy(*keys, ordinal).agg(F.count(F.lit(1)).alias("__n"))
    repeated = per_key_load.filter(F.col("__n") > 1).select(*keys, F.col(ordinal).alias("__dup_load"))
    earlier = per_key_load.select(*keys, F.col(ordinal).alias("__prior"))
    dep_pairs = (
        repeated.join(earlier, on=keys, how="inner")
        .filter(F.col("__prior") < F.col("__dup_load"))
        .select("__dup_load", "__prior")
        .distinct()
        .collect()
    )
    depends: dict[int, set[int]] = {}
    for r in dep_pairs:
        depends.setdefault(int(r["__dup_load"]), set()).add(int(r["__prior"]))
    seeded: set[int] = set()
    if t is not None:
        tk = t.filter(non_null_keys(t, keys)).select(*keys).distinct()
        seeded = {int(r["__dup_load"]) for r in repeated.join(tk, on=keys, how="left_semi").select("__dup_load").distinct().collect()}
    loads = [int(r[0]) for r in b.select(ordinal).distinct().collect()]
    rejected = resolve_rejections(loads, depends, seeded)

    rej_list = sorted(rejected)
    accepted_b = b.filter(~F.col(ordinal).isin(rej_list)) if rej_list else b
    acc_keyed = accepted_b.filter(non_null_keys(accepted_b, keys))
    acc_counts = per_key_load.filter(~F.col(ordinal).isin(rej_list)) if rej_list else per_key_load

    # Per key: its first and last accepted load, and how many rows the first one put in.
    stored_rank = -1  # stored rows sort before every load
    pieces = [acc_counts.select(*keys, ordinal, "__n")]
    if t is not None:
        t_counts = (
            t.filter(non_null_keys(t, keys))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("__n"))
            .withColumn(ordinal, F.lit(stored_rank).cast("long"))
        )
        pieces.append(t_counts.select(*keys, ordinal, "__n"))
    all_counts = reduce(DataFrame.unionByName, pieces)
    summary = all_counts.groupBy(*keys).agg(
        F.min(ordinal).alias("__first"),
        F.max(ordinal).alias("__last"),
        F.min_by("__n", ordinal).alias("__copies"),
    )

    # Rows at each key's last load: kept as they are when it is also the first
    # load, else the single matching row repeated once per stored copy.
    tagged = [acc_keyed.select(*cols, ordinal)]
    if t is not None:
        tagged.append(t.filter(non_null_keys(t, keys)).select(*cols, F.lit(stored_rank).cast("long").alias(ordinal)))
    rows = reduce(DataFrame.unionByName, tagged)
    last_rows = rows.join(summary, on=keys, how="inner").filter(F.col(ordinal) == F.col("__last"))
    copies = F.when(F.col("__first") == F.col("__last"), F.lit(1)).otherwise(F.col("__copies"))
    final_keyed = last_rows.withColumn("__rep", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select(*cols)

    null_rows = [accepted_b.filter(~non_null_keys(accepted_b, keys)).select(*cols)]
    if t is not None:
        null_rows.append(t.filter(~non_null_keys(t, keys)).select(*cols))
    table = reduce(DataFrame.unionByName, [final_keyed, *null_rows])

    # Per-load outcome from the same per-key facts.
    facts = acc_counts.join(summary.select(*keys, "__first", "__copies"), on=keys, how="inner")
    is_insert = F.col(ordinal) == F.col("__first")
    per_load_keyed = facts.groupBy(ordinal).agg(
        F.sum(F.when(is_insert, F.col("__n")).otherwise(F.lit(0))).alias("__ins"),
        F.sum(F.when(~is_insert, F.col("__copies")).otherwise(F.lit(0))).alias("__upd"),
    )
    per_load_null = accepted_b.filter(~non_null_keys(accepted_b, keys)).groupBy(ordinal).agg(F.count(F.lit(1)).alias("__nins"))
    sizes = b.groupBy(ordinal).agg(F.count(F.lit(1)).alias("source_rows"))
    stored_rows = t.count() if t is not None else 0
    outcome = (
        sizes.join(per_load_keyed, on=ordinal, how="left")
        .join(per_load_null, on=ordinal, how="left")
        .withColumn("rejected", F.col(ordinal).isin(rej_list) if rej_list else F.lit(False))
        .withColumn(
            "inserted",
            F.when(F.col("rejected"), F.lit(0)).otherwise(F.coalesce(F.col("__ins"), F.lit(0)) + F.coalesce(F.col("__nins"), F.lit(0))),
        )
        .withColumn("updated", F.when(F.col("rejected"), F.lit(0)).otherwise(F.coalesce(F.col("__upd"), F.lit(0))))
    )
    # One row per load: an unpartitioned running sum over a frame of load count size.
    w = Window.orderBy(ordinal).rowsBetween(Window.unboundedPreceding, -1)
    outcome = outcome.withColumn(
        "target_before", F.lit(stored_rows) + F.coalesce(F.sum("inserted").over(w), F.lit(0))
    ).select(
        F.col(ordinal).alias(load_col),
        F.col("source_rows").cast("bigint"),
        F.col("updated").cast("bigint"),
        F.col("inserted").cast("bigint"),
        F.col("target_before").cast("bigint"),
        "rejected",
    )
    return table, outcome, rejected


def last_writers(batches: DataFrame, key: str, load_col: str, rejected: set[int]) -> DataFrame:
    """Which load last wrote each key when ``batches`` were merged in load order, without replaying them.

    A key's first accepted load decides how many rows it has, as every later one replaces them all.  NULL never matches, so each
    accepted load adds its rows.  One row for each key: ``key``, ``last_load_id``, ``last_action``, ``stored_rows`` and
    ``rejected_loads``, those that hold the key and came after its last writer.
    """
    load, n = F.col("load"), F.col("n")
    held = batches.groupBy(F.col(key), F.col(load_col).alias("load")).agg(F.count(F.lit(1)).alias("n"))
    good = ~load.isin([int(x) for x in rejected]) if rejected else F.lit(True)
    by_key = held.groupBy(key).agg(
        F.max(F.when(good, load)).alias("last_load_id"), F.count_if(good).alias("accepted"), F.sum(F.when(good, n)).alias("all_rows"),
        F.min(F.when(good, F.struct("load", "n"))).alias("first"), F.collect_list(F.when(~good, load)).alias("failed"),
    )
    new = F.col(key).isNull() | (F.col("accepted") == 1)
    return by_key.select(
        key, "last_load_id", F.when(F.col("accepted") > 0, F.when(new, "insert").otherwise("update")).alias("last_action"),
        F.coalesce(F.when(F.col(key).isNull(), F.col("all_rows")).otherwise(F.col("first.n")), F.lit(0)).alias("stored_rows"),
        F.size(F.filter("failed", lambda x: F.col("last_load_id").isNull() | (x > F.col("last_load_id")))).cast("bigint").alias("rejected_loads"),
    )
