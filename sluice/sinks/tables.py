"""Table writes: overwrite, append, create-if-absent, partition replacement and merge.

Tables are Parquet folders addressed by path (any Hadoop file system) or
catalog tables addressed by name.  Every rewrite of stored rows goes through
a fresh staging folder first, because Spark will not overwrite a table it is
reading in the same plan; the staged copy is removed only after the final
write succeeded.  A merge rewrites only the partitions its keys touch: the
source rows' partitions and those of the stored rows they match, found from a
scan of the key and partition columns alone.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.errors import SchemaCheckError, TableExistsError
from sluice.operators.merge import align_to, check_merge_cardinality, merge_rows, non_null_keys
from sluice.workspace import few_listing_tasks, fresh_dir, path_exists, remove_own_dir

WRITE_MODES = ("overwrite", "append", "error", "errorifexists", "ignore", "merge")
# Folder name Spark gives NULL or empty partition values.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_path(target: str) -> bool:
    return "/" in target or ":" in target


def table_exists(spark: SparkSession, target: str) -> bool:
    if is_path(target):
        return path_exists(spark, target)
    return spark.catalog.tableExists(target)


def table_schema(df: DataFrame, partition_by: list[str] | None = None) -> StructType:
    """The schema a table written from ``df`` reads back with: partition columns last."""
    parts = list(partition_by or [])
    return StructType([f for f in df.schema.fields if f.name not in parts] + [df.schema[p] for p in parts])


def read_stored(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """A stored table by path or catalog name; a missing one is an error.

    Give ``schema`` for path tables with partitions, so partition values keep
    their declared types ('01' stays text) instead of being inferred.
    """
    if is_path(target):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        if not path_exists(spark, target):
            raise FileNotFoundError(f"no table at {target}")
        with few_listing_tasks(spark):
            return reader.parquet(target)
    return spark.table(target)


def stored_folder(spark: SparkSession, target: str) -> str:
    """The folder that holds a table's files, given its path or catalog name."""
    if is_path(target):
        return target
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {target}")
    return about.filter(F.col("col_name") == "Location").first()["data_type"]


def stored_schema(batch: DataFrame, target: str, partition_by: list[str]) -> StructType:
    """The schema of a stored table that ``batch`` is written to.

    Partition values of a path table are only folder names, so their types are the batch's.
    """
    spark = batch.sparkSession
    if not is_path(target):
        return spark.table(target).schema
    stored = spark.read.parquet(target).schema
    return StructType([f for f in stored.fields if f.name not in partition_by] + [batch.schema[p] for p in partition_by])


def _writer(df: DataFrame, mode: str, partition_by: list[str] | None):
    if partition_by:
        # Cluster rows by partition value so each folder gets few files; adaptive
        # execution splits a skewed value over several tasks and merges small ones.
        return df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    return df.write.mode(mode)


def _save(df: DataFrame, target: str, mode: str, partition_by: list[str] | None) -> None:
    if is_path(target):
        _writer(df, mode, partition_by).parquet(target)
    else:
        db = target.rsplit(".", 1)[0] if "." in target else None
        if db:
            df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        _writer(df, mode, partition_by).format("parquet").saveAsTable(target)


def write_overwrite(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table, every partition included."""
    _save(df, target, "overwrite", partition_by)


def write_append(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Add rows, keeping every stored row and duplicate; columns match by name."""
    _save(df, target, "append", partition_by)


def write_if_absent(df: DataFrame, target: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> bool:
    """Create the table; if it exists, raise (``error``) or do nothing (``ignore``).

    Returns whether the table was written.
    """
    spark = df.sparkSession
    if table_exists(spark, target):
        if mode == "ignore":
            return False
        raise TableExistsError(f"table {target} already exists")
    _save(df, target, "errorifexists", partition_by)
    return True


def replace_partitions(df: DataFrame, target: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; others stay untouched."""
    spark = df.sparkSession
    w = df.write.mode("overwrite").partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    if is_path(target):
        w.parquet(target)
    else:
        if not spark.catalog.tableExists(target):
            _save(df, target, "overwrite", partition_by)
        else:
            # insertInto takes columns by position, and the mode from the session alone
            mode = "spark.sql.sources.partitionOverwriteMode"
            before = spark.conf.get(mode)
            spark.conf.set(mode, "dynamic")
            try:
                df.select(*spark.table(target).columns).write.insertInto(target, overwrite=True)
            finally:
                spark.conf.set(mode, before)


def _partition_folder(target: str, partition_by: list[str], values) -> str:
    parts = []
    for c, v in zip(partition_by, values):
        text = DEFAULT_PARTITION if v is None or v == "" else _escape(str(v))
        parts.append(f"{c}={text}")
    return target.rstrip("/") + "/" + "/".join(parts)


def _escape(v: str) -> str:
    # Characters Spark escapes in partition folder names.
    special = set('"#%\'*/:=?\\\x7f{[]^') | {chr(i) for i in range(0x20)}
    return "".join(f"%{ord(ch):02X}" if ch in special else ch for ch in v)


def empty_partitions(spark: SparkSession, target: str, partition_by: list[str], values: list[tuple], schema) -> None:
    """Leave the given partitions of a stored table holding no rows.

    Each folder is overwritten by Spark with an empty batch, so a merge that
    moves a partition's last row elsewhere leaves nothing behind there.
    """
    data_cols = [f for f in schema.fields if f.name not in partition_by]
    empty = spark.createDataFrame([], StructType(data_cols))
    folder = stored_folder(spark, target)
    for v in values:
        empty.write.mode("overwrite").parquet(_partition_folder(folder, partition_by, v))
    if values and not is_path(target):
        spark.catalog.refreshTable(target)


def rewrite_partitions(rows: DataFrame, target: str, partition_by: list[str], touched: list[tuple]) -> None:
    """Make ``rows`` all that the ``touched`` partitions of a stored table hold; other partitions keep their files.

    The rows may come from the table itself.  They are staged first, and the staged copy stays if the table could not be
    written as a whole.
    """
    if not touched:
        return
    spark = rows.sparkSession
    staging = fresh_dir(spark, "partitions-stage")
    replacing = False  # from then on, only the staged copy is sure to be whole
    try:
        _writer(rows, "overwrite", partition_by).parquet(staging)
        staged = spark.read.schema(table_schema(rows, partition_by)).parquet(staging)
        present = {tuple(r) for r in staged.select(*partition_by).distinct().collect()}
        replacing = True
        if present:
            replace_partitions(staged, target, partition_by)
        # Spark stores an empty partition value as NULL
        emptied = {tuple(None if v == "" else v for v in t) for t in touched} - present
        empty_partitions(spark, target, partition_by, sorted(emptied, key=repr), staged.schema)
        replacing = False
    finally:
        if not replacing:
            remove_own_dir(spark, staging)


def touched_partitions(rows: DataFrame, partition_by: list[str]) -> list[tuple]:
    """The partition values that occur in ``rows``."""
    return [tuple(r) for r in rows.select(*partition_by).distinct().collect()]


def delete_rows(spark: SparkSession, target: str, doomed: DataFrame, on: Column, partition_by: list[str], schema: StructType | None = None) -> int:
    """Erase every stored row that ``on`` matches with a row of ``doomed``, from the data files too.

    Only partitions that hold such rows are rewritten; a table without partitions counts as one.  ``on`` names the stored columns
    and those of ``doomed``, which must differ.  Returns the number of partitions rewritten.
    """
    stored = read_stored(spark, target, schema)
    hit, kept = (stored.join(doomed, on, how) for how in ("left_semi", "left_anti"))
    if partition_by:
        touched = touched_partitions(hit, partition_by)
        rewrite_partitions(kept.filter(in_partitions(partition_by, touched)), target, partition_by, touched)
        return len(touched)
    if hit.isEmpty():
        return 0
    staging = fresh_dir(spark, "delete-stage")
    kept.write.parquet(staging)
    write_overwrite(spark.read.schema(stored.schema).parquet(staging), target)
    remove_own_dir(spark, staging)
    return 1


def replace_matching(batch: DataFrame, target: str, key: str, values: DataFrame, partition_by: list[str]) -> None:
    """Store ``batch`` in place of all stored rows whose ``key`` is among ``values``, a table of that one column.

    Storing the same batch again changes nothing, also after a stop half-way.  Nothing is rewritten as long as the table has no such
    rows, and an absent table is created.
    """
    spark = batch.sparkSession
    rows = batch
    if table_exists(spark, target):
        schema = stored_schema(batch, target, partition_by)
        doomed = values.select(F.col(key).alias("__value"))
        same = F.col(key) == F.col("__value")
        # files whose values all lie outside these bounds are not read
        low, high = doomed.agg(F.min("__value"), F.max("__value")).first()
        near = read_stored(spark, target, schema).filter(F.col(key).between(F.lit(low), F.lit(high)))
        if not near.join(doomed, same, "left_semi").isEmpty():
            delete_rows(spark, target, doomed, same, partition_by, schema)
        rows = align_to(batch, spark.createDataFrame([], schema))
    write_append(rows, target, partition_by)


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Replace a catalog table by one that is written in full beside it first.

    Whatever fails before the new table is complete leaves the old one as it was; the exchange itself only changes the catalog and
    renames a folder.  ``df`` may read the old table.
    """
    spark = df.sparkSession
    new = f"{name}_new_{uuid.uuid4().hex[:8]}"
    # partitions that the catalog tracks would keep the folder that they were written to when the table is renamed
    tracked = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(tracked)
    spark.conf.set(tracked, "false")
    try:
        _save(df, new, "errorifexists", partition_by)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {new}")
        raise
    finally:
        spark.conf.set(tracked, before)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    spark.catalog.refreshTable(name)


def merge_into(
    df: DataFrame,
    target: str,
    keys: list[str],
    partition_by: list[str] | None = None,
) -> dict:
    """Upsert ``df`` into a stored table on ``keys``.

    The first merge on an absent table creates it (partitioned).  Otherwise
    only the touched partitions are rewritten, through a staging folder, and a
    partition the merge empties is left holding no rows.  Returns counts of
    updated, inserted and rewritten partitions.
    """
    spark = df.sparkSession
    partition_by = list(partition_by or [])
    if not table_exists(spark, target):
        _save(df, target, "errorifexists", partition_by)
        return {"created": True, "inserted": None, "partitions": None}
    schema = stored_schema(df, target, partition_by)
    if lost := {c.lower() for c in schema.fieldNames()} - {c.lower() for c in df.columns}:
        raise SchemaCheckError(f"the batch lacks columns of {target}: {', '.join(sorted(lost))}")
    stored = read_stored(spark, target, schema)
    staging = fresh_dir(spark, "merge-stage")
    replacing = False  # from then on, only the staged copy is sure to be whole
    try:
        # Materialize the batch once: every later step reads it, not its lineage.
        align_to(df, stored).write.mode("overwrite").parquet(staging + "/batch")
        source = spark.read.schema(schema).parquet(staging + "/batch")
        check_merge_cardinality(stored.select(*keys), source.select(*keys), keys)

        if partition_by:
            # Partitions touched: those of the batch and of stored rows with a batch key.
            batch_keys = source.filter(non_null_keys(source, keys)).select(*keys).distinct()
            hit_parts = stored.select(*keys, *partition_by).join(batch_keys, on=keys, how="left_semi")
            touched = touched_partitions(source.select(*partition_by).unionByName(hit_parts.select(*partition_by)), partition_by)
            stored_touched = stored.filter(in_partitions(partition_by, touched))
            rewrite_partitions(merge_rows(stored_touched, source, keys, check=False), target, partition_by, touched)
            return {"created": False, "partitions": len(touched)}
        merged = merge_rows(stored, source, keys, check=False)
        merged.write.mode("overwrite").parquet(staging + "/merged")
        replacing = True
        write_overwrite(spark.read.schema(schema).parquet(staging + "/merged"), target)
        replacing = False
        return {"created": False, "partitions": None}
    finally:
        if not replacing:
            remove_own_dir(spark, staging)


def in_partitions(partition_by: list[str], values: list[tuple]):
    """Filter on partition columns that Spark can prune folders with."""
    if len(partition_by) == 1:
        col = F.col(partition_by[0])
        plain = [v[0] for v in values if v[0] is not None]
        cond = col.isin(plain) if plain else F.lit(False)
        if any(v[0] is None for v in values):
            cond = cond | col.isNull()
        return cond
    return reduce(
        lambda a, b: a | b,
        [reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(partition_by, tv)]) for tv in values],
        F.lit(False),
    )


def write_table(
    df: DataFrame,
    target: str,
    mode: str,
    partition_by: list[str] | None = None,
    merge_keys: list[str] | None = None,
):
    """Write ``df`` to ``target`` with one of the loader's modes."""
    if mode == "overwrite":
        return write_overwrite(df, target, partition_by)
    if mode == "append":
        return write_append(df, target, partition_by)
    if mode in ("error", "errorifexists", "ignore"):
        return write_if_absent(df, target, "ignore" if mode == "ignore" else "errorifexists", partition_by)
    if mode == "merge":
        if not merge_keys:
            raise ValueError("merge needs merge_keys")
        return merge_into(df, target, list(merge_keys), partition_by)
    raise ValueError(f"unknown write mode {mode!r}")
