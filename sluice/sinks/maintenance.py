"""Table upkeep: compaction of small files and appends that evolve the schema.

Compaction works from the table's file listing (paths and sizes only): per
partition folder it plans ``ceil(bytes / target)`` files and rewrites only
folders holding more than that.  The chosen folders are copied to a staging
folder, spread over the planned number of files per folder, and written back
with dynamic partition overwrite, so Spark's commit replaces each folder's
files at once and other folders are never touched.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StructType,
)

from sluice.errors import SchemaCheckError
from sluice.operators.evolve import conform, evolved_schema
from sluice.operators.layout import TARGET_FILE_BYTES
from sluice.sinks.tables import in_partitions, replace_partitions, table_exists, write_append
from sluice.workspace import fresh_dir, list_files, remove_own_dir


def _unescape(v: str) -> str:
    out, i = [], 0
    while i < len(v):
        if v[i] == "%" and i + 2 < len(v) + 1 and all(c in "0123456789ABCDEFabcdef" for c in v[i + 1:i + 3]):
            out.append(chr(int(v[i + 1:i + 3], 16)))
            i += 3
        else:
            out.append(v[i])
            i += 1
    return "".join(out)


def partition_listing(spark: SparkSession, path: str, partition_by: list[str]) -> dict[tuple, dict[str, int]]:
    """Name and size of each data file by partition value tuple, from the folder listing."""
    out: dict[tuple, dict[str, int]] = defaultdict(dict)
    root = path.rstrip("/")
    for file_path, size in list_files(spark, path):
        rel = file_path.split(root.split(":", 1)[-1], 1)[-1].strip("/")
        parts = {}
        for seg in rel.split("/")[:-1]:
            if "=" in seg:
                k, v = seg.split("=", 1)
                parts[k] = None if v == "__HIVE_DEFAULT_PARTITION__" else _unescape(v)
        out[tuple(parts.get(c) for c in partition_by)][rel] = size
    return dict(out)


def partition_files(spark: SparkSession, path: str, partition_by: list[str]) -> dict[tuple, list[int]]:
    """File sizes per partition value tuple, from the folder listing."""
    return {part: list(files.values()) for part, files in partition_listing(spark, path, partition_by).items()}


def compaction_plan(spark: SparkSession, path: str, partition_by: list[str], target_bytes: int = TARGET_FILE_BYTES):
    """``{partition: (files_now, bytes, planned_files)}`` for every partition folder."""
    plan = {}
    for part, sizes in partition_files(spark, path, partition_by).items():
        total = sum(sizes)
        plan[part] = (len(sizes), total, max(1, math.ceil(total / target_bytes)))
    return plan


def compact_table(
    spark: SparkSession, path: str, schema: StructType, partition_by: list[str], target_bytes: int = TARGET_FILE_BYTES
) -> dict:
    """Rewrite partitions holding more files than planned; returns the plan used."""
    plan = compaction_plan(spark, path, partition_by, target_bytes)
    todo = {p: v for p, v in plan.items() if v[0] > v[2]}
    if not todo:
        return {"plan": plan, "rewritten": []}
    table = spark.read.schema(schema).parquet(path)
    chosen = table.filter(in_partitions(partition_by, list(todo)))
    # File-group id: partition plus a bucket below that partition's planned file count.
    sizes = ", ".join(["`__planned` int", *(f"`__{c}` string" for c in partition_by)])
    planned = spark.createDataFrame([(n, *part) for part, (_, _, n) in todo.items()], sizes)
    same = reduce(Column.__and__, [F.col(c).cast("string").eqNullSafe(F.col(f"__{c}")) for c in partition_by], F.lit(True))
    chosen = chosen.join(F.broadcast(planned), same)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in schema.fieldNames()]), "__planned")
    groups = sum(v[2] for v in todo.values())
    spread = chosen.withColumn("__bucket", bucket).repartition(groups, *partition_by, "__bucket").select(*schema.fieldNames())
    staging = fresh_dir(spark, "compact-stage")
    replacing = False  # from then on, only the staged copy is sure to be whole
    try:
        spread.write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
        staged = spark.read.schema(schema).parquet(staging)
        replacing = True
        # Keep the staged layout: one task per staged file writes it back as one file.
        replace_partitions(staged, path, partition_by)
        replacing = False
    finally:
        if not replacing:
            remove_own_dir(spark, staging)
    return {"plan": plan, "rewritten": sorted(todo, key=repr)}


def compaction_report(
    spark: SparkSession, path: str, schema: StructType, partition_by: list[str], target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table and compare the listings of its files just before and just after, one row for each partition.

    ``rewritten`` tells whether any file of the partition was replaced; ``rows`` counts what the files hold afterwards.
    """
    before = partition_listing(spark, path, partition_by)
    compact_table(spark, path, schema, partition_by, target_bytes)
    after = partition_listing(spark, path, partition_by)
    listed = [
        (*part, len(old), sum(old.values()), len(new := after.get(part, {})), sum(new.values()), old.keys() != new.keys())
        for part, old in before.items()
    ]
    sizes = ["files_before", "bytes_before", "files_after", "bytes_after"]
    shape = ", ".join([f"`{c}` string" for c in partition_by] + [f"{c} bigint" for c in sizes] + ["rewritten boolean"])
    keys = [F.col(c).cast("string").alias(f"__{c}") for c in partition_by]
    counts = spark.read.schema(schema).parquet(path).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    files = spark.createDataFrame(listed, shape)
    same = reduce(Column.__and__, [files[c].eqNullSafe(counts[f"__{c}"]) for c in partition_by])
    rows = F.coalesce("rows", F.lit(0)).alias("rows")
    return files.join(counts, same, "left").select(*partition_by, *sizes, rows, "rewritten")


def _reads_as(stored: DataType, wider: DataType) -> bool:
    """Whether Parquet files that hold the first type can be read as the second."""
    if isinstance(stored, DecimalType) and isinstance(wider, DecimalType):
        return wider.precision - stored.precision >= wider.scale - stored.scale >= 0
    if isinstance(stored, (ByteType, ShortType, IntegerType)):
        return isinstance(wider, (ByteType, ShortType, IntegerType, LongType, DoubleType))
    return stored == wider or isinstance(stored, FloatType) and isinstance(wider, DoubleType)


def append_evolved(df: DataFrame, path: str, partition_by: list[str] | None = None, stored_schema: StructType | None = None) -> StructType:
    """Append a batch that may add or lack columns; returns the table's evolved schema.

    The stored schema comes from ``stored_schema`` or the files' merged
    footers.  Old rows read new columns as NULL; a batch lacking a stored
    column stores NULL there.  A batch that would widen a stored column to a
    type its files cannot be read as is rejected.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        stored = stored_schema or spark.read.option("mergeSchema", "true").parquet(path).schema
        schema = evolved_schema(stored, df.schema)
        for f in stored.fields:
            if not _reads_as(f.dataType, wider := schema[f.name].dataType):
                raise SchemaCheckError(f"{path} stores {f.name} as {f.dataType.simpleString()}, unreadable as {wider.simpleString()}")
    else:
        schema = df.schema
    write_append(conform(df, schema), path, partition_by)
    return schema
