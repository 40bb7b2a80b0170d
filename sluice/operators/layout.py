"""Row placement: clustering by column values and planning file compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default size of a compacted file.
TARGET_FILE_BYTES = 128 * 1024 * 1024
# A file under this size counts as small.
SMALL_FILE_BYTES = 32 * 1024 * 1024


def repartition_by(df: DataFrame, columns: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-cluster rows so each value of ``columns`` sits in exactly one partition."""
    if partitions:
        return df.repartition(partitions, *columns)
    return df.repartition(*columns)


def planned_files(total_bytes, target_bytes: int = TARGET_FILE_BYTES):
    """Files a partition of ``total_bytes`` needs after compaction: ceil(bytes / target), at least 1."""
    return F.greatest(F.lit(1).cast("bigint"), F.ceil(total_bytes / F.lit(target_bytes)).cast("bigint"))
