"""Schema evolution: unions and appends where a batch brings or lacks columns.

Columns are matched by name.  The result keeps the stored columns in their
order, then the batch's new columns in the batch's order; a column missing on
one side is NULL there.  A common column whose types differ is widened when
both are numeric, and rejected otherwise, before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StructType,
)

from sluice.errors import SchemaCheckError

_NUMERIC_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4, FloatType: 6, DoubleType: 7}


def _wider(a: DataType, b: DataType) -> DataType:
    if a == b:
        return a
    ra, rb = _NUMERIC_RANK.get(type(a)), _NUMERIC_RANK.get(type(b))
    if ra and rb:
        return a if ra >= rb else b
    if isinstance(a, DecimalType) and isinstance(b, DecimalType):
        scale = max(a.scale, b.scale)
        digits = max(a.precision - a.scale, b.precision - b.scale)
        return DecimalType(min(38, digits + scale), scale)
    raise SchemaCheckError(f"incompatible column types {a.simpleString()} and {b.simpleString()}")


def evolved_schema(stored: StructType, batch: StructType) -> StructType:
    """Stored columns (types widened where needed), then the batch's new columns."""
    bfields = {f.name: f for f in batch.fields}
    out = []
    for f in stored.fields:
        if f.name in bfields:
            out.append(f.__class__(f.name, _wider(f.dataType, bfields[f.name].dataType), True))
        else:
            out.append(f.__class__(f.name, f.dataType, True))
    names = {f.name for f in stored.fields}
    out += [f.__class__(f.name, f.dataType, True) for f in batch.fields if f.name not in names]
    return StructType(out)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with exactly ``schema``'s columns: casts, and NULL for absent ones."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def union_evolved(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored rows then batch rows, by name, duplicates kept; the batch alone without a stored table."""
    if stored is None:
        return batch
    schema = evolved_schema(stored.schema, batch.schema)
    return conform(stored, schema).unionByName(conform(batch, schema))
