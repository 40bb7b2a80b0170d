"""Column casts that stay inside Spark's generated code.

``to_double`` is the number rule the loader applies to text amounts: after
trimming white space, a value converts when it is an optional sign, digits
with at most one decimal point and an optional exponent, or NaN / Infinity in
any case.  Everything else becomes NULL (lenient) or fails the job (strict).
Spark's own string-to-double cast is wider (it takes ``1d``, ``0x1p3``,
``inf``), so the grammar is checked first with a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Number text accepted by the cast: sign, digits with one optional point, exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
NAN_PATTERN = r"^(?i)[+-]?nan$"
POS_INF_PATTERN = r"^(?i)[+]?infinity$"
NEG_INF_PATTERN = r"^(?i)-infinity$"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def to_double(c: Column) -> Column:
    """Text to double under the loader's number rule; NULL when it does not convert."""
    t = trim_space(c.cast(StringType()))
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast(DoubleType()))
        .when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(t.rlike(POS_INF_PATTERN), F.lit(float("inf")))
        .when(t.rlike(NEG_INF_PATTERN), F.lit(float("-inf")))
        .otherwise(F.lit(None).cast(DoubleType()))
    )


def cast_value(c: Column, source_type: DataType, target: DataType | str) -> Column:
    """Lenient cast of one column: NULL for values that do not convert."""
    target_type = DataType.fromDDL(target) if isinstance(target, str) else target
    if isinstance(source_type, StringType) and isinstance(target_type, (DoubleType, FloatType)):
        out = to_double(c)
        return out if isinstance(target_type, DoubleType) else out.cast(target_type)
    if isinstance(target_type, StringType):
        return c.cast(target_type)
    if isinstance(source_type, StringType):
        return trim_space(c).try_cast(target_type)
    return c.try_cast(target_type)


def strict(converted: Column, original: Column, label: str) -> Column:
    """Fail the job on the first non-NULL value that did not convert."""
    return F.when(
        original.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cast failed for {label}: "), original.cast(StringType()))),
    ).otherwise(converted)
