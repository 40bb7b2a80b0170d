"""Rename, cast and SQL-expression steps, and their ordered chain.

A step is a ``Step(kind, column, argument)``.  Steps run in order and each
sees the previous step's result, so a step that names a renamed column must
use the new name.  Every step is a projection: none filters rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sluice.errors import SpecError, StepError
from sluice.functions.casting import cast_value, strict

STEP_KINDS = ("rename", "cast", "expr")


@dataclass(frozen=True)
class Step:
    kind: str
    column: str
    argument: str


def _find(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` whose name equals ``name`` ignoring case, if any."""
    lowered = name.lower()
    for c in df.columns:
        if c.lower() == lowered:
            return c
    return None


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` (matched ignoring case) to ``new`` in place.

    A missing column leaves the frame unchanged.  Renaming onto the name of
    another existing column is an error, since it would give two columns of
    one name.
    """
    found = _find(df, old)
    if found is None:
        return df
    clash = _find(df, new)
    if clash is not None and clash != found:
        raise StepError(f"rename {old!r} -> {new!r}: column {clash!r} already exists")
    return df.withColumnRenamed(found, new)


def cast_column(df: DataFrame, column: str, target: str | DataType, strict_mode: bool = False) -> DataFrame:
    """Change ``column``'s type in place; non-converting values become NULL.

    With ``strict_mode`` the first non-NULL value that does not convert fails
    the job instead.
    """
    found = _find(df, column)
    if found is None:
        raise StepError(f"cast: no column {column!r}")
    src_type = df.schema[found].dataType
    converted = cast_value(F.col(found), src_type, target)
    if strict_mode:
        converted = strict(converted, F.col(found), found)
    return df.withColumn(found, converted)


def derive_column(df: DataFrame, column: str, sql: str) -> DataFrame:
    """Add or replace ``column`` with a SQL expression over the row.

    Window functions, generators and scalar subqueries are allowed; a bare
    aggregate is rejected by Spark's analyser.
    """
    return df.withColumn(column, F.expr(sql))


def check_steps(steps: Iterable[Step]) -> list[Step]:
    """Reject unknown step kinds before any data is read."""
    steps = list(steps)
    bad = sorted({s.kind for s in steps if s.kind not in STEP_KINDS})
    if bad:
        raise SpecError(f"unknown transformation kind(s): {', '.join(bad)}")
    return steps


def apply_step(df: DataFrame, step: Step, strict_casts: bool = False) -> DataFrame:
    if step.kind == "rename":
        return rename_column(df, step.column, step.argument)
    if step.kind == "cast":
        return cast_column(df, step.column, step.argument, strict_casts)
    if step.kind == "expr":
        return derive_column(df, step.column, step.argument)
    raise SpecError(f"unknown transformation kind: {step.kind}")


def transform_chain(df: DataFrame, steps: Iterable[Step], strict_casts: bool = False) -> DataFrame:
    """Apply the steps in order; unknown kinds fail before anything runs."""
    out = df
    for step in check_steps(steps):
        out = apply_step(out, step, strict_casts)
    return out


def steps_from_spec(transformations: list | None) -> list[Step]:
    """Steps from a spec's ``transformations`` list.

    Each entry is a one-kind mapping such as ``{"rename": {"a": "b"}}``; every
    pair of the mapping becomes a step, in order.  An entry that mixes kinds is
    rejected.
    """
    out: list[Step] = []
    for entry in transformations or []:
        if not isinstance(entry, dict) or len(entry) != 1:
            raise SpecError(f"a transformation entry must hold exactly one kind: {entry!r}")
        (kind, pairs), = entry.items()
        if not isinstance(pairs, dict):
            raise SpecError(f"transformation {kind!r} needs a mapping, got {pairs!r}")
        for column, argument in pairs.items():
            out.append(Step(str(kind), str(column), str(argument)))
    return out


def steps_from_rows(rows: Iterable) -> list[Step]:
    """Steps from rows with ``entry_no, kind, column_name, argument``, by entry_no."""
    ordered = sorted(rows, key=lambda r: r["entry_no"])
    return [Step(r["kind"], r["column_name"], r["argument"]) for r in ordered]
