"""Schema check and quality rules, with one report and an all-or-nothing gate.

Rules are ``Rule(entry_no, kind, columns, condition)`` with kind ``non_null``,
``unique`` or ``custom``.  A report row is ``(entry_no, rule, subject,
violations, passed)``.  Every ``non_null`` and ``custom`` rule of a spec is
computed in one aggregate over one scan; each ``unique`` rule adds one
grouped count, which Spark pre-aggregates per partition before shuffling, so
a key that holds a third of the rows costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sluice.errors import QualityGateError, SchemaCheckError, SpecError

RULE_KINDS = ("non_null", "unique", "custom")
# Order in which the kinds of one spec entry run.
_KIND_ORDER = {k: i for i, k in enumerate(RULE_KINDS)}

REPORT_SCHEMA = StructType(
    [
        StructField("entry_no", IntegerType()),
        StructField("rule", StringType()),
        StructField("subject", StringType()),
        StructField("violations", LongType()),
        StructField("passed", BooleanType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    entry_no: int
    kind: str
    columns: tuple[str, ...] = field(default_factory=tuple)
    condition: str | None = None

    @property
    def subject(self) -> str:
        if self.kind == "custom":
            return self.condition or ""
        return ",".join(self.columns)


def check_rules(rules: Iterable[Rule]) -> list[Rule]:
    """Reject unknown rule kinds before any data is read; return rules in run order."""
    rules = list(rules)
    bad = sorted({r.kind for r in rules if r.kind not in RULE_KINDS})
    if bad:
        raise SpecError(f"unknown validation kind(s): {', '.join(bad)}")
    return sorted(rules, key=lambda r: (r.entry_no, _KIND_ORDER[r.kind]))


def rules_from_spec(validations: list | None) -> list[Rule]:
    """Rules from a spec's ``validations`` list; one entry may hold several kinds."""
    out: list[Rule] = []
    for i, entry in enumerate(validations or [], start=1):
        if not isinstance(entry, dict):
            raise SpecError(f"a validation entry must be a mapping: {entry!r}")
        for kind, arg in entry.items():
            if kind == "custom":
                out.append(Rule(i, kind, (), str(arg)))
            elif isinstance(arg, (list, tuple)):
                out.append(Rule(i, str(kind), tuple(str(a) for a in arg)))
            else:
                out.append(Rule(i, str(kind), (str(arg),)))
    return out


def rules_from_rows(rows: Iterable) -> list[Rule]:
    """Rules from rows with ``entry_no, kind, argument, columns``."""
    out = []
    for r in rows:
        if r["kind"] == "custom":
            out.append(Rule(int(r["entry_no"]), r["kind"], (), r["argument"]))
        else:
            out.append(Rule(int(r["entry_no"]), r["kind"], tuple(r["columns"] or ())))
    return out


# ----------------------------------------------------------------------------
# Schema check


def _parse_type(text: str) -> DataType | None:
    t = text.strip()
    # Also accept a type's Python text such as ``DoubleType()``.
    if t.endswith("()") and t[:-2].endswith("Type"):
        t = t[:-6]
    try:
        return DataType.fromDDL(t)
    except Exception:
        return None


def _same_type(a: DataType, b: DataType) -> bool:
    return a.simpleString() == b.simpleString()


def schema_report(df: DataFrame, expected: list[tuple[str, str]]) -> list[tuple[str, str, str | None, bool]]:
    """Compare top-level columns with expected types; reads no rows.

    Names match case-sensitively; order, nullability and extra columns are
    ignored; no widening is allowed.  Returns ``(column, expected, actual,
    passed)`` per expectation.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for column, expected_type in expected:
        actual = fields.get(column)
        want = _parse_type(expected_type)
        passed = actual is not None and want is not None and _same_type(actual, want)
        out.append((column, expected_type, actual.simpleString() if actual is not None else None, passed))
    return out


def check_schema(df: DataFrame, expected: list[tuple[str, str]]) -> None:
    """Raise when a listed column is missing or has another type."""
    bad = [r for r in schema_report(df, expected) if not r[3]]
    if bad:
        detail = "; ".join(f"{c}: expected {e}, found {a}" for c, e, a, _ in bad)
        raise SchemaCheckError(f"schema check failed: {detail}")


# ----------------------------------------------------------------------------
# Rules


def _unique_violations(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Distinct key values held by two or more rows (NULL keys compare equal)."""
    alias = "__rows_per_key"
    keyed = df.groupBy(*[F.col(c) for c in columns]).agg(F.count(F.lit(1)).alias(alias))
    return keyed.filter(F.col(alias) > 1)


def quality_report(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """One report row per rule and subject, in run order.

    ``non_null`` has one row per column; NaN and empty text are not NULL.
    ``unique`` counts keys, not surplus rows.  ``custom`` counts rows whose
    condition is FALSE; a NULL outcome passes.  Empty input gives 0.
    """
    spark = df.sparkSession
    rules = check_rules(rules)
    flat: list[tuple[int, str, str, object]] = []
    for r in rules:
        if r.kind == "non_null":
            for c in r.columns:
                flat.append((r.entry_no, r.kind, c, c))
        else:
            flat.append((r.entry_no, r.kind, r.subject, r))
    if not flat:
        return spark.createDataFrame([], REPORT_SCHEMA)

    # All non_null and custom rules: one projection, one aggregate, one scan.
    scan_rules = [(i, f) for i, f in enumerate(flat) if f[1] in ("non_null", "custom")]
    parts: list[DataFrame] = []
    if scan_rules:
        projected = df.select(
            *[
                (F.col(f[3]).isNull() if f[1] == "non_null" else ~F.expr(f[3].condition)).alias(f"_r{i}")
                for i, f in scan_rules
            ]
        )
        counts = projected.agg(
            *[F.coalesce(F.count_if(F.col(f"_r{i}")), F.lit(0)).cast("bigint").alias(f"_r{i}") for i, _ in scan_rules]
        )
        stack = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(i).alias("pos"),
                            F.lit(f[0]).cast("int").alias("entry_no"),
                            F.lit(f[1]).alias("rule"),
                            F.lit(f[2]).alias("subject"),
                            F.col(f"_r{i}").alias("violations"),
                        )
                        for i, f in scan_rules
                    ]
                )
            ).alias("s")
        ).select("s.*")
        parts.append(stack)
    for i, f in enumerate(flat):
        if f[1] == "unique":
            n = _unique_violations(df, f[3].columns).agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
            parts.append(
                n.select(
                    F.lit(i).alias("pos"),
                    F.lit(f[0]).cast("int").alias("entry_no"),
                    F.lit("unique").alias("rule"),
                    F.lit(f[2]).alias("subject"),
                    "violations",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "pos", "entry_no", "rule", "subject", "violations", (F.col("violations") == 0).alias("passed")
    )


def report_rows(df: DataFrame, rules: Iterable[Rule]) -> list:
    """The report as a small list of rows, in run order."""
    rep = quality_report(df, rules)
    rows = rep.collect()
    return sorted(rows, key=lambda r: r["pos"])


def quality_gate(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Run every rule; raise naming the first failure in run order.

    Returns the report (``entry_no, rule, subject, violations, passed``) as a
    small local DataFrame when every rule passes.  On failure the raised
    :class:`QualityGateError` carries the same report.
    """
    spark = df.sparkSession
    rows = report_rows(df, rules)
    report = spark.createDataFrame(
        [(r["entry_no"], r["rule"], r["subject"], r["violations"], r["passed"]) for r in rows], REPORT_SCHEMA
    )
    failed = [r for r in rows if not r["passed"]]
    if failed:
        f = failed[0]
        raise QualityGateError(
            f"quality rule failed: entry {f['entry_no']} {f['rule']} [{f['subject']}] with {f['violations']} violation(s)",
            report,
        )
    return report


def violation_rows(df: DataFrame, rules: Iterable[Rule], keep: list[str]) -> DataFrame:
    """The input rows breaking each rule, with ``rule, subject`` and ``keep`` columns.

    For ``unique`` every row whose key is shared is returned; the repeated
    keys are found with a pre-aggregated count and joined back, so no group is
    gathered in one task.
    """
    spark = df.sparkSession
    parts = []
    for r in check_rules(rules):
        if r.kind == "non_null":
            for c in r.columns:
                parts.append(
                    df.filter(F.col(c).isNull()).select(F.lit("non_null").alias("rule"), F.lit(c).alias("subject"), *keep)
                )
        elif r.kind == "custom":
            flagged = df.withColumn("__ok", F.expr(r.condition))
            parts.append(
                flagged.filter(F.col("__ok") == F.lit(False)).select(
                    F.lit("custom").alias("rule"), F.lit(r.subject).alias("subject"), *keep
                )
            )
        else:
            cols = list(r.columns)
            dups = _unique_violations(df, r.columns).select(*cols)
            cond = [df[c].eqNullSafe(dups[c]) for c in cols]
            hit = df.join(dups, on=cond, how="left_semi")
            parts.append(hit.select(F.lit("unique").alias("rule"), F.lit(r.subject).alias("subject"), *keep))
    if not parts:
        schema = StructType(
            [StructField("rule", StringType()), StructField("subject", StringType())]
            + [df.schema[c] for c in keep]
        )
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def broken_rules(df: DataFrame, rules: Iterable[Rule], within: list[str]) -> DataFrame:
    """``df`` with ``broken_rules``: for each row, the rules that it breaks, as kind and subject; empty for a good row.

    A ``unique`` rule holds among rows that agree in the columns ``within``.
    """
    out, broken = df, []
    for i, r in enumerate(check_rules(rules)):
        if r.kind == "non_null":
            broken += [F.when(F.col(c).isNull(), F.lit(f"non_null {c}")) for c in r.columns]
            continue
        if r.kind == "custom":
            bad = ~F.expr(r.condition)
        else:
            keys = list(dict.fromkeys([*within, *r.columns]))
            names = {k: f"__{i}_{n}" for n, k in enumerate(keys)}
            repeated = _unique_violations(df, tuple(keys)).select(*[F.col(k).alias(n) for k, n in names.items()], F.lit(True).alias(f"__{i}"))
            out = out.join(repeated, [F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()], "left")
            bad = F.col(f"__{i}")
        broken.append(F.when(bad, F.lit(f"{r.kind} {r.subject}")))
    found = F.array_compact(F.array(*broken)) if broken else F.array()
    return out.select(*df.columns, found.cast("array<string>").alias("broken_rules"))
