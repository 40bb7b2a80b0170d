"""Semantics of the single operators on small rows built here, odd ones included."""

import math

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from sluice.errors import MergeCardinalityError, SpecError, StepError
from sluice.functions.casting import to_double
from sluice.operators.merge import merge_rows, replay_merges
from sluice.operators.quality import Rule, quality_report, schema_report
from sluice.operators.transforms import Step, cast_column, rename_column, transform_chain

KV = "k int, v string"


def _merge(spark, target, source):
    return spark_rows(merge_rows(spark.createDataFrame(target, KV), spark.createDataFrame(source, KV), ["k"]))


@pytest.mark.parametrize(
    "target,source,result",
    [
        ([(1, "a"), (2, "b")], [(2, "x"), (3, "y")], [(1, "a"), (2, "x"), (3, "y")]),
        ([(None, "a")], [(None, "x")], [(None, "a"), (None, "x")]),
        ([(1, "a")], [(1, None)], [(1, None)]),
        ([(1, "a"), (1, "b")], [(1, "x")], [(1, "x"), (1, "x")]),
        ([(1, "a")], [(2, "x"), (2, "y")], [(1, "a"), (2, "x"), (2, "y")]),
        ([(1, "a")], [], [(1, "a")]),
    ],
)
def test_merge_cases(spark, target, source, result):
    assert _merge(spark, target, source) == spark_rows(spark.createDataFrame(result, KV))


def test_merge_rejects_two_rows_for_one_stored_row(spark):
    with pytest.raises(MergeCardinalityError):
        _merge(spark, [(1, "a")], [(1, "x"), (1, "y")])


def test_replay_equals_merges_one_load_at_a_time(spark):
    schema = "k int, v string, load bigint"
    batches = [
        (1, "a", 1), (2, "b", 1), (2, "b2", 1), (None, "n", 1),
        (2, "c", 2), (3, "d", 2),
        (3, "e", 3), (3, "f", 3),  # repeated matched key: load 3 is rejected
        (1, "g", 4), (None, "m", 4), (4, "h", 4), (4, "i", 4),
    ]
    df = spark.createDataFrame(batches, schema)
    table, outcome, rejected = replay_merges(None, df, ["k"], "load")
    assert rejected == {3}
    state = None
    for load in (1, 2, 4):
        b = df.filter(F.col("load") == load)
        state = b if state is None else merge_rows(state, b, ["k"])
    assert spark_rows(table) == spark_rows(state)
    counts = {r["load"]: (r["updated"], r["inserted"], r["target_before"]) for r in outcome.collect()}
    assert counts[2] == (2, 1, 4) and counts[3] == (0, 0, 5) and counts[4] == (1, 3, 5)


CHECK_ROWS = [(1, 5.0), (1, -1.0), (1, None), (None, 2.0), (None, float("nan"))]


@pytest.mark.parametrize(
    "rule,violations",
    [
        (Rule(1, "non_null", ("id",)), 2),
        (Rule(1, "non_null", ("amount",)), 1),
        (Rule(1, "unique", ("id",)), 2),
        (Rule(1, "custom", (), "amount > 0"), 1),
    ],
)
def test_rule_counts(spark, rule, violations):
    df = spark.createDataFrame(CHECK_ROWS, "id int, amount double")
    assert quality_report(df, [rule]).collect()[0]["violations"] == violations
    assert quality_report(df.limit(0), [rule]).collect()[0]["violations"] == 0


def test_unique_key_named_count(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "count int")
    assert quality_report(df, [Rule(1, "unique", ("count",))]).collect()[0]["violations"] == 1


def test_unknown_rule_kind_is_rejected_before_reading(spark):
    with pytest.raises(SpecError):
        quality_report(spark.range(1), [Rule(1, "not_null", ("id",))])


def test_schema_check_is_exact(spark):
    df = spark.createDataFrame([(1, 2.0)], "a int, b double")
    rep = {c: ok for c, _, _, ok in schema_report(df, [("a", "bigint"), ("b", "double"), ("B", "double"), ("c", "string")])}
    assert rep == {"a": False, "b": True, "B": False, "c": False}


def test_number_rule(spark):
    values = [" 7 ", "1e3", "-0.00", "NaN", "infinity", "-Infinity", "", "N/A", "1,250.00", "$19.99", "12.5.1", "inf", "1d", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(to_double(F.col("s"))).collect()]
    assert got[0] == 7.0 and got[1] == 1000.0 and str(got[2]) == "-0.0" and math.isnan(got[3])
    assert got[4] == float("inf") and got[5] == float("-inf")
    assert got[6:] == [None] * 8


def test_strict_cast_fails(spark):
    df = spark.createDataFrame([("1",), ("x",)], "a string")
    with pytest.raises(Exception):
        cast_column(df, "a", "int", strict_mode=True).collect()
    assert [r[0] for r in cast_column(df, "a", "int").collect()] == [1, None]


def test_rename_rules(spark):
    df = spark.createDataFrame([(1, 2)], "order_id int, b int")
    assert rename_column(df, "ORDER_ID", "transaction_id").columns == ["transaction_id", "b"]
    assert rename_column(df, "missing", "x").columns == ["order_id", "b"]
    with pytest.raises(StepError):
        rename_column(df, "order_id", "b")


def test_chain_uses_renamed_names_and_rejects_unknown_kinds(spark):
    df = spark.createDataFrame([("1",)], "amt string")
    out = transform_chain(df, [Step("rename", "amt", "amount"), Step("cast", "amount", "double")])
    assert out.collect()[0]["amount"] == 1.0
    with pytest.raises(SpecError):
        transform_chain(df, [Step("trim", "amt", "both")])
