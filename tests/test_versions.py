"""Account versions, net row changes, landing again, and the fixes for odd input, on small rows built here."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sluice.errors import SchemaCheckError
from sluice.functions.orders import ORDER_LINES_SCHEMA, parsed_props, whole_json
from sluice.operators.selection import kth_distinct
from sluice.operators.versions import account_versions, row_changes
from sluice.sinks.maintenance import append_evolved

VALUES = "email string, tier string, credit_limit int, is_active boolean"


def day(n):
    return datetime(2026, 1, n)


def test_every_version_of_an_account(spark):
    accounts = spark.createDataFrame([(1, "a", "gold", 5, True)], f"account_id long, {VALUES}")
    changes = spark.createDataFrame(
        [
            (12, 1, "D", 3, day(3), None, None, None, None), (11, 1, "U", 2, day(2), "b", None, None, None),
            (11, 1, "U", 2, day(2), "b", None, None, None),
            (20, 2, "D", 1, day(1), None, None, None, None), (21, 2, "I", 4, day(4), "n", "silver", None, True),
        ],
        f"change_id long, account_id long, op string, change_seq long, changed_at timestamp, {VALUES}",
    )
    rows = account_versions(accounts, changes).orderBy("account_id", "version").collect()
    assert [(r.account_id, r.version, r.op, r.email, r.tier, r.is_active, r.is_current) for r in rows] == [
        (1, 0, None, "a", "gold", True, False), (1, 1, "U", "b", "gold", True, False), (1, 2, "D", "b", "gold", False, True),
        (2, 1, "I", "n", "silver", True, True),
    ]
    assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:3]] + [None, None]


def test_net_row_changes(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 1)], "id int, v string, n int")
    new = spark.createDataFrame([(1, "a", None), (2, "x", None), (3, "c", 1), (4, "d", 1)], "id int, v string, n int")
    got = sorted(tuple(r) for r in row_changes(old, new, "id").collect())
    assert got == [(2, "update", ["n", "v"], "x", None), (4, "insert", [], "d", 1)]


def test_widening_that_old_files_cannot_follow_is_rejected(spark, tmp_path):
    target = str(tmp_path / "t")
    append_evolved(spark.createDataFrame([(1, 1)], "a long, b int"), target)
    with pytest.raises(SchemaCheckError, match="bigint"):
        append_evolved(spark.createDataFrame([(1.5, 1)], "a double, b int"), target)
    schema = append_evolved(spark.createDataFrame([(2, 2)], "a long, b long"), target)
    assert sorted(map(tuple, spark.read.schema(schema).parquet(target).collect())) == [(1, 1), (2, 2)]


def test_json_of_another_kind_or_with_text_after_it_is_invalid(spark):
    lines = ['[{"sku":"s","qty":1,"unit_price":"2"}]', '{"sku":"s"}', '[{"sku":"s"}] x', '[{"sku"', "", None, "[]"]
    got = spark.createDataFrame([(v,) for v in lines], "j string").select(F.size(whole_json(F.col("j"), ORDER_LINES_SCHEMA)))
    assert [r[0] if r[0] is not None and r[0] > -1 else None for r in got.collect()] == [1, None, None, None, None, None, 0]
    props = ['{"promo":"a","n_items":2}', '{"promo":"a"} x', '{"promo":"a', "[1]", "", None]
    got = spark.createDataFrame([(v,) for v in props], "j string").select(parsed_props(F.col("j")).getField("promo"))
    assert [r[0] for r in got.collect()] == ["a", None, None, None, None, None]


@pytest.mark.parametrize("k", [0, 1, 2500, 4999])
def test_rank_is_found_from_small_slices(spark, k):
    assert kth_distinct(spark.range(0, 10000, 2), "id", k, slice_size=50) == 2 * k
