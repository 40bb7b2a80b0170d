"""Tables kept current load by load, on small made-up rows."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from sluice.jobs.order_tables import load_with_quarantine, sync_lines, with_account_as_of
from sluice.operators.quality import Rule
from sluice.sinks.tables import stored_folder, write_overwrite

VERSION = ["load_id", "line_no"]
ORDERS = "order_id string, v string, load_id bigint, line_no bigint, ingestion_date string"
DAY = ["ingestion_date"]


def fresh(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def landed(spark):
    """Six loads of few orders, among them NULL and empty ids, copies, and different rows on one line."""
    rng = random.Random(8)
    rows = [
        (rng.choice(["a", "b", "c", "d", "", None, f"once {load} {line}"]), rng.choice("xyz"), load, line, f"2026-01-0{(load + 1) // 2}")
        for load in range(1, 7) for line in range(2, 9)
    ]
    rows += rows[::5] + [(r[0], "tie", *r[2:]) for r in rows[::9]]
    return spark.createDataFrame(rows, ORDERS).cache()


def test_bad_rows_wait_in_quarantine(spark):
    schema = "transaction_id string, amount double, load_id bigint, ingestion_date string"
    rows = [
        ("a", 1.0, 1, "x"), ("b", -1.0, 1, "x"), (None, -2.0, 1, "x"), ("c", None, 1, "x"), ("a", 2.0, 2, "y"), ("c", 3.0, 2, "y"), ("c", -3.0, 2, "y"),
        ("d", float("nan"), 2, "y"), ("", 4.0, 2, "y"), ("e", 5.0, 2, "y"), ("e", 5.0, 2, "y"), ("a", -9.0, 3, "y"),
    ]
    df = spark.createDataFrame(rows, schema)
    rules = [Rule(1, "non_null", ("transaction_id",)), Rule(2, "unique", ("transaction_id", "load_id")), Rule(3, "custom", (), "amount >= 0")]
    together, apart = ([fresh(n) for n in ("raw", "orders", "quarantine", "runs")] for _ in range(2))
    load_with_quarantine(df, rules, *together)
    for load in (1, 2, 3, 3):
        load_with_quarantine(df.filter(F.col("load_id") == load), rules, *apart)
    for a, b in zip(together, apart):
        assert spark_rows(spark.table(a)) == spark_rows(spark.table(b).select(*spark.table(a).columns))
    raw, processed, quarantine, runs = map(spark.table, together)
    assert spark_rows(raw.select(*df.columns)) == spark_rows(df)
    assert {r.transaction_id: (str(r.amount), r.load_id) for r in processed.collect()} == {
        "a": ("2.0", 2), "c": ("None", 1), "d": ("nan", 2), "": ("4.0", 2)
    }
    unique, negative = "unique transaction_id,load_id", "custom amount >= 0"
    assert sorted((str(r.transaction_id), r.amount, r.broken_rules) for r in quarantine.collect()) == [
        ("None", -2.0, ["non_null transaction_id", negative]), ("a", -9.0, [negative]), ("b", -1.0, [negative]), ("c", -3.0, [unique, negative]),
        ("c", 3.0, [unique]), ("e", 5.0, [unique]), ("e", 5.0, [unique]),
    ]
    assert sorted((r.load_id, r.merged, r.quarantined) for r in runs.collect()) == [(1, 2, 2), (2, 3, 4), (3, 0, 1)]


def test_new_lines_replace_all_old_ones(spark):
    line = '{"sku":"%s","qty":2,"unit_price":"1.50"}'
    two, one = "[" + line % "s" + "," + line % "t" + "]", "[" + line % "u" + "]"
    rows = [("a", two, 1, 2), ("b", two, 1, 3), ("c", one, 1, 4), (None, two, 1, 5), ("a", one, 2, 2), ("b", "[", 2, 3), (None, one, 2, 4), ("d", one, 2, 5)]
    df = spark.createDataFrame([(*r, "f", f"day {r[2]}") for r in rows], "order_id string, order_lines string, load_id bigint, line_no bigint, source_file string, ingestion_date string")
    lines = fresh("lines")
    for load in (1, 2, 2):
        sync_lines(df.filter(F.col("load_id") == load), lines)
    got = sorted((str(r.order_id), r.load_id, r.sku, str(r.line_total)) for r in spark.table(lines).collect())
    assert got == [("None", 2, "u", "3.00"), ("a", 2, "u", "3.00"), ("c", 1, "u", "3.00"), ("d", 2, "u", "3.00")]


def test_orders_get_their_account_as_it_was(spark):
    rng = random.Random(3)
    at = lambda n: dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=n)
    accounts = spark.createDataFrame(
        [(i, ref, None, None, None, "base", None, True, None, at(0), at(0)) for i, ref in ((1, "CU1"), (2, " cu2\t"), (3, "CU2"))],
        "account_id bigint, customer_ref string, full_name string, email string, country_code string, tier string, credit_limit decimal(12,2), "
        "is_active boolean, signup_source string, created_at timestamp, updated_at timestamp",
    )
    made = [(n, rng.choice([1, 2, 9]), "U", n, rng.randint(1, 40), f"t{n}") for n in range(1, 25)]
    changes = spark.createDataFrame(
        [(n, a, op, seq, at(h), at(h), None, tier, None, None) for n, a, op, seq, h, tier in made],
        "change_id bigint, account_id bigint, op string, change_seq bigint, changed_at timestamp, arrived_at timestamp, email string, tier string, "
        "credit_limit decimal(12,2), is_active boolean",
    )
    refs = {"CU1": 1, "CU2": 2, "CU000000000009": 9, "CU?": None, None: None}
    placed = [(n, rng.choice(list(refs)), rng.choice([None, *range(42)])) for n in range(200)]
    placed += placed[:3]
    orders = spark.createDataFrame([(n, ref, None if h is None else at(h)) for n, ref, h in placed], "n bigint, customer_id string, order_time timestamp")
    want = []
    for n, ref, hour in placed:
        tiers = [] if refs[ref] in (9, None) else [(0, "base")]
        tiers += [(h, tier) for _, a, _, _, h, tier in made if a == refs[ref]]
        held = [tier for h, tier in tiers if hour is not None and h <= hour]
        want.append((n, refs[ref], held[-1] if held else None))
    got = [(r.n, r.account_id, r.tier) for r in with_account_as_of(orders, accounts, changes).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
