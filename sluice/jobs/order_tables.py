"""Tables built from the landed orders and kept current load by load: orders with their account's state, lines, totals, good rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.orders import norm_text
from sluice.functions.timeparse import utc_date
from sluice.jobs.order_steps import ORDERS_DAILY, daily_rules, exploded_lines, spec_rows
from sluice.jobs.order_upkeep import VERSION, same_reference
from sluice.operators.cdc import fold_changes
from sluice.operators.history import latest_rows
from sluice.operators.quality import Rule, broken_rules
from sluice.operators.transforms import Step, check_steps, steps_from_rows, transform_chain
from sluice.operators.versions import account_versions
from sluice.sinks.keyed import distinct_keys, keep_latest, news, replace_keys, same_key, stored_once
from sluice.sinks.tables import replace_matching, replace_table, table_exists, write_overwrite
from sluice.sources.inputs import input_table

DAY = ["ingestion_date"]
GROUP = ["order_date", "currency"]
ACCOUNT_STATE = ["version", "tier", "credit_limit", "is_active"]


def daily_steps(spark: SparkSession, tables_dir: str) -> list[Step]:
    """The steps of the daily orders spec."""
    return check_steps(steps_from_rows(spec_rows(spark, tables_dir, ORDERS_DAILY, "transformations")))


# ----------------------------------------------------------------------------
# Orders with the state of their account


def version_spans(versions: DataFrame) -> DataFrame:
    """Account versions with ``since`` and ``until``, between which each is the latest one that had begun.

    Changes can be numbered in another order than they happened, so a version ends when any later one begins, and
    one that begins after a later one never holds.
    """
    later = Window.partitionBy("account_id").orderBy(F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
    spans = versions.withColumn("since", F.col("valid_from")).withColumn("until", F.min("valid_from").over(later))
    return spans.filter(F.col("since").isNull() | F.col("until").isNull() | (F.col("since") < F.col("until")))


def with_account_as_of(orders: DataFrame, accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """``orders`` with ``account_id`` and the account's state at ``order_time``; every order stays, once."""
    known = fold_changes(accounts, changes).groupBy(same_reference(F.col("customer_ref")).alias("__ref")).agg(F.min("account_id").alias("account_id"))
    spans = version_spans(account_versions(accounts, changes)).select(F.col("account_id").alias("__account"), "since", "until", *ACCOUNT_STATE)
    at = F.col("order_time")
    held = (
        (F.col("account_id") == F.col("__account")) & at.isNotNull()
        & (F.col("since").isNull() | (F.col("since") <= at)) & (F.col("until").isNull() | (at < F.col("until")))
    )
    found = orders.join(known, F.col("customer_id") == F.col("__ref"), "left").join(spans, held, "left")
    return found.select(*[orders[c] for c in orders.columns], "account_id", *ACCOUNT_STATE)


def orders_with_account_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current order with its customer's tier, credit limit and state as they stood when it was placed, stored as a table."""
    landing, accounts, changes = (input_table(spark, tables_dir, t) for t in ("txn_landing", "accounts", "account_changes"))
    orders = transform_chain(latest_rows(landing, "order_id", VERSION), daily_steps(spark, tables_dir)).select(
        "transaction_id", "load_id", "source_file", "line_no", "customer_id", "amount", "order_time"
    )
    name = f"order_accounts_{uuid.uuid4().hex[:8]}"
    replace_table(with_account_as_of(orders, accounts, changes), name)
    return spark.table(name)


# ----------------------------------------------------------------------------
# Bad rows set aside


def load_with_quarantine(rows: DataFrame, rules: list[Rule], raw: str, processed: str, quarantine: str, runs: str) -> None:
    """Store all ``rows`` of one or more loads in ``raw``, those that break a rule in ``quarantine``, and merge the rest into ``processed``.

    ``rows`` have their steps applied.  Rules are judged by row and within a load, so many loads at once give what one after the other
    would.  ``runs`` gets each load's numbers of merged and quarantined rows.  Loading a load again changes nothing.
    """
    with stored_once(broken_rules(rows, rules, ["load_id"]), "judged-rows") as judged:
        loads = judged.select("load_id").distinct()
        bad = F.size("broken_rules") > 0
        replace_matching(judged.drop("broken_rules"), raw, "load_id", loads, DAY)
        replace_matching(judged.filter(bad), quarantine, "load_id", loads, DAY)
        keep_latest(judged.filter(~bad).drop("broken_rules"), processed, "transaction_id", ["load_id"], DAY)
        counts = judged.groupBy("load_id").agg(F.count_if(~bad).alias("merged"), F.count_if(bad).alias("quarantined"))
        replace_matching(counts.withColumn("status", F.lit("completed")), runs, "load_id", loads, [])


def quarantine_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current orders after every drop was loaded without its bad rows, which wait in a table of their own."""
    rows = transform_chain(input_table(spark, tables_dir, "txn_landing"), daily_steps(spark, tables_dir))
    name = f"sluice_{uuid.uuid4().hex[:8]}"
    processed = f"{name}.orders"
    load_with_quarantine(rows, daily_rules(spark, tables_dir), f"{name}.raw_orders", processed, f"{name}.quarantine", f"{name}.runs")
    return spark.table(processed).select(*rows.columns)


# ----------------------------------------------------------------------------
# Order lines and daily totals


def sync_lines(batch: DataFrame, target: str) -> None:
    """Store the lines of the orders in ``batch``, one or more loads, in place of all lines that those orders had.

    Loads come in ascending order.  An order whose latest row has no lines keeps none.
    """
    spark = batch.sparkSession
    with stored_once(latest_rows(batch, "order_id", VERSION), "arrived-orders") as orders:
        lines = exploded_lines(orders, ["order_id", "load_id", "source_file", "line_no", *DAY])
        if table_exists(spark, target):
            replace_keys(lines, target, distinct_keys(orders, ["order_id"]), ["order_id"], DAY)
        else:
            write_overwrite(lines, target, DAY)


def totals_of(orders: DataFrame) -> DataFrame:
    """Orders and the total of their finite amounts per date and currency."""
    finite = F.when(F.abs("amount") < F.lit(float("inf")), F.col("amount"))
    return orders.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("orders"), F.sum(finite).alias("amount_total"))


def refresh_totals(batch: DataFrame, steps: list[Step], orders: str, totals: str) -> None:
    """Bring one or more loads into ``totals``, recomputing only dates and currencies that an order leaves or joins.

    ``orders`` keeps what the totals need of each current order.  It is written last, so a run that was stopped can be repeated.
    """
    spark, key = batch.sparkSession, ["transaction_id"]
    latest = transform_chain(latest_rows(batch, "order_id", VERSION), steps).select(
        *key, *VERSION, *DAY, utc_date(F.col("order_time")).alias("order_date"), norm_text(F.col("currency")).alias("currency"), "amount"
    )
    if not table_exists(spark, orders):
        with stored_once(latest, "new-orders") as new:
            write_overwrite(totals_of(new), totals)
            write_overwrite(new, orders, DAY)
        return
    stored = spark.table(orders)
    with stored_once(news(latest, stored, key[0], VERSION), "new-orders") as new:
        replaced = distinct_keys(new, key)
        left = stored.join(replaced, same_key(key), "left_semi")
        with stored_once(distinct_keys(left.select(*GROUP).unionByName(new.select(*GROUP)), GROUP), "groups") as groups:
            current = stored.join(replaced, same_key(key), "left_anti").unionByName(new.select(*stored.columns))
            fresh = totals_of(current.join(groups, same_key(GROUP), "left_semi"))
            replace_keys(fresh, totals, groups, GROUP, [])
        replace_keys(new, orders, replaced, key, DAY)
