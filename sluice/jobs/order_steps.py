"""Expression, cast, rename and quality-rule jobs over the landed order rows.

Each job reads ``txn_landing`` (order rows as landed from CSV, every field
text) from a folder of tables and returns a DataFrame; nothing is collected
except rule reports and spec rows, which are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.errors import SpecError
from sluice.functions.casting import to_double
from sluice.functions.orders import ORDER_LINES_SCHEMA, norm_text, parsed_props, whole_json
from sluice.functions.timeparse import parse_order_time, parse_time_basic, utc_date, utc_month_start
from sluice.operators import quality as Q
from sluice.operators.transforms import check_steps, cast_column, derive_column, rename_column, steps_from_rows, transform_chain
from sluice.plans.pipeline import TableStore, run_spec
from sluice.plans.spec import LoadSpec, Zone
from sluice.sources.inputs import input_table
from sluice.workspace import fresh_dir

ID_COLS = ["order_id", "load_id", "line_no"]
ORDERS_DAILY = "configs/orders_daily.yml"


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return input_table(spark, tables_dir, "txn_landing")


# ----------------------------------------------------------------------------
# Expression steps


def expr_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed upper-case codes, note length and first line, trailing zip digits."""
    t = _landing(spark, tables_dir)
    zip_digits = F.regexp_extract(F.col("ship_to"), r"([0-9]+)\z", 1)
    return t.select(
        *ID_COLS,
        norm_text(F.col("currency")).alias("currency_norm"),
        norm_text(F.col("status")).alias("status_norm"),
        norm_text(F.col("customer_id")).alias("customer_key"),
        F.char_length("note").cast("int").alias("note_chars"),
        F.trim(F.substring_index(F.col("note"), "\n", 1)).alias("note_first_line"),
        F.when(zip_digits != F.lit(""), zip_digits).alias("ship_zip"),
    )


def with_order_times(t: DataFrame) -> DataFrame:
    ts = parse_order_time(F.col("order_ts"))
    load_date = F.to_date(F.try_to_timestamp(F.col("ingestion_date"), F.lit("yyyy-MM-dd")))
    return (
        t.withColumn("order_time", ts)
        .withColumn("order_date", utc_date(F.col("order_time")))
        .withColumn("order_month", utc_month_start(F.col("order_time")))
        .withColumn("load_date", load_date)
        .withColumn("days_late", F.datediff(F.col("load_date"), F.col("order_date")).cast("int"))
    )


def expr_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order time from four text formats, its date and month, and days of lateness."""
    t = with_order_times(_landing(spark, tables_dir))
    return t.select(*ID_COLS, "order_time", "order_date", "order_month", "load_date", "days_late")


def expr_math(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute value, rounding, buckets, remainders and NULL-safe division of amounts."""
    t = _landing(spark, tables_dir)
    a = to_double(F.col("amount"))
    t = t.withColumn("amount_d", a).withColumn("abs_amount", F.abs("amount_d"))
    q = F.col("abs_amount") / F.lit(50.0)
    bucket = F.when(F.isnan("abs_amount") | (q >= F.lit(2.0**63)), F.lit(None)).otherwise(F.floor(q)).cast("bigint")
    n_items = parsed_props(F.col("props")).getField("n_items")
    return t.select(
        *ID_COLS,
        "amount_d",
        "abs_amount",
        F.round("amount_d", 1).alias("amount_1dp"),
        bucket.alias("bucket"),
        F.pmod(F.col("line_no"), F.lit(7)).cast("bigint").alias("line_mod"),
        F.when(n_items != F.lit(0), F.try_divide(F.col("amount_d"), n_items.cast("double"))).alias("per_item"),
    )


def expr_conditional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order state, refund flag, default currency and small-amount flag."""
    t = _landing(spark, tables_dir)
    s = norm_text(F.col("status"))
    a = to_double(F.col("amount"))
    cur = norm_text(F.col("currency"))
    t = t.withColumn("__s", s).withColumn("__a", a)
    s, a = F.col("__s"), F.col("__a")
    state = (
        F.when(s.isin("NEW", "PAID"), "open")
        .when(s == "SHIPPED", "done")
        .when(s.isin("CANCELLED", "REFUNDED"), "void")
        .otherwise("unknown")
    )
    refund = F.when(F.coalesce(a < 0, F.lit(False)) | F.coalesce(s == "REFUNDED", F.lit(False)), True).when(
        a.isNotNull(), False
    )
    return t.select(
        *ID_COLS,
        state.alias("state"),
        refund.alias("is_refund"),
        F.when(cur.isNull() | (cur == ""), F.lit("USD")).otherwise(cur).alias("currency_or_default"),
        a.between(0, 10).alias("small"),
    )


def exploded_lines(orders: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and typed fields of each element of the orders' JSON arrays of lines."""
    lines = whole_json(F.col("order_lines"), ORDER_LINES_SCHEMA)
    exploded = orders.select(*keep, F.posexplode(lines).alias("pos", "line"))
    price = F.col("line.unit_price").try_cast("decimal(12,2)")
    return exploded.select(
        *keep,
        F.col("pos").cast("int"),
        F.col("line.sku").alias("sku"),
        F.col("line.qty").cast("int").alias("qty"),
        price.alias("unit_price"),
        (F.col("line.qty").cast("decimal(10,0)") * price).cast("decimal(23,2)").alias("line_total"),
    )


def expr_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each row's JSON array of order lines."""
    return exploded_lines(_landing(spark, tables_dir), ID_COLS)


def expr_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of the props JSON, nested ones included, and its compact form."""
    t = _landing(spark, tables_dir).withColumn("__p", parsed_props(F.col("props")))
    p = F.col("__p")
    return t.select(
        *ID_COLS,
        p.getField("promo").alias("promo"),
        p.getField("n_items").alias("n_items"),
        p.getField("gift").alias("gift"),
        p.getField("ship").getField("method").alias("ship_method"),
        p.getField("ship").getField("days").alias("ship_days"),
        F.size(p.getField("tags")).alias("tag_count"),
        F.to_json(p).alias("props_norm"),
    ).withColumn("tag_count", F.when(F.col("tag_count") >= 0, F.col("tag_count")).cast("int"))


def expr_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous status, version rank and running count per order, by load and line."""
    t = _landing(spark, tables_dir).select(*ID_COLS, "status", "amount")
    w = Window.partitionBy("order_id").orderBy("load_id", "line_no")
    tie = Window.partitionBy("order_id", "load_id", "line_no").orderBy("__rn")
    return (
        t.withColumn("__rn", F.row_number().over(w))
        .withColumn("__lag", F.lag("status", 1).over(w))
        .withColumn("prev_status", F.first("__lag").over(tie))
        .withColumn("version", F.rank().over(w).cast("int"))
        .withColumn("seen", F.count(F.lit(1)).over(w).cast("bigint"))
        .select("order_id", "load_id", "line_no", "status", "amount", "prev_status", "version", "seen")
    )


# ----------------------------------------------------------------------------
# Single steps


def rename_order_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_id renamed to transaction_id in place."""
    return rename_column(_landing(spark, tables_dir), "order_id", "transaction_id")


def cast_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """amount cast to double in place; text that is not a number becomes NULL."""
    return cast_column(_landing(spark, tables_dir), "amount", "double")


def cast_amount_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`cast_amount`, failing on the first value that does not convert."""
    return cast_column(_landing(spark, tables_dir), "amount", "double", strict_mode=True)


def derive_customer_and_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customer_id trimmed and upper-cased; order_time parsed from ISO or slash text."""
    t = derive_column(_landing(spark, tables_dir), "customer_id", "upper(btrim(customer_id, ' \\t\\n\\u000B\\u000C\\r'))")
    return t.withColumn("order_time", parse_time_basic(F.col("order_ts")))


# ----------------------------------------------------------------------------
# Spec-driven steps and rules


def spec_rows(spark: SparkSession, tables_dir: str, spec_path: str, section: str) -> list:
    """Entries of one section of one spec; a small table, read to the driver."""
    e = input_table(spark, tables_dir, "spec_entries")
    return (
        e.filter((F.col("spec_path") == spec_path) & (F.col("section") == section))
        .dropDuplicates()
        .orderBy("entry_no")
        .collect()
    )


def spec_chain(spark: SparkSession, tables_dir: str, spec_path: str) -> DataFrame:
    """The spec's transformation steps applied to the landed orders, in order."""
    steps = steps_from_rows(spec_rows(spark, tables_dir, spec_path, "transformations"))
    check_steps(steps)
    return transform_chain(_landing(spark, tables_dir), steps)


def transform_chain_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily orders spec's rename, cast and expression steps over the landed orders."""
    return spec_chain(spark, tables_dir, ORDERS_DAILY)


def check_schema_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every expected-schema entry of every spec against the landed orders' schema."""
    landing = _landing(spark, tables_dir)
    e = input_table(spark, tables_dir, "spec_entries")
    rows = e.filter(F.col("section") == "schema").dropDuplicates().orderBy("spec_path", "entry_no").collect()
    out = []
    for r in rows:
        col, want, actual, ok = Q.schema_report(landing, [(r["column_name"], r["argument"])])[0]
        out.append((r["spec_path"], col, want, actual, ok))
    return spark.createDataFrame(
        out, "spec_path string, column_name string, expected_type string, actual_type string, passed boolean"
    )


def _report(df: DataFrame) -> DataFrame:
    return df.select("rule", "subject", "violations", "passed")


def check_non_null_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of order_id, customer_id, amount and note."""
    rule = Q.Rule(1, "non_null", ("order_id", "customer_id", "amount", "note"))
    return _report(Q.quality_report(_landing(spark, tables_dir), [rule]))


def check_unique_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated (order_id, load_id) keys."""
    rule = Q.Rule(1, "unique", ("order_id", "load_id"))
    return _report(Q.quality_report(_landing(spark, tables_dir), [rule]))


def check_predicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where ``amount >= 0`` is false after the amount cast."""
    t = cast_column(_landing(spark, tables_dir), "amount", "double")
    return _report(Q.quality_report(t, [Q.Rule(1, "custom", (), "amount >= 0")]))


def daily_rules(spark: SparkSession, tables_dir: str) -> list[Q.Rule]:
    """The quality rules of the daily orders spec."""
    rules = Q.rules_from_rows(spec_rows(spark, tables_dir, ORDERS_DAILY, "validations"))
    return Q.check_rules(rules)


def quality_gate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report that the gate of the daily orders spec stored when the landed orders were run through it.

    A failed rule rejects the batch: raw keeps it, and nothing is written to processed.
    """
    steps = check_steps(steps_from_rows(spec_rows(spark, tables_dir, ORDERS_DAILY, "transformations")))
    spec = LoadSpec({}, Zone("raw.orders", "overwrite"), Zone("processed.orders", "append"), [], steps, daily_rules(spark, tables_dir))
    store = TableStore(fresh_dir(spark, "quality-gate"))
    run_spec(spark, spec, _landing(spark, tables_dir), store, input_name=ORDERS_DAILY)
    return spark.read.schema(Q.REPORT_SCHEMA).parquet(store.gate_reports)


def rule_violation_rows_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each rule of the daily orders spec."""
    rules = daily_rules(spark, tables_dir)
    rows = spec_chain(spark, tables_dir, ORDERS_DAILY)
    return Q.violation_rows(rows, rules, ["transaction_id", "load_id", "line_no", "source_file"])


def legacy_chain_rejected(spark: SparkSession, tables_dir: str) -> bool:
    """True when the legacy spec's chain is refused before reading data."""
    try:
        spec_chain(spark, tables_dir, "configs/legacy_orders.yml")
    except SpecError:
        return True
    return False


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what some of these jobs return.

# amount under the loader's number rule, as a DuckDB expression.
AMOUNT_AS_DOUBLE_SQL = r"""
CASE
  WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
    THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE)
  WHEN regexp_matches(lower(regexp_replace(amount, '^\s+|\s+$', '', 'g')), '^[+-]?nan$') THEN 'nan'::DOUBLE
  WHEN lower(regexp_replace(amount, '^\s+|\s+$', '', 'g')) IN ('infinity', '+infinity') THEN 'inf'::DOUBLE
  WHEN lower(regexp_replace(amount, '^\s+|\s+$', '', 'g')) = '-infinity' THEN '-inf'::DOUBLE
END"""

CHECK_NON_NULL_SQL = """
SELECT 'non_null' AS rule, c AS subject, CAST(n AS BIGINT) AS violations, n = 0 AS passed FROM (
  SELECT 'order_id' AS c, count(*) FILTER (WHERE order_id IS NULL) AS n FROM txn_landing UNION ALL
  SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM txn_landing UNION ALL
  SELECT 'amount', count(*) FILTER (WHERE amount IS NULL) FROM txn_landing UNION ALL
  SELECT 'note', count(*) FILTER (WHERE note IS NULL) FROM txn_landing)
"""

CHECK_UNIQUE_SQL = """
SELECT 'unique' AS rule, 'order_id,load_id' AS subject, CAST(count(*) AS BIGINT) AS violations, count(*) = 0 AS passed
FROM (SELECT order_id, load_id FROM txn_landing GROUP BY ALL HAVING count(*) > 1)
"""

CHECK_PREDICATE_SQL = f"""
SELECT 'custom' AS rule, 'amount >= 0' AS subject, CAST(count(*) AS BIGINT) AS violations, count(*) = 0 AS passed
FROM (SELECT {AMOUNT_AS_DOUBLE_SQL} AS amount FROM txn_landing) WHERE NOT (amount >= 0)
"""

EXPR_CONDITIONAL_SQL = f"""
WITH b AS (SELECT order_id, load_id, line_no, upper(trim(status)) AS s, {AMOUNT_AS_DOUBLE_SQL} AS a,
                  upper(trim(currency)) AS cur FROM txn_landing)
SELECT order_id, load_id, line_no,
  CASE WHEN s IN ('NEW', 'PAID') THEN 'open' WHEN s = 'SHIPPED' THEN 'done'
       WHEN s IN ('CANCELLED', 'REFUNDED') THEN 'void' ELSE 'unknown' END AS state,
  CASE WHEN coalesce(a < 0 AND NOT isnan(a), false) OR coalesce(s = 'REFUNDED', false) THEN true
       WHEN a IS NOT NULL THEN false END AS is_refund,
  CASE WHEN cur IS NULL OR cur = '' THEN 'USD' ELSE cur END AS currency_or_default,
  CASE WHEN isnan(a) THEN false ELSE a BETWEEN 0 AND 10 END AS small
FROM b
"""
