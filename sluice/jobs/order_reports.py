"""Reports over the landed order rows: profiles, repeats, skew and history.

Every report is a grouped aggregate that Spark combines per partition before
shuffling, so a key holding a large share of the rows (the feed has one
customer with about a tenth of them) adds one partial row per partition, not
a giant task.  Only fixed-size results reach the driver (a top-10 threshold,
the middle load id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType
from pyspark.sql.window import Window

from sluice.functions.casting import to_double
from sluice.functions.orders import customer_key, order_key
from sluice.functions.timeparse import parse_order_time
from sluice.jobs.order_steps import with_order_times
from sluice.operators.history import latest_rows, middle_value, table_as_of
from sluice.operators.layout import repartition_by
from sluice.operators.sketches import heavy_hitters
from sluice.sources.inputs import input_table

ORDER_COLUMNS = [
    "order_id", "customer_id", "amount", "currency", "status", "order_ts", "channel", "props",
    "order_lines", "ship_to", "note", "ingestion_date", "load_id", "source_file", "line_no",
]


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return input_table(spark, tables_dir, "txn_landing")


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's latest version by (load_id, line_no), its version count and a conflict flag."""
    t = _landing(spark, tables_dir).withColumn("order_key", order_key(F.col("order_id")))
    d = t.filter(F.col("order_key").isNotNull()).dropDuplicates(ORDER_COLUMNS)
    at_pos = d.groupBy("order_key", "load_id", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.first("status").alias("s"), F.first("amount").alias("a")
    )
    per_key = at_pos.groupBy("order_key").agg(
        F.sum("n").alias("versions"),
        F.max_by(F.struct("load_id", "line_no", "n", "s", "a"), F.struct("load_id", "line_no")).alias("top"),
    )
    conflict = F.col("top.n") > 1
    return per_key.select(
        "order_key",
        F.col("top.load_id").alias("load_id"),
        F.col("top.line_no").alias("line_no"),
        F.when(~conflict, F.col("top.s")).alias("status"),
        F.when(~conflict, F.col("top.a")).alias("amount"),
        F.col("versions").cast("bigint"),
        conflict.alias("conflict"),
    )


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(order_id, load_id) groups of two or more rows: exact re-sends or conflicting versions."""
    t = _landing(spark, tables_dir)
    per_row = t.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    g = per_row.groupBy("order_id", "load_id").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    return g.filter(F.col("rows") >= 2).withColumn(
        "kind", F.when(F.col("distinct_rows") == 1, "exact").otherwise("conflict")
    )


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed two or more times with every column equal, with their copy count."""
    t = _landing(spark, tables_dir)
    return (
        t.groupBy(*ORDER_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def cast_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values of amount and order_ts that do not convert, with row counts."""
    t = _landing(spark, tables_dir)
    amounts = t.filter(F.col("amount").isNotNull() & to_double(F.col("amount")).isNull()).select(
        F.lit("amount").alias("column_name"), F.col("amount").alias("raw_value"), "load_id"
    )
    times = t.filter(F.col("order_ts").isNotNull() & parse_order_time(F.col("order_ts")).isNull()).select(
        F.lit("order_ts").alias("column_name"), F.col("order_ts").alias("raw_value"), "load_id"
    )
    return (
        amounts.unionByName(times)
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("load_id").alias("first_load"))
    )


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: rows, rows with a parsable order time, late rows and the worst lag."""
    t = with_order_times(_landing(spark, tables_dir))
    g = t.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count("order_time").cast("bigint").alias("dated"),
        F.count_if(F.col("days_late") >= 2).cast("bigint").alias("late"),
        F.max("days_late").cast("int").alias("max_days_late"),
    )
    return g.withColumn("late_share", F.when(F.col("dated") > 0, F.col("late") / F.col("dated")))


def hot_key_report(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The customers with the most landed rows (ties with the last place included) and their share."""
    t = _landing(spark, tables_dir)
    counts = t.groupBy(customer_key(F.col("customer_id")).alias("customer_key")).agg(
        F.count(F.lit(1)).alias("rows")
    ).persist()
    total = counts.agg(F.sum("rows")).collect()[0][0] or 0
    keyed = counts.filter(F.col("customer_key").isNotNull())
    # Distributed top-k: each task keeps its best rows; only `top` reach the driver.
    best = [r["rows"] for r in keyed.orderBy(F.col("rows").desc()).select("rows").limit(top).collect()]
    if not best:
        return spark.createDataFrame([], "rank int, customer_key string, rows bigint, share double")
    cut = best[-1]
    # Rank = 1 + number of keys with more rows; every such key is among the `top` best.
    rank = F.lit(1)
    for v in sorted(set(best)):
        n_above = sum(1 for b in best if b > v)
        rank = F.when(F.col("rows") == F.lit(v), F.lit(1 + n_above)).otherwise(rank)
    return keyed.filter(F.col("rows") >= F.lit(cut)).select(
        rank.cast("int").alias("rank"),
        "customer_key",
        F.col("rows").cast("bigint"),
        (F.col("rows") / F.lit(float(total))).alias("share"),
    )


def approx_hot_keys(spark: SparkSession, tables_dir: str, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Customers with at least ``share`` of the rows, from one pass of a heavy-hitter summary.

    With ``k = 1/error`` counters per task the estimates undercount by at most
    ``error * N``; keys reported are those estimated at ``share - 2.5 * error``
    or more (0.75% of rows by default), which keeps every key at or above
    ``share`` and none below ``share / 2``.
    """
    t = _landing(spark, tables_dir).select(customer_key(F.col("customer_id")).alias("customer_key"))
    k = int(round(1 / error))
    merged, total = heavy_hitters(t, "customer_key", k)
    floor = (share - 2.5 * error) * total
    return merged.filter(F.col("est") >= F.lit(floor)).select(
        F.col("key").alias("customer_key"), F.col("est").cast("bigint").alias("est_rows")
    )


def orphan_customer_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer references that match no account, with rows, orders and first/last load."""
    t = _landing(spark, tables_dir)
    acc = input_table(spark, tables_dir, "accounts").select(
        customer_key(F.col("customer_ref")).alias("customer_key")
    ).distinct()
    pairs = (
        t.select(customer_key(F.col("customer_id")).alias("customer_key"), F.trim("order_id").alias("o"), "load_id")
        .filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key", "o")
        .agg(F.count(F.lit(1)).alias("n"), F.min("load_id").alias("lo"), F.max("load_id").alias("hi"))
    )
    per_key = pairs.groupBy("customer_key").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("o").cast("bigint").alias("orders"),
        F.min("lo").alias("first_load"),
        F.max("hi").alias("last_load"),
    )
    return per_key.join(acc, on="customer_key", how="left_anti")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: rows, NULLs, blanks, exact distinct values and text lengths."""
    t = _landing(spark, tables_dir)
    fields = t.schema.fields
    stats = []
    for f in fields:
        c = F.col(f.name)
        text = c.cast("string")
        is_text = isinstance(f.dataType, StringType)
        blank = F.count_if(c.rlike(r"^\s*$")) if is_text else F.lit(0)
        stats.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(c.isNull()).alias("nulls"),
                blank.cast("bigint").alias("blanks"),
                F.min(F.char_length(text)).cast("int").alias("min_chars"),
                F.max(F.char_length(text)).cast("int").alias("max_chars"),
            )
        )
    base = t.agg(F.array(*stats).alias("s")).select(F.explode("s").alias("s")).select("s.*")
    # Exact distinct counts: one (column, value) pair per cell, de-duplicated per partition first.
    cells = t.select(
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("v")) for f in fields])
        ).alias("c")
    ).select("c.*")
    distinct = (
        cells.filter(F.col("v").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    )
    out = base.join(distinct, on="column_name", how="left").withColumn(
        "distinct_values", F.coalesce(F.col("distinct_values"), F.lit(0).cast("bigint"))
    )
    return out.select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        "blanks",
        "distinct_values",
        "min_chars",
        "max_chars",
    )


def null_profile_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: rows lacking an order id, customer, convertible amount or parsable order time."""
    t = _landing(spark, tables_dir)
    return t.groupBy("load_id").agg(
        F.min("ingestion_date").alias("ingestion_date"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(order_key(F.col("order_id")).isNull()).cast("bigint").alias("null_order_id"),
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("null_customer"),
        F.count_if(to_double(F.col("amount")).isNull()).cast("bigint").alias("null_amount"),
        F.count_if(parse_order_time(F.col("order_ts")).isNull()).cast("bigint").alias("null_order_time"),
    )


def approx_distinct_profile(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per column from one pass of HyperLogLog++ sketches.

    Cells are unpivoted to ``(column_name, value)`` so each column's sketch is
    one small aggregation buffer, combined per partition before the shuffle.
    """
    t = _landing(spark, tables_dir)
    cells = t.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in t.columns])
        ).alias("c")
    ).select("c.*")
    return cells.groupBy("column_name").agg(
        F.approx_count_distinct("v", rsd).cast("double").alias("distinct_estimate")
    )


def amount_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per currency (rank error 1/accuracy)."""
    t = _landing(spark, tables_dir)
    v = t.select(F.upper(F.trim("currency")).alias("currency"), to_double(F.col("amount")).alias("a")).filter(
        F.col("a").isNotNull() & ~F.isnan("a")
    )
    q = v.groupBy("currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("a", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return q.select("currency", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def load_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion date: loads, files, rows, distinct orders and total finite amount."""
    t = _landing(spark, tables_dir)
    a = to_double(F.col("amount"))
    finite = F.when(~F.isnan(a) & (F.abs(a) != F.lit(float("inf"))), a)
    return t.groupBy("ingestion_date").agg(
        F.countDistinct("load_id").cast("bigint").alias("loads"),
        F.countDistinct("source_file").cast("bigint").alias("files"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct(order_key(F.col("order_id"))).cast("bigint").alias("orders"),
        F.sum(finite).alias("amount_total"),
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: columns NULL in every row, and whether that set changed from the previous load."""
    t = _landing(spark, tables_dir)
    g = t.groupBy("load_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), *[F.count(c).alias(f"__n_{c}") for c in t.columns])
    empty = F.array_sort(
        F.filter(
            F.array(*[F.when(F.col(f"__n_{c}") == 0, F.lit(c)) for c in t.columns]),
            lambda x: x.isNotNull(),
        )
    )
    per_load = g.select("load_id", "rows", empty.alias("empty_columns"))
    # One row per load: the previous load's set comes from a window over that small table.
    w = Window.orderBy("load_id")
    prev = F.lag("empty_columns").over(w)
    return per_load.withColumn("changed", F.when(prev.isNull(), F.lit(False)).otherwise(prev != F.col("empty_columns")))


def table_as_of_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed state right after the middle load, rebuilt from the append-only landing table."""
    t = _landing(spark, tables_dir)
    n = middle_value(t, "load_id")
    return table_as_of(t, "order_id", ["load_id", "line_no"], "load_id", n)


def repartition_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed rows hash-clustered by ingestion date; the rows do not change."""
    return repartition_by(_landing(spark, tables_dir), ["ingestion_date"])


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what some of these jobs return.

DUPLICATE_KEY_REPORT_SQL = """
WITH per_row AS (SELECT *, count(*) AS n FROM txn_landing GROUP BY ALL)
SELECT order_id, load_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CASE WHEN count(*) = 1 THEN 'exact' ELSE 'conflict' END AS kind
FROM per_row GROUP BY order_id, load_id HAVING sum(n) >= 2
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM txn_landing GROUP BY ALL HAVING count(*) >= 2
"""

HOT_KEY_REPORT_SQL = """
WITH k AS (SELECT NULLIF(upper(trim(customer_id)), '') AS customer_key FROM txn_landing),
     c AS (SELECT customer_key, count(*) AS rows FROM k WHERE customer_key IS NOT NULL GROUP BY 1),
     r AS (SELECT *, rank() OVER (ORDER BY rows DESC) AS rnk FROM c)
SELECT CAST(rnk AS INTEGER) AS rank, customer_key, CAST(rows AS BIGINT) AS rows,
       rows / (SELECT count(*) FROM txn_landing)::DOUBLE AS share
FROM r WHERE rnk <= 10
"""

ORPHAN_CUSTOMER_REFS_SQL = """
WITH k AS (SELECT NULLIF(upper(trim(customer_id)), '') AS customer_key, trim(order_id) AS o, load_id FROM txn_landing),
     a AS (SELECT DISTINCT upper(trim(customer_ref)) AS customer_key FROM accounts)
SELECT customer_key, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT o) AS BIGINT) AS orders,
       min(load_id) AS first_load, max(load_id) AS last_load
FROM k WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM a WHERE customer_key IS NOT NULL)
GROUP BY customer_key
"""

LATEST_PER_KEY_SQL = """
WITH d AS (SELECT DISTINCT *, NULLIF(trim(order_id), '') AS order_key FROM txn_landing),
     k AS (SELECT * FROM d WHERE order_key IS NOT NULL),
     top AS (SELECT order_key, max(load_id * 100000000 + line_no) AS pos, count(*) AS versions FROM k GROUP BY 1),
     tops AS (SELECT k.order_key, k.load_id, k.line_no, k.status, k.amount, t.versions
            FROM k JOIN top t ON k.order_key = t.order_key AND k.load_id * 100000000 + k.line_no = t.pos)
SELECT order_key, min(load_id) AS load_id, min(line_no) AS line_no,
       CASE WHEN count(*) = 1 THEN min(status) END AS status,
       CASE WHEN count(*) = 1 THEN min(amount) END AS amount,
       CAST(min(versions) AS BIGINT) AS versions, count(*) > 1 AS conflict
FROM tops GROUP BY order_key
"""

LOAD_VOLUME_BY_DAY_SQL = """
WITH a AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(amount, '^\\s+|\\s+$', '', 'g'),
                   '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                 THEN TRY_CAST(regexp_replace(amount, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS v
           FROM txn_landing)
SELECT ingestion_date, CAST(count(DISTINCT load_id) AS BIGINT) AS loads, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT NULLIF(trim(order_id), '')) AS BIGINT) AS orders,
       sum(v) FILTER (WHERE isfinite(v)) AS amount_total
FROM a GROUP BY ingestion_date
"""

TABLE_AS_OF_SQL = """
WITH ids AS (SELECT DISTINCT load_id FROM txn_landing),
     n AS (SELECT load_id AS n FROM ids ORDER BY load_id LIMIT 1 OFFSET (SELECT (count(*) - 1) // 2 FROM ids)),
     d AS (SELECT DISTINCT * FROM txn_landing WHERE load_id <= (SELECT n FROM n)),
     r AS (SELECT *, rank() OVER (PARTITION BY order_id ORDER BY load_id DESC, line_no DESC) AS rk FROM d)
SELECT * EXCLUDE (rk) FROM r WHERE rk = 1
"""
