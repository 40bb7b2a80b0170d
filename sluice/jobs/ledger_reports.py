"""Jobs over the run ledger and the listing of delivered input files.

``load_runs`` is the append-only ledger (one event per state change of an
input's run); ``input_files`` lists every delivery of every input path.  All
"latest" questions use ``max_by`` in grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.incremental import current_deliveries, load_decisions
from sluice.operators.layout import SMALL_FILE_BYTES, TARGET_FILE_BYTES, planned_files
from sluice.operators.ledger import latest_state
from sluice.sources.inputs import input_table

LEDGER_COLUMNS = ["input", "content_hash", "status", "event_ts", "error", "attempt", "seq"]


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return input_table(spark, tables_dir, "load_runs").select(*LEDGER_COLUMNS).dropDuplicates()


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest hash, status, time, error and attempt per input, and its number of events."""
    s = latest_state(_events(spark, tables_dir))
    return s.select("input", "content_hash", "status", "event_ts", "error", "attempt", F.col("events").cast("bigint"))


def changed_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input path: load it as new, changed, retry, or skip it."""
    files = input_table(spark, tables_dir, "input_files")
    return load_decisions(current_deliveries(files), latest_state(_events(spark, tables_dir)))


def run_attempt_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input: attempts, failures, first and last event time, duration, final status and last error."""
    e = _events(spark, tables_dir)
    failed = F.col("status") == "failed"
    g = e.groupBy("input").agg(
        F.max("attempt").cast("int").alias("attempts"),
        F.count_if(failed).cast("bigint").alias("failures"),
        F.min_by("event_ts", "seq").alias("first_ts"),
        F.max_by("event_ts", "seq").alias("last_ts"),
        F.max_by("status", "seq").alias("final_status"),
        F.max_by(F.col("error"), F.when(failed, F.col("seq"))).alias("last_error"),
    )
    seconds = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000)).cast("bigint")
    return g.select("input", "attempts", "failures", "first_ts", "last_ts", seconds.alias("seconds"), "final_status", "last_error")


def ledger_success_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many inputs ended in each last status, their share, and whether all completed."""
    last = latest_state(_events(spark, tables_dir))
    per_status = last.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("inputs"))
    totals = per_status.agg(
        F.sum("inputs").alias("total"), F.bool_and(F.col("status") == "completed").alias("all_ok")
    ).collect()[0]
    total = totals["total"] or 0
    all_ok = bool(totals["all_ok"]) if totals["all_ok"] is not None else True
    return per_status.select(
        "status",
        "inputs",
        (F.col("inputs") / F.lit(float(total))).alias("share"),
        F.lit(all_ok).alias("all_ok"),
    )


def stuck_runs(spark: SparkSession, tables_dir: str, idle_hours: float = 1.0) -> DataFrame:
    """Inputs whose last event is ``processing`` and older than ``idle_hours`` before the newest event."""
    e = _events(spark, tables_dir)
    newest = e.agg(F.max("event_ts")).collect()[0][0]
    last = latest_state(e)
    idle = (F.unix_micros(F.lit(newest)) - F.unix_micros("event_ts")) / F.lit(3_600_000_000.0)
    return (
        last.filter((F.col("status") == "processing") & (idle > F.lit(idle_hours)))
        .select("input", F.col("event_ts").alias("started_at"), "attempt", idle.alias("hours_idle"))
    )


def content_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content hashes delivered under two or more distinct paths."""
    f = input_table(spark, tables_dir, "input_files").withColumn("h", F.lower("content_sha256"))
    per_path = f.groupBy("h", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("b"))
    g = per_path.groupBy("h").agg(
        F.array_sort(F.collect_list("path")).alias("paths"),
        F.sum("n").cast("bigint").alias("deliveries"),
        F.sum("b").cast("bigint").alias("total_bytes"),
    )
    return g.filter(F.size("paths") >= 2).select(F.col("h").alias("content_sha256"), "paths", "deliveries", "total_bytes")


def partition_file_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition folder: files and bytes now, small files, and the file count after compaction."""
    cur = current_deliveries(input_table(spark, tables_dir, "input_files"))
    folder = F.regexp_extract("path", r"ingestion_date=([^/]+)", 1)
    g = cur.withColumn("ingestion_date", folder).groupBy("ingestion_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.count_if(F.col("size_bytes") < F.lit(SMALL_FILE_BYTES)).cast("bigint").alias("small_files"),
    )
    return g.withColumn("planned_files", planned_files(F.col("total_bytes"), TARGET_FILE_BYTES)).withColumn(
        "compact", F.col("files") > F.col("planned_files")
    )


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input path: its deliveries, its last status in the ledger, its landed rows, and what does not fit together.

    ``missing_lines`` counts the lines below the header, up to the last one landed, that no row holds.
    """
    none = {"deliveries": F.lit(0).cast("bigint"), "last_status": F.lit(None).cast("string"), "landed_rows": F.lit(0).cast("bigint"),
            "lines": F.lit(0).cast("bigint"), "last_line": F.lit(1).cast("bigint")}

    def facts(df: DataFrame, path: str, **known) -> DataFrame:
        return df.select(F.col(path).alias("path"), *[known.get(c, empty).alias(c) for c, empty in none.items()])

    delivered = input_table(spark, tables_dir, "input_files").groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    recorded = latest_state(_events(spark, tables_dir))
    lines = input_table(spark, tables_dir, "txn_landing").groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("n"))
    landed = lines.groupBy("source_file").agg(
        F.sum("n").alias("n"), F.count_if(F.col("line_no") > 1).alias("below"), F.greatest(F.max("line_no"), F.lit(1)).alias("last")
    )
    together = (
        facts(delivered, "path", deliveries=F.col("n"))
        .unionByName(facts(recorded, "input", last_status=F.col("status")))
        .unionByName(facts(landed, "source_file", landed_rows=F.col("n"), lines=F.col("below"), last_line=F.col("last")))
    )
    per_path = together.groupBy("path").agg(
        F.sum("deliveries").alias("deliveries"), F.max("last_status").alias("last_status"), F.sum("landed_rows").alias("landed_rows"),
        (F.max("last_line") - 1 - F.sum("lines")).alias("missing_lines"),
    )
    completed = F.col("last_status").eqNullSafe("completed")
    problems = {
        "incomplete": F.col("missing_lines") > 0,
        "not_landed": completed & (F.col("landed_rows") == 0),
        "unlisted": F.col("deliveries") == 0,
        "unrecorded": ~completed & (F.col("landed_rows") > 0),
    }
    found = F.array_compact(F.array(*[F.when(holds, F.lit(code)) for code, holds in problems.items()]))
    return per_path.withColumn("problems", found)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what these jobs return.

_LAST_EVENT_SQL = """
WITH e AS (SELECT DISTINCT input, content_hash, status, event_ts, error, attempt, seq FROM load_runs),
     last AS (SELECT *, row_number() OVER (PARTITION BY input ORDER BY seq DESC) AS rn,
                     count(*) OVER (PARTITION BY input) AS events FROM e)
"""

LOAD_LEDGER_SQL = _LAST_EVENT_SQL + """
SELECT input, content_hash, status, event_ts, error, attempt, CAST(events AS BIGINT) AS events FROM last WHERE rn = 1
"""

CHANGED_INPUTS_SQL = _LAST_EVENT_SQL + """
, cur AS (SELECT path, file_id, lower(content_sha256) AS content_sha256,
                 row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn FROM input_files)
SELECT c.path, c.file_id, c.content_sha256, l.status AS last_status,
       CASE WHEN l.input IS NULL THEN 'new'
            WHEN l.content_hash IS NULL OR lower(l.content_hash) <> c.content_sha256 THEN 'changed'
            WHEN l.status <> 'completed' THEN 'retry' ELSE 'skip' END AS decision
FROM cur c LEFT JOIN (SELECT * FROM last WHERE rn = 1) l ON l.input = c.path
WHERE c.rn = 1
"""

RUN_ATTEMPT_STATS_SQL = """
WITH e AS (SELECT DISTINCT input, content_hash, status, event_ts, error, attempt, seq FROM load_runs)
SELECT input, max(attempt) AS attempts, CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failures,
       arg_min(event_ts, seq) AS first_ts, arg_max(event_ts, seq) AS last_ts,
       CAST(floor((epoch_us(arg_max(event_ts, seq)) - epoch_us(arg_min(event_ts, seq))) / 1000000) AS BIGINT) AS seconds,
       arg_max(status, seq) AS final_status,
       arg_max(error, seq) FILTER (WHERE status = 'failed') AS last_error
FROM e GROUP BY input
"""

LEDGER_SUCCESS_TALLY_SQL = _LAST_EVENT_SQL + """
, s AS (SELECT status, count(*) AS inputs FROM last WHERE rn = 1 GROUP BY status)
SELECT status, CAST(inputs AS BIGINT) AS inputs, inputs / (SELECT sum(inputs) FROM s)::DOUBLE AS share,
       (SELECT bool_and(status = 'completed') FROM s) AS all_ok
FROM s
"""

STUCK_RUNS_SQL = _LAST_EVENT_SQL + """
SELECT input, event_ts AS started_at, attempt,
       (epoch_us((SELECT max(event_ts) FROM load_runs)) - epoch_us(event_ts)) / 3600000000.0 AS hours_idle
FROM last WHERE rn = 1 AND status = 'processing'
  AND epoch_us((SELECT max(event_ts) FROM load_runs)) - epoch_us(event_ts) > 3600000000
"""

CONTENT_COPY_GROUPS_SQL = """
SELECT lower(content_sha256) AS content_sha256, list_sort(list(DISTINCT path)) AS paths,
       CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM input_files GROUP BY 1 HAVING count(DISTINCT path) >= 2
"""

PARTITION_FILE_PLAN_SQL = """
WITH cur AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn FROM input_files),
     g AS (SELECT regexp_extract(path, 'ingestion_date=([^/]+)', 1) AS ingestion_date, count(*) AS files,
                  sum(size_bytes) AS total_bytes, count(*) FILTER (WHERE size_bytes < 33554432) AS small_files
           FROM cur WHERE rn = 1 GROUP BY 1)
SELECT ingestion_date, CAST(files AS BIGINT) AS files, CAST(total_bytes AS BIGINT) AS total_bytes,
       CAST(small_files AS BIGINT) AS small_files,
       CAST(greatest(1, ceil(total_bytes / 134217728)) AS BIGINT) AS planned_files,
       files > greatest(1, ceil(total_bytes / 134217728)) AS compact
FROM g
"""

LANDING_RECONCILIATION_SQL = _LAST_EVENT_SQL + """
, paths AS (SELECT path FROM input_files UNION SELECT input FROM load_runs UNION SELECT source_file FROM txn_landing),
  f AS (
    SELECT path, (SELECT count(*) FROM input_files i WHERE i.path = p.path) AS deliveries,
           (SELECT status FROM last l WHERE rn = 1 AND l.input = p.path) AS last_status,
           (SELECT count(*) FROM txn_landing t WHERE t.source_file = p.path) AS landed_rows,
           coalesce((SELECT greatest(max(line_no), 1) - 1 - count(DISTINCT line_no) FILTER (WHERE line_no >= 2)
                     FROM txn_landing t WHERE t.source_file = p.path), 0) AS missing_lines
    FROM paths p)
SELECT *, list_filter([CASE WHEN missing_lines > 0 THEN 'incomplete' END,
                       CASE WHEN last_status = 'completed' AND landed_rows = 0 THEN 'not_landed' END,
                       CASE WHEN deliveries = 0 THEN 'unlisted' END,
                       CASE WHEN landed_rows > 0 AND last_status IS DISTINCT FROM 'completed' THEN 'unrecorded' END],
                      lambda x: x IS NOT NULL) AS problems
FROM f
"""
