"""Running every stored spec that needs it, with retries, and tallying the outcome.

The latest version of each spec path is hashed (SHA-256 of its exact text,
lower-case hex).  A spec runs when the ledger has no entry for it, its hash
changed, or its last status is not ``completed``; otherwise it is skipped.
Each run gets up to ``max_attempts`` attempts; the ledger records every start
(``processing``), the success (``completed``) and the final failure
(``failed`` with the error).  Specs run one after another, so no spec ever
runs twice at the same time.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.specs import latest_specs
from sluice.operators.ledger import append_events, latest_state, read_ledger
from sluice.plans.spec import load_spec, parse_spec, spec_problems

RUN_SCHEMA = "run_no int, spec_path string, content_hash string, status string, attempts int, error string"


def hashed_specs(specs: DataFrame) -> DataFrame:
    latest = latest_specs(specs)
    return latest.withColumn("content_hash", F.sha2(F.encode(F.col("spec_yaml"), "UTF-8"), 256))


def run_specs(
    spark: SparkSession,
    specs: DataFrame,
    ledger: str,
    runner: Callable[[str, object], None],
    run_no: int = 1,
    max_attempts: int = 4,
) -> tuple[DataFrame, bool]:
    """Run what needs running; returns one row per spec and whether all succeeded.

    ``runner(spec_path, load_spec)`` loads one spec's data; any exception it
    raises is a failed attempt.
    """
    todo = hashed_specs(specs).collect()
    state = {
        r["input"]: r
        for r in latest_state(read_ledger(spark, ledger).select("input", "content_hash", "status", "event_ts", "error", "attempt", "seq")).collect()
    }
    out = []
    for spec in sorted(todo, key=lambda r: r["spec_path"]):
        path, h = spec["spec_path"], spec["content_hash"]
        last = state.get(path)
        if last is not None and last["content_hash"] == h and last["status"] == "completed":
            out.append((run_no, path, h, "skipped", 0, None))
            continue
        status, error, attempts = "failed", None, 0
        for attempt in range(1, max_attempts + 1):
            attempts = attempt
            append_events(spark, ledger, [(path, h, "processing", None, attempt)])
            try:
                problems = spec_problems(parse_spec(spec["spec_yaml"]))
                if problems:
                    raise ValueError("invalid spec: " + ", ".join(problems))
                runner(path, load_spec(spec["spec_yaml"]))
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
                if attempt == max_attempts:
                    append_events(spark, ledger, [(path, h, "failed", error, attempt)])
                continue
            status, error = "completed", None
            append_events(spark, ledger, [(path, h, "completed", None, attempt)])
            break
        out.append((run_no, path, h, status, attempts, error))
    all_ok = all(r[3] != "failed" for r in out)
    return spark.createDataFrame(out, RUN_SCHEMA), all_ok
