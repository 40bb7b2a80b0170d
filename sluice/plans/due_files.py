"""Loading just the files that the run ledger shows as new, changed or unfinished.

The ledger decides before anything is read, so files that are up to date are never opened.  Every due file's rows are
stored in place of those that the raw table already has of it, which makes a repeated run safe.  The run is recorded per file:
``processing`` before the load and ``completed``, or ``failed`` with the error, after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.incremental import current_deliveries, load_decisions
from sluice.operators.ledger import LEDGER_SCHEMA, append_events, latest_state, read_ledger
from sluice.sinks.tables import replace_matching


def due_files(spark: SparkSession, deliveries: DataFrame, ledger: str) -> list[tuple[str, str]]:
    """Path and current hash of every delivered file that has to be loaded."""
    state = latest_state(read_ledger(spark, ledger).select(*LEDGER_SCHEMA.fieldNames()))
    decided = load_decisions(current_deliveries(deliveries), state)
    return [tuple(r) for r in decided.filter(F.col("decision") != "skip").select("path", "content_sha256").collect()]


def load_due_files(
    spark: SparkSession, deliveries: DataFrame, ledger: str, open_files: Callable[[list[str]], DataFrame], raw: str, partition_by: list[str],
    file_col: str = "source_file",
) -> list[str]:
    """Load every due file of ``deliveries`` into the ``raw`` table; returns their paths.

    ``open_files`` reads the files of a list of paths into rows that name their file in ``file_col``.
    """
    due = due_files(spark, deliveries, ledger)
    if not due:
        return []
    paths = [path for path, _ in due]
    append_events(spark, ledger, [(path, digest, "processing", None, 1) for path, digest in due])
    try:
        names = spark.createDataFrame([(p,) for p in paths], f"`{file_col}` string")
        replace_matching(open_files(paths), raw, file_col, names, partition_by)
    except Exception as exc:
        append_events(spark, ledger, [(path, digest, "failed", str(exc), 1) for path, digest in due])
        raise
    append_events(spark, ledger, [(path, digest, "completed", None, 1) for path, digest in due])
    return paths
