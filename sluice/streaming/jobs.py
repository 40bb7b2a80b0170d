"""Structured Streaming loads over watched folders.

Every job reads newly arrived files once each (the file source's log, kept
in the checkpoint folder, remembers what was read) and runs with
``trigger(availableNow=True)``: it processes what has arrived and stops, and
the next start resumes from the checkpoint.  Writes are idempotent per
micro-batch, so a batch Spark replays after a failure stores nothing twice:
the raw file sink commits through its own log, and ``foreachBatch`` writers
replace their batch's own partition (``_batch_id``) or upsert by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.casting import to_double
from sluice.operators import cdc
from sluice.operators.ledger import append_events
from sluice.operators.quality import Rule, quality_report
from sluice.sinks.tables import merge_into, read_stored, replace_partitions, table_exists
from sluice.sources.files import EXACT_CSV_OPTIONS
from sluice.workspace import few_listing_tasks

BATCH_COL = "_batch_id"
#: Reading tasks whose rows for one partition value are stored together.
TASKS_PER_FILE = 64


def csv_stream(spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).options(**EXACT_CSV_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.csv(folder)


def _run(spark: SparkSession, writer) -> None:
    with few_listing_tasks(spark):
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_files(
    spark: SparkSession, folder: str, schema: StructType, raw_path: str, checkpoint: str, partition_by: list[str]
) -> None:
    """Append every newly arrived CSV file of ``folder`` to the raw table once.

    Rows of one partition value that some neighbouring tasks read are stored as one file, so many small files arriving together do
    not stay as many.
    """
    stream = csv_stream(spark, folder, schema).withColumn("__read", F.floor(F.spark_partition_id() / TASKS_PER_FILE))
    stream = stream.repartition(*partition_by, "__read").drop("__read")
    _run(
        spark,
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("checkpointLocation", checkpoint)
        .option("path", raw_path)
        .outputMode("append")
    )


def volume_by_day(
    spark: SparkSession, folder: str, schema: StructType, counts_path: str, report_path: str, checkpoint: str
) -> None:
    """Keep per-file row counts as streaming state and refresh a per-day report each trigger."""
    stream = csv_stream(spark, folder, schema)
    per_file = stream.groupBy("ingestion_date", "source_file", "load_id").agg(F.count(F.lit(1)).alias("rows"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, counts_path, ["ingestion_date", "source_file", "load_id"])
        counts = read_stored(spark, counts_path, batch.schema)
        volume_report(counts).write.mode("overwrite").parquet(report_path)

    _run(spark, per_file.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert))


def volume_report(counts: DataFrame) -> DataFrame:
    """Files, rows and loads per ingestion date from per-file counts."""
    return counts.groupBy("ingestion_date").agg(
        F.countDistinct("source_file").cast("bigint").alias("files"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.countDistinct("load_id").cast("bigint").alias("loads"),
    )


# Rules each arriving file must meet, after the amount cast.
FILE_RULES = [Rule(1, "non_null", ("order_id",)), Rule(2, "custom", (), "amount >= 0")]


def gate_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    raw_path: str,
    processed_path: str,
    ledger_path: str,
    checkpoint: str,
    rules: list[Rule] = FILE_RULES,
) -> None:
    """Land every arriving file raw and append it to processed only if all its rows pass.

    Each file is judged as one batch: per-file rule counts come from one
    grouped aggregate over the micro-batch; a failing file adds nothing to
    processed and gets a ``failed`` ledger event naming its first broken rule.
    """
    stream = csv_stream(spark, folder, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        replace_partitions(tagged, raw_path, [BATCH_COL])
        # the many small files are read only once
        landed = read_stored(spark, raw_path, tagged.schema).filter(F.col(BATCH_COL) == batch_id)
        shaped = landed.withColumn("amount", to_double(F.col("amount")))
        verdicts = _file_verdicts(shaped, rules)
        bad = {f: why for f, why in verdicts.items() if why}
        good = shaped.filter(~F.col("source_file").isin(list(bad))) if bad else shaped
        replace_partitions(good, processed_path, [BATCH_COL])
        append_events(
            spark,
            ledger_path,
            [(f, None, "failed" if why else "completed", why, 1) for f, why in sorted(verdicts.items())],
        )

    _run(spark, stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle))


def _file_verdicts(df: DataFrame, rules: list[Rule]) -> dict[str, str | None]:
    """Per source file: NULL when every rule holds, else the first failing rule."""
    exprs = []
    names = []
    for r in rules:
        if r.kind == "non_null":
            for c in r.columns:
                exprs.append(F.count_if(F.col(c).isNull()))
                names.append(f"non_null [{c}]")
        elif r.kind == "custom":
            exprs.append(F.count_if(~F.expr(r.condition)))
            names.append(f"custom [{r.condition}]")
    rows = df.groupBy("source_file").agg(*[e.alias(f"_v{i}") for i, e in enumerate(exprs)]).collect()
    out = {}
    for row in rows:
        why = None
        for i, name in enumerate(names):
            if row[f"_v{i}"]:
                why = f"quality rule failed: {name} with {row[f'_v{i}']} violation(s)"
                break
        out[row["source_file"]] = why
    return out


def upsert_changes(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    start_accounts: DataFrame,
    raw_path: str,
    state_path: str,
    processed_path: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Stream change files into the processed accounts table; latest change per field wins.

    Per micro-batch: the batch's change rows are appended raw (replacing the
    batch's own partition on replay), the batch's per-account state is merged
    into the stored state (max by sequence, so order and repeats do not
    matter), and the touched accounts are re-projected and upserted into
    processed.  ``start_accounts`` is the processed table before any change.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    stream = reader.parquet(folder)
    if not table_exists(spark, processed_path):
        start_accounts.write.mode("errorifexists").parquet(processed_path)
    base = start_accounts

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")), raw_path, [BATCH_COL])
        fresh = cdc.change_state(batch)
        keys = fresh.select("account_id")
        if table_exists(spark, state_path):
            old = read_stored(spark, state_path, fresh.schema).join(keys, "account_id", "left_semi")
            state = cdc.merge_states(old, fresh)
        else:
            state = fresh
        merge_into(state, state_path, ["account_id"])
        touched = read_stored(spark, state_path, fresh.schema).join(keys, "account_id", "left_semi")
        rows = cdc.project(base.join(keys, "account_id", "left_semi"), touched)
        merge_into(rows, processed_path, ["account_id"])

    _run(spark, stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle))
