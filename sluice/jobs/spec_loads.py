"""Jobs that run load specs over the landed order drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.merge import last_writers, replay_merges
from sluice.operators.transforms import Step, transform_chain
from sluice.plans.pipeline import TableStore, replay_spec_loads
from sluice.plans.spec import LoadSpec, Zone
from sluice.sinks.tables import read_stored
from sluice.sources.inputs import input_table
from sluice.workspace import fresh_dir

# Order drops: raw keeps the last one by ingestion date, and each is merged into the
# current orders on its renamed key.
ORDERS_SPEC = LoadSpec(
    source={"type": "file", "format": "csv"},
    raw=Zone("landing.order_drops", "overwrite", partition_by=["ingestion_date"]),
    processed=Zone("orders.current", "merge", merge_keys=["transaction_id"]),
    expected_schema=[],
    steps=[Step("rename", "order_id", "transaction_id"), Step("cast", "amount", "double")],
    rules=[],
)


def sample_spec_load_run(spark: SparkSession, landing: DataFrame, store: TableStore) -> dict:
    """Every drop of ``landing`` through the example spec, in load order."""
    return replay_spec_loads(spark, ORDERS_SPEC, landing, store)


def sample_spec_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed table after running the example spec over every order drop.

    Each load_id of ``txn_landing`` is one drop of text fields.  Loads run in
    ascending order; a load with two rows matching one stored row is rejected
    and leaves the table as it was.  One row per stored row.
    """
    landing = input_table(spark, tables_dir, "txn_landing")
    store = TableStore(fresh_dir(spark, "sample-spec"))
    result = sample_spec_load_run(spark, landing, store)
    schema = landing.withColumnRenamed("order_id", "transaction_id").withColumn(
        "amount", F.col("amount").cast("double")
    ).schema
    return read_stored(spark, result["processed"], schema)


def merge_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load of the example spec run: rows, updates, inserts, size before, rejection."""
    landing = input_table(spark, tables_dir, "txn_landing")
    store = TableStore(fresh_dir(spark, "sample-spec-counts"))
    result = sample_spec_load_run(spark, landing, store)
    return result["outcome"]


def merge_replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, the drop that last wrote it in the example spec run, and how many later drops that hold it were rejected."""
    shaped = transform_chain(input_table(spark, tables_dir, "txn_landing"), ORDERS_SPEC.steps)
    _, _, rejected = replay_merges(None, shaped, ORDERS_SPEC.processed.merge_keys, "load_id")
    return last_writers(shaped, "transaction_id", "load_id", rejected)
