"""Repairing, auditing and compacting stored orders, on small made-up rows."""

import datetime as dt
import random
import uuid
from collections import Counter

from pyspark.sql import functions as F

from frames import spark_rows
from sluice.errors import MergeCardinalityError
from sluice.operators.ledger import latest_state, read_ledger
from sluice.operators.merge import last_writers, merge_rows, replay_merges
from sluice.plans.due_files import load_due_files
from sluice.sinks.maintenance import compaction_report
from sluice.sinks.tables import stored_folder, write_overwrite
from sluice.workspace import list_files

ORDERS = "order_id string, v string, load_id bigint, line_no bigint, day string"


def test_last_writers_match_merges_one_load_at_a_time(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", "c", "d", "e", None]), i, load) for load in range(1, 9) for i in range(rng.randint(1, 3))]
    df = spark.createDataFrame(rows, "k string, i bigint, load bigint")
    _, _, rejected = replay_merges(None, df, ["k"], "load")
    state, last, failed = df.limit(0), {}, {}
    for load in range(1, 9):
        batch, held = df.filter(F.col("load") == load), {r[0] for r in rows if r[2] == load}
        stored = {r.k for r in state.collect()}
        try:
            state = spark.createDataFrame(merge_rows(state, batch, ["k"]).collect(), df.schema)
        except MergeCardinalityError:
            assert load in rejected
            failed.update({k: failed.get(k, 0) + 1 for k in held})
            continue
        for k in held:
            last[k], failed[k] = (load, "update" if k in stored and k is not None else "insert"), 0
    sizes = Counter(r.k for r in state.collect())
    want = {(k, *last.get(k, (None, None)), sizes[k], failed.get(k, 0)) for k in {r[0] for r in rows}}
    assert rejected and {tuple(r) for r in last_writers(df, "k", "load", rejected).collect()} == want


def test_a_second_run_finds_no_due_files(spark, tmp_path):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    files = [(1, "f1", "AA", at), (2, "f2", "bb", at), (3, "f2", "b2", at + dt.timedelta(1)), (4, "empty", "cc", at)]
    deliveries = spark.createDataFrame(files, "file_id bigint, path string, content_sha256 string, modified_at timestamp")
    content = spark.createDataFrame([("f1", 1, "x"), ("f1", 1, "x"), ("f2", 2, "y")], "source_file string, v bigint, day string")
    ledger, raw, opened = str(tmp_path / "ledger"), str(tmp_path / "raw"), []

    def open_files(paths):
        opened.append(sorted(paths))
        return content.filter(F.col("source_file").isin(paths))

    run = lambda of=deliveries: sorted(load_due_files(spark, of, ledger, open_files, raw, ["day"]))
    assert run() == ["empty", "f1", "f2"] and run() == []
    newer = deliveries.unionByName(spark.createDataFrame([(9, "f1", "a9", at + dt.timedelta(9))], deliveries.schema))
    assert run(newer) == ["f1"] and opened == [["empty", "f1", "f2"], ["f1"]]
    assert spark.read.parquet(raw).count() == 3
    state = {r.input: (r.status, r.content_hash) for r in latest_state(read_ledger(spark, ledger)).collect()}
    assert state == {"f1": ("completed", "a9"), "f2": ("completed", "b2"), "empty": ("completed", "cc")}


def test_compaction_reduces_files_and_leaves_single_ones(spark, tmp_path):
    path, rows = str(tmp_path / "t"), [(i, "many" if i % 4 else None) for i in range(40)] + [(99, "one")]
    df = spark.createDataFrame(rows, "v bigint, day string")
    df.filter("day is null or day <> 'one'").repartition(5).write.partitionBy("day").parquet(path)
    df.filter("day = 'one'").coalesce(1).write.mode("append").partitionBy("day").parquet(path)
    report = {r.day: r for r in compaction_report(spark, path, df.schema, ["day"]).collect()}
    assert {d: (r.files_before, r.files_after, r.rows, r.rewritten) for d, r in report.items()} == {
        "many": (5, 1, 30, True), None: (5, 1, 10, True), "one": (1, 1, 1, False),
    }
    assert report["one"].bytes_before == report["one"].bytes_after == sum(n for p, n in list_files(spark, path) if "day=one" in p)
    assert spark_rows(spark.read.schema(df.schema).parquet(path)) == spark_rows(df)


def test_listings_leave_out_hidden_files_and_folders(spark, tmp_path):
    for name in ("day=1/part-b", "day=1/part-a", "_log/0", "day=1/_done", "day=1/.part-a.crc"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"123")
    assert list_files(spark, str(tmp_path)) == [(f"file:{tmp_path}/day=1/part-{x}", 3) for x in "ab"]
    assert list_files(spark, str(tmp_path), "-b") == [(f"file:{tmp_path}/day=1/part-b", 3)] and list_files(spark, f"{tmp_path}/none") == []
