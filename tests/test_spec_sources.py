"""Specs that are run from the source they name, in batches and as a stream; all rows and keys are made up."""

import uuid
from dataclasses import replace

import pytest
from sluice.streaming import jobs

DDL = "id bigint, note string, file string"
ROWS = [(1, "a,\n\"b\"", "f1"), (2, None, "f1"), (3, "", "f2"), (4, " x ", "f2"), (4, " x ", "f2"), (5, "\0", "f2")]
KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="  # made up for this test


@pytest.fixture
def database():
    return f"db_{uuid.uuid4().hex[:8]}"


def zones(database, raw="append", processed="append", **more):
    keys = {"merge_keys": ["id"]}
    return {
        "raw": {"table_name": f"{database}.raw", "mode": raw, **keys}, "processed": {"table_name": f"{database}.done", "mode": processed, **keys}, **more,
    }


def write_csv(df, folder, mode="errorifexists"):
    options = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.coalesce(1).write.mode(mode).options(**options).csv(folder)


def test_streamed_files_are_judged_from_the_raw_table(spark, tmp_path, monkeypatch):
    ddl, at = "order_id string, amount string, source_file string", {n: str(tmp_path / n) for n in ("watch", "raw", "done", "ledger", "log")}
    write_csv(spark.createDataFrame([("a", "1", "f1"), ("b", "-1", "f2"), ("c", "2", "f2"), ("d", None, "f3")], ddl), at["watch"], "append")
    judge, read = jobs._file_verdicts, []
    monkeypatch.setattr(jobs, "_file_verdicts", lambda df, rules: read.extend(df.inputFiles()) or judge(df, rules))
    jobs.gate_files(spark, at["watch"], spark.createDataFrame([], ddl).schema, at["raw"], at["done"], at["ledger"], at["log"])
    assert read and all("/raw/" in f for f in read)
    assert sorted(r.order_id for r in spark.read.parquet(at["done"]).collect()) == ["a", "d"]
