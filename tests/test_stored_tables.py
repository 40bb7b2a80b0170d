"""What merges and partition writes must leave alone in stored tables."""

import uuid

import pytest

from sluice.errors import SchemaCheckError
from sluice.sinks import tables


def test_replacing_partitions_of_a_named_table_keeps_the_others(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, p string").write.partitionBy("p").saveAsTable(name)
    tables.replace_partitions(spark.createDataFrame([("b", 20)], "p string, id int"), name, ["p"])
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "a"), (3, "c"), (20, "b")]


def test_a_merge_rejects_a_batch_that_lacks_stored_columns(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.createDataFrame([(1, "a", "keep")], "id int, v string, extra string").write.parquet(target)
    with pytest.raises(SchemaCheckError, match="extra"):
        tables.merge_into(spark.createDataFrame([(1, "b")], "id int, v string"), target, ["id"])
    assert spark.read.parquet(target).first().extra == "keep"


def test_a_merge_that_fails_while_writing_keeps_the_merged_copy(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "t")
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string").write.parquet(target)
    removed = []
    monkeypatch.setattr(tables, "remove_own_dir", lambda _, path: removed.append(path))

    def broken(*_):
        raise OSError("disk full")

    monkeypatch.setattr(tables, "write_overwrite", broken)
    with pytest.raises(OSError):
        tables.merge_into(spark.createDataFrame([(1, "c")], "id int, v string"), target, ["id"])
    assert removed == []
