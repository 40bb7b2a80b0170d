"""Merges, deletions and replacements in stored tables, by path and by catalog name."""

import uuid

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from sluice.sinks import tables
from sluice.workspace import list_files

SCHEMA = "id bigint, v string, p string"


@pytest.fixture(params=["path", "name"])
def target(request, tmp_path):
    return str(tmp_path / "t") if request.param == "path" else f"t_{uuid.uuid4().hex[:8]}"


def store(spark, target, rows, schema=SCHEMA):
    tables.write_overwrite(spark.createDataFrame(rows, schema), target, ["p"])


def stored(spark, target, schema=SCHEMA):
    empty = spark.createDataFrame([], schema)
    return spark_rows(tables.read_stored(spark, target, empty.schema).select(*empty.columns))


def files(spark, target):
    return {p for p, _ in list_files(spark, tables.stored_folder(spark, target))}


def test_a_moved_row_leaves_its_old_partition(spark, target):
    store(spark, target, [(1, "a", "x"), (2, "b", "y"), (3, "c", "05")])
    untouched = {f for f in files(spark, target) if "p=05" in f}
    tables.merge_into(spark.createDataFrame([(1, "moved", "y")], SCHEMA), target, ["id"], ["p"])
    assert stored(spark, target) == [(1, "moved", "y"), (2, "b", "y"), (3, "c", "05")]
    assert untouched and untouched <= files(spark, target)


def test_columns_that_the_table_lacks_are_ignored_and_types_follow_it(spark, target):
    store(spark, target, [(1 << 40, "a", "x"), (2, "b", "x")])
    batch = spark.createDataFrame([(2, 7, "x", "new"), (3, None, "z", "new")], "id int, v int, p string, extra string")
    tables.merge_into(batch, target, ["id"], ["p"])
    assert stored(spark, target) == spark_rows(spark.createDataFrame([(1 << 40, "a", "x"), (2, "7", "x"), (3, None, "z")], SCHEMA))
    assert "extra" not in (spark.read.parquet(target) if "/" in target else spark.table(target)).columns


def test_deleted_rows_leave_the_files_and_other_partitions_stay(spark, target):
    store(spark, target, [(1, "a", "x"), (2, "b", "x"), (1, "c", "y"), (None, "d", "z"), (1, "e", None)])
    untouched = {f for f in files(spark, target) if "p=z" in f}
    doomed = spark.createDataFrame([(1,), (9,), (None,)], "gone bigint")
    schema = spark.createDataFrame([], SCHEMA).schema
    delete = lambda: tables.delete_rows(spark, target, doomed, F.col("id") == F.col("gone"), ["p"], schema)
    assert delete() == 3
    assert stored(spark, target) == spark_rows(spark.createDataFrame([(2, "b", "x"), (None, "d", "z")], SCHEMA))
    held = spark.read.schema("id bigint, v string").parquet(*files(spark, target))
    assert {r.v for r in held.collect()} == {"b", "d"}
    assert untouched and untouched <= files(spark, target)
    before = files(spark, target)
    assert delete() == 0 and files(spark, target) == before


def test_storing_an_input_again_changes_nothing(spark, target):
    batch = spark.createDataFrame([(1, "f1", "x"), (1, "f1", "x"), (2, "f2", "y")], SCHEMA)
    names = lambda *values: spark.createDataFrame([(v,) for v in values], "v string")
    for _ in range(2):
        tables.replace_matching(batch, target, "v", names("f1", "f2"), ["p"])
    assert stored(spark, target) == [(1, "f1", "x"), (1, "f1", "x"), (2, "f2", "y")]
    tables.replace_matching(batch.limit(0), target, "v", names("f1"), ["p"])
    assert stored(spark, target) == [(2, "f2", "y")]


def test_storing_a_new_input_rewrites_nothing(spark, target, monkeypatch):
    store(spark, target, [(1, "f1", "x")])
    monkeypatch.setattr(tables, "delete_rows", lambda *args: pytest.fail("looked for rows to erase"))
    batch = spark.createDataFrame([(2, "f2", "x"), (3, None, "x")], SCHEMA)
    tables.replace_matching(batch, target, "v", batch.select("v").distinct(), ["p"])
    assert stored(spark, target) == spark_rows(spark.createDataFrame([(1, "f1", "x"), (2, "f2", "x"), (3, None, "x")], SCHEMA))


def test_a_table_is_replaced_only_by_a_whole_one(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    store(spark, name, [(1, "a", "x"), (2, "b", "y")])
    broken = spark.table(name).withColumn("v", F.expr("raise_error('broken')"))
    with pytest.raises(Exception, match="broken"):
        tables.replace_table(broken, name, ["p"])
    assert stored(spark, name) == [(1, "a", "x"), (2, "b", "y")]
    tables.replace_table(spark.table(name).where("p = 'y'").withColumn("more", F.lit(1)), name, ["p"])
    assert spark.table(name).select("id", "v", "more", "p").collect() == [(2, "b", 1, "y")]
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith(name)] == [name]
