"""Many small files are listed by few tasks, and do not stay many."""

import uuid

from pyspark.sql.types import StringType, StructField, StructType

from sluice.streaming.jobs import ingest_files
from sluice.workspace import list_files


def tasks_of(spark, action):
    """The most tasks that a stage of ``action`` had."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "test")
    action()
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max(s.numTasks for s in stages if s)


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    for i in range(100):
        (tmp_path / f"d{i}").mkdir()
        (tmp_path / f"d{i}" / "a.csv").write_text("x")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    found = []
    assert tasks_of(spark, lambda: found.extend(list_files(spark, str(tmp_path), ".csv"))) <= 4 * spark.sparkContext.defaultParallelism
    assert len(found) == 100 and spark.conf.get(setting) == before


def test_small_files_that_arrive_together_are_stored_as_one_for_each_day(spark, tmp_path):
    watch, raw = tmp_path / "watch", tmp_path / "raw"
    watch.mkdir()
    for i in range(24):
        (watch / f"{i}.csv").write_text(f"v,day\n{i},d{i % 2}\n")
    schema = StructType([StructField("v", StringType()), StructField("day", StringType())])
    for _ in range(2):
        ingest_files(spark, str(watch), schema, str(raw), str(tmp_path / "checkpoint"), ["day"])
    rows = spark.read.parquet(str(raw)).collect()
    assert sorted((int(r.v), r.day) for r in rows) == [(i, f"d{i % 2}") for i in range(24)]
    assert [len(list((raw / f"day=d{d}").glob("*.parquet"))) for d in range(2)] == [1, 1]
