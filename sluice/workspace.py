"""Where jobs keep staging copies, checkpoints and scratch tables.

Everything a job writes besides its declared targets goes under one shared
folder that every executor can reach: the folder the cluster names in
``spark.checkpoint.dir``.  A session without that setting falls back to a
folder under the SQL warehouse, which is shared storage by design, and makes
it the checkpoint folder so ``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SUBDIR = "sluice"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's staging and checkpoint data."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, tag: str) -> str:
    """A new, unused folder path for one run of one job."""
    return f"{shared_root(spark)}/{_SUBDIR}/{tag}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark list the files it reads in a few tasks for each core; by default every folder, or every file given by its path, takes one."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[tuple[str, int]]:
    """Data files (path, bytes) under ``path``, recursively, skipping hidden ones.  Executors look at the files, so many take no longer."""
    if not path_exists(spark, path):
        return []
    with few_listing_tasks(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    return sorted((r.path, r.length) for r in files.collect() if r.path.endswith(suffix))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def move_own_files(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move files this process wrote into place, each from one path to another (one rename on the file system).

    All must lie on one file system, and the folders that they are moved to are made if they are absent.
    """
    if not moves:
        return
    fs, _ = _fs_path(spark, moves[0][1])
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in {dst.rsplit("/", 1)[0] for _, dst in moves}:
        fs.mkdirs(new_path(folder))
    for src, dst in moves:
        if not fs.rename(new_path(src), new_path(dst)):
            raise OSError(f"could not move {src} to {dst}")
