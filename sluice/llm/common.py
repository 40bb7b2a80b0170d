"""Small helpers that the corpus operations share."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.workspace import fresh_dir, remove_own_dir

#: Bytes that count as white space when a text is cut into words.
SPACE_BYTES = b" \t\n\x0b\x0c\r"

#: Texts that a Python worker holds at once; Spark's own default is meant for short rows.
TEXTS_AT_ONCE = 1000


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with a column of whole texts, which go to Python workers in batches of ``TEXTS_AT_ONCE`` rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
    return spark.read.parquet(path)


_written: dict[int, str] = {}


def staged(df: DataFrame, tag: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This fixes the rows whatever happens to executors, cuts lineage, and gives
    later joins plain scans below their shuffles, which adaptive execution can
    split when one key is hot.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, tag)
    df.write.parquet(path)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
    rows = spark.read.schema(df.schema).parquet(path)
    _written[id(rows)] = path
    return rows


def discard(rows: DataFrame) -> None:
    """Delete the files of a table that this process staged and no longer reads."""
    if path := _written.pop(id(rows), None):
        remove_own_dir(rows.sparkSession, path)


_kept_in_worker: list[Callable[[], None]] = []


def keep_in_worker(forget: Callable[[], None]) -> None:
    """Note how to forget what an operation keeps in a Python worker between its batches."""
    if forget not in _kept_in_worker:
        _kept_in_worker.append(forget)


@cache
def _allocator() -> ctypes.CDLL:
    """The C library, told to take large pieces of memory from the system one by one, so that it gives them back once they are free."""
    library = ctypes.CDLL(None)
    if hasattr(library, "mallopt"):
        library.mallopt(-3, 1 << 18)  # M_MMAP_THRESHOLD
    return library


def trim_memory() -> None:
    """Give memory that earlier batches left in this Python worker back to the system."""
    pa.default_memory_pool().release_unused()
    if hasattr(_allocator(), "malloc_trim"):
        _allocator().malloc_trim(0)


def free_worker() -> None:
    """Free what earlier operations kept in this Python worker, which Spark uses again for later ones."""
    if _kept_in_worker:
        while _kept_in_worker:
            _kept_in_worker.pop()()
        gc.collect()
    trim_memory()


def whole_text(text_col: str) -> Column:
    """The text column, with NULL counted as the empty text."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def crc_bucket(id_col: str, n: int) -> Column:
    """CRC-32 of the id written as text, modulo ``n``: a stable split of documents."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(n))


def ascii_lower_table(separators: bytes) -> bytes:
    """A byte translation that lower-cases A-Z and turns ``separators`` into spaces."""
    table = bytearray(range(256))
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = upper + 32
    for b in separators:
        table[b] = 32
    return bytes(table)


def hex64(number: Column) -> Column:
    """A 64-bit number as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))
