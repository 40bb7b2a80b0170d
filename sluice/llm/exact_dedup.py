"""Exact duplicate removal in two passes over a Bloom filter.

Texts are equal when they are identical after lower-casing A-Z; they are compared
by the SHA-256 of that form.  The first pass counts how often each position of a
Bloom filter is hit and keeps the positions hit more than once.  The second pass
looks every document up there: a document with a position that only it hits has no
copy and passes straight through.  Only the others, which may be repeated, are
shuffled and grouped by digest, so a false positive costs a little work and never
changes a result.

The filter is bounded by ``MAX_FILTER_BITS`` (32 MB).  Beyond the row count it is
sized for, more documents take the grouped path; results stay the same.

Defined cases: a NULL text counts as empty, and empty texts equal each other.  Of
equal texts the row with the largest id stays; a NULL id ranks below all others.
Rows that repeat an id and its text are copies too: all rows with the kept id report
``kept``, and ``distinct_rows`` leaves one of them.  An empty table gives an empty table.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sluice.llm.common import ascii_lower_table, free_worker, staged, whole_text

#: Filter positions per document; with two probes about 0.4 % of documents are false positives.
BITS_PER_ROW = 32
MAX_FILTER_BITS = 1 << 28
PROBES = 2

_LOWER = ascii_lower_table(b"")


@F.arrow_udf(BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text after lower-casing A-Z."""
    free_worker()
    return pa.array(
        (hashlib.sha256(t.as_buffer().to_pybytes().translate(_LOWER)).digest() for t in texts), pa.binary()
    )


def _positions(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits)) for i in range(PROBES)]


def repeated_positions(digests: DataFrame, bits: int) -> np.ndarray:
    """First pass: the filter as packed bits, set where more than one row hits a position."""
    hit = (
        digests.select(F.explode(F.array(*_positions(F.col("digest"), bits))).alias("pos"))
        .groupBy("pos").count().where("count > 1")
    )
    number = F.col("pos") + 1  # Spark's bitmap functions count from 1
    parts = (
        hit.groupBy(F.bitmap_bucket_number(number).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bitmap"))
    )
    packed = np.zeros(bits // 8, np.uint8)
    for part, bitmap in parts.collect():
        start = (part - 1) * len(bitmap)
        packed[start : start + len(bitmap)] = np.frombuffer(bitmap, np.uint8)[: len(packed) - start]
    return packed


def filter_bits(rows: int) -> int:
    """A power of two with ``BITS_PER_ROW`` bits a row, within the bound on the filter."""
    return min(MAX_FILTER_BITS, max(1 << 15, 1 << (max(1, rows) * BITS_PER_ROW - 1).bit_length()))


def possibly_repeated(digests: DataFrame, bits: int) -> Column:
    """Second pass: a condition that holds for every row whose digest occurs again."""
    packed = digests.sparkSession.sparkContext.broadcast(repeated_positions(digests, bits))

    @F.arrow_udf("boolean")
    def all_hit(first: pa.Array, second: pa.Array) -> pa.Array:
        hit = np.ones(len(first), bool)
        for positions in (first, second):
            p = positions.to_numpy(zero_copy_only=False)
            hit &= (packed.value[p >> 3] >> (p & 7).astype(np.uint8)) & 1 == 1
        return pa.array(hit)

    return all_hit(*_positions(F.col("digest"), bits))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``digest``, ``keep_id``, ``group_size`` and ``kept``."""
    digests = staged(docs.select(F.col(id_col).alias("id"), text_digest(whole_text(text_col)).alias("digest")), "digests")
    marked = staged(digests.withColumn("again", possibly_repeated(digests, filter_bits(digests.count()))), "marked")
    unique = marked.where("not again").select(
        "id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    candidates = marked.where("again").select("id", "digest")
    groups = staged(
        candidates.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copies"
    )
    grouped = candidates.join(groups, "digest").select(
        "id", "digest", "keep_id", "group_size", F.expr("id <=> keep_id").alias("kept")
    )
    return unique.unionByName(grouped).withColumnRenamed("id", id_col)


def distinct_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.

    Only rows whose filter positions are all hit again are shuffled; the rest are
    filtered where they are read.
    """
    digests = staged(docs.select(F.col(id_col).alias("id"), text_digest(whole_text(text_col)).alias("digest")), "digests")
    again = possibly_repeated(digests, filter_bits(digests.count()))
    names = [f"c{i}" for i in range(len(docs.columns))]
    row, ident, text = F.struct(*[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)]), F.col(id_col), whole_text(text_col)
    rows = docs.select(row.alias("row"), ident.alias("id"), text_digest(text).alias("digest")).withColumn("again", again)
    keepers = staged(
        digests.where(again).groupBy("digest").agg(F.max("id").alias("keep_id")), "keepers"
    )
    kept = (
        rows.where("again").join(keepers, "digest").where("id <=> keep_id")
        .groupBy("digest").agg(F.first("row").alias("row")).select("row")
    )
    return rows.where("not again").select("row").unionByName(kept).select(
        *[F.col(f"row.{n}").alias(c) for c, n in zip(docs.columns, names)]
    )
