"""Document fingerprints with SimHash, and search by Hamming distance, in DataFrame functions only.

A text's terms are its distinct lower-case words.  Each term is hashed to 64 bits and votes on every bit with its weight, the square of its length up to ``LONGEST``
characters, so short function words hardly count.  The fingerprint has the bits that won.

To find fingerprints within a distance, the 64 bits are cut into ``distance + 2`` blocks.  At least
two blocks of a match are untouched, so there is a table for every pair of blocks, with those
blocks permuted to the front as its key; matches are looked up by key and then checked.

Defined cases: a NULL text counts as empty, and a text without terms has the fingerprint zero.
Equal texts have equal fingerprints.  Rows with a NULL id come last in the order of documents, and
rows that repeat an id are ordered by a hash of their texts.  An empty table gives an empty table.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import staged, whole_text

BITS = 64
LONGEST = 8
#: Documents in one stretch of the order, and stretches at most.
STRETCH_DOCS = 1000
MAX_STRETCHES = 20_000

_TWO_LANES = (1 << 32) | 1


def terms(text: Column) -> Column:
    """The distinct words of a text."""
    return F.array_distinct(F.split(F.lower(F.trim(text)), r"\s+"))


def votes(term: Column) -> list[Column]:
    """Sums over a group's terms: the weights, and for each two bits those of the terms that have them set.

    A sum holds bit ``i`` in its lower half and bit ``i + 32`` in its upper half.
    """
    size = F.least(F.length(term), F.lit(LONGEST)).cast("long")
    weight, hashed = size * size, F.xxhash64(term)
    return [F.sum(weight).alias("all")] + [
        F.sum(F.shiftrightunsigned(hashed, i).bitwiseAND(F.lit(_TWO_LANES)) * weight).alias(f"v{i}") for i in range(BITS // 2)
    ]


def winners() -> Column:
    """The fingerprint that the columns of ``votes`` add up to."""
    bits = []
    for i in range(BITS // 2):
        for at, votes_for in ((i, F.col(f"v{i}").bitwiseAND(F.lit(0xFFFFFFFF))), (i + 32, F.shiftrightunsigned(f"v{i}", 32))):
            bits.append(F.when(votes_for * 2 > F.col("all"), F.shiftleft(F.lit(1).cast("long"), at)).otherwise(F.lit(0).cast("long")))
    return reduce(Column.bitwiseOR, bits)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def stretch_heads(docs: DataFrame, id_col: str) -> list[int]:
    """Largest id of each stretch of the documents in descending order of ids; at most ``MAX_STRETCHES``."""
    ids = docs.select(F.col(id_col).alias("id"))
    n = min(MAX_STRETCHES, 1 + ids.count() // STRETCH_DOCS)
    rough = ids.agg(F.percentile_approx("id", [i / n for i in range(1, n + 1)], 10 * n)).first()[0]
    parts = ids.withColumn("part", _stretch(F.col("id"), sorted(set(rough or []), reverse=True)))
    return sorted((r["id"] for r in parts.groupBy("part").agg(F.max("id").alias("id")).collect() if r["id"] is not None), reverse=True)


def _stretch(ident: Column, heads: list[int]) -> Column:
    """Number of the last of the descending ``heads`` that is not below an id, by binary search; 0 if there is none."""
    if len(heads) < 2:
        return F.lit(0)
    table = F.array(*map(F.lit, heads))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(heads).bit_length()))])
    found = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.coalesce(F.get(table, at + step) >= ident, F.lit(False)), at + step).otherwise(at)
    )
    return F.when(ident.isNull(), F.lit(len(heads) - 1)).otherwise(found)


def with_next(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, Window]:
    """Documents as ``part``, ``spare``, ``place``, ``id``, ``text`` and ``next``, the text of the next lower id.

    The order is cut into stretches.  The first document of each stretch is also a spare last
    row of the stretch before it, and that of the first stretch follows the last one.
    """
    heads = stretch_heads(docs, id_col)
    ident = F.col("id")
    own = _stretch(ident, heads)
    spare = F.when(F.get(F.array(*map(F.lit, heads)), own) == ident, F.pmod(own - 1, F.lit(max(1, len(heads))))) if heads else own
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).select(
        F.posexplode(F.array_compact(F.array(own, spare))).alias("spare", "part"), "id", "text"
    )
    order = Window.partitionBy("part").orderBy("spare", F.desc_nulls_last("id"), F.xxhash64("text"))
    return rows.select("*", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next"))


def edited(text: Column, following: Column) -> Column:
    """A text whose last third is replaced by as many characters of the following text."""
    cut = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - cut), F.substring(following, F.lit(1), cut))


def edit_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_chars``, the fingerprints ``fp`` of its text and ``edited_fp`` of its edited
    text, that text's ``edited_sha256``, and ``next_fp``, the fingerprint of the next document."""
    both = with_next(docs, id_col, text_col).withColumn("edited", edited(F.col("text"), F.coalesce("next", F.lit(""))))
    keys = ["part", "place", "spare", "id", "n_chars", "edited_sha256"]
    versions = both.select(
        "part", "place", "spare", "id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(0).alias("v"), F.col("text").alias("t")), F.struct(F.lit(1).alias("v"), F.col("edited").alias("t")))).alias("version"),
    )
    voted = versions.select(*keys, "version.v", F.explode_outer(terms(F.col("version.t"))).alias("term")).groupBy(*keys, "v").agg(*votes(F.col("term")))
    prints = voted.select(*keys, "v", F.coalesce(winners(), F.lit(0)).alias("fp")).groupBy(*keys).agg(
        F.max(F.when(F.col("v") == 0, F.col("fp"))).alias("fp"), F.max(F.when(F.col("v") == 1, F.col("fp"))).alias("edited_fp")
    )
    followed = prints.withColumn("next_fp", F.lead("fp").over(Window.partitionBy("part").orderBy("place")))
    return followed.where("spare = 0").select(F.col("id").alias(id_col), "n_chars", "edited_sha256", "fp", "edited_fp", "next_fp")


def block_keys(fp: Column, distance: int) -> Column:
    """The key of a fingerprint in each permuted table: the number of the table and the blocks it starts with."""
    edges = [BITS * i // (distance + 2) for i in range(distance + 3)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = [(a | b) - (1 << 64) if (a | b) >> 63 else a | b for a, b in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(i).alias("t"), fp.bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(signed)])


def count_within(wanted: DataFrame, fps: DataFrame, distance: int = 3) -> DataFrame:
    """For each fingerprint ``fp`` of ``wanted``, ``n_near``: how many documents of ``fps(fp, n)`` lie within ``distance`` bits.

    Both tables hold a fingerprint once; ``n`` counts the documents that have it.
    """
    queries = wanted.select("fp", F.explode(block_keys(F.col("fp"), distance)).alias("key"))
    table = fps.select(F.col("fp").alias("other"), "n", F.explode(block_keys(F.col("fp"), distance)).alias("key"))
    pairs = queries.join(table, "key").where(F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= distance)
    return pairs.select("fp", "other", "n").distinct().groupBy("fp").agg(F.sum("n").alias("n_near"))


def near_counts(found: DataFrame, id_col: str = "doc_id", one_in: int = 100, distance: int = 3) -> DataFrame:
    """``found`` with ``n_near`` for the rows whose id is divisible by ``one_in``: documents within ``distance`` bits, itself included."""
    found = staged(found, "prints")
    fps = staged(found.groupBy("fp").agg(F.count(F.lit(1)).alias("n"), F.max((F.col(id_col) % one_in == 0)).alias("wanted")), "print-counts")
    near = staged(count_within(fps.where("wanted"), fps, distance), "near").withColumnRenamed("fp", "near_fp")
    asked = F.when(F.col(id_col) % one_in == 0, F.col("fp"))
    return found.join(near, asked == F.col("near_fp"), "left").drop("near_fp")
