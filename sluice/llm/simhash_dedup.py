"""Near-duplicate groups from SimHash fingerprints, matched by meeting in the middle.

A fingerprint bit is set when more than half of a text's shingle hashes have it set.
Two fingerprints within ``d`` bits meet half way: each emits every variant with at most
``d // 2`` flipped bits, and the rows are shuffled on the variants.  For an odd ``d`` one
differing bit is left over, so variants are taken three times, each time with another
third of the bits masked out; a pair within ``d`` bits loses at least one of its differing
bits in one of them.  Pairs that collide are checked for their exact distance.

Equal fingerprints are collapsed before any variant is made, so copies cost nothing.
Inside one colliding group only a spanning set of links is emitted, never all pairs.

Defined cases: a NULL text counts as empty; texts without words have the fingerprint zero
and link like any other.  Repeated rows share their group.  A NULL id never names a group
that has another id.  An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import SPACE_BYTES, ascii_lower_table, free_worker, staged, whole_text
from sluice.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_WORDS = ascii_lower_table(SPACE_BYTES)


def shingles(text: bytes, width: int) -> list[bytes]:
    """Runs of ``width`` lower-cased words joined by spaces; a shorter text is one run."""
    words = text.translate(_WORDS).split()
    if len(words) <= width:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(width)))))


def majority_bits(hashes: list[int]) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``; zero for none."""
    if not hashes:
        return 0
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit number."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        free_worker()
        digest = xxhash.xxh64_intdigest
        return pa.array(
            (majority_bits([digest(s, HASH_SEED) for s in shingles(t.as_buffer().to_pybytes(), width)]) for t in texts),
            pa.int64(),
        )

    return simhash(text)


def _signed(n: int) -> int:
    return n - (1 << 64) if n >> 63 else n


def variant_masks(distance: int) -> list[tuple[int, int]]:
    """(bits to keep, bits to flip) of every variant a fingerprint emits."""
    thirds = [range(0, 21), range(21, 42), range(42, 64)] if distance % 2 else [range(0)]
    out = []
    for hidden in thirds:
        shown = [i for i in range(64) if i not in hidden]
        keep = sum(1 << i for i in shown)
        for n in range(distance // 2 + 1):
            out += [(_signed(keep), _signed(sum(1 << i for i in flips))) for flips in combinations(shown, n)]
    return out


def spanning_links(fps: np.ndarray, ids: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints within ``distance`` bits of each other, one fewer than each joined set has."""
    out, rest = [], np.arange(len(fps))
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(fps[rest] ^ fps[at]) <= distance
            out += [(int(ids[at]), int(ids[i])) for i in rest[near]]
            queue += list(rest[near])
            rest = rest[~near]
    return out


def _links_in(distance: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by variant; a run of one variant may go on in the next batch."""
        left = None
        for batch in batches:
            now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            if left is not None:
                now = [np.concatenate(x) for x in zip(left, now)]
            last = np.searchsorted(now[0], now[0][-1]) if len(now[0]) else 0
            left = [x[last:] for x in now]
            yield from _linked([x[:last] for x in now], distance)
        if left is not None:
            yield from _linked(left, distance)

    return links


def _linked(rows: list[np.ndarray], distance: int) -> Iterator[pa.RecordBatch]:
    variant, fps, ids = rows
    if len(variant) < 2:
        return
    starts = np.flatnonzero(np.concatenate(([True], variant[1:] != variant[:-1])))
    sizes = np.diff(np.append(starts, len(variant)))
    two = starts[sizes == 2]
    near = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= distance]
    pairs = set(zip(ids[near].tolist(), ids[near + 1].tolist()))
    for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
        pairs.update(spanning_links(fps[s : s + n], ids[s : s + n], distance))
    if pairs:
        a, b = zip(*pairs)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_links(fps: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between the ids of ``fps(fp, id)`` that join all fingerprints within ``distance`` bits.

    ``fps`` holds each fingerprint once.
    """
    variants = F.array(*[F.struct(F.lit(k).alias("keep"), F.lit(f).alias("flip")) for k, f in variant_masks(distance)])
    emitted = fps.select("fp", "id", F.explode(variants).alias("v")).select(
        F.col("fp").bitwiseAND(F.col("v.keep")).bitwiseXOR(F.col("v.flip")).alias("variant"), "fp", "id"
    )
    return emitted.repartition("variant").sortWithinPartitions("variant").mapInArrow(_links_in(distance), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Per row of ``docs``: its id, ``fp`` and ``component_id``, the smallest id that links of near fingerprints reach."""
    rows = staged(docs.select(F.col(id_col).alias("id"), fingerprint(whole_text(text_col), width).alias("fp")), "simhash")
    firsts = staged(rows.groupBy("fp").agg(F.min("id").alias("id")), "fingerprints")
    joined = connected_components(near_links(firsts.where("id is not null"), distance))
    groups = staged(
        firsts.join(joined, firsts.id == joined.node, "left").select("fp", F.coalesce("component", "id").alias("component_id")),
        "groups",
    )
    return rows.join(groups, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows of near-duplicate groups that another row of the group stands for.

    The row with the group's smallest id stays.  Only the ids to drop are joined.
    """
    found = near_duplicate_groups(docs, id_col, text_col)
    dropped = staged(found.where(f"`{id_col}` <> component_id").select(F.col(id_col).alias("dropped_id")).distinct(), "dropped")
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")
