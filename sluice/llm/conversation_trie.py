"""The trie of everything that conversations begin with, and what sharing it would save.

Conversations that open with the same turns share the nodes of those turns.  A node is known by
the turns that lead to it: each turn is hashed with its place, and the hashes up to a turn are
combined with exclusive or into 128 bits, so equal openings meet in one grouped aggregate whatever
conversations they come from.

Totals over subtrees are rolled up in bands of ``BAND`` levels.  A node adds its values only to its
ancestors inside its band.  The nodes at the top of the bands then form a smaller trie of their own, which
is rolled up in the same way; its finished totals are added to the ancestors in the band above.  So no
row is multiplied more than ``BAND`` times, and the rounds grow with the logarithm of the depth.

Turns are numbered along sorted partitions, so that one conversation may be spread over many tasks.
The hash over the conversations that end at a node reads their sorted ids as a stream, in bounded memory.

Defined cases: turns go by ``turn`` (NULL first), ties by role and text; repeated rows are turns of their
own.  A NULL role or text is empty.  Rows without a conversation id are left out.  Long texts count by
their digest.  Other columns are not read.  An empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import staged

#: Levels of the trie that are rolled up at once.
BAND = 8
#: What a node is known by: its depth and the combined hashes of the turns that lead to it.
NODE = ["depth", "a", "b"]


def numbered_turns(
    conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``conv, at, digest, chars``: every turn's place in its conversation, from 1, a digest of role and text, and its length."""
    text = {c: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(c) for c, name in (("role", role_col), ("text", text_col))}
    rows = conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), *text.values())
    order = ["conv", "turn", "role", "text"]
    # these ids grow along the sorted partitions, and each partition starts at a multiple of 2**33
    lines = staged(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "conv", F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)).alias("digest"),
            F.length("text").cast("long").alias("chars"), F.monotonically_increasing_id().alias("line"),
        ),
        "turns",
    ).withColumn("part", F.shiftright("line", 33))
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = lines.groupBy("conv", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "conv", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")
    )
    return lines.join(runs, ["conv", "part"]).select("conv", (F.col("line") + F.col("shift")).alias("at"), "digest", "chars")


def openings(turns: DataFrame, members: DataFrame) -> DataFrame:
    """``conv, depth, a, b, chars, x, y``: the nodes on each conversation's way down, from the root, and each last turn's own hashes."""
    hashed = turns.select(
        "conv", F.col("at").alias("depth"), F.xxhash64("at", "digest").alias("x"), F.xxhash64("digest", F.lit(1), "at").alias("y"), "chars"
    )
    none = F.lit(0).cast("long")
    roots = members.select("conv").distinct().select("conv", *[none.alias(c) for c in ("depth", "x", "y", "chars")])
    rows = roots.unionByName(hashed).withColumn("band", F.expr(f"depth div {BAND}"))
    earlier = Window.partitionBy("conv").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    above = rows.groupBy("conv", "band").agg(F.bit_xor("x").alias("x0"), F.bit_xor("y").alias("y0")).select(
        "conv", "band", *[F.coalesce(F.bit_xor(c).over(earlier), none).alias(c) for c in ("x0", "y0")]
    )
    inside = Window.partitionBy("conv", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.select("*", F.bit_xor("x").over(inside).alias("x1"), F.bit_xor("y").over(inside).alias("y1")).join(above, ["conv", "band"])
    return sums.select(
        "conv", "depth", F.col("x0").bitwiseXOR(F.col("x1")).alias("a"), F.col("y0").bitwiseXOR(F.col("y1")).alias("b"), "chars", "x", "y"
    )


def subtree_sums(ways: DataFrame, own: DataFrame, deepest: int, height: int = BAND) -> DataFrame:
    """``own(depth, a, b, leaves, saved)`` with both values summed over each node's subtree.

    ``ways(conv, depth, a, b)`` holds the nodes on every conversation's way down.
    """
    level, node = F.col("depth"), F.struct(*NODE)
    home = F.floor(level / height)
    # the top of a band also ends the way through the band above
    bands = F.when((level > 0) & (level % height == 0), F.array(home, home - 1)).otherwise(F.array(home))
    down = Window.partitionBy("conv", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lists = staged(
        ways.select("conv", *NODE, F.explode(bands).alias("band")).select(*NODE, "band", F.collect_list(node).over(down).alias("up"))
        .groupBy(*NODE, "band").agg(F.first("up").alias("up")),
        "ancestors",
    )

    def spread(values: DataFrame, over: DataFrame) -> DataFrame:
        each = values.join(over, NODE).select(F.explode("up").alias("to"), "leaves", "saved")
        return each.groupBy("to").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).select("to.*", "leaves", "saved")

    inside = spread(own, lists.where(F.col("band") == home))
    if deepest < height:
        return inside
    inside = staged(inside, "bands")
    tops = lambda rows: rows.where(level % height == 0).withColumn("depth", home)
    finished = subtree_sums(tops(ways), tops(inside), deepest // height, height).withColumn("depth", level * height)
    above = lists.where(F.col("band") < home).withColumn("up", F.slice("up", 1, F.size("up") - 1))
    return inside.unionByName(spread(finished, above)).groupBy(*NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def id_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, from rows ``depth, a, b, conv`` in that order."""
    current, digest = None, None
    schema = pa.schema([(c, pa.int64()) for c in NODE] + [("ends_sha256", pa.string())])
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in NODE])
        ids = batch.column("conv").cast(pa.string()).to_pylist()
        starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
        done = []
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            if (key := tuple(keys[:, start].tolist())) == current:
                digest.update(b",")
            else:
                if current is not None:
                    done.append((*current, digest.hexdigest()))
                current, digest = key, hashlib.sha256()
            digest.update(",".join(ids[start:end]).encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)
    if current is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*current, digest.hexdigest())))], schema)


def prefix_trie(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``turns(conv, at, digest, chars)``.

    ``members(conv)`` lists all conversations; those without turns belong to the root alone.  A node is named by its smallest member,
    ``conv_id``, and its ``depth``.  ``saved_tokens`` is what its subtree saves if the text of each node is stored once.
    """
    ways = staged(openings(turns, members), "openings")
    up = [F.col("a").bitwiseXOR(F.col("x")).alias("up_a"), F.col("b").bitwiseXOR(F.col("y")).alias("up_b")]
    grouped = ways.select("*", *up).groupBy(*NODE).agg(
        F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"), F.min("up_a").alias("up_a"),
        F.min("up_b").alias("up_b"),
    )
    grouped = staged(grouped, "nodes")
    parents = grouped.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    children = grouped.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    nodes = staged(
        grouped.join(children, NODE, "left").join(parents, ["depth", "up_a", "up_b"], "left").fillna(0, ["n_children"]), "family"
    )
    own = nodes.select(*NODE, (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    deepest = nodes.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    sums = subtree_sums(ways.select("conv", *NODE), own, deepest)
    ends = ways.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("end")).select("end.*", F.col("conv").cast("long").alias("conv"))
    hashes = ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv").mapInArrow(id_hashes, "depth long, a long, b long, ends_sha256 string")
    return nodes.join(sums, NODE).join(hashes, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )


def conversation_trie(conversations: DataFrame, **columns: str) -> DataFrame:
    """The trie of whole conversations; ``columns`` are the names that ``numbered_turns`` takes."""
    turns = staged(numbered_turns(conversations, **columns), "numbered")
    return prefix_trie(turns, turns.select("conv"))
