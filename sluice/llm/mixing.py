"""Interleaving sources to target weights, each document's slot worked out on its own.

Every source's documents form a queue of blocks with equally many documents, and blocks are placed by halves.
Two queues with the weights a and b merge evenly: of the first n slots, the one gets n * a / (a + b), rounded to the nearest
whole number, and the other gets the rest.  Merged queues merge again, up a tree, until one stream
is left.  A half's slot follows from its number and the weights on its way up by whole-number arithmetic, so
no schedule is stored or repeated, and the weights are exact for streams of any length.

Each merge adds at most half a slot to what a source is off its target, and passes on that part of the
merged queue's own error that the source has a share in.  Where the lightest queues merge first, that share at least halves with
every second merge, so the sum stays below two slots; another tree is taken only if its sum is lower.  So no source is ever a whole
block off its weight times the slots so far, however long the stream.  ``release`` and ``deadline`` are the slots from and
before which a half has to be placed for that.

Documents are numbered within their source by counting in ``groups`` of their own first, so a source that holds
most rows is numbered in parallel.

When sources run out at different times, the rest go on in the same order and no document is lost
or repeated; without given weights, each source aims at its own share of the documents and all
last to the end.

Defined cases: a NULL source is a source like any other; its weight is that of ``None``.  The texts are not read.
Repeated rows are placed as often as they occur.  An empty table gives an empty table.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import staged

BLOCK_DOCS = 8
#: Documents that one slot takes: half a block.
SLOT_DOCS = BLOCK_DOCS // 2
#: What given weights add up to once they are whole numbers.
WEIGHT_UNITS = 1 << 40
#: Sources up to which the slower search for a better tree is made.
SEARCHED_SOURCES = 500

#: The merges that a source's blocks go through: weight of the merged queue, own weight, and 1 for the side that is rounded.
Path = list[tuple[int, int, int]]


def _joined(paths: dict[str, Path], a: tuple, b: tuple) -> int:
    """Note the merge of two queues, each a weight and its sources at either end; returns the weight of both."""
    for (own, *_, sources), rounded in ((a, 1), (b, 0)):
        for s in sources:
            paths[s].append((a[0] + b[0], own, rounded))
    return a[0] + b[0]


def lightest_first(weights: dict[str, int]) -> dict[str, Path]:
    """Merges of the two lightest queues each time."""
    paths: dict[str, Path] = {s: [] for s in weights}
    queues = [(w, i, [s]) for i, (s, w) in enumerate(sorted(weights.items()))]
    heapq.heapify(queues)
    for i in range(len(queues), 2 * len(queues) - 1):
        b, a = heapq.heappop(queues), heapq.heappop(queues)
        heapq.heappush(queues, (_joined(paths, a, b), i, a[2] + b[2]))
    return paths


def most_room_first(weights: dict[str, int]) -> dict[str, Path]:
    """Merges of the lightest queue with the one that leaves most room for errors further up."""
    paths: dict[str, Path] = {s: [] for s in weights}
    queues = [(w, 1.0, [s]) for s, w in sorted(weights.items())]

    def room(a: tuple, b: tuple) -> float:
        return min((q[1] - 0.5) * (a[0] + b[0]) / q[0] for q in (a, b))

    while len(queues) > 1:
        a = min(queues, key=lambda q: (q[0], q[2][0]))
        queues.remove(a)
        b = max(queues, key=lambda q: (round(room(a, q), 9), -q[0], q[2][0]))
        queues.remove(b)
        queues.append((_joined(paths, a, b), room(a, b), a[2] + b[2]))
    return paths


def most_off(paths: dict[str, Path]) -> float:
    """Slots that a source can be off its target at most."""
    worst = 0.0
    for path in paths.values():
        off = 0.0
        for whole, own, _ in reversed(path):
            off = 0.5 + own / whole * off
        worst = max(worst, off)
    return worst


def merge_paths(weights: dict[str, int]) -> dict[str, Path]:
    """Each source's merges, from its own queue up to the whole stream."""
    trees = [lightest_first(weights)]
    if len(weights) <= SEARCHED_SOURCES:
        trees.append(most_room_first(weights))
    return min(trees, key=most_off)


def even_weights(docs: DataFrame, power: float, source_col: str = "source") -> dict[str | None, float]:
    """Weights that grow with each source's documents to a ``power``: 1 keeps their shares, 0 makes all sources equal."""
    counts = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.count(F.lit(1)).alias("n"))
    return {r["source"]: float(r["n"]) ** power for r in counts.collect()}


def source_key(source_col: str) -> Column:
    """The name of a row's source: after an equals sign, and empty for NULL."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def numbered(rows: DataFrame, groups: int) -> DataFrame:
    """``rows(source, id)`` with ``number``, from 0 within each source, in an order that is random but always the same."""
    grouped = rows.withColumn("mix", F.xxhash64("id")).withColumn("part", F.pmod("mix", F.lit(groups)))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = grouped.groupBy("source", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    inside = F.row_number().over(Window.partitionBy("source", "part").orderBy("mix", "id"))
    return grouped.withColumn("inside", inside).join(before, ["source", "part"]).withColumn(
        "number", F.col("before") + F.col("inside") - 1
    )


def mix_schedule(
    docs: DataFrame, weights: dict[str | None, float] | None = None, slot_docs: int = SLOT_DOCS,
    id_col: str = "doc_id", source_col: str = "source",
) -> DataFrame:
    """Per row of ``docs``: its id and source, the ``half`` of a block it is in, that half's ``release``, ``deadline`` and ``slot``, and ``place`` in it."""
    rows = docs.select(source_key(source_col).alias("source"), F.col(source_col).alias("name"), F.col(id_col).alias("id"))
    counts = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    whole = counts
    if weights is not None:
        wanted = {s: weights.get(s[1:] if s else None, 0.0) for s in counts}
        total = sum(wanted.values())
        if total <= 0:
            wanted, total = dict.fromkeys(counts, 1.0), float(len(counts))
        # a source without a weight still comes, as rarely as possible
        whole = {s: round(max(w / total, 1e-9) * WEIGHT_UNITS) for s, w in wanted.items()}
    units = sum(whole.values())
    shape = "array<struct<path_source:string,own:decimal(19,0),path:array<struct<whole:decimal(19,0),twice:decimal(19,0),rounded:int>>>>"
    plan = [
        F.struct(F.lit(s), F.lit(whole[s]), F.array(*[F.struct(F.lit(w), F.lit(2 * own), F.lit(r)) for w, own, r in path]))
        for s, path in merge_paths(whole).items()
    ] if counts else []
    paths = docs.sparkSession.range(1).select(F.inline(F.array(*plan).cast(shape) if plan else F.lit(None).cast(shape)))
    groups = max(64, sum(counts.values()) // 50_000)
    halves = numbered(rows, groups).withColumn("half", F.floor(F.col("number") / slot_docs))
    times = {
        "release": f"(cast(greatest(half - 1, 0) as decimal(19,0)) * {units}BD) div own",
        "deadline": f"(cast(half + 2 as decimal(19,0)) * {units}BD + own - 1) div own",
        "slot": "aggregate(path, half, (i, m) -> (cast(2 * i + 1 as decimal(19,0)) * m.whole - m.rounded) div m.twice)",
    }
    # the broadcast table has one row for each source
    return halves.join(F.broadcast(paths), F.col("source") == F.col("path_source")).select(
        F.col("id").alias(id_col), F.col("name").alias(source_col), "half",
        *[F.expr(e).alias(c) for c, e in times.items()], F.pmod("number", F.lit(slot_docs)).alias("place"),
    )


def placed(
    docs: DataFrame, weights: dict[str | None, float] | None = None, id_col: str = "doc_id", source_col: str = "source",
    position_col: str = "position",
) -> DataFrame:
    """``docs`` with ``position_col``, the place of each row in the mixed stream; the rows themselves stay where they are.

    Sorting by it gives the stream, whenever that is needed.  Rows that repeat an id share a position.
    """
    plan = mix_schedule(docs, weights, id_col=id_col, source_col=source_col)
    position = F.col("slot") * SLOT_DOCS + F.col("place")
    # stored first, so that Spark knows its size and need not move whole texts to join a small table
    places = staged(plan.groupBy(F.col(id_col).alias("place_id")).agg(F.min(position).alias("at")), "places")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != position_col]).alias("row")
    rows = docs.select(row, F.col(id_col).alias("id")).join(places, F.col("id").eqNullSafe(F.col("place_id")))
    return rows.select("row.*", F.col("at").alias(position_col))


def mixed(
    docs: DataFrame, weights: dict[str | None, float] | None = None, id_col: str = "doc_id", source_col: str = "source",
    position_col: str = "position",
) -> DataFrame:
    """``placed`` rows sorted by their positions, over partitions that each hold a stretch of the stream."""
    rows = placed(docs, weights, id_col, source_col, position_col)
    return rows.repartitionByRange(position_col).sortWithinPartitions(position_col)
