"""Removal of passages that repeat across documents, by sliding spans of sentences.

From each sentence, and back from each, the shortest run of at least ``SPAN_SENTENCES`` consecutive
sentences with at least ``SPAN_WORDS`` words is hashed, so passages of short lines are covered from end to end.
So is each sentence with twice as many words alone, since it is a passage by itself.  The
hashes are joined over all documents.  A span stays in the document with the smallest id
that has it, where it stands first; every sentence that another occurrence covers is removed.
Sentences are compared in lower case and without regard to white space.

Hashes are counted before they are joined, and only those in several documents are looked up, so a
passage that very many documents share is one row on one side of the join.

Defined cases: NULL and empty texts become empty.  Rows that repeat an id count as one document, and
the same spans are removed from each.  A NULL id ranks after all others.  An empty table gives an
empty table.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import staged, whole_text

SPAN_SENTENCES = 2
SPAN_WORDS = 12

_SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+|\n|$)\s*")


def sentences(text: str) -> list[str]:
    """The text cut after each sentence or line; the parts add up to the text."""
    return [s for s in _SENTENCE.findall(text) if s]


def spans_of(parts: list[str], width: int, least_words: int) -> list[tuple[int, int, int]]:
    """(first sentence, sentences, hash) of each shortest run of ``width`` sentences or more, and of each long sentence."""
    words = [s.lower().split() for s in parts]
    joined, sizes = [" ".join(w) for w in words], [len(w) for w in words]
    before = [0, *accumulate(sizes)]
    runs = {(i, 1) for i, n in enumerate(sizes) if n >= 2 * least_words}
    for i in range(len(parts) - width + 1):
        end = max(i + width, bisect_left(before, before[i] + least_words))
        if end <= len(parts):
            runs.add((i, end - i))
    for end in range(width, len(parts) + 1):
        start = min(end - width, bisect_right(before, before[end] - least_words) - 1)
        if start >= 0:
            runs.add((start, end - start))
    return [(i, n, xxhash.xxh64_intdigest("\n".join(joined[i : i + n])) - (1 << 63)) for i, n in sorted(runs)]


def without_spans(text: str, elsewhere: set[int], width: int, least_words: int) -> tuple[str, int, int]:
    """The text without the sentences that a span in ``elsewhere``, or one seen earlier in it, covers; sentences before and removed."""
    parts = sentences(text)
    seen, covered = set(elsewhere), set()
    for i, n, h in spans_of(parts, width, least_words):
        if h in seen:
            covered.update(range(i, i + n))
        seen.add(h)
    return "".join(s for i, s in enumerate(parts) if i not in covered), len(parts), len(covered)


def remove_repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SPAN_SENTENCES, least_words: int = SPAN_WORDS
) -> DataFrame:
    """Per row of ``docs``: its id, the ``text`` that is left, ``n_sentences`` before and ``n_removed``."""

    @F.arrow_udf("array<bigint>")
    def hashed(texts: pa.Array) -> pa.Array:
        found = ({h for _, _, h in spans_of(sentences(t.as_py()), width, least_words)} for t in texts)
        return pa.array(map(list, found), pa.list_(pa.int64()))

    @F.arrow_udf("text string, n_sentences int, n_removed int")
    def cleaned(texts: pa.Array, elsewhere: pa.Array) -> pa.Array:
        rows = [without_spans(t.as_py(), set(e.as_py() or ()), width, least_words) for t, e in zip(texts, elsewhere)]
        columns = list(zip(*rows)) or [(), (), ()]
        kinds = [pa.string(), pa.int32(), pa.int32()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["text", "n_sentences", "n_removed"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    spans = staged(rows.select("id", F.explode(hashed("text")).alias("span")), "spans")
    holders = spans.groupBy("span").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count_if(F.col("id").isNull()).alias("unnamed"))
    shared = staged(holders.where("first < last or (first is not null and unnamed > 0)").select("span", "first"), "shared-spans")
    elsewhere = spans.join(shared, "span").where("id is null or id > first").groupBy("id").agg(F.collect_set("span").alias("elsewhere"))
    found = elsewhere.withColumnRenamed("id", "other")
    return rows.join(found, F.col("id").eqNullSafe(F.col("other")), "left").select(
        F.col("id").alias(id_col), cleaned("text", "elsewhere").alias("c")
    ).select(id_col, "c.*")
