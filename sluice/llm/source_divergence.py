"""How far the sources of a language differ in the words they use, and by which words.

Every document becomes an exact sparse vector of its terms.  Vectors are summed by language and
source, and a language keeps each term that at least ``min_docs`` of its documents hold; there is no cap on
the vocabulary.  It stays a table throughout, as Spark's own ``CountVectorizer`` would pass it through the driver and
broadcast it, and it grows with the corpus.

A source's share of a term is smoothed and counted in whole billionths, so that all results are exact.
Sources are compared in blocks of terms, each a small matrix of the sources and terms that occur in it, and the sums of the
blocks are added up.  A term that many sources use is thus never turned into rows for all pairs of them.

Defined cases: a NULL text, language or source is the empty text.  A source without kept terms still takes part, with the
share that terms get which it lacks; in a language without kept terms all differences are 0.  Long texts are read whole, repeated rows
count as often as they occur, and other columns are not read.  An empty table gives an empty table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import ascii_lower_table, staged

MIN_DOCS = 30
TOP_TERMS = 50
#: Added to the count of every kept term.
SMOOTHING = 5
#: Non-zero counts in one block of terms, about.
BLOCK_COUNTS = 200_000
#: Numbers in the matrix that is held at once when sources are compared.
MATRIX_CELLS = 4_000_000

#: Texts whose words a worker holds at once.
TEXTS_COUNTED = 100

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalpha())
_FOLD = np.frombuffer(ascii_lower_table(_SEPARATORS), np.uint8)
_VECTOR = pa.list_(pa.struct([("term", pa.string()), ("n", pa.int64())]))


def count_vectors(texts: pa.Array) -> pa.Array:
    """Each text's distinct terms with their counts."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    folded = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(bounds - bounds[0]), pa.py_buffer(_FOLD[data])])
    words = pc.ascii_split_whitespace(folded)
    coded = words.flatten().dictionary_encode()
    size = max(1, len(coded.dictionary))
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    found, n = np.unique(text_of * size + coded.indices.to_numpy(), return_counts=True)
    terms = coded.dictionary.take(pa.array(found % size))
    kept = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)
    starts = np.searchsorted((found // size)[kept], np.arange(len(texts) + 1)).astype(np.int32)
    vectors = pa.StructArray.from_arrays([terms.filter(pa.array(kept)), pa.array(n[kept])], ["term", "n"])
    return pa.ListArray.from_arrays(pa.array(starts), vectors).cast(_VECTOR)


def term_sums(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and documents with it; a NULL term stands for documents without any."""
    text = lambda name, c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)

    @F.arrow_udf("array<struct<term:string,n:bigint>>")
    def vectors(texts: pa.Array) -> pa.Array:
        # a few texts at a time, so that long ones fit a worker's memory
        parts = [count_vectors(texts.slice(i, TEXTS_COUNTED)) for i in range(0, len(texts), TEXTS_COUNTED)]
        return pa.concat_arrays(parts) if parts else pa.array([], _VECTOR)

    rows = docs.select(text("lang", lang_col), text("source", source_col), text("text", text_col)).select(
        "lang", "source", F.explode_outer(vectors("text")).alias("t")
    )
    return rows.groupBy("lang", "source", "t.term").agg(F.coalesce(F.sum("t.n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in whole billionths, plus one."""
    above, below = (count + SMOOTHING).cast("decimal(19,0)") * 1_000_000_000, (total + SMOOTHING * terms).cast("decimal(19,0)")
    return F.when(below > 0, 1 + F.call_function("div", above, below)).otherwise(F.lit(1)).cast("long")


def differences(block: pd.DataFrame) -> pd.DataFrame:
    """``lang, source, item, value``: the summed absolute differences of all sources of one block, from their shares.

    Rows without a term hold the share that a source has of each term it lacks.
    """
    base = block[block["term"].isna()].sort_values("source")
    named = block[block["term"].notna()]
    sources, lacking = base["source"].to_numpy(), base["p"].to_numpy(np.int64)
    row = pd.Index(sources).get_indexer(named["source"])
    column, names = pd.factorize(named["term"])
    order = np.argsort(column, kind="stable")
    row, column, p = row[order], column[order], named["p"].to_numpy(np.int64)[order]
    total = np.zeros((len(sources), len(sources)), np.int64)
    width = max(1, MATRIX_CELLS // max(1, len(sources)))
    for start in range(0, len(names), width):
        own = slice(*np.searchsorted(column, (start, start + width)))
        shares = np.repeat(lacking[:, None], min(width, len(names) - start), axis=1)
        shares[row[own], column[own] - start] = p[own]
        for i in range(len(sources)):
            total[i] += np.abs(shares - shares[i]).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": sources[one], "item": sources[other], "value": total[one, other]})


def source_divergence(
    docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS,
    lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """``lang, source, part, item, value, rank``: per source of a language, how far every other source is from it (part ``pair``), and
    the ``top_terms`` that it uses more than the language does (part ``term``)."""
    sums = staged(term_sums(docs, lang_col, source_col, text_col), "sums")
    vocabulary = sums.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(
        F.col("docs") >= min_docs
    )
    kept = staged(sums.join(vocabulary.select("lang", "term", "lang_n"), ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept")
    langs = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = staged(
        sums.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0), "groups"
    )
    n, total, terms = F.col("n"), F.col("total"), F.col("terms")
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(n, total, terms).alias("p"), share(F.col("lang_n"), F.col("lang_total"), terms).alias("q")
    )

    blocks = max(1, -(-kept.count() // BLOCK_COUNTS))
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")
    lacking = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), share(F.lit(0), total, terms).alias("p"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    compared = shares.select("lang", "source", "term", "p", block.alias("block")).unionByName(lacking).groupBy("lang", "block").applyInPandas(
        differences, "lang string, source string, item string, value long"
    )
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    telling = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", rank]
    return pairs.select(*columns("pair")).unionByName(telling.select(*columns("term")).where(F.col("rank") <= top_terms))
