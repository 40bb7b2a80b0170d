"""A mergeable heavy-hitter summary (Misra-Gries) computed on executors.

Each task keeps at most ``k`` counters over its rows: batches are counted
exactly with pandas, merged into the counters, and whenever more than ``k``
remain the ``(k+1)``-th largest count is subtracted from all and non-positive
counters are dropped.  Counts never overestimate, and summed over tasks they
underestimate a key's true count by at most ``N / (k + 1)`` for ``N`` rows
(Agarwal et al., "Mergeable Summaries", 2012).  Only ``k`` rows per task and
one row count per task cross the shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def heavy_hitters(df: DataFrame, key: str, k: int) -> tuple[DataFrame, int]:
    """Merged summary ``(key, est)`` over all tasks, and the number of input rows.

    The per-task summaries are persisted, so the input is scanned once; the
    row count comes from the same summaries.
    """

    def summarize(batches):
        counters = pd.Series(dtype="int64")
        rows = 0
        for b in batches:
            rows += len(b)
            vc = b[key].dropna().value_counts()
            counters = counters.add(vc, fill_value=0).astype("int64")
            counters = _reduce(counters, k)
        out = pd.DataFrame({"key": counters.index.astype(str), "est": counters.values.astype("int64"), "rows": 0})
        yield pd.concat([out, pd.DataFrame({"key": [None], "est": [0], "rows": [rows]})], ignore_index=True)

    summaries = df.select(key).mapInPandas(summarize, "key string, est long, rows long").persist()
    total = summaries.agg(F.coalesce(F.sum("rows"), F.lit(0))).collect()[0][0]
    merged = summaries.filter(F.col("key").isNotNull()).groupBy("key").agg(F.sum("est").alias("est"))
    return merged, int(total)
