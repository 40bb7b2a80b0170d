"""Exact order statistics without sorting everything into one task.

``kth_distinct`` finds the k-th smallest distinct value of a column.  Approximate
percentiles bracket the rank and exact counts tell on which side of the bracket it
lies, again and again, until few enough values are left to send to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Half the width of a bracket, far above the error of the percentiles that set it.
_MARGIN = 0.01


def kth_distinct(df: DataFrame, col: str, k: int, slice_size: int = 20000):
    """The k-th smallest (0-based) distinct non-NULL value of ``col``; at most ``slice_size`` values are collected."""
    v = F.col("v")
    values = df.select(F.col(col).alias("v")).filter(v.isNotNull()).distinct().persist()
    try:
        size, left = values.count(), values
        if not 0 <= k < size:
            raise ValueError(f"rank {k} outside 0..{size - 1}")
        while size > slice_size:
            q = k / size
            lo, hi = left.agg(F.percentile_approx("v", [max(q - _MARGIN, 0.0), min(q + _MARGIN, 1.0)], 10000)).first()[0]
            below, upto = left.agg(F.count_if(v < F.lit(lo)), F.count_if(v <= F.lit(hi))).first()
            if k < below:
                left, size = left.filter(v < F.lit(lo)), below
            elif k < upto:
                left, size, k = left.filter(v.between(F.lit(lo), F.lit(hi))), upto - below, k - below
            else:
                left, size, k = left.filter(v > F.lit(hi)), size - upto, k - upto
        return sorted(r[0] for r in left.collect())[k]
    finally:
        values.unpersist()


def lower_median_distinct(df: DataFrame, col: str):
    """The lower median of the distinct values of ``col``."""
    n = df.select(col).filter(F.col(col).isNotNull()).distinct().count()
    return kth_distinct(df, col, (n - 1) // 2)
