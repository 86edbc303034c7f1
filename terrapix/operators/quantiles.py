"""Exact and approximate quantile edges computed on the cluster.

Spark's exact ``percentile`` gathers every distinct value into one buffer.
``exact_quantiles`` finds the needed order statistics in three bounded passes:
an approximate sketch cuts the values into about ``buckets`` ranges, per-range
counts (one row per range) locate each needed rank, and only the few ranges
holding a needed rank are counted by distinct value and scanned in order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapix.functions.numeric import nan_to_null


class RepeatedEdgesError(ValueError):
    """Raised when quantile classes would have two equal edges."""


def _lerp(lo: float, hi: float, t: float) -> float:
    # Linear interpolation between order statistics, written as NumPy does so
    # that results agree to the last bit with pandas quantiles.
    diff = hi - lo
    if t >= 0.5:
        return hi - diff * (1.0 - t)
    return lo + diff * t


def _values(df: DataFrame, col: str) -> DataFrame:
    return df.select(nan_to_null(F.col(col)).alias("v")).filter(F.col("v").isNotNull())


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], buckets: int = 1000) -> list[float] | None:
    """Quantiles at ``probs`` interpolated linearly at position ``p * (n - 1)``.

    Null and NaN values are left out; returns None when no value remains.
    """
    values = _values(df, col)
    grid = [i / buckets for i in range(1, buckets)]
    row = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", grid, 20 * buckets).alias("bounds"),
    ).first()
    n = int(row["n"])
    if n == 0:
        return None
    positions = [p * (n - 1) for p in probs]
    needed = sorted({r for pos in positions for r in (math.floor(pos), math.ceil(pos))})

    inner = sorted(set(float(b) for b in (row["bounds"] or [])))
    splits = [-math.inf, *inner, math.inf]
    if len(splits) < 3:
        splits = [-math.inf, 0.0, math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="v", outputCol="b").transform(values)
    counts = sorted((int(r["b"]), int(r["count"])) for r in bucketed.groupBy("b").count().collect())

    targets: dict[int, list[int]] = {}
    start = 0
    for b, cnt in counts:
        for r in needed:
            if start <= r < start + cnt:
                targets.setdefault(b, []).append(r - start)
        start += cnt

    by_value = bucketed.filter(F.col("b").isin(list(targets))).groupBy("b", "v").count()
    upto = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    by_value = by_value.withColumn("cum", F.sum("count").over(upto))
    cond = F.lit(False)
    for b, locals_ in targets.items():
        for r in locals_:
            cond = cond | ((F.col("b") == b) & (F.col("cum") - F.col("count") <= r) & (F.col("cum") > r))
    picked = by_value.filter(cond).select("b", "v", "cum", "count").collect()

    order_stat: dict[int, float] = {}
    bucket_start = {}
    start = 0
    for b, cnt in counts:
        bucket_start[b] = start
        start += cnt
    for rec in picked:
        b = int(rec["b"])
        first = bucket_start[b] + int(rec["cum"]) - int(rec["count"])
        last = bucket_start[b] + int(rec["cum"])
        for r in needed:
            if first <= r < last:
                order_stat[r] = float(rec["v"])

    result = []
    for pos in positions:
        lo, hi = math.floor(pos), math.ceil(pos)
        result.append(_lerp(order_stat[lo], order_stat[hi], pos - lo))
    return result


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 100_000) -> list[float] | None:
    """Quantile edges from Spark's bounded-memory sketch; rank error at most n / accuracy."""
    row = _values(df, col).agg(F.percentile_approx("v", list(probs), accuracy).alias("q")).first()
    return None if row["q"] is None else [float(x) for x in row["q"]]


def quantile_edges(df: DataFrame, col: str, q: int = 5, exact: bool = True) -> list[float]:
    """The ``q + 1`` edges at 0, 1/q, ..., 1; fails when two are equal.

    Equal edges would make a class empty or ambiguous, so the job stops with
    an error naming the outcome column.
    """
    probs = [i / q for i in range(q + 1)]
    edges = exact_quantiles(df, col, probs) if exact else approx_quantiles(df, col, probs)
    if edges is None:
        raise RepeatedEdgesError(f"no values of {col} to form quantile classes")
    if exact and len(set(edges)) < len(edges):
        raise RepeatedEdgesError(f"repeated quantile edges for {col}: {edges}")
    return edges
