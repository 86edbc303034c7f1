"""Profiles of survey outcomes: ranges and equal-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapix.functions.numeric import is_missing, nan_to_null


def outcome_ranges(df: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Minimum, maximum, present and missing counts of each outcome column, in one pass."""
    aggs = []
    for c in outcomes:
        v = nan_to_null(F.col(c))
        aggs += [
            F.min(v).alias(f"{c}__low"),
            F.max(v).alias(f"{c}__high"),
            F.count(v).alias(f"{c}__present"),
            F.sum(is_missing(F.col(c)).cast("long")).alias(f"{c}__missing"),
        ]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"'{c}', `{c}__low`, `{c}__high`, `{c}__present`, coalesce(`{c}__missing`, 0L)" for c in outcomes
    )
    return wide.selectExpr(f"stack({len(outcomes)}, {rows}) as (outcome, low, high, n_present, n_missing)")


def bin_index(x: F.Column, low: float, high: float, bins: int) -> F.Column:
    """Equal-width bin of ``x`` on ``[low, high]``: left-closed bins, the last also closed.

    Values outside the range give null. The first guess ``floor((x - low) / w)``
    is corrected against the edges ``low + i * w`` so that a value on an edge
    lands in the bin the edge opens.
    """
    w = (high - low) / bins
    guess = F.floor((x - F.lit(low)) / F.lit(w)).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    lower = F.lit(low) + guess.cast("double") * F.lit(w)
    upper = F.lit(low) + (guess + 1).cast("double") * F.lit(w)
    fixed = (
        F.when(x < lower, guess - 1)
        .when((x >= upper) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    inside = (x >= F.lit(low)) & (x <= F.lit(high))
    return F.when(inside, F.when(x == F.lit(high), F.lit(bins - 1)).otherwise(fixed))


def histogram(
    df: DataFrame, col: str, bins: int, low: float, high: float, by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Equal-width histogram with empty bins as zero.

    Returns ``(*by, bin, lower, upper, count)``. ``groups`` lists the values of
    ``by`` that get a full set of bins; by default those present in ``df``.
    Null and NaN values are left out.
    """
    x = nan_to_null(F.col(col))
    binned = df.select(*by, bin_index(x, low, high, bins).alias("bin")).filter(F.col("bin").isNotNull())
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    w = (high - low) / bins
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    if by:
        keys = groups if groups is not None else df.select(*by).distinct()
        grid = _expand(keys, bins)
    out = grid.join(counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        (F.lit(low) + F.col("bin").cast("double") * F.lit(w)).alias("lower"),
        (F.lit(low) + (F.col("bin") + 1).cast("double") * F.lit(w)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    return out


def _expand(keys: DataFrame, bins: int) -> DataFrame:
    # One row per group value and bin, generated from the (small) group table.
    return keys.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))


def with_relative(hist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``relative``: each bin's count over the largest count of its histogram (0 if all are 0)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    top = F.max("count").over(w)
    return hist.withColumn("relative", F.when(top > 0, F.col("count") / top).otherwise(F.lit(0.0)))
