"""De-duplication of delivered tables: exact repeats, conflicts and latest versions.

Both operators aggregate by key with map-side partial aggregation, so a key or
a row copied many times collapses before the shuffle instead of landing whole
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_repeats(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key with the input columns, ``conflict`` and ``n_rows``, in one aggregation.

    ``conflict`` is true when the key's rows differ; the other columns then
    hold its least row. Jobs that need both the clean rows and the conflicts
    write this once and split it, instead of aggregating twice.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key]
    row = F.struct(*[F.col(c) for c in others])
    agg = df.groupBy(*key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.count(F.lit(1)).alias("n_rows"))
    return agg.select(
        *key, *[F.col("_lo")[c].alias(c) for c in others], (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflict"), "n_rows"
    )


def resolve_repeats(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Count exact repeated rows once and set aside keys whose rows still differ.

    Returns ``(unique, conflicts)``: ``unique`` has one row per key whose rows
    are all equal (NaN equals NaN, null equals null), with the input columns;
    ``conflicts`` has the other keys with ``n_rows``, their number of rows.
    One aggregation: the least and greatest row of each key agree exactly when
    all its rows are equal.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key]
    if not others:
        unique = df.select(*key).distinct()
        return unique, unique.limit(0).withColumn("n_rows", F.lit(0).cast("long"))
    row = F.struct(*[F.col(c) for c in others])
    agg = df.groupBy(*key).agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    unique = agg.filter(same).select(*key, *[F.col("_lo")[c].alias(c) for c in others])
    conflicts = agg.filter(~same).select(*key, F.col("_n").alias("n_rows"))
    return unique, conflicts


def _order_value(c: Column, data_type: str) -> Column:
    if data_type == "timestamp":
        return F.unix_micros(c)
    return c.cast("long")


def latest_per_key(
    df: DataFrame, key: Sequence[str], time_col: str, on_tie: str = "conflict"
) -> tuple[DataFrame, DataFrame]:
    """Keep the row with the latest ``time_col`` per key, after counting exact repeats once.

    Returns ``(latest, conflicts)``. ``latest`` has the input columns plus
    ``attempts``, the number of distinct rows of the key. Keys where two
    differing rows share the latest time go to ``conflicts`` (key columns, the
    time and ``attempts``) instead; with ``on_tie="greatest"`` the greatest of
    them is kept and ``conflicts`` is empty. Two aggregations with partial aggregation:
    exact repeats, then per key the greatest ``(time, row)`` and the least
    ``(-time, row)``, which agree exactly when the latest row is unique.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key and c != time_col]
    dtype = dict(df.dtypes)[time_col]
    t = _order_value(F.col(time_col), dtype)
    distinct = df.distinct()
    rest = F.struct(*[F.col(c) for c in others]) if others else F.lit(0)
    agg = distinct.groupBy(*key).agg(
        F.max(F.struct(t.alias("t"), rest.alias("r"))).alias("_hi"),
        F.min(F.struct((-t).alias("t"), rest.alias("r"))).alias("_lo"),
        F.max(F.col(time_col)).alias("_time"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
    )
    same = F.col("_hi.r").eqNullSafe(F.col("_lo.r"))
    if on_tie == "greatest":
        same = F.lit(True)
    cols = []
    for c in df.columns:
        if c in key:
            cols.append(F.col(c))
        elif c == time_col:
            cols.append(F.col("_time").alias(c))
        else:
            cols.append(F.col("_hi.r")[c].alias(c))
    latest = agg.filter(same).select(*cols, "attempts")
    conflicts = agg.filter(~same).select(*key, F.col("_time").alias(time_col), "attempts")
    return latest, conflicts
