"""Totals over everything that comes earlier in a global order, without one task for all rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapix.session import work_dir
from terrapix.sources.io import write_parquet


def add_running_totals(df: DataFrame, order: Sequence[Column], totals: Mapping[str, Column]) -> DataFrame:
    """Add for each of ``totals`` the sum of its expression over all earlier rows (0 for the first).

    Rows are dealt into ranges of the order and written once; each range is
    summed by itself and then moved up by the total of the ranges before it, a
    table of one row per range. Rows that tie in ``order`` get one of the
    possible sequences, the same for every use of the result.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows that tie are told apart by where they were read, or they would all fall into one range.
    keys = {f"_key{i}": column for i, column in enumerate([*order, F.monotonically_increasing_id()])}
    ranged = df.withColumns({**{f"_value_{n}": c.cast("long") for n, c in totals.items()}, **keys})
    ranged = ranged.repartitionByRange(parts, *keys).withColumn("_range", F.spark_partition_id())
    ranged = ranged.sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    written = write_parquet(ranged.drop(*keys), work_dir(spark, "ordered"))
    earlier = Window.partitionBy("_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written.groupBy("_range").agg(*(F.sum(f"_value_{n}").alias(f"_size_{n}") for n in totals))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", *(F.coalesce(F.sum(f"_size_{n}").over(before), F.lit(0)).alias(f"_before_{n}") for n in totals))
    inside = written.withColumns({n: F.coalesce(F.sum(f"_value_{n}").over(earlier), F.lit(0)) for n in totals})
    summed = inside.join(F.broadcast(offsets), "_range").withColumns({n: F.col(n) + F.col(f"_before_{n}") for n in totals})
    return summed.drop("_range", "_row", *(f"_value_{n}" for n in totals), *(f"_before_{n}" for n in totals))
