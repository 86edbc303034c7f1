"""Global ranking without an unpartitioned window.

``row_number`` over a window with no ``partitionBy`` moves every row into one
task. Instead rows are range-partitioned on the order keys, sorted within each
partition and numbered there; a small table of per-partition counts (at most
partitions x groups rows) turns local numbers into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapix.session import work_dir
from terrapix.sources.io import write_parquet

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def global_rank(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    rank_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order_cols`` order within its group.

    ``order_cols`` (with ``group_cols``) must identify a row uniquely, so that
    the numbering does not depend on how rows arrive; callers end the order
    with an id. Groups must be few (such as epochs), since the count table
    holds one row per partition and group and is broadcast.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    # Range bounds come from a sample whose outcome depends on the order rows
    # arrive in, so the numbered rows are written once to the shared work
    # folder: the counts and the rows below then read the same numbering,
    # also after a lost executor.
    tagged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS))
    )
    tagged = write_parquet(tagged, work_dir(spark, "global_rank"))
    counts = tagged.groupBy("_pid", *group_cols).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    ranked = tagged.join(F.broadcast(offsets.drop("_cnt")), ["_pid", *group_cols])
    position = F.col("_local") - F.col("_first") + F.col("_before") + 1
    return ranked.withColumn(rank_col, position.cast("long")).drop("_mid", "_pid", "_local", "_first", "_before")
