"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapix.session import work_dir
from terrapix.sources.io import write_parquet


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node itself, to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))  # edges run from the larger end a to the smaller end b
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node next to it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = both.where("b > a")
    return larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``edges`` (columns ``a``, ``b``).

    Alternates two steps that shorten paths towards the least node of each
    component until nothing changes, in a number of steps that grows with the
    logarithm of the longest path. Every step is written to the work folder,
    so lineage stays short and a lost executor costs one step. A node with
    very many links takes part through its minimum, which is aggregated before
    the shuffle. Self-links and repeated links are allowed; no links give no rows.
    """
    spark = edges.sparkSession
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    current = write_parquet(ordered, work_dir(spark, "links"))
    seen = None
    while True:
        current = write_parquet(_small_star(_large_star(current)), work_dir(spark, "links"))
        state = current.agg(F.count("*"), F.expr("sum(CAST(xxhash64(a, b) AS DECIMAL(38, 0)))")).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
