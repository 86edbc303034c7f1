"""Reproducible holdout splits and per-epoch batches.

Order comes from an MD5 digest of the seed and the id, which DuckDB and other
engines can recompute, and positions come from ``global_rank``, so the result
does not depend on partitioning or the order rows arrive in.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapix.operators.ranking import global_rank
from terrapix.sources.io import complete_tables


def seeded_digest(seed: int, *parts) -> F.Column:
    """Lower-case hex MD5 of ``seed:part:...``, such as ``md5('231:KQ200400012345')``."""
    pieces = [F.lit(str(seed))]
    for p in parts:
        pieces += [F.lit(":"), (F.col(p) if isinstance(p, str) else p).cast("string")]
    return F.md5(F.concat(*pieces))


def holdout_split(clusters: DataFrame, fraction: float = 0.15, seed: int = 231, id_col: str = "cluster_id") -> DataFrame:
    """Hold out exactly ``floor(n * fraction)`` clusters as validation.

    Clusters are ordered by the MD5 digest of ``seed:id`` (ties by id) and
    numbered from 1; the last ``floor(n * fraction)`` positions are validation.
    Returns ``(cluster_id, position, split)``.
    """
    ids = clusters.select(F.col(id_col).alias("cluster_id")).distinct()
    ids = ids.withColumn("_h", seeded_digest(seed, "cluster_id"))
    ranked = global_rank(ids, ["_h", "cluster_id"]).drop("_h")
    n = ids.count()
    n_train = n - math.floor(n * fraction)
    split = F.when(F.col("position") > F.lit(n_train), F.lit("validation")).otherwise(F.lit("train"))
    return ranked.select("cluster_id", "position", split.alias("split"))


def epoch_batches(split: DataFrame, size: int = 16, epochs: int = 10, seed: int = 231) -> DataFrame:
    """Batches of training clusters reshuffled each epoch, and fixed validation batches.

    For epoch ``e`` training clusters are ordered by MD5 of ``seed:e:id`` (ties
    by id); validation clusters appear once with epoch -1 in holdout position
    order. ``position`` counts from 0 and ``batch`` is ``position // size``,
    so only the last batch of a set is short.
    """
    train = split.filter(F.col("split") == "train").select("cluster_id")
    per_epoch = train.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    per_epoch = per_epoch.withColumn("_h", seeded_digest(seed, "epoch", "cluster_id"))
    ranked_train = global_rank(per_epoch, ["_h", "cluster_id"], group_cols=["epoch"], rank_col="_pos").drop("_h")
    ranked_train = ranked_train.withColumn("split", F.lit("train"))
    val = (
        split.filter(F.col("split") == "validation")
        .select("cluster_id", F.lit(-1).alias("epoch"), "position")
    )
    ranked_val = global_rank(val, ["position", "cluster_id"], rank_col="_pos").drop("position")
    ranked_val = ranked_val.withColumn("split", F.lit("validation"))
    both = ranked_train.unionByName(ranked_val)
    pos = (F.col("_pos") - 1).cast("long")
    return both.select(
        "cluster_id",
        F.col("epoch").cast("int").alias("epoch"),
        "split",
        pos.alias("position"),
        F.floor(pos / F.lit(size)).cast("long").alias("batch"),
    )


def load_or_create_split(spark, clusters: DataFrame, path: str, fraction: float = 0.15, seed: int = 231) -> DataFrame:
    """Reuse the split saved at ``path``, or create it with ``holdout_split`` and save it.

    Clusters missing from a saved split are added as train, so saved
    assignments never change and later runs return the same rows. Every save
    is a folder of its own under ``path``, which counts once it is complete: a
    save that was stopped leaves no trace in the split.
    """
    ids = clusters.select("cluster_id").distinct()
    saves = complete_tables(spark, path)
    if saves:
        known = spark.read.parquet(*saves).select("cluster_id")
        new = ids.join(known, "cluster_id", "left_anti").withColumn("split", F.lit("train"))
    else:
        new = holdout_split(ids, fraction=fraction, seed=seed).select("cluster_id", "split")
    if not saves or not new.isEmpty():
        new.write.parquet(f"{path}/save={len(saves):06d}-{uuid.uuid4().hex[:8]}")
    saved = spark.read.parquet(*complete_tables(spark, path))
    return saved.join(ids, "cluster_id", "left_semi").select("cluster_id", "split")
