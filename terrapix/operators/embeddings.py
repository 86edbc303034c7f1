"""A current-embedding table kept by merging loads of new scorings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.sources.io import complete_tables

KEY = ["image_name", "model"]
COLUMNS = ["image_name", "model", "embedding", "scored_at"]


def _latest_state(spark: SparkSession, table: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the last complete version; 0 and None before the first load."""
    versions = [path for path in complete_tables(spark, table) if "/version=" in path]
    if not versions:
        return 0, None
    return int(versions[-1].rsplit("=", 1)[1]), spark.read.parquet(versions[-1])


def current_embeddings(spark: SparkSession, table: str) -> DataFrame | None:
    """One embedding per image and model, or None before the first load."""
    _, state = _latest_state(spark, table)
    return None if state is None else state.filter("NOT conflict").select(*COLUMNS, F.size("embedding").alias("dims"))


def _latest_scorings(rows: DataFrame) -> DataFrame:
    """The latest scoring of each pair; two rows marked ``conflict`` where scorings of that time differ."""
    time = F.unix_micros("scored_at")
    latest = rows.groupBy(*KEY).agg(
        F.max(F.struct(time.alias("t"), "embedding")).alias("greatest"),
        F.min(F.struct((-time).alias("t"), "embedding")).alias("least"),
        F.max("scored_at").alias("scored_at"),
    )
    found = F.array_distinct(F.array("greatest.embedding", "least.embedding"))
    return latest.select(*KEY, "scored_at", F.explode(found).alias("embedding"), (F.size(found) > 1).alias("conflict"))


def upsert_embeddings(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Merge a load into the table: per ``(image_name, model)`` the latest scoring wins.

    Each merge writes a new complete version, so a failed load leaves the
    previous version current. Reloading the same rows gives the same table and
    an older scoring never replaces a newer one. Pairs whose latest scorings
    differ at the same time have no current embedding; both stay in the stored
    version, so that a reload or an older scoring does not settle the matter,
    and ``conflicts/version=N`` lists the pairs.
    """
    number, state = _latest_state(spark, table)
    rows = incoming.select(*COLUMNS)
    if state is not None:
        rows = rows.unionByName(state.select(*COLUMNS))
    version = f"version={number + 1:06d}"
    _latest_scorings(rows).write.mode("overwrite").parquet(f"{table}/{version}")
    conflicts = spark.read.parquet(f"{table}/{version}").filter("conflict").select(*KEY, "scored_at").distinct()
    conflicts.write.mode("overwrite").parquet(f"{table}/conflicts/{version}")
    return current_embeddings(spark, table)
