"""Jobs that keep state across runs: saved splits, the embedding table and the run-metrics table."""

from __future__ import annotations

import datetime as dt

from terrapix.operators.embeddings import upsert_embeddings
from terrapix.operators.splits import load_or_create_split


def test_saved_split_is_reused_and_extended(spark, tmp_path):
    path = str(tmp_path / "split")
    first = spark.createDataFrame([(f"ZM2012{i:08d}",) for i in range(40)], "cluster_id string")
    a = {r["cluster_id"]: r["split"] for r in load_or_create_split(spark, first, path).collect()}
    assert sum(v == "validation" for v in a.values()) == 6
    more = first.unionByName(spark.createDataFrame([(f"ZM2013{i:08d}",) for i in range(5)], "cluster_id string"))
    b = {r["cluster_id"]: r["split"] for r in load_or_create_split(spark, more, path).collect()}
    assert all(b[k] == v for k, v in a.items()) and len(b) == 45
    assert all(b[f"ZM2013{i:08d}"] == "train" for i in range(5))
    c = {r["cluster_id"]: r["split"] for r in load_or_create_split(spark, more, path).collect()}
    assert c == b and spark.read.parquet(path).count() == 45


def test_embedding_upserts(spark, tmp_path):
    table = str(tmp_path / "emb")
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    schema = "image_name string, model string, embedding array<float>, scored_at timestamp"
    old = spark.createDataFrame([("a.npy", "vit_b16", [1.0, 2.0], t0), ("b.npy", "vit_b16", [3.0], t0)], schema)
    new = spark.createDataFrame([("a.npy", "vit_b16", [5.0, 6.0], t1)], schema)
    upsert_embeddings(spark, new, table)
    once = sorted(upsert_embeddings(spark, old, table).collect())
    again = sorted(upsert_embeddings(spark, old, table).collect())
    assert once == again
    current = {r["image_name"]: r for r in once}
    assert current["a.npy"]["embedding"] == [5.0, 6.0] and current["a.npy"]["dims"] == 2 and current["b.npy"]["dims"] == 1


def test_embedding_conflicts_outlast_reloads(spark, tmp_path):
    table = str(tmp_path / "emb")
    t0, t1, t2 = (dt.datetime(2024, month, 1) for month in (1, 2, 3))
    load = lambda *rows: upsert_embeddings(
        spark, spark.createDataFrame([("a.npy", "m", *row) for row in rows], "image_name string, model string, embedding array<float>, scored_at timestamp"), table
    ).collect()
    assert load(([1.0], t1), ([2.0], t1)) == []
    assert load(([1.0], t1)) == [] and load(([3.0], t0)) == []
    assert spark.read.parquet(f"{table}/conflicts/version=000003").count() == 1
    assert [r["embedding"] for r in load(([4.0], t2))] == [[4.0]]
