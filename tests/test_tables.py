"""Feature packing and log parsing on the sf0.01 tables against direct Python computations."""

from __future__ import annotations

import re

import numpy as np
import pyarrow.parquet as pq

from terrapix.plans import datasets


def test_pack_features_in_numeric_order(spark, sf001):
    raw = pq.read_table(f"{sf001}/cluster_features.parquet").to_pandas()
    cols = [f"feat_{i}" for i in range(1, 4000)]
    got = datasets.pack_cluster_features(spark, sf001).collect()
    assert len(got) == len(raw)
    want = sorted((r.dhsid, tuple(np.asarray(r[cols], dtype=float))) for _, r in raw.iterrows())
    assert sorted((r["cluster_id"], tuple(r["features"])) for r in got) == want
    assert all(len(r["features"]) == 3999 for r in got)


def test_attach_features_leaves_out_conflicts(spark, sf001):
    raw = pq.read_table(f"{sf001}/cluster_features.parquet").to_pandas().drop_duplicates()
    counts = raw.dhsid.value_counts()
    emb = pq.read_table(f"{sf001}/image_embeddings.parquet").to_pandas()
    clusters = set(emb[emb.model == "vit_b16"].image_name.str.split(".").str[0])
    want = {c for c in clusters if counts.get(c, 0) == 1}
    got = {r["cluster_id"] for r in datasets.attach_features(spark, sf001).collect()}
    assert got == want


def _blocks(text):
    parts = re.split(r"(?m)^(?=Epoch: \d+, Step: \d+)", text)
    return [p for p in parts if re.match(r"Epoch: \d+, Step: \d+", p)]
