"""Image jobs on the sf0.01 tables against NumPy computed straight from the raw rows."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from terrapix.operators import image_kernels as K
from terrapix.plans import images


def _raw(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


def test_compose_rgb_bytes(spark, sf001):
    raw = _raw(sf001, "tile_records").drop_duplicates(subset=["path", "record_no", "ingested_at"])
    raw = raw.sort_values("ingested_at").groupby(["path", "record_no"]).tail(1)
    got = {(r["path"], r["record_no"]): r for r in images.compose_rgb_images(spark, sf001).collect()}
    valid = raw[raw.red.map(len).eq(1024) & raw.green.map(len).eq(1024) & raw.blue.map(len).eq(1024)]
    assert len(got) == len(valid)
    for _, row in valid.iterrows():
        x = np.stack([row.red, row.green, row.blue], -1).astype(np.float64).reshape(32, 32, 3)
        lo, hi = x.min(), x.max()
        want = np.zeros_like(x) if hi == lo else np.floor(255.0 * (x - lo) / (hi - lo))
        r = got[(row.path, row.record_no)]
        assert r["pixels"] == want.astype(np.uint8).tobytes()
        assert (r["low"], r["high"]) == (lo, hi)


def test_rollout_on_delivered_maps(spark, sf001):
    raw = _raw(sf001, "attention_maps").drop_duplicates(subset=["image_name", "model"])
    got = {(r["image_name"], r["model"]): r for r in images.attention_rollout(spark, sf001).collect()}
    for _, row in raw.iterrows():
        size = row.layers * row.heads * row.tokens * row.tokens
        if len(row.weights) != size:
            assert (row.image_name, row.model) not in got
            continue
        w = np.asarray(row.weights, dtype=np.float64).reshape(row.layers, row.heads, row.tokens, row.tokens)
        joint = np.eye(row.tokens)
        for layer in range(row.layers):
            b = w[layer].mean(0) + np.eye(row.tokens)
            joint = (b / b.sum(-1, keepdims=True)) @ joint
        assert np.allclose(got[(row.image_name, row.model)]["mask"], joint[0, 1:])


def test_eval_tensor_standardisation(spark, sf001):
    first = images.compose_rgb_images(spark, sf001).orderBy("path", "record_no").first()
    tensor = images.preprocess_eval_images(spark, sf001).filter(
        f"path = '{first['path']}' and record_no = {first['record_no']}"
    ).first()
    img = np.frombuffer(first["pixels"], np.uint8).reshape(32, 32, 3).astype(np.float64)
    ref = K.resize(img[None], 224, 224)[0] / 255.0
    ref = (ref - np.array(K.IMAGENET_MEAN)) / np.array(K.IMAGENET_STD)
    assert tensor["shape"] == [3, 224, 224]
    assert np.allclose(np.asarray(tensor["values"]).reshape(3, 224, 224), ref.transpose(2, 0, 1), atol=1e-5)


def test_rebuilt_dataset_has_no_old_files(spark, sf0001, tmp_path):
    out = str(tmp_path)
    first = images.build_image_dataset(spark, sf0001, out_dir=out).select("cluster_id").distinct().count()
    old = images.current_export(spark, out)
    with open(f"{old}/gone.npy", "wb") as left_over:
        left_over.write(b"")
    again = images.build_image_dataset(spark, sf0001, out_dir=out)
    good, bad = images.read_npy_images(spark, images.current_export(spark, out))
    assert images.current_export(spark, out) != old and bad.count() == 0
    assert good.count() == again.select("cluster_id").distinct().count() == first


def test_overlay_has_a_row_for_each_model(spark, sf001, tmp_path):
    for table in ("tile_records", "attention_maps"):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        if table == "attention_maps":
            rows = rows.unionByName(rows.withColumn("model", F.lit("other")))
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    both, one = (images.attention_overlay(spark, folder).collect() for folder in (str(tmp_path), sf001))
    assert one and {(r["image_name"], r["model"]) for r in both} == {(r["image_name"], m) for r in one for m in (r["model"], "other")}
    assert len({(r["image_name"], bytes(r["pixels"])) for r in both}) == len(one)
