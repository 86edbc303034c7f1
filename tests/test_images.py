"""Image kernels and jobs against direct NumPy computations on small made-up tiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from terrapix.operators import image_kernels as K
from terrapix.operators import images as I
from terrapix.operators import tiles as TL
from terrapix.operators.arrow import parts


def direct_bilinear(img, out_h, out_w):
    """Per-pixel bilinear resize with half-pixel centres and edge repeat, written as a loop."""
    h, w = img.shape[:2]
    out = np.zeros((out_h, out_w) + img.shape[2:])
    for y in range(out_h):
        sy = min(max((y + 0.5) * h / out_h - 0.5, 0), h - 1)
        y0 = int(np.floor(sy)); y1 = min(y0 + 1, h - 1); fy = sy - y0
        for x in range(out_w):
            sx = min(max((x + 0.5) * w / out_w - 0.5, 0), w - 1)
            x0 = int(np.floor(sx)); x1 = min(x0 + 1, w - 1); fx = sx - x0
            top = img[y0, x0] * (1 - fx) + img[y0, x1] * fx
            bottom = img[y1, x0] * (1 - fx) + img[y1, x1] * fx
            out[y, x] = top * (1 - fy) + bottom * fy
    return out


def test_resize_matches_direct_loop():
    rng = np.random.default_rng(1)
    img = rng.integers(0, 256, (8, 8, 3)).astype(np.float64)
    assert np.allclose(K.resize(img[None], 20, 13)[0], direct_bilinear(img, 20, 13))
    assert np.allclose(K.resize(img[None], 3, 5)[0], direct_bilinear(img, 3, 5))


def test_compose_rgb_scaling():
    red = np.arange(64, dtype=np.float32)[None]
    pixels, low, high = K.compose_rgb(red, red[:, ::-1].copy(), -red, 8)
    assert low[0] == -63 and high[0] == 63
    assert pixels.shape == (1, 8, 8, 3)
    x = np.stack([red[0], red[0][::-1], -red[0]], -1).reshape(8, 8, 3).astype(np.float64)
    assert np.array_equal(pixels[0], np.floor(255 * (x + 63) / 126).astype(np.uint8))
    flat, _, _ = K.compose_rgb(np.ones((1, 64), np.float32), np.ones((1, 64), np.float32), np.ones((1, 64), np.float32), 8)
    assert not flat.any()


def test_rollout_matches_direct_product():
    rng = np.random.default_rng(3)
    w = rng.random((2, 2, 5, 5))
    w /= w.sum(-1, keepdims=True)
    got = K.attention_rollout(w.reshape(-1), 2, 2, 5)
    b = [(w[l].mean(0) + np.eye(5)) / (w[l].mean(0) + np.eye(5)).sum(-1, keepdims=True) for l in range(2)]
    expected = (b[1] @ b[0])[0, 1:]
    assert np.allclose(got, expected) and got.sum() < 1 and (got > 0).all()


def _tile_frame(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(6):
        band = rng.random(64).astype(np.float32).tolist()
        red = band if i != 4 else band[:10]
        rows.append((f"raw/KQ2004_2004/KQ2004_2004_{i}.tfrecord", 0, f"KQ20040000000{i}", 20.0, 20.0, 10.0, red, band[::-1], [-v for v in band], 100, None, None))
    rows.append(rows[0])
    schema = "path string, record_no int, dhsid string, mean_bmi float, median_bmi float, under5_mortality_rate float, red array<float>, green array<float>, blue array<float>, file_bytes bigint, modified_at timestamp, ingested_at timestamp"
    return spark.createDataFrame(rows, schema), rows


def test_compose_job_and_tensors(spark):
    tiles, rows = _tile_frame(spark)
    decoded = TL.decoded_records(tiles, 8, extra=("red", "green", "blue"))
    current = TL.current_records(I.compose_images(decoded, 8))
    got = {r["path"]: r for r in current.collect()}
    assert len(got) == 6 and not got[rows[4][0]]["valid"] and got[rows[4][0]]["pixels"] is None
    r0 = rows[0]
    x = np.stack([r0[6], r0[7], r0[8]], -1).astype(np.float64).reshape(8, 8, 3)
    expected = np.floor(255 * (x - x.min()) / (x.max() - x.min())).astype(np.uint8).tobytes()
    assert got[r0[0]]["pixels"] == expected
    images = current.filter("valid").withColumn("height", F.lit(8)).withColumn("width", F.lit(8))
    tensors = {r["path"]: r for r in I.to_tensors(images, mode="square", size=16).collect()}
    t = np.asarray(tensors[r0[0]]["values"]).reshape(3, 16, 16)
    img = np.frombuffer(expected, np.uint8).reshape(8, 8, 3).astype(np.float64)
    ref = (direct_bilinear(img, 16, 16) / 255 - 0.5) / 0.5
    assert tensors[r0[0]]["shape"] == [3, 16, 16]
    assert np.allclose(t, np.transpose(ref, (2, 0, 1)), atol=1e-5)
    back = {r["path"]: r for r in I.tensors_to_images(I.unit_tensors(images)).collect()}
    restored = np.frombuffer(back[r0[0]]["pixels"], np.uint8).astype(int)
    assert np.abs(restored - img.reshape(-1)).max() <= 1


def test_augment_is_seeded(spark):
    tiles, _ = _tile_frame(spark)
    decoded = TL.decoded_records(tiles, 8, extra=("red", "green", "blue"))
    images = TL.current_records(I.compose_images(decoded, 8)).filter("valid").withColumn("height", F.lit(8)).withColumn("width", F.lit(8))
    a = {r["path"]: r["values"] for r in I.augment(images, epoch=1, size=16).collect()}
    b = {r["path"]: r["values"] for r in I.augment(images.repartition(3), epoch=1, size=16).collect()}
    c = {r["path"]: r["values"] for r in I.augment(images, epoch=2, size=16).collect()}
    assert a == b and a != c


@pytest.mark.parametrize("side", [8])
def test_npy_round_trip(spark, side, tmp_path):
    from terrapix.sources.images import read_npy_images, write_npy

    tiles, _ = _tile_frame(spark)
    decoded = TL.decoded_records(tiles, side, extra=("red", "green", "blue"))
    images = TL.current_records(I.compose_images(decoded, side)).filter("valid").select(
        F.col("file_id").alias("cluster_id"), F.lit("KQ").alias("country"), F.lit(2004).alias("year"),
        F.lit(side).alias("height"), F.lit(side).alias("width"), F.lit(3).alias("channels"), "pixels",
    )
    write_npy(images, str(tmp_path / "npy")).count()
    (tmp_path / "npy" / "bad.npy").write_bytes(b"made-up broken file for the test")
    good, bad = read_npy_images(spark, str(tmp_path / "npy"))
    assert sorted(good.collect()) == sorted(images.select("cluster_id", "height", "width", "channels", "pixels").collect())
    assert [r["cluster_id"] for r in bad.collect()] == ["bad"]


def test_parts_are_cut_by_what_their_results_take():
    batch = pa.RecordBatch.from_arrays([pa.array([bytes(1000)] * 500, pa.binary())], ["pixels"])
    cut = list(parts(iter([batch, batch.slice(0, 0)]), growth=12, most_bytes=120_000))
    assert sum(p.num_rows for p in cut) == 500 and max(p.num_rows for p in cut) <= 10
