"""Conversion of tile files in storage: which are opened, and what comes of them."""

from __future__ import annotations

from terrapix.plans import images
from terrapix.plans.survey import curate_quintile_labels
from terrapix.sources.tfrecord import decode_files


def test_only_labelled_files_of_surveys_in_use_are_opened(spark, sf01, tmp_path):
    files = spark.read.parquet(f"{sf01}/tile_files.parquet").collect()
    labels = {r["cluster_id"]: r for r in curate_quintile_labels(spark, sf01, str(tmp_path / "labels")).collect()}
    ids = {}
    for row in files:
        name = row["path"].rsplit("/", 1)[1]
        ids[row["path"]] = name[:6] + name.rsplit("_", 1)[1].split(".")[0].zfill(8)
        target = tmp_path / row["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(row["content"])
        if ids[row["path"]] not in labels:
            target.write_bytes(b"damage that doesn't matter")
    found = images.convert_tile_folders(spark, sf01, str(tmp_path / "raw"), out_dir=str(tmp_path / "out"))
    got = {(r["path"], r["record_no"]): r for r in found.collect()}
    taken = [r for r in files if ids[r["path"]] in labels]
    decoded = decode_files(spark.createDataFrame(taken, "path string, content binary")).collect()
    good = {(r["path"], r["record_no"]): r for r in decoded if r["reason"] is None and all(len(r[b]) == 1024 for b in ("red", "green", "blue"))}
    assert good and set(got) == set(good)
    for key, row in got.items():
        label = labels[ids[key[0]]]
        assert (row["cluster_id"], row["record_id"], row["bmi_class"]) == (ids[key[0]], good[key]["record_id"], label["bmi_class"])
        assert len(row["pixels"]) == 3 * 1024 and max(row["pixels"]) == 255
    assert spark.read.parquet(str(tmp_path / "out/rejects")).count() == len(decoded) - len(good)
    plan = images.list_tile_files(spark, str(tmp_path / "raw"), found.selectExpr("'KQ' AS country", "2004 AS year"))._jdf.queryExecution().toString()
    assert "content" not in plan.split("== Physical Plan ==")[1]
