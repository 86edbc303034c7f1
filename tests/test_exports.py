"""Jobs that merge deliveries, export training shards and rank runs, against plain computations."""

from __future__ import annotations

import glob
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from terrapix.plans import datasets, images, survey

NAMES = ["DHSID", "DHSYEAR", "LATNUM", "LONGNUM", "URBAN_RURA", "Mean_BMI", "Median_BMI", "Under5_Mortality_Rate", "Fully_Vaccinated_Children_Rate"]


def quintiles(bmi: dict[str, float]) -> dict[str, int]:
    """BMI classes of each country's best-covered year."""
    years = pd.Series([i[:6] for i in bmi]).value_counts()
    top = {c: min((-n, y) for y, n in years.items() if y[:2] == c)[1] for c in {y[:2] for y in years.index}}
    kept = {i: v for i, v in bmi.items() if top[i[:2]] == i[:6]}
    edges = np.quantile(list(kept.values()), [0.2, 0.4, 0.6, 0.8])
    return {i: int((edges < v).sum()) for i, v in kept.items()}


@pytest.mark.parametrize("delivered", [True, False])
def test_deliveries_replace_clusters_and_move_classes(spark, tmp_path, delivered):
    rng = np.random.default_rng(2)
    ids = [f"AB2001{i:08d}" for i in range(40)] + [f"AB2006{i:08d}" for i in range(38)] + [f"CD2003{i:08d}" for i in range(30)]
    old = dict(zip(ids, rng.normal(24, 3, len(ids))))
    rows = pd.DataFrame({
        "dhsid": ids, "dhsyear": 2001, "latnum": 1.0, "longnum": 2.0, "urban_rura": "U", "mean_bmi": old.values(), "median_bmi": 24.0,
        "under5_mortality_rate": 9.0, "fully_vaccinated_children_rate": 50.0, "unnamed_0": range(len(ids)),
    }).astype({"dhsyear": "int32"})
    rows.to_parquet(tmp_path / "survey_clusters.parquet")
    # Ten new clusters make 2006 the best-covered year of AB; five clusters of CD get a new value.
    new = {f"AB2006{i:08d}": float(rng.normal(27, 3)) for i in range(50, 60)} | {i: 40.0 + k for k, i in enumerate(ids[-5:])}
    text = "\n".join([",".join(NAMES), *(f"{i},2006,1,2,U,{v!r},24,9,50" for i, v in new.items()), "not-an-id,2006,1,2,U,24,24,9,50"])
    files = [("a.csv", text), ("sent-again.csv", text)] if delivered else []
    pd.DataFrame(files, columns=["file_name", "content"], dtype="string").to_parquet(tmp_path / "survey_files.parquet")
    found = survey.relabel_after_delivery(spark, str(tmp_path), str(tmp_path / "out")).collect()
    before, after = quintiles(old), quintiles(old | new if delivered else old)
    assert {r["cluster_id"]: (r["old_class"], r["new_class"]) for r in found} == {i: (before.get(i), after.get(i)) for i in before | after}
    assert {r["change"] for r in found} == ({"added", "removed", "moved", "same"} if delivered else {"same"})
    assert spark.read.parquet(str(tmp_path / "out/deliveries/rejects")).count() == len(files)
    again = survey.curate_quintile_labels(spark, str(tmp_path / "out")).collect()
    assert {r["cluster_id"]: r["bmi_class"] for r in again} == after


def test_training_shards(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(datasets, "SHARD_ROWS", 4)
    rows = datasets.export_training_shards(spark, sf001, out_dir=str(tmp_path / "a")).collect()
    split = {r["cluster_id"]: r for r in datasets.holdout_split(spark, sf001).collect()}
    stored = {}
    for row in images.compose_rgb_images(spark, sf001).where("record_no = 0").collect():
        name = os.path.basename(row["path"]).split(".")[0].split("_")
        stored.setdefault(f"{name[0]}{int(name[-1]):08d}", []).append(bytes(row["pixels"]))
    usable = sorted((i for i, found in stored.items() if i in split and len(found) == 1), key=lambda i: split[i]["position"])
    assert rows and {r["cluster_id"] for r in rows} == set(usable)
    train = [r["label"] for r in rows if r["split"] == "train"]
    for row in rows:
        alike = [i for i in usable if split[i]["split"] == row["split"]]
        assert row["shard"] == alike.index(row["cluster_id"]) // 4
        assert bytes(row["pixels"]) == stored[row["cluster_id"]][0]
        assert row["weight"] == pytest.approx(1 - train.count(row["label"]) / len(train))
        assert row["features"] is None or len(row["features"]) == 3999
    datasets.export_training_shards(spark, sf001, out_dir=str(tmp_path / "b"))
    folders = {(r["split"], r["shard"]) for r in rows}
    for part in (f"split={s}/shard={n}" for s, n in folders):
        first, second = (glob.glob(f"{tmp_path}/{run}/shards/{part}/*.parquet") for run in "ab")
        assert len(first) == len(second) == 1
        assert pq.ParquetFile(first[0]).read().equals(pq.ParquetFile(second[0]).read())
