"""Column functions and small operators on rows built here, including odd rows."""

from __future__ import annotations

import pytest

from terrapix.functions import (
    country_code, country_of, id_from_tile_name, predict_class, round_even, survey_folder, threshold_class, year_of,
)
from terrapix.operators.labels import BMI_THRESHOLDS, add_quantile_class
from terrapix.operators.profile import histogram
from terrapix.operators.quantiles import RepeatedEdgesError, exact_quantiles
from terrapix.operators.splits import holdout_split


def test_ids_and_names(spark):
    df = spark.createDataFrame(
        [("AL200800000017", "AL2008_2008/AL2008_2008_17.tfrecord"), ("x1", "KQ2004_2004/KQ2004_2004_123456789.tfrec"), (None, None)],
        "cid string, path string",
    )
    rows = df.select(
        country_of("cid").alias("c"), year_of("cid").alias("y"), country_code(country_of("cid")).alias("code"),
        survey_folder(country_of("cid"), year_of("cid")).alias("folder"), id_from_tile_name("path").alias("fid"),
    ).collect()
    assert rows[0]["c"] == "AL" and rows[0]["y"] == 2008 and rows[0]["code"] == 6576
    assert rows[0]["folder"] == "AL2008_2008" and rows[0]["fid"] == "AL200800000017"
    # A bad id gives nulls, and a long cluster number is never cut.
    assert rows[1]["c"] is None and rows[1]["y"] is None and rows[1]["fid"] == "KQ2004123456789"
    assert rows[2]["fid"] is None


def test_round_half_to_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.0005,), (0.0015,), (0.0025,), (8.1235,)], "x double")
    assert [r[0] for r in df.select(round_even("x", 3)).collect()] == [0.0, 0.002, 0.002, 8.124]


def test_threshold_edges_belong_to_lower_class(spark):
    df = spark.createDataFrame([(19.9,), (19.91,), (24.9,), (24.91,), (None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(threshold_class("x", BMI_THRESHOLDS)).collect()]
    assert got == [0, 1, 1, 2, None, None]


@pytest.mark.parametrize(
    "values, expected",
    [
        (list(range(1, 12)), [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4]),
        ([1, 2, 2, 2, 3, 4, 5, 6, 7, 8], [0, 0, 0, 0, 2, 2, 3, 3, 4, 4]),
    ],
)
def test_quintile_classes(spark, values, expected):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, x double")
    got = [r["c"] for r in add_quantile_class(df, "x", "c").orderBy("i").collect()]
    assert got == expected


def test_quintiles_fail_on_repeated_edges(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (1.0,), (2.0,)], "x double")
    with pytest.raises(RepeatedEdgesError):
        add_quantile_class(df, "x", "c")


def test_exact_quantiles_match_numpy_on_skewed_values(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    # A third of the values are one hot value, the rest spread out.
    values = np.concatenate([np.full(3000, 5.0), rng.normal(20, 4, 6000)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(8)
    probs = [0.0, 0.1, 0.2, 0.33, 0.5, 0.8, 1.0]
    got = exact_quantiles(df, "x", probs, buckets=50)
    assert got == pytest.approx(list(np.quantile(values, probs)), rel=0, abs=1e-12)


def test_histogram_edges_and_outliers(spark):
    df = spark.createDataFrame([(0.0,), (4.0,), (39.9,), (40.0,), (40.1,), (-1.0,), (None,)], "x double")
    counts = [r["count"] for r in histogram(df, "x", 10, 0.0, 40.0).orderBy("bin").collect()]
    assert counts == [1, 1, 0, 0, 0, 0, 0, 0, 0, 2]


def test_predict_class_first_maximum(spark):
    df = spark.createDataFrame([([0.1, 0.7, 0.7],), ([2.0, 1.0],), (None,)], "a array<double>")
    assert [r[0] for r in df.select(predict_class("a")).collect()] == [1, 0, None]


@pytest.mark.parametrize("n, held", [(7230, 1084), (6, 0), (7, 1), (100, 15)])
def test_holdout_size_is_exact(spark, n, held):
    ids = spark.createDataFrame([(f"KQ2004{i:08d}",) for i in range(n)], "cluster_id string")
    split = holdout_split(ids, 0.15, 231)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts.get("validation", 0) == held
    assert counts.get("train", 0) == n - held


def test_holdout_ignores_partitioning(spark):
    ids = spark.createDataFrame([(f"ZM2012{i:08d}",) for i in range(500)], "cluster_id string")
    a = {r["cluster_id"]: (r["position"], r["split"]) for r in holdout_split(ids.repartition(1)).collect()}
    b = {r["cluster_id"]: (r["position"], r["split"]) for r in holdout_split(ids.repartition(7)).collect()}
    assert a == b
    assert sorted(p for p, _ in a.values()) == list(range(1, 501))


def test_holdout_order_is_md5_of_seed_and_id(spark):
    import hashlib

    ids = [f"LV2002{i:08d}" for i in range(40)]
    df = spark.createDataFrame([(i,) for i in ids], "cluster_id string")
    got = [r["cluster_id"] for r in holdout_split(df).orderBy("position").collect()]
    assert got == sorted(ids, key=lambda i: (hashlib.md5(f"231:{i}".encode()).hexdigest(), i))
