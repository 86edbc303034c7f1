"""Linear-model jobs on whole small tables against direct NumPy solutions."""

from __future__ import annotations

import csv
import hashlib
import io

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from terrapix.plans.survey import curate_quintile_labels
from terrapix.sources import feature_files
from terrapix.sources.feature_files import parse_feature_file, parse_feature_files


def direct_ridge(x, y, penalty):
    """Intercept and coefficients from the rows' own products, which needs no sums over features."""
    centred, mean = x - x.mean(axis=0), y.mean()
    coefficients = centred.T @ np.linalg.solve(centred @ centred.T + penalty * np.eye(len(x)), y - mean)
    return mean - x.mean(axis=0) @ coefficients, coefficients


def is_validation(ids):
    order = sorted(ids, key=lambda i: (hashlib.md5(f"231:{i}".encode()).hexdigest(), i))
    held = set(order[len(order) - int(len(order) * 0.15) :])
    return np.array([i in held for i in ids])


def test_feature_files_of_any_layout(spark):
    good = '﻿Lon, .2,DHSID,x, .1,Lat\r\n 1 ,3e1,AB1,"a,b",NaN,2\r\n,,AB2,,.5,\r\n\r\n1,2\r\n1,2, ,x,3,4\r\n1,2,AB3,x,three,4\r\n1,2,AB1,x,3,4\r\n'
    rows = list(parse_feature_file(good, 2))
    assert rows[0] == {"row_no": 1, "cluster_id": "AB1", "lat": 2.0, "lon": 1.0, "features": [None, 30.0]}
    assert rows[1]["features"] == [0.5, None] and rows[1]["lat"] is None
    assert [r.get("reason") for r in rows] == [None, None, "field_count", "missing_id", "unreadable_number", None]
    bad = {"": "file_lacks_DHSID", None: "file_lacks_DHSID", "DHSID,Lat,Lon, .1\n": "file_lacks_.2", "DHSID,Lat,Lat,Lon, .1, .2\n": "file_repeats_Lat"}
    for content, reason in bad.items():
        assert list(parse_feature_file(content, 2)) == [{"reason": reason}]
    files = spark.createDataFrame([("a", good), ("b", None)], "file_name string, content string")
    assert parse_feature_files(files, 2).where("reason IS NULL").count() == 3


def test_many_feature_files_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(feature_files, "TASK_TEXT", 50)
    texts = [(f"{i}.csv", f"DHSID,Lat,Lon, .2, .1\nid{i},1,2,3,{i}") for i in range(40)]
    files = spark.createDataFrame(texts, "file_name string, content string").coalesce(1)
    rows = feature_files.parse_feature_files(files, 2).withColumn("task", F.spark_partition_id()).collect()
    assert {r["cluster_id"]: r["features"] for r in rows} == {f"id{i}": [float(i), 3.0] for i in range(40)}
    assert len({r["task"] for r in rows}) > 8
