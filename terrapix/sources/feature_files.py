"""Precomputed features as wide CSV files whose columns differ in order."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapix.operators.arrow import map_in_arrow
from terrapix.sources.survey_files import LONGEST_FIELD

N_FEATURES = 3999
TASK_TEXT = 32 << 20  # characters; texts reach a task's Python code all at once, and stored ones are far smaller
ROWS_AT_ONCE = 64  # as Python objects a row takes over 100 KB

_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_numbers = re.compile(rf"(?:(?:{_NUMBER}|nan|);)*", re.IGNORECASE)
_SCHEMA = "file_name string, cluster_id string, lat double, lon double, features array<double>, row_no long, reason string"
_ARROW = pa.schema(
    [("file_name", pa.string()), ("cluster_id", pa.string()), ("lat", pa.float64()), ("lon", pa.float64())]
    + [("features", pa.list_(pa.float64())), ("row_no", pa.int64()), ("reason", pa.string())]
)


def parse_feature_file(content: str | None, n_features: int = N_FEATURES) -> Iterator[dict]:
    """The data rows of one file, numbered from 1; a file without the needed columns gives one reject."""
    csv.field_size_limit(LONGEST_FIELD)
    lines = csv.reader(io.StringIO((content or "").removeprefix("﻿"), newline=""))
    names = ["DHSID", "Lat", "Lon", *(f" .{i}" for i in range(1, n_features + 1))]
    try:
        header = next(lines, [])
        seen = Counter(header)
        wrong = next((name for name in names if seen[name] != 1), None)
        if wrong is not None:
            yield {"reason": f"file_{'repeats' if seen[wrong] else 'lacks'}_{wrong.strip()}"}
            return
        place = {name: i for i, name in enumerate(header)}
        places = [place[name] for name in names]
        for number, fields in enumerate(filter(None, lines), 1):  # blank lines are no rows
            if len(fields) != len(header):
                yield {"row_no": number, "reason": "field_count"}
                continue
            cluster, *numbers = (fields[i].strip() for i in places)
            if cluster.lower() in ("", "nan"):
                yield {"row_no": number, "reason": "missing_id"}
            elif not _numbers.fullmatch(";".join(numbers) + ";"):
                yield {"row_no": number, "reason": "unreadable_number"}
            else:
                values = np.array([float(v) if v else np.nan for v in numbers])
                lat, lon, *features = pa.array(values, mask=np.isnan(values)).to_pylist()
                yield {"row_no": number, "cluster_id": cluster, "lat": lat, "lon": lon, "features": features}
    except csv.Error:
        yield {"reason": "file_unreadable"}


def parse_feature_files(files: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Rows of CSV feature files (``file_name``, ``content``), repeats included, with their features in numeric order.

    Columns are found by their exact names: ``DHSID``, ``Lat``, ``Lon`` and
    `` .1``, `` .2`` and so on. A missing value is null in its place. Rows and
    files that can't be read have a ``reason`` in place of values.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                rows = ({"file_name": name.as_py(), **row} for row in parse_feature_file(content.as_py(), n_features))
                while some := list(islice(rows, ROWS_AT_ONCE)):
                    yield pa.RecordBatch.from_pylist(some, _ARROW)

    text = files.agg(F.sum(F.length("content"))).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, text // TASK_TEXT + 1)
    return map_in_arrow(files.select("file_name", "content").repartition(tasks), parse, _SCHEMA)
