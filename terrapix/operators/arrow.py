"""Running NumPy code over Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from terrapix.session import ship_package


def map_in_arrow(df: DataFrame, fn, schema: T.StructType) -> DataFrame:
    """``df.mapInArrow(fn, schema)``, with this package made importable on the workers first."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def slices(batches: Iterator[pa.RecordBatch], row_bytes: int, most_bytes: int = 64 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that results of ``row_bytes`` for each row take about ``most_bytes`` at a time."""
    rows = max(1, most_bytes // row_bytes)
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def parts(batches: Iterator[pa.RecordBatch], growth: int, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that results ``growth`` times as large as the rows take about ``most_bytes`` at a time."""
    return (part for batch in batches if batch.num_rows for part in slices([batch], max(1, growth * batch.nbytes // batch.num_rows), most_bytes))
