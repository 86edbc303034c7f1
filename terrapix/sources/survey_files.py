"""Survey deliveries as CSV files whose columns differ in number and order."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from terrapix.operators.arrow import map_in_arrow

NUMBERS = {
    "survey_year": "DHSYEAR",
    "lat": "LATNUM",
    "lon": "LONGNUM",
    "mean_bmi": "Mean_BMI",
    "median_bmi": "Median_BMI",
    "mortality": "Under5_Mortality_Rate",
    "vaccination": "Fully_Vaccinated_Children_Rate",
}
COLUMNS = {"cluster_id": "DHSID", "urban_rural": "URBAN_RURA", **NUMBERS}
LONGEST_FIELD = 2**31 - 1

_cluster_id = re.compile(r"[A-Za-z]{2}[0-9]{12}")
_number = re.compile(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?")

SURVEY_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("cluster_id", T.StringType()),
    T.StructField("survey_year", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("urban_rural", T.StringType()),
    T.StructField("mean_bmi", T.DoubleType()),
    T.StructField("median_bmi", T.DoubleType()),
    T.StructField("mortality", T.DoubleType()),
    T.StructField("vaccination", T.DoubleType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("reason", T.StringType()),
])
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64(), "bigint": pa.int64()}
_ARROW = pa.schema([(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in SURVEY_ROWS])


def _typed(fields: dict[str, str]) -> dict:
    """One data row's output columns, or the reason why it has none."""
    if not _cluster_id.fullmatch(fields["cluster_id"]):
        return {"reason": "unparseable_id"}
    flag = fields["urban_rural"].upper()
    row = {"cluster_id": fields["cluster_id"], "urban_rural": flag if flag in ("U", "R") else None}
    for column in NUMBERS:
        text = fields[column]
        if text.lower() in ("", "nan"):
            continue
        value = float(text) if _number.fullmatch(text) else None
        if value is None or column == "survey_year" and not (value.is_integer() and abs(value) < 2**31):
            return {"reason": f"unreadable_{column}"}
        row[column] = int(value) if column == "survey_year" else value
    return row


def parse_survey_file(content: str | None) -> list[dict]:
    """The data rows of one file, numbered from 1; a file without the needed columns gives one reject."""
    csv.field_size_limit(LONGEST_FIELD)
    lines = csv.reader(io.StringIO((content or "").removeprefix("\ufeff"), newline=""))
    rows: list[dict] = []
    try:
        header = next(lines, [])
        missing = [name for name in COLUMNS.values() if name not in header]
        if missing:
            return [{"reason": f"file_lacks_{missing[0]}"}]
        places = {column: header.index(name) for column, name in COLUMNS.items()}
        for fields in filter(None, lines):  # blank lines are no rows
            if len(fields) == len(header):
                row = _typed({column: fields[place].strip() for column, place in places.items()})
            else:
                row = {"reason": "field_count"}
            rows.append({"row_no": len(rows) + 1, **row})
    except csv.Error:
        return [{"reason": "file_unreadable"}]
    return rows


def parse_survey_files(files: DataFrame) -> DataFrame:
    """Typed rows of CSV survey files (``file_name``, ``content``), repeats included.

    Accepted rows have a null ``reason``. Rows with a wrong number of fields, a
    malformed id or an unreadable number have a ``reason`` and their ``row_no``
    alone, and so has a file that lacks a column, without ``row_no``.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                rows = [{"file_name": name.as_py(), **row} for row in parse_survey_file(content.as_py())]
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return map_in_arrow(files.select("file_name", "content"), parse, SURVEY_ROWS)
