"""Raw tile files in TFRecord format, decoded inside Spark tasks.

A file is a row of records, each framed by its length and two checksums
(CRC-32C, masked). A record is a serialised ``Example`` message: a map from
feature names to lists of bytes, floats or integers.
"""

from __future__ import annotations

import gzip
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from terrapix.operators.arrow import map_in_arrow
from terrapix.sources.filesystem import open_filesystem

OUTCOMES = {"mean_bmi": "Mean_BMI", "median_bmi": "Median_BMI", "mortality": "Under5_Mortality_Rate"}
BANDS = {"red": "RED", "green": "GREEN", "blue": "BLUE"}
_BLOCK = 256  # bytes whose checksums are computed side by side


@cache
def _crc_tables() -> tuple[np.ndarray, list[list[int]]]:
    """The checksum's step for one byte, and for _BLOCK zero bytes by each byte of the register."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0x82F63B78), step >> 1)
    skip = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    for _ in range(_BLOCK):
        skip = step[skip & 255] ^ skip >> 8
    return step, skip.tolist()


def crc32c(data: bytes) -> int:
    """CRC-32C of ``data``."""
    step, (a, b, c, d) = _crc_tables()
    whole = len(data) // _BLOCK * _BLOCK
    columns = np.frombuffer(data, np.uint8, whole).reshape(-1, _BLOCK).T
    blocks = np.zeros(columns.shape[1], np.uint32)
    for column in columns:
        blocks = step[(blocks ^ column) & 255] ^ blocks >> 8
    crc = 0xFFFFFFFF
    for block in blocks.tolist():
        crc = a[crc & 255] ^ b[crc >> 8 & 255] ^ c[crc >> 16 & 255] ^ d[crc >> 24] ^ block
    for byte in data[whole:]:
        crc = int(step[(crc ^ byte) & 255]) ^ crc >> 8
    return crc ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> int:
    """The checksum as TFRecord files store it."""
    crc = crc32c(data)
    return (crc >> 15 | crc << 17) + 0xA282EAD8 & 0xFFFFFFFF


def read_records(data: bytes) -> list[bytes]:
    """The records of a file; ValueError if it is cut or a checksum fails."""
    records, at = [], 0
    while at < len(data):
        if at + 12 > len(data):
            raise ValueError("cut")
        size, crc = struct.unpack_from("<QI", data, at)
        if masked_crc(data[at : at + 8]) != crc:
            raise ValueError("checksum")
        at, end = at + 12, at + 12 + size
        if end + 4 > len(data):
            raise ValueError("cut")
        if masked_crc(data[at:end]) != struct.unpack_from("<I", data, end)[0]:
            raise ValueError("checksum")
        records.append(data[at:end])
        at = end + 4
    return records


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        if at >= len(data) or shift > 63:
            raise ValueError("message")
        value |= (data[at] & 127) << shift
        at, shift = at + 1, shift + 7
        if data[at - 1] < 128:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Number and content of each field of a message; plain integers have no content."""
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        size = {1: 8, 5: 4}.get(tag & 7, 0)
        if tag & 7 == 0:
            _, at = _varint(data, at)
        elif tag & 7 == 2:
            size, at = _varint(data, at)
        elif not size:
            raise ValueError("message")
        if at + size > len(data):
            raise ValueError("message")
        yield tag >> 3, data[at : at + size]
        at += size


def read_example(record: bytes) -> dict[str, np.ndarray | list[bytes]]:
    """The features of an ``Example`` that hold floats or bytes; ValueError if it is no such message."""
    found: dict[str, np.ndarray | list[bytes]] = {}
    entries = (entry for top, features in _fields(record) if top == 1 for one, entry in _fields(features) if one == 1)
    for entry in entries:
        parts = dict(_fields(entry))
        name = parts.get(1, b"").decode()
        for kind, values in _fields(parts.get(2, b"")):
            items = [value for one, value in _fields(values) if one == 1]
            if kind == 1:
                found[name] = items
            elif kind == 2:
                joined = b"".join(items)  # one packed run, or a field per value
                if len(joined) % 4:
                    raise ValueError("message")
                found[name] = np.frombuffer(joined, "<f4")
    return found


def _tile(record: bytes) -> dict:
    """One record's output columns, or the reason why it has none."""
    try:
        features = read_example(record)
        ids = features.get("DHSID")
        if not isinstance(ids, list) or len(ids) != 1:
            return {"reason": "no_id"}
        row = {"record_id": ids[0].decode()}
    except ValueError:  # also text that is not UTF-8
        return {"reason": "not_an_example"}
    for column, name in OUTCOMES.items():
        value = features.get(name)
        if not isinstance(value, np.ndarray) or len(value) != 1:
            return {"reason": f"no_{column}"}
        row[column] = None if np.isnan(value[0]) else float(value[0])
    for column, name in BANDS.items():
        band = features.get(name)
        row[column] = band if isinstance(band, np.ndarray) else np.zeros(0, np.float32)
    return row


def _rows(path: str | None, content: bytes | None) -> list[dict]:
    try:
        data = content or b""
        if (path or "").endswith(".gz"):
            data = gzip.decompress(data)
        records = read_records(data) if content is not None else []
    except (OSError, EOFError, zlib.error):
        return [{"path": path, "reason": "not_unpackable"}]
    except ValueError as error:
        return [{"path": path, "reason": f"damaged_{error}"}]
    if content is None:
        return [{"path": path, "reason": "no_content"}]
    return [{"path": path, "record_no": i, **_tile(record)} for i, record in enumerate(records)]


_BAND = T.ArrayType(T.FloatType())
_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("record_no", T.IntegerType()), T.StructField("record_id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in OUTCOMES]
    + [T.StructField(c, _BAND) for c in BANDS]
    + [T.StructField("reason", T.StringType())]
)
_ARROW = pa.schema(
    [("path", pa.string()), ("record_no", pa.int32()), ("record_id", pa.string())]
    + [(c, pa.float64()) for c in OUTCOMES]
    + [(c, pa.list_(pa.float32())) for c in BANDS]
    + [("reason", pa.string())]
)


def decode_files(files: DataFrame) -> DataFrame:
    """Records of raw tile files (``path``, ``content``), such as ``spark.read.format("binaryFile")`` gives.

    One row per record, with ``reason`` null. A record that is no ``Example``
    or lacks its id or an outcome has a ``reason`` instead, and a file that is
    cut, damaged or cannot be unpacked gives a single row with a ``reason`` and
    no ``record_no``. Outcomes that are NaN are null, absent bands are empty.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                yield pa.RecordBatch.from_pylist(_rows(path.as_py(), content.as_py()), _ARROW)

    return map_in_arrow(files.select("path", "content"), decode, _SCHEMA)


def decode_listed(files: DataFrame) -> DataFrame:
    """The same for files that are only listed (``path``): each task opens and decodes its own, one at a time."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path.as_py() for batch in batches for path in batch.column(0)):
            filesystem, name = open_filesystem(path)
            try:
                with filesystem.open_input_stream(name, compression=None) as file:
                    rows = _rows(path, file.read())
            except OSError:
                rows = [{"path": path, "reason": "not_readable"}]
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return map_in_arrow(files.select("path"), decode, _SCHEMA)
