"""Reading raw files: TFRecord tiles, CSV survey deliveries, log folders and images by the caller's functions."""

from __future__ import annotations

import gzip
import struct

import numpy as np
from terrapix.sources import tfrecord
from terrapix.sources.images import load_arrays
from terrapix.sources.survey_files import parse_survey_file


def field(number: int, data: bytes) -> bytes:
    size, length = len(data), b""
    while size > 127:
        length, size = length + bytes([size & 127 | 128]), size >> 7
    return bytes([number << 3 | 2]) + length + bytes([size]) + data


def example(**features) -> bytes:
    entries = b""
    for name, value in features.items():
        kind = field(1, field(1, value)) if isinstance(value, bytes) else field(2, field(1, np.array(value, "<f4").tobytes()))
        entries += field(1, field(1, name.encode()) + field(2, kind))
    return field(1, entries)


def framed(*records: bytes) -> bytes:
    parts = []
    for record in records:
        size = struct.pack("<Q", len(record))
        parts += [size, struct.pack("<I", tfrecord.masked_crc(size)), record, struct.pack("<I", tfrecord.masked_crc(record))]
    return b"".join(parts)


def test_checksum_matches_the_bitwise_definition():
    assert tfrecord.crc32c(b"123456789") == 0xE3069283  # the published check value
    data = np.random.default_rng(1).integers(0, 256, 1500, np.uint8).tobytes()
    for size in (0, 1, 255, 256, 257, 1500):
        crc = 0xFFFFFFFF
        for byte in data[:size]:
            crc ^= byte
            for _ in range(8):
                crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
        assert tfrecord.crc32c(data[:size]) == crc ^ 0xFFFFFFFF


def test_tile_files_give_records_and_reasons(spark):
    outcomes = {"Mean_BMI": [21.5], "Median_BMI": [float("nan")], "Under5_Mortality_Rate": [3.0]}
    good = example(RED=[0.5] * 200, DHSID=b"AL200800000001", EXTRA=[1.0], **outcomes)
    no_outcome = example(DHSID=b"AL200800000002", Mean_BMI=[1.0], Median_BMI=[1.0])
    whole = framed(good, no_outcome, b"\xff", good)
    changed = bytearray(whole)
    changed[40] ^= 1
    files = [("a.tfrecord", whole), ("b.tfrecord.gz", gzip.compress(whole)), ("cut", whole[:-3]), ("changed", bytes(changed)),
             ("c.gz", gzip.compress(whole)[:-9]), ("none", None), ("empty", b"")]
    rows = tfrecord.decode_files(spark.createDataFrame(files, "path string, content binary")).collect()
    found = {(r["path"], r["record_no"]): r for r in rows}
    for path in ("a.tfrecord", "b.tfrecord.gz"):
        assert [found[path, i]["reason"] for i in range(4)] == [None, "no_mortality", "not_an_example", None]
        row = found[path, 3]
        assert (row["record_id"], row["mean_bmi"], row["median_bmi"], row["red"], row["green"]) == ("AL200800000001", 21.5, None, [0.5] * 200, [])
    reasons = {path: r["reason"] for (path, number), r in found.items() if number is None}
    assert reasons == {"cut": "damaged_cut", "changed": "damaged_checksum", "c.gz": "not_unpackable", "none": "no_content"}


def test_survey_files_of_any_layout():
    header = ",ADM1NAME,DHSYEAR,DHSID,LATNUM,LONGNUM,URBAN_RURA,Mean_BMI,Median_BMI,Under5_Mortality_Rate,Fully_Vaccinated_Children_Rate"
    lines = ['0,"a, ""b""\r\nc",2008, AL200800000001 ,1.5,-2,u,nan,21,,90', "1,x,2008,AL2008,1,2,U,1,1,1,1", "2,x,2008,AL200800000002,1,2,U,1,1",
             "3,x,2008,AL200800000003,1,2,U,1_0,1,1,1"]
    rows = parse_survey_file("\ufeff" + "\r\n".join([header, *lines]) + "\r\n")
    assert rows[0] == {"row_no": 1, "cluster_id": "AL200800000001", "urban_rural": "U", "survey_year": 2008, "lat": 1.5, "lon": -2.0,
                       "median_bmi": 21.0, "vaccination": 90.0}
    assert [r["reason"] for r in rows[1:]] == ["unparseable_id", "field_count", "unreadable_mean_bmi"]
    assert parse_survey_file("DHSID\nx") == [{"reason": "file_lacks_URBAN_RURA"}]
    assert parse_survey_file(None)[0]["reason"].startswith("file_lacks")


LOG = """*** args: Namespace(model_name='ViT', outcome='bmi', n_classes=2, batch_size=64, lr=0.001)
Epoch: 0, Step: 0
*** Loss: 0.9
*** Running accuracy on the train set: 0.5
*** Accuracy on the Validation set: 0.5
*** Weighted accuracy on the Validation set: 0.5*** Confusion matrix:
[[ {0}. {1}.]
 [ 0. 10.]]
"""


def test_images_through_the_callers_functions(spark):
    files = spark.createDataFrame([("a", b"\x01\x02\x03\x04\x05\x06"), ("b", b"\x07\x08")], "name string, content binary")
    loader = lambda content: np.frombuffer(content, np.uint8).reshape(2, -1)
    found = {r["name"]: r for r in load_arrays(files, loader, lambda a: a.T / 2).collect()}
    assert found["a"]["shape"] == [3, 2] and found["a"]["values"] == [0.5, 2.0, 1.0, 2.5, 1.5, 3.0]
    assert load_arrays(files, loader).collect()[1]["shape"] == [2, 1]
