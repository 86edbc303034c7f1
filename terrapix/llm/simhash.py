"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Equal fingerprints are merged first, so copies cost nothing later. Two 64-bit
fingerprints that differ in at most two bits then agree in one 32-bit half and
differ by at most two bits in the other, or differ by one bit in each:

* every fingerprint is stored under each of its halves;
* it looks up its own upper half and all values one bit away from it, and its
  own lower half, which covers both cases;
* the whole distance of each match is verified.

A half that very many fingerprints share (variants of one text) would make
pairs of all of them. Those fingerprints are matched on the whole value
instead: each is listed under itself and all 64 values one bit away. Two
fingerprints share such a value exactly if they differ in at most two bits,
and at most 65 can share one, so linking each to the least loses nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.llm.components import connected_components
from terrapix.operators.arrow import map_in_arrow
from terrapix.session import table_path, work_dir
from terrapix.sources.io import write_parquet

MAX_DISTANCE = 2
SHINGLE_WORDS = 3
CROWDED = 32  # fingerprints under one half from which the whole value is used

_HALVES = """array(struct(0 AS half, shiftrightunsigned(bits, 32) AS value),
    struct(1 AS half, bits & 4294967295L AS value))"""
# Of two values one bit apart, the larger gives the smaller by clearing a bit: half the lookups suffice.
_BIT_CLEARED = """transform(filter(sequence(0, 31), i -> (shiftrightunsigned(bits, 32 + i) & 1L) = 1L),
    i -> struct(0 AS half, shiftrightunsigned(bits, 32) ^ shiftleft(1L, i) AS value))"""

_word = re.compile(rb"[^\x20\x09-\x0d]+")
_upper_to_lower = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is set if it is set in over half of the hashes of its word shingles."""
    words = _word.findall((text or "").encode().translate(_upper_to_lower))
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    spans = zip(starts, ends[len(words) - n :].tolist())
    hashes = np.fromiter((hashed(joined[a:b], 42) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        part = hashes[at : at + _SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``bits`` (the fingerprint as a signed long) of every row; texts without words get 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["key", "bits"])

    return map_in_arrow(docs.select(F.col(key).cast("long"), text), compute, "key long, bits long").withColumnRenamed("key", key)


def near_links(distinct_bits: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints (column ``bits``, distinct) at most two bits apart.

    Two fingerprints within the distance are linked directly or through a third one.
    """
    stored = distinct_bits.select("bits", F.explode(F.expr(_HALVES)).alias("at")).select("at.half", "at.value", "bits")
    looked_up = distinct_bits.select(
        F.col("bits").alias("other"), F.explode(F.expr(f"concat({_HALVES}, {_BIT_CLEARED})")).alias("at")
    ).select("at.half", "at.value", "other")
    crowded = stored.groupBy("half", "value").count().where(F.col("count") >= CROWDED).select("half", "value")
    pairs = (
        stored.join(crowded, ["half", "value"], "left_anti")
        .join(looked_up, ["half", "value"])
        .where((F.col("bits") != F.col("other")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= MAX_DISTANCE))
        .select(F.col("bits").alias("a"), F.col("other").alias("b"))
    )
    in_crowd = (
        stored.join(crowded, ["half", "value"], "left_semi").select("bits")
        .union(looked_up.join(crowded, ["half", "value"], "left_semi").select("other"))
        .distinct()
    )
    neighbours = in_crowd.select(
        "bits", F.explode(F.expr("concat(array(bits), transform(sequence(0, 63), i -> bits ^ shiftleft(1L, i)))")).alias("value")
    )
    groups = neighbours.groupBy("value").agg(F.min("bits").alias("a"), F.collect_set("bits").alias("all"))
    return pairs.union(groups.where("size(all) > 1").select("a", F.explode("all").alias("b")).where("a != b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key``, ``bits`` and ``component_id``: the least key that a document reaches over near-duplicate links.

    Documents link when their fingerprints differ in at most two bits. Every
    row of ``docs`` gives one row; null keys never stand for a component that
    has others. Texts without words share fingerprint 0 and link like any other.
    """
    spark = docs.sparkSession
    marked = write_parquet(fingerprints(docs, key, text, shingle_words), work_dir(spark, "fingerprints"))
    merged = write_parquet(marked.groupBy("bits").agg(F.min(key).alias("first_key")), work_dir(spark, "distinct-fingerprints"))
    members = connected_components(near_links(merged.select("bits")))
    joined = merged.join(members.select(F.col("node").alias("bits"), "component"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    least = joined.groupBy("component").agg(F.min("first_key").alias("component_id"))
    of_bits = joined.join(least, "component").select("bits", "component_id")
    return marked.join(of_bits, "bits").select(key, "bits", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
