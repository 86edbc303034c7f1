"""Finding benchmark items in documents, also when some of their words were changed.

Spaced seeds hash six words out of eight in a row and leave out the others, so
a changed word only spoils the seeds that use it. The two masks are chosen so
that any two changed words in a row of 13 leave at least one seed whole. Shorter
items have shorter seeds, which their allowed changes can't all spoil.

A filter of fixed size made from the benchmark's seeds drops nearly all of the
documents' seeds where they are computed; the rest are joined. Each hit aligns
a document with an item, and the words around it are compared one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.operators.arrow import map_in_arrow
from terrapix.session import table_path, work_dir
from terrapix.sources.io import write_parquet

# Places that a seed hashes, and the lengths of the items that it serves.
MASKS = (
    ((0, 1, 2, 4, 6, 7), 13, None),
    ((0, 1, 4, 5, 6, 7), 13, None),
    ((0, 1, 2), 10, 12),
    ((0, 1, 2, 3), 8, 9),
    ((0, 1, 2, 3, 4), 5, 7),
)
SPAN = 8
BROADCAST_WORDS = 20_000_000  # of all items together, up to which they go to every task
WINDOW = 13  # words in a row that are compared
SIMILARITY = 0.8  # of them that must agree
FILTER_BITS = 26  # the filter has 2**26 bits (8 MB)

_word = re.compile(r"[^\W_]+")
_FACTORS = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % 2**64 | 1 for i in range(SPAN)], np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _hashes(text: str | None, known: _WordHashes) -> np.ndarray:
    words = _word.findall((text or "").lower())
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _seeds(words: np.ndarray, number: int) -> np.ndarray:
    """The seeds of mask ``number``, one for each place in the text where it fits."""
    mask = MASKS[number][0]
    n = max(0, len(words) - mask[-1])
    seeds = np.zeros(n, np.uint64)
    for factor, skip in zip(_FACTORS, mask):
        seeds += words[skip : skip + n] * factor
        seeds ^= seeds >> np.uint64(29)
    return seeds + np.uint64(number)


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _WordHashes()
    for batch in batches:
        words = [_hashes(text.as_py(), known).tobytes() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], ["item", "item_words"])


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = np.frombuffer(data.as_buffer(), np.uint64)
            for number, (_, least, most) in enumerate(MASKS):
                if least <= len(words) <= (most or len(words)):
                    seeds = _seeds(words, number)
                    columns = [pa.array([key] * len(seeds), pa.int64()), pa.array(np.full(len(seeds), number, np.int32))]
                    columns += [pa.array(np.arange(len(seeds), dtype=np.int32)), pa.array(seeds.view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["item", "mask", "item_at", "seed"])


def _document_seeds(bits, masks: list[int]):
    """Stretches of a document around seeds of the given masks that pass the filter, with those seeds."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = np.frombuffer(bits.value, np.uint64)
        shift, low = np.uint64(64 - FILTER_BITS), np.uint64(63)
        for batch in batches:
            known = _WordHashes()
            rows: list[tuple] = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = _hashes(text.as_py(), known)
                passed = []
                for number in masks:
                    seeds = _seeds(words, number)
                    place = seeds >> shift
                    at = np.flatnonzero(filled[place >> np.uint64(6)] >> (place & low) & np.uint64(1))
                    passed.append((at, seeds[at]))
                at, seeds = (np.concatenate(part) for part in zip(*passed))
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, seeds = at[order], seeds[order].view(np.int64)
                for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > WINDOW) + 1):
                    first = max(0, at[part[0]] - WINDOW)
                    stretch = words[first : at[part[-1]] + SPAN + WINDOW]
                    hits = [{"at": int(at[i]), "seed": int(seeds[i])} for i in part]
                    rows.append((key, int(first), stretch.tobytes(), hits))
            columns = list(zip(*rows)) if rows else [()] * 4
            hit = pa.list_(pa.struct([("at", pa.int32()), ("seed", pa.int64())]))
            types = (pa.int64(), pa.int32(), pa.binary(), hit)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "first", "words", "hits"])

    return scan


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each aligned pair word by word; keep windows that agree well enough."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            item, words = (np.frombuffer(row[c], np.uint64) for c in ("item_words", "words"))
            shift = row["diagonal"] - row["first"]  # where the item's first word falls in the stretch
            low, high = max(0, -shift), min(len(item), len(words) - shift)
            equal = item[low:high] == words[low + shift : high + shift]
            window = min(WINDOW, len(item))
            sums = np.convolve(equal, np.ones(window, np.int64), "valid") if len(equal) >= window else np.zeros(0)
            good = np.flatnonzero(sums >= SIMILARITY * window)
            if len(good):
                first, end = int(good[0]), int(good[-1]) + window
                at = row["diagonal"] + low
                found.append((row["key"], row["item"], at + first, at + end, int(equal[first:end].sum())))
        columns = list(zip(*found)) if found else [()] * 5
        names = ["key", "item", "first_word", "end_word", "equal_words"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """Benchmark items that documents contain: ``key``, ``item``, and the words they share.

    One row per document and item: ``first_word`` and ``end_word`` (positions
    in the document, the end exclusive) and ``equal_words``. Words are runs of
    letters and digits, compared in lower case. A document contains an item if
    13 words in a row agree in at least 80% of places, or all words of a shorter
    item do. An item of five to seven words is surely found only if five in a
    row agree, and those of under five are too common in ordinary language and
    never match. Null texts and empty tables give no rows.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("long"), F.col(text)).distinct()
    items = write_parquet(map_in_arrow(items, _item_words, "item long, item_words binary"), work_dir(spark, "benchmark-words"))
    seeds = write_parquet(map_in_arrow(items, _item_seeds, "item long, mask int, item_at int, seed long"), work_dir(spark, "benchmark-seeds"))
    masks = sorted(row["mask"] for row in seeds.select("mask").distinct().collect())
    if not masks:
        return docs.select(F.col(key), *(F.lit(0).cast("long").alias(c) for c in (item, "first_word", "end_word", "equal_words"))).limit(0)
    place = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    blocks = (
        seeds.select(F.shiftright(place, 6).cast("int").alias("block"), F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63 AS INT))").alias("bit"))
        .groupBy("block").agg(F.bit_or("bit").alias("bits")).toArrow()
    )  # at most 2**20 rows, whatever the benchmark's size
    filled = np.zeros(1 << FILTER_BITS - 6, np.int64)
    filled[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    stretches = map_in_arrow(
        docs.select(F.col(key).cast("long"), F.col(text)),
        _document_seeds(spark.sparkContext.broadcast(filled.tobytes()), masks),
        "key long, first int, words binary, hits array<struct<at int, seed long>>",
    )
    hits = stretches.select("key", "first", "words", F.explode("hits").alias("hit")).select("key", "first", "words", "hit.*")
    aligned = (
        hits.join(seeds, "seed")
        .groupBy("key", "first", "item", (F.col("at") - F.col("item_at")).alias("diagonal"))
        .agg(F.first("words").alias("words"))
    )
    small = (items.agg(F.sum(F.octet_length("item_words"))).first()[0] or 0) <= 8 * BROADCAST_WORDS
    aligned = aligned.join(F.broadcast(items) if small else items, "item")
    overlaps = map_in_arrow(aligned, _overlaps, "key long, item long, first_word long, end_word long, equal_words long")
    best = overlaps.groupBy("key", "item").agg(F.max(F.struct("equal_words", "first_word", "end_word")).alias("best"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item), "best.first_word", "best.end_word", "best.equal_words")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the place."""
    read = spark.read.parquet
    return benchmark_overlaps(read(table_path(data_dir, "documents")), read(table_path(data_dir, "benchmark")))
