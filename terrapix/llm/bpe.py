"""Byte-level BPE encoding and decoding of whole corpora.

Natural text repeats its words, so every distinct word is encoded once for the
whole corpus:

1. Each task turns its documents into chunks: the distinct pre-tokens of a
   chunk, and every document as a sequence of positions in that list.
2. The words of all chunks are shuffled by word and each distinct one is encoded.
3. The ids go back to the chunks and each document is reassembled from its
   positions.

A word takes part once per chunk however often it occurs, so frequent words are
no hot keys, and words travel in packs, one per chunk and part of the
vocabulary. A chunk has a bounded number of characters (or is one document).
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapix.llm.pretokens import SPLIT_PATTERN, PretokenChunk
from terrapix.llm.ragged import Ragged
from terrapix.operators.arrow import map_in_arrow
from terrapix.session import table_path

CHUNK_CHARS = 10_000_000
TEXTS_PER_PACK = 2_000
ROWS_AT_ONCE = 500  # that are decoded together
KNOWN_WORDS = 1_000_000  # that a task remembers before it starts afresh


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ids of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype(np.uint32).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint32)


def _chunks(batches: Iterator[pa.RecordBatch], rows, with_positions: bool) -> Iterator[pa.RecordBatch]:
    """``rows(number, keys, chunk)`` of each chunk of a task's documents."""
    number, chunk, keys = TaskContext.get().partitionId() << 32, PretokenChunk(with_positions), []
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys.append(key)
            chunk.add(text.as_py())
            if chunk.n_chars >= CHUNK_CHARS:
                yield from rows(number, keys, chunk)
                number, chunk, keys = number + 1, PretokenChunk(with_positions), []
    if keys:
        yield from rows(number, keys, chunk)


def _word_packs(n_parts: int):
    def rows(number: int, keys: list, chunk: PretokenChunk) -> Iterator[pa.RecordBatch]:
        words, _ = chunk.split()
        part = np.fromiter((zlib.crc32(w.encode()) % n_parts for w in words), np.int32, len(words))
        order = np.argsort(part, kind="stable")
        used, starts = np.unique(part[order], return_index=True)
        packs = []
        ends = np.append(starts, len(words))
        for number_of, first, end in zip(used.tolist(), ends, ends[1:]):
            places = np.sort(order[first:end])
            some = [words[i] for i in places]
            packs.append((number_of, number, _pack(places), _pack(np.array(list(map(len, some)))), zstandard.compress("".join(some).encode(), 1)))
        columns = list(zip(*packs)) if packs else [()] * 5
        types = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "chunk", "places", "lengths", "words"])

    return lambda batches: _chunks(batches, rows, with_positions=False)


def _text_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(number: int, keys: list, chunk: PretokenChunk) -> Iterator[pa.RecordBatch]:
        words, texts = chunk.split()
        for at in range(0, len(texts), TEXTS_PER_PACK):
            some = texts[at : at + TEXTS_PER_PACK]
            lengths = np.array([len(t) for t in some])
            columns = ([number], [len(words)], [keys[at : at + TEXTS_PER_PACK]], [_pack(lengths)], [_pack(np.concatenate(some))])
            types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["chunk", "n_words", "keys", "lengths", "positions"])

    yield from _chunks(batches, rows, with_positions=True)


def _encode_packs(ranks):
    """Encode each distinct word of a task's part of the vocabulary once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        bpe = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        known: dict[str, bytes] = {}
        for batch in batches:
            packs = []
            for row in batch.to_pylist():
                if len(known) > KNOWN_WORDS:
                    known.clear()
                text, ends = zstandard.decompress(row["words"]).decode(), np.cumsum(_unpack(row["lengths"])).tolist()
                words = [text[a:b] for a, b in zip([0, *ends], ends)]
                for word in words:
                    if word not in known:
                        known[word] = np.array(bpe.encode_ordinary(word), np.uint32).tobytes()
                ids = Ragged.from_bytes([known[word] for word in words], np.uint32)
                packs.append((row["chunk"], row["places"], _pack(ids.lengths), _pack(ids.values)))
            columns = list(zip(*packs)) if packs else [()] * 4
            types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["chunk", "places", "lengths", "ids"])

    return encode


def _reassemble(words: pa.Table, texts: pa.Table) -> pa.Table:
    """All documents of one chunk, from its encoded words."""
    joined = {c: np.concatenate([np.zeros(0, np.uint32), *map(_unpack, words.column(c).to_pylist())]) for c in ("places", "lengths", "ids")}
    encoded = Ragged(joined["ids"].view(np.int32), joined["lengths"].astype(np.int64))
    pack = np.empty(len(joined["places"]), np.int64)
    pack[joined["places"]] = np.arange(len(pack))
    keys, lists = [], []
    for row in texts.to_pylist():
        if row["n_words"] != len(pack):
            raise RuntimeError("the documents changed while they were encoded; write them to a table first")
        ids, ends = encoded.take(pack[_unpack(row["positions"])])
        text_ends = ends[np.cumsum(np.append(0, _unpack(row["lengths"]).astype(np.int64)))]
        keys.append(pa.array(row["keys"], pa.int64()))
        lists.append(pa.ListArray.from_arrays(pa.array(text_ends.astype(np.int32)), pa.array(ids)))
    return pa.table({"key": pa.chunked_array(keys, pa.int64()), "ids": pa.chunked_array(lists, pa.list_(pa.int32()))})


def encode_texts(docs: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every whole text: ``key`` and ``ids``, one row per input row.

    Ids equal those of encoding each match of the split pattern by the ranks
    in ``rank_path``; strings that look like special tokens are ordinary text.
    Null and empty texts have no ids; null keys and repeated rows stay as they
    are, and other columns are ignored.

    ``docs`` is read twice and must give the same rows in the same order both
    times, as a stored table does.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(rank_path))  # as large as the vocabulary
    rows = docs.select(F.col(key).cast("long"), F.col(text))
    parts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = map_in_arrow(rows, _word_packs(parts), "part int, chunk long, places binary, lengths binary, words binary")
    shuffled = words.repartition("part").select("chunk", "places", "lengths", "words")
    encoded = map_in_arrow(shuffled, _encode_packs(ranks), "chunk long, places binary, lengths binary, ids binary")
    texts = map_in_arrow(rows, _text_packs, "chunk long, n_words long, keys array<long>, lengths binary, positions binary")
    ids = encoded.groupBy("chunk").cogroup(texts.groupBy("chunk")).applyInArrow(_reassemble, "key long, ids array<int>")
    return ids.withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, rank_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for; null ids give null.

    The table of token bytes is as large as the vocabulary and goes to every
    task. An id outside it is an error.
    """
    spark = encoded.sparkSession
    ranks = read_ranks(rank_path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    tokens = spark.sparkContext.broadcast(table)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = Ragged.from_bytes(tokens.value, np.uint8)
        slices = (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, len(batch), ROWS_AT_ONCE))
        for batch in slices:
            lists = batch.column(batch.schema.get_field_index(ids))
            flat, ends = by_id.take(lists.flatten().to_numpy(zero_copy_only=False))
            lengths = np.asarray(lists.value_lengths().fill_null(0))
            offsets = ends[np.concatenate([[0], np.cumsum(lengths)])]
            data = flat.tobytes()
            decoded = [data[a:b] if ok else None for a, b, ok in zip(offsets, offsets[1:], lists.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    return map_in_arrow(encoded, decode, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))


def encode_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; the digests show that the round trip is exact.

    ``tokenizers`` is the folder of vocabulary files (default: environment
    variable TOKENIZER_DIR).
    """
    return encoded_digests(spark.read.parquet(table_path(data_dir, "documents")), tokenizers)


def encoded_digests(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens, and SHA-256 of the decimal ids and of the decoded bytes, per document."""
    rank_path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(docs, rank_path), rank_path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
