"""Token ids on disk as equal-length sequences that can be read at random without copying.

A folder holds Arrow files. Each record batch has up to SEQUENCES rows:

* ``ids``: fixed-size list of LENGTH token ids;
* ``mask``: fixed-size list of LENGTH flags, false for the padding at a file's end;
* ``documents``: for each document that ends in the row, its key, and the position after its end token.

Documents follow each other in ascending key order across files and are not
aligned to rows. ``sequences`` maps a file into memory and gives its arrays.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapix.llm.pretokens import PretokenChunk
from terrapix.llm.ragged import Ragged
from terrapix.operators.arrow import map_in_arrow
from terrapix.session import table_path, work_dir
from terrapix.sources.filesystem import open_filesystem
from terrapix.sources.io import write_parquet

LENGTH = 2048
SEQUENCES = 256
END_ID = 0
CHUNK_CHARS = 8_000_000
KNOWN_PIECES = 1_500_000  # that a worker remembers before it starts afresh
PIECES_AT_ONCE = 5_000

_SCHEMA = pa.schema(
    [
        ("ids", pa.list_(pa.uint16(), LENGTH)),
        ("mask", pa.list_(pa.bool_(), LENGTH)),
        ("documents", pa.list_(pa.struct([("key", pa.int64()), ("end", pa.int32())]))),
    ]
)


def _joinable(piece: str) -> bool:
    """True if the piece can stand behind another one without changing how either is split."""
    return piece[0] in " \n" and not piece[-1].isspace()


@lru_cache(maxsize=1)
def _encoder(definition: str):
    """A function from the distinct pieces of texts to the bytes of their ids; a worker keeps it, with the pieces it has met."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    if tokenizer.get_vocab_size() > 1 << 16:
        raise ValueError("token ids must fit into 16 bits")
    n_bytes = np.zeros(1 << 16, np.int64)  # that each token stands for: byte-level vocabularies write a byte as one character
    for token, number in tokenizer.get_vocab().items():
        n_bytes[number] = len(token)
    known: dict[str, bytes] = {}

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint16)

    def encode_joined(pieces: list[str]) -> list[bytes]:
        """One call for many pieces; the lengths of the tokens tell which piece each belongs to."""
        ids = ids_of("".join(pieces))
        token_ends = np.cumsum(n_bytes[ids])
        piece_ends = np.cumsum(np.fromiter(map(len, map(str.encode, pieces)), np.int64, len(pieces)))
        if tokenizer.normalizer or n_bytes[ids].sum() != piece_ends[-1]:  # the tokens don't spell out the text as it is
            return [ids_of(piece).tobytes() for piece in pieces]
        data, ends = ids.tobytes(), ((np.searchsorted(token_ends, piece_ends) + 1) * ids.itemsize).tolist()
        return [data[first:end] for first, end in zip([0, *ends], ends)]

    def encode(pieces: list[str]) -> list[bytes]:
        found = list(map(known.get, pieces))
        new = [at for at, ids in enumerate(found) if ids is None]
        if len(known) + len(new) > KNOWN_PIECES:
            known.clear()
        joined = [at for at in new if _joinable(pieces[at])]
        for first in range(0, len(joined), PIECES_AT_ONCE):
            part = joined[first : first + PIECES_AT_ONCE]
            for at, ids in zip(part, encode_joined([pieces[at] for at in part])):
                known[pieces[at]] = found[at] = ids
        for at in new:
            if found[at] is None:
                known[pieces[at]] = found[at] = ids_of(pieces[at]).tobytes()
        return found

    return encode


class _SequenceWriter:
    """Cuts a stream of documents into rows of LENGTH ids."""

    def __init__(self, sink) -> None:
        self.writer = pa.ipc.new_file(sink, _SCHEMA)
        self.waiting: list[np.ndarray] = []
        self.ends: list[tuple[int, int]] = []  # key, and position in what is waiting
        self.n_waiting = 0

    def add(self, keys: list[int], ids: np.ndarray, ends: np.ndarray) -> None:
        self.ends += zip(keys, (ends + self.n_waiting).tolist())
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= LENGTH * SEQUENCES:
            self._write(self.n_waiting // LENGTH)

    def _write(self, rows: int, padding: int = 0) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(padding, np.uint16)])
        used = rows * LENGTH
        done = [e for e in self.ends if e[1] <= used]
        at = np.array([e[1] for e in done], np.int64)
        row = (at - 1) // LENGTH
        offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
        documents = pa.StructArray.from_arrays(
            [pa.array([e[0] for e in done], pa.int64()), pa.array((at - row * LENGTH).astype(np.int32))], ["key", "end"]
        )
        batch = pa.RecordBatch.from_arrays(
            [
                pa.FixedSizeListArray.from_arrays(pa.array(ids[:used]), LENGTH),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(used) < used - padding), LENGTH),
                pa.ListArray.from_arrays(pa.array(offsets), documents),
            ],
            schema=_SCHEMA,
        )
        self.writer.write_table(pa.Table.from_batches([batch]), max_chunksize=SEQUENCES)
        self.waiting, self.n_waiting = [ids[used:]], len(ids) - used
        self.ends = [(key, end - used) for key, end in self.ends[len(done) :]]

    def close(self) -> None:
        if self.n_waiting:
            self._write(-(-self.n_waiting // LENGTH), -self.n_waiting % LENGTH)
        self.writer.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts into files under ``folder``; returns one row per file, in order.

    Columns: ``file``, ``part`` (its place in the order), ``n_tokens`` and
    ``start`` (tokens of all files before it). Null texts have only the end
    token. Only the returned files belong to the result: a task that was run
    twice leaves another file, which nothing refers to. Null keys come first and
    stay null; rows that share a key are next to each other.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, total = _encoder(definition.value), TaskContext.get().partitionId(), 0
        filesystem, base = open_filesystem(folder)
        chunk, keys, writer, sink = PretokenChunk(), [], None, None

        def flush() -> int:
            pieces, texts = chunk.pieces()
            by_piece = Ragged.from_bytes([*encode(pieces), np.array([END_ID], np.uint16).tobytes()], np.uint16)
            numbers = [n for t in texts for n in (t, [len(pieces)])]
            ids, ends = by_piece.take(np.concatenate(numbers).astype(np.int64))
            writer.add(keys, ids, ends[np.cumsum([len(t) + 1 for t in texts])])
            return len(ids)

        for batch in batches:
            if writer is None and len(batch):
                filesystem.create_dir(base, recursive=True)
                name = f"tokens-{part:06d}-{uuid.uuid4().hex}.arrow"
                sink = filesystem.open_output_stream(f"{base}/{name}")
                writer = _SequenceWriter(sink)
            for document, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(document)
                chunk.add(value.as_py())
                if chunk.n_chars >= CHUNK_CHARS:
                    total += flush()
                    chunk, keys = PretokenChunk(), []
        if writer is not None:
            total += flush() if keys else 0
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "part": pa.array([part], pa.int32()), "n_tokens": [total]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows that share a key are told apart by where they were read, or they would all fall into one range.
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("read"))
    ordered = ordered.repartitionByRange(parts, "key", "read").sortWithinPartitions("key", "read").drop("read")
    files = write_parquet(map_in_arrow(ordered, write, "file string, part int, n_tokens long"), f"{folder}-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def sequences(path: str) -> pa.Table:
    """The rows of one file, mapped into memory where the storage allows."""
    filesystem, name = open_filesystem(path)
    return pa.ipc.open_file(pa.memory_map(name) if filesystem.type_name == "local" else filesystem.open_input_file(name)).read_all()


def read_documents(files: DataFrame) -> DataFrame:
    """``key``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files of ``write_token_files``.

    ``start`` counts the tokens of all earlier documents; the checksum is
    over the ids as little-endian 32-bit integers, the end token included.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            filesystem, name = open_filesystem(entry["file"])
            start, length, crc = entry["start"], 0, 0
            with filesystem.open_input_file(name) as source:
                reader = pa.ipc.open_file(source)
                for number in range(reader.num_record_batches):
                    batch = reader.get_batch(number)
                    ids = batch.column("ids").flatten().to_numpy().astype("<u4")
                    used = batch.column("mask").flatten().true_count
                    ended = batch.column("documents")
                    rows = np.repeat(np.arange(len(batch)), ended.value_lengths())
                    flat, at, found = ended.flatten(), 0, []
                    for end in (flat.field("end").to_numpy() + rows * LENGTH).tolist():
                        length, crc = length + end - at, zlib.crc32(ids[at:end], crc)
                        found.append((start, length, crc))
                        start, length, crc, at = start + length, 0, 0, end
                    length, crc = length + used - at, zlib.crc32(ids[at:used], crc)
                    columns = [pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 3)]
                    yield pa.RecordBatch.from_arrays([flat.field("key"), *columns], ["key", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "start").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return map_in_arrow(spread, read, "key long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the token files of all documents and read each document's place, length and checksum from them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(docs, path, folder or work_dir(spark, "token-files"))
    return read_documents(files).withColumnRenamed("key", "doc_id")
