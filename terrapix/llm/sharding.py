"""Dealing documents to shards on a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring, and a document belongs to the
next node clockwise from its hash. A shard that is full passes its further
documents on clockwise. Without slack all shards end up with equal counts, at
most one apart; a new shard still moves only part of the documents.

Which documents overflow follows from counts: documents are numbered in ring
order, so an arc of the ring is a run of numbers, and the plan for the arcs
(as many as virtual nodes) is made once from their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapix.llm.ordering import add_running_totals
from terrapix.operators.arrow import map_in_arrow
from terrapix.session import table_path

SHARDS = 8
NODES_PER_SHARD = 100
CELL_BITS = 20  # nodes and counts use 2**20 cells of the ring


def plan_arcs(counts: np.ndarray, shards: int, nodes_per_shard: int = NODES_PER_SHARD, slack: float = 0.0) -> np.ndarray:
    """Runs of documents in ring order, as rows (first number, shard, first slot in the shard).

    ``counts`` has the documents per ring cell. A shard takes at most its even
    share times ``1 + slack``.
    """
    nodes = {xxhash.xxh64_intdigest(f"{s}/{v}") >> 64 - CELL_BITS: s for s in range(shards) for v in range(nodes_per_shard)}
    places = sorted(nodes)
    owners = [nodes[p] for p in places]
    total = int(counts.sum())
    if slack:
        room = [-int(-total * (1 + slack) // shards)] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    ends = np.concatenate([[0], np.cumsum(counts)])[np.array(places) + 1]  # documents up to and with each node's cell
    # What lies behind the last node belongs to the first one.
    arcs = [(int(a), int(b), i) for i, (a, b) in enumerate(zip([0, *ends], ends))] + [(int(ends[-1]), total, 0)]
    taken, runs = [0] * shards, []
    waiting = [arc for arc in arcs if arc[0] < arc[1]]
    while waiting:
        passed_on = []
        for first, end, node in waiting:
            shard = owners[node]
            take = min(end - first, room[shard] - taken[shard])
            if take:
                runs.append((first, shard, taken[shard]))
                taken[shard] += take
            if first + take < end:
                passed_on.append((first + take, end, (node + 1) % len(places)))
        waiting = passed_on
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", slack: float = 0.0) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` and ``slot``, its gapless position there from 0.

    The key decides the place on the ring. Repeated and null keys share a place but
    are dealt like any other row. An empty table gives no rows. Columns named shard
    or slot are replaced.
    """
    point = F.xxhash64(F.col(key).cast("string"))
    cell = F.shiftrightunsigned(point, 64 - CELL_BITS).cast("int")
    rows = docs.drop("shard", "slot")
    numbered = add_running_totals(rows.withColumn("_cell", cell), [F.col("_cell"), point, F.col(key)], {"_number": F.lit(1)})
    found = numbered.groupBy("_cell").count().toArrow()  # at most 2**20 rows
    counts = np.zeros(1 << CELL_BITS, np.int64)
    counts[found["_cell"].to_numpy()] = found["count"].to_numpy()
    runs = plan_arcs(counts, shards, slack=slack)

    names = rows.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column(batch.schema.get_field_index("_number")).to_numpy()
            run = runs[np.searchsorted(runs[:, 0], number, "right") - 1]
            slot = run[:, 2] + number - run[:, 0]
            columns = [batch.column(batch.schema.get_field_index(c)) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(run[:, 1].astype(np.int32)), pa.array(slot)], [*names, "shard", "slot"])

    return map_in_arrow(numbered, place, T.StructType([*rows.schema]).add("shard", "integer").add("slot", "long"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` as one folder per shard, in slot order; keys must be unique."""
    placed = docs.join(assigned.select(key, "shard", "slot"), key)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, in equal counts, with its size and checksum."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(sizes).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
