"""A Merkle tree over a dataset: one root hash for all rows, and a proof for each row.

Rows are leaves. Each group (such as a source) has a tree of its own, in the
order of the key, and the roots of the groups are the leaves of a last tree.
In every tree, BRANCHES neighbouring nodes are hashed into one until a single
node remains.

Only every LEVELS-th level is stored. A proof needs the levels in between as
well: they are computed again from the stored nodes below, one aligned subtree
of at most BRANCHES ** LEVELS nodes at a time, and thrown away once the
siblings of its nodes are known. No group is ever collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapix.session import work_dir
from terrapix.sources.io import write_parquet

BRANCHES = 3
LEVELS = 6
SPAN = BRANCHES**LEVELS
NO_STEPS = "array<struct<before: string, after: string>>"


def digest(*columns: Column) -> Column:
    """SHA-256 of the given values one after the other: for each ``-`` if null, else its length in bytes, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from ``leaf`` and the siblings in ``proof``; it differs from the dataset's if the leaf does."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All hashes of a proof as one string, from the leaf upwards."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


@dataclass
class Manifest:
    """The stored nodes of all trees, leaves first; the last level of ``groups`` has the leaves of ``top``."""

    groups: list[DataFrame]
    top: list[DataFrame]
    root: str | None  # null without rows


def _next_level(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / BRANCHES).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * BRANCHES + 1, F.lit(BRANCHES)), ""), 256))


def _subtree(nodes: Column, size: Column) -> Column:
    """All levels over the stored ``nodes`` of one aligned subtree up to the next stored one.

    In a tree of ``size`` nodes that fits into one subtree, they end at the single node.
    """
    start = F.array(nodes)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(LEVELS)),
        start,
        lambda levels, _: F.when(
            (size <= SPAN) & (F.size(F.element_at(levels, -1)) == 1), levels
        ).otherwise(F.concat(levels, F.array(_next_level(F.element_at(levels, -1))))),
    )


def _blocks(level: DataFrame) -> DataFrame:
    """The nodes of each aligned subtree in one row, in order."""
    row = F.struct("position", *(c for c in level.columns if c not in ("tree", "position", "size")))
    block = F.floor(F.col("position") / SPAN).cast("long").alias("block")
    return level.groupBy("tree", block).agg(F.sort_array(F.collect_list(row)).alias("rows"), F.first("size").alias("size"))


def _numbered(nodes: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """Store ``nodes`` with their place in ``tree``, counted from 0, and the size of the tree.

    Rows are dealt into ranges of the order. Places are counted by range and
    tree, so a tree with most of the rows is spread over many tasks.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal rows are told apart by where they were read, or they would all fall into one range.
    rows = nodes.withColumn("_read", F.monotonically_increasing_id())
    keys = ["tree", *order, "_read"]
    ranged = rows.repartitionByRange(parts, *keys).withColumn("_range", F.spark_partition_id())
    written = write_parquet(ranged.sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()).drop("_read"), folder)
    counts = written.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        "tree", "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size")
    )
    placed = written.join(counts, ["tree", "_range"]).withColumn("position", F.col("_row") + F.col("_shift"))
    return placed.drop("_range", "_row", "_shift")


def _stored_levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """``leaves`` and every LEVELS-th level above, until each tree has one node left."""
    levels = [leaves]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = F.transform("rows", lambda row: row["node"])
        top = F.element_at(_subtree(nodes, F.col("size")), -1)[0]
        above = _blocks(levels[-1].select("tree", "position", "node", "size")).select(
            "tree", F.col("block").alias("position"), top.alias("node"), F.ceil(F.col("size") / SPAN).alias("size")
        )
        levels.append(write_parquet(above, f"{folder}/level-{len(levels) * LEVELS}"))
    return levels


def build_manifest(rows: DataFrame, leaf: str, key: str, group: str, keep: Sequence[str] = (), folder: str | None = None) -> Manifest:
    """Hash all ``rows`` into trees by ``group`` and one tree over the groups, stored under ``folder``.

    ``leaf`` holds the rows' hashes; the columns in ``keep`` stay with the
    leaves. Leaves ascend by ``key``, null first, and rows that share a key by
    their hash, so equal rows in any order give the same root. Groups ascend
    bytewise; rows without a group form one of their own, which comes first.
    """
    folder = folder or work_dir(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    kept = F.struct(*keep) if keep else F.lit(None).cast("string")
    leaves = rows.select(tree, F.col(key).alias("key"), F.col(leaf).alias("node"), kept.alias("kept"))
    groups = _stored_levels(_numbered(leaves, ["key", "node"], f"{folder}/leaves"), folder)
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    top = _stored_levels(_numbered(roots, ["group"], f"{folder}/groups"), f"{folder}/top")
    root = top[-1].first()
    return Manifest(groups, top, root and root["node"])


def _steps(levels: Column, place: Column) -> Column:
    """The siblings, level by level, of the node at ``place`` in the lowest of ``levels``."""

    def step(i: Column) -> Column:
        nodes = F.element_at(levels, i)
        at = F.floor(place / F.pow(F.lit(float(BRANCHES)), i - 1)).cast("int")
        first = at - at % BRANCHES + 1
        return F.struct(
            F.array_join(F.slice(nodes, first, at % BRANCHES), "").alias("before"),
            F.array_join(F.slice(nodes, at + 2, BRANCHES - 1 - at % BRANCHES), "").alias("after"),
        )

    return F.transform(F.slice(F.sequence(F.lit(1), F.size(levels)), F.lit(1), F.size(levels) - 1), step)


def _with_proofs(level: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of ``level`` with ``proof``, given ``above``: the proof and group root of each subtree's highest node."""
    blocks = _blocks(level).withColumn("levels", _subtree(F.transform("rows", lambda row: row["node"]), F.col("size")))
    joined = blocks.join(above.select("tree", F.col("position").alias("block"), F.col("proof").alias("upper"), "subroot"), ["tree", "block"])
    proven = F.transform(
        "rows", lambda row, i: F.struct(row.alias("row"), F.concat(_steps(F.col("levels"), i), F.col("upper")).alias("proof"))
    )
    return joined.select("tree", "subroot", F.inline(proven)).select("tree", "subroot", "row.*", "proof")


def leaf_proofs(manifest: Manifest) -> DataFrame:
    """Each row's leaf with its proof: ``key``, ``node``, ``kept``, ``subroot`` (its group's root) and ``proof``.

    ``proof`` lists for each level the hashes before and after the row's own
    branch; ``fold`` turns a leaf and its proof into the root. A dataset of
    one row has an empty proof, and an empty one gives no rows.
    """
    proven = manifest.top[-1].withColumns({"proof": F.array().cast(NO_STEPS), "subroot": F.lit(None)})
    for level in reversed(manifest.top[:-1]):
        proven = _with_proofs(level, proven)
    proven = proven.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "proof", F.col("node").alias("subroot"))
    if len(manifest.groups) == 1:  # no group has more than one row
        proven = manifest.groups[0].join(proven, ["tree", "position"])
    for level in reversed(manifest.groups[:-1]):
        proven = _with_proofs(level, proven)
    return proven.select("key", "node", "kept", "subroot", "proof")
