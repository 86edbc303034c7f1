"""Merkle roots and proofs against a plain tree built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from terrapix.llm import manifest as M


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root, and for each leaf the siblings joined from the leaf upwards."""
    level, members, proofs = list(leaves), [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    proofs[leaf] += "".join(level[j] for j in run if j != i)
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        level = [sha("".join(level[i] for i in run)) for run in runs]
    return level[0], proofs


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 4, "": 1, "b": 10, "a": 1500, "é": 3, "c": 729, "d": 730}
    found = [(i, source, f"text {i}" if i % 7 else None, i) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return found + [found[20]] * 3 + [(None, "b", "no id", 5), (None, "b", None, None), (2000, "b", "same id", 1), (2000, "b", "other text", 1)]


def test_roots_and_proofs_equal_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size long")
    leaves = docs.withColumn("leaf", M.digest(F.col("doc_id"), F.col("text")))
    built = M.build_manifest(leaves, "leaf", key="doc_id", group="source", keep=["size"])
    found = M.leaf_proofs(built).withColumn("folded", M.fold(F.col("node"), F.col("proof"))).withColumn("all", M.siblings(F.col("proof")))
    groups = {}
    for doc_id, source, text, _ in rows:
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))
        groups.setdefault("" if source is None else "=" + source, []).append((doc_id is not None, doc_id or 0, leaf))
    trees = {name: ([leaf[2] for leaf in sorted(leaves)], *plain_tree([leaf[2] for leaf in sorted(leaves)])) for name, leaves in groups.items()}
    names = sorted(trees, key=str.encode)
    root, upper = plain_tree([trees[name][1] for name in names])
    want = sorted((leaf, trees[name][1], proof + upper[i]) for i, name in enumerate(names) for leaf, proof in zip(trees[name][0], trees[name][2]))
    got = found.collect()
    assert built.root == root and {r["folded"] for r in got} == {root}
    assert sorted((r["node"], r["subroot"], r["all"]) for r in got) == want
    assert sorted(str(r["kept"]["size"]) for r in got) == sorted(str(r[3]) for r in rows)


def test_changed_leaf_leads_to_another_root(spark):
    docs = spark.createDataFrame([(i, "a", f"leaf {i}") for i in range(5)], "key long, tree string, node string")
    built = M.build_manifest(docs, "node", key="key", group="tree")
    changed = M.leaf_proofs(built).select(M.fold(F.concat("node", F.lit("!")), F.col("proof")).alias("root")).collect()
    assert all(r["root"] != built.root for r in changed)


@pytest.mark.parametrize("n", [0, 1])
def test_datasets_of_no_row_and_of_one(spark, n):
    docs = spark.createDataFrame([(1, None, "leaf")][:n], "key long, source string, leaf string")
    built = M.build_manifest(docs, "leaf", key="key", group="source")
    assert built.root == (None, "leaf")[n]
    assert [(r["node"], r["proof"]) for r in M.leaf_proofs(built).collect()] == [("leaf", [])][:n]
