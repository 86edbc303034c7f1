"""Grouping spelling variants: words that are one edit apart, led by the most frequent spelling.

Words are compared through their letter counts, which differ by at most 2 in
all after one edit (see ``count_tree``). For each pair of lengths, a k-d tree
built from a sample of the longer words cuts them into cells. Every shorter
word goes to the cells whose box it can reach with one edit; there, a tree over
all words of the cell finds close count vectors, and the letters themselves
decide. The sample only shapes the cells: no word is left out, and the result
doesn't depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapix.llm.count_tree import CountTree, letter_counts
from terrapix.operators.arrow import map_in_arrow
from terrapix.session import work_dir
from terrapix.sources.io import write_parquet

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SAMPLE_WORDS = 200_000  # that shape the cells
CELL_WORDS = 20_000  # that a cell should have
LEAF_WORDS = 64
PAIRS_AT_ONCE = 1 << 16


def count_words(docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, for the words in all texts; null texts have none.

    Words are runs of Latin letters with A-Z in lower case.
    """
    runs = F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))
    words = docs.select(F.explode(F.filter(runs, lambda w: F.length(w) >= least_length)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))  # lower case is cheaper on distinct words
    lower = counts.groupBy(F.translate("word", CAPITALS, SMALL).alias("word")).agg(F.sum("n").alias("n"))
    return lower.where(F.col("n") >= least_count)


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).astype(np.int64)


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of two code tables differ by one replaced letter or, if ``long`` is longer by one, by an inserted one."""
    width = short.shape[1]
    if width == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(short == long[:, :width], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= width


def near_pairs(short: np.ndarray, long: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of two code tables that are one edit apart; words of ``long`` are as long or longer by one."""
    inserted = long.shape[1] - short.shape[1]
    queries, points = letter_counts(short), letter_counts(long)
    tree = CountTree(points, LEAF_WORDS)
    members = dict(tree.within(points, 0, 0))
    # One edit raises at most one count and lowers one, so the squared distance is as small as the plain one. It
    # follows from products, which these numbers hold exactly.
    exact = np.float32 if long.shape[1] < 2048 else np.float64
    left_counts, right_counts = queries.astype(exact), points.astype(exact)
    left_squares, right_squares = (left_counts**2).sum(axis=1), (right_counts**2).sum(axis=1)
    for leaf, rows in tree.within(queries, 1, 1 - inserted):
        inside = members[leaf]
        step = max(1, PAIRS_AT_ONCE // len(inside))
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            apart = left_squares[some, None] + right_squares[inside] - 2 * (left_counts[some] @ right_counts[inside].T)
            left, right = np.nonzero(apart <= 2 - inserted)
            left, right = some[left], inside[right]
            near = _one_edit(short[left], long[right])
            yield left[near], right[near]


def _cells(trees, inserted: int | None):
    """Deal words to the cells of the words of their own length (None: as members), or longer by ``inserted``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(lengths).tolist():
                tree = trees.value.get(length + (inserted or 0))
                if tree is None:
                    continue
                rows = np.flatnonzero(lengths == length)
                vectors = letter_counts(_codes([words[i] for i in rows], length))
                reach = (0, 0) if inserted is None else (1, 1 - inserted)
                for cell, some in tree.within(vectors, *reach):
                    taken = batch.take(pa.array(rows[some]))
                    place = [pa.array(np.full(len(some), v), pa.int32()) for v in (length + (inserted or 0), cell)]
                    side = pa.array(np.full(len(some), -1 if inserted is None else inserted), pa.int32())
                    yield pa.RecordBatch.from_arrays([*place, side, *taken.columns], ["length", "cell", "side", "word", "n"])

    return deal


def _compare(cell: pa.Table) -> pa.Table:
    """Near words in one cell, both ways round for words of different lengths."""
    side = cell.column("side").to_numpy()
    words, counts = cell.column("word").to_pylist(), cell.column("n").to_numpy()
    length = cell.column("length")[0].as_py()
    members = np.flatnonzero(side == -1)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for inserted in (0, 1):
        queries = np.flatnonzero(side == inserted)
        if len(queries) and len(members):
            tables = [_codes([words[i] for i in rows], n) for rows, n in ((queries, length - inserted), (members, length))]
            for left, right in near_pairs(*tables):
                found.append((queries[left], members[right]))
                if inserted:
                    found.append((members[right], queries[left]))
    left, right = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*found) if found else ((), ())))
    words = pa.array(words)
    return pa.table({"word": words.take(pa.array(left)), "near": words.take(pa.array(right)), "near_n": pa.array(counts[right])})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every pair of distinct ``words`` (``word``, ``n``) that are one edit apart.

    One edit inserts, deletes or replaces one code point. Each pair comes in
    both orders. ``words`` should be a stored table, as it is read repeatedly.
    """
    spark = words.sparkSession
    total = words.count()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    by_length: dict[int, list[str]] = {}
    for row in words.sample(share, seed=1).select("word").toLocalIterator():
        by_length.setdefault(len(row["word"]), []).append(row["word"])
    # Lengths that the sample lacks are rare; they have one cell.
    lengths = [r["length"] for r in words.select(F.length("word").alias("length")).distinct().collect()]
    trees = {n: CountTree(letter_counts(_codes(by_length.get(n, []), n)), max(1, int(CELL_WORDS * share))) for n in lengths if n}
    shared = spark.sparkContext.broadcast(trees)  # its size is bounded by the sample and the number of lengths
    schema = "length int, cell int, side int, word string, n long"
    rows = words.select("word", F.col("n").cast("long").alias("n"))
    dealt = [map_in_arrow(rows, _cells(shared, inserted), schema) for inserted in (None, 0, 1)]
    cells = dealt[0].union(dealt[1]).union(dealt[2]).groupBy("length", "cell")
    return cells.applyInArrow(_compare, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The leading spelling of every word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has distinct ``word`` with their counts ``n``. ``form`` is the
    most frequent of a word's near words (of equals, the first in code point
    order) if it is at least ``times`` as frequent as the word, else null;
    ``root`` is where forms lead to in the end, the word itself without one.
    """
    spark = words.sparkSession
    words = write_parquet(words.select("word", "n"), work_dir(spark, "words"))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.minus_n") >= times * F.col("n"), F.struct("best.form", (-F.col("best.minus_n")).alias("form_n"))).alias("to"),
    )
    found = write_parquet(joined.select("word", "to.form", "n", "n_near", "to.form_n"), work_dir(spark, "word-forms"))
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles how far a word has got; counts grow along the way, so there are no circles
        steps = write_parquet(steps, work_dir(spark, "word-roots"))
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            break
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    rooted = found.join(steps, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
