"""Rejecting documents whose statistics are outliers among documents of their language and source.

Simple limits catch what is wrong in any corpus: too few words, or mostly
repeated passages. What else is odd depends on the language and the source, so
each such group gets a robust centre and covariance of its statistics, by the
minimum covariance determinant: of all subsets with three quarters of the
group, roughly the one whose covariance has the least determinant. It is found
by steps that each keep the documents nearest to the last estimate, and
documents far from it by Mahalanobis distance are rejected.

Everything is written in SQL functions. Per document only a handful of numbers
is kept, and each step aggregates them by group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.session import table_path, work_dir
from terrapix.sources.io import write_parquet

LEAST_WORDS = 20
MOST_REPEATED = 0.3  # share of words in windows of eight words that occur again
SUBSET = 0.75  # of a group, which the estimates rest on
GROUP_ROWS = 200  # documents at which a group's own estimate counts half; its language or the corpus makes up the rest
CUTOFF = 50.0  # squared distance; regular texts have long tails, so this is well above the usual quantiles
TOLERANCE = 1e-3  # change of any log determinant at which the steps end
SAFETY_STEPS = 100  # a fit that takes longer is an error
BROADCAST_GROUPS = 100_000  # whose figures go to every task, so that large groups needn't be gathered

# The statistics as transformed for the estimate, each with a spread that counts as normal in any group. Means over words
# vary more in short texts and are drawn towards the group's median by as much. Each statistic can reach the cutoff alone;
# repeated words do so below MOST_REPEATED in texts of 125 words or more. {typical} is the group's typical word length.
_STEADY = "sqrt(least(n_words, 250) / 250)"
_FEATURES = {
    "word_length": (f"{_STEADY} * (try_divide(word_chars, n_words) - {{typical}})", 0.25),
    "symbols": ("ln(1 + 100 * try_divide(n_symbols, word_chars))", 0.25),
    "repeated_lines": ("ln(1 + n_dup_lines)", 0.5),
    "repeated_words": (f"{_STEADY} * try_divide(n_repeat_words, n_words)", 0.03),
}
_N = len(_FEATURES)

_SPACES = r"' \t\n\u000b\u000c\r'"
_VISIBLE = r"r'[^\x20\x09-\x0D]'"
_WORDS = rf"CASE WHEN text RLIKE {_VISIBLE} THEN split(btrim(text, {_SPACES}), r'[\x20\x09-\x0D]+') ELSE array() END"
_WINDOWS = "CASE WHEN size(words) >= 8 THEN transform(sequence(1, size(words) - 7), i -> xxhash64(slice(words, i, 8))) ELSE array() END"
# Windows that occur again, in order of place; each adds the words that the one before it doesn't cover.
_REPEATED = """CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0L ELSE aggregate(
    array_sort(flatten(transform(
        array(array_sort(transform(windows, (h, i) -> struct(h, i)))),
        s -> transform(filter(s, (x, j) -> x.h <=> get(s, j - 1).h OR x.h <=> get(s, j + 1).h), x -> x.i)
    ))),
    struct(0L AS words, 0 AS until),
    (a, i) -> struct(a.words + i + 8 - greatest(a.until, i) AS words, i + 8 AS until),
    a -> a.words) END"""


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with counts of words, symbols and repetitions; null texts count as empty.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` the words
    in windows of eight words that occur more than once.
    """
    lines = rf"filter(split(text, '\n'), l -> l RLIKE {_VISIBLE})"
    others = [c for c in docs.columns if c != text]
    kept = [F.struct(*others).alias("kept")] if others else []  # out of the way of the columns added here
    return (
        docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("text"))
        .withColumn("words", F.expr(_WORDS))
        .withColumn("windows", F.expr(_WINDOWS))
        .withColumn("lines", F.expr(lines))
        .select(
            *(["kept.*"] if others else []),
            F.size("words").cast("long").alias("n_words"),
            F.expr(f"CAST(length(translate(text, {_SPACES}, '')) AS LONG)").alias("word_chars"),
            F.expr("CAST(length(text) - length(translate(text, '#*$%&|<>', '')) AS LONG)").alias("n_symbols"),
            F.expr("CAST(size(lines) - size(array_distinct(lines)) AS LONG)").alias("n_dup_lines"),
            F.expr(_REPEATED).alias("n_repeat_words"),
        )
    )


def _whitening(covariance: list[list[Column]]) -> tuple[list[list[Column]], Column]:
    """Rows that turn deviations into independent unit ones, and the log determinant (Cholesky, written out)."""
    lower: list[list[Column]] = [[F.lit(0.0)] * _N for _ in range(_N)]
    inverse: list[list[Column]] = [[F.lit(0.0)] * _N for _ in range(_N)]
    for i in range(_N):
        for j in range(i + 1):
            rest = covariance[i][j] - reduce(add, (lower[i][k] * lower[j][k] for k in range(j)), F.lit(0.0))
            lower[i][j] = F.sqrt(rest) if i == j else rest / lower[j][j]
    for i in range(_N):
        inverse[i][i] = 1 / lower[i][i]
        for j in range(i):
            inverse[i][j] = -reduce(add, (lower[i][k] * inverse[k][j] for k in range(j, i))) / lower[i][i]
    return inverse, 2 * reduce(add, (F.log(lower[i][i]) for i in range(_N)))


def _with_figures(rows: DataFrame, figures: DataFrame, keys: Sequence[str] = ("judged_with",), how: str = "inner") -> DataFrame:
    """Join the figures of groups to their rows, which stay where they are unless there are very many groups."""
    stored = write_parquet(figures, work_dir(rows.sparkSession, "quality-figures"))
    return rows.join(F.broadcast(stored) if stored.count() <= BROADCAST_GROUPS else stored, list(keys), how)


def _estimate(rows: DataFrame) -> DataFrame:
    """Centre and whitening of each group of ``rows``."""
    names, spreads = list(_FEATURES), [spread for _, spread in _FEATURES.values()]
    pairs = [(i, j) for i in range(_N) for j in range(i + 1)]
    moments = rows.groupBy("judged_with").agg(
        *(F.avg(n).alias(f"centre_{i}") for i, n in enumerate(names)),
        *(F.coalesce(F.covar_pop(names[i], names[j]), F.lit(0.0)).alias(f"cov_{i}{j}") for i, j in pairs),
    )
    covariance = [[F.col(f"cov_{max(i, j)}{min(i, j)}") + (spreads[i] ** 2 if i == j else 0.0) for j in range(_N)] for i in range(_N)]
    inverse, log_determinant = _whitening(covariance)
    return moments.select(
        "judged_with", *(f"centre_{i}" for i in range(_N)), *(inverse[i][j].alias(f"white_{i}{j}") for i, j in pairs), log_determinant.alias("log_det")
    )


def _features(typical: str) -> dict[str, Column]:
    return {name: F.expr(expression.format(typical=typical)) for name, (expression, _) in _FEATURES.items()}


def _distance(features: Sequence[Column], estimate: Callable[[str], Column]) -> Column:
    """Squared Mahalanobis distance from the estimate whose figures ``estimate`` gives by name."""
    off = [value - estimate(f"centre_{i}") for i, value in enumerate(features)]
    return reduce(add, (reduce(add, (estimate(f"white_{i}{j}") * off[j] for j in range(i + 1))) ** 2 for i in range(_N)))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates of the features per ``judged_with``."""
    spark = rows.sparkSession
    medians = rows.groupBy("judged_with").agg(*(F.percentile_approx(n, 0.5).alias(f"m_{n}") for n in _FEATURES))
    start = reduce(add, (((F.col(n) - F.col(f"m_{n}")) / spread) ** 2 for n, (_, spread) in _FEATURES.items()))
    measured = _with_figures(rows, medians).withColumn("distance", start).select(*rows.columns, "distance")
    last = None
    for _ in range(SAFETY_STEPS):
        nearest = measured.groupBy("judged_with").agg(F.percentile_approx("distance", SUBSET, 1000).alias("limit"))
        subset = _with_figures(measured, nearest).where("distance <= limit")
        estimates = write_parquet(_estimate(subset), work_dir(spark, "quality-estimates"))
        if last is not None:
            change = estimates.join(last, "judged_with").agg(F.max(F.abs(F.col("log_det") - F.col("last_det")))).first()[0]
            if change is None or change < TOLERANCE:
                return estimates
        last = estimates.select("judged_with", F.col("log_det").alias("last_det"))
        distance = _distance([F.col(name) for name in _FEATURES], F.col)
        measured = _with_figures(rows, estimates).withColumn("distance", distance).select(*rows.columns, "distance")
    raise RuntimeError(f"the estimates still change after {SAFETY_STEPS} steps")


def _groups(regular: DataFrame) -> DataFrame:
    """For each language and source the three groups that its documents belong to: that source, the language, the corpus.

    ``share`` is how much a group's estimate counts for these documents. It
    grows with the group, so that a source gains its own standard gradually.
    """
    length = F.percentile_approx(F.expr("word_chars / n_words"), 0.5)
    by_lang = regular.groupBy("_lang").agg(F.count("*").alias("n_lang"), length.alias("lang_length"))
    by_source = regular.groupBy("_lang", "_source").agg(F.count("*").alias("n"), length.alias("source_length"))
    sizes = by_source.join(by_lang, "_lang").crossJoin(regular.agg(length.alias("length")))  # with a single row
    own, lang = (F.col(n) / (F.col(n) + GROUP_ROWS) for n in ("n", "n_lang"))
    levels = [
        (F.to_json(F.array("_lang", "_source")), "source_length", own),
        (F.to_json(F.array("_lang")), "lang_length", (1 - own) * lang),
        (F.lit("[]"), "length", (1 - own) * (1 - lang)),
    ]
    each = F.array(*(F.struct(name.alias("judged_with"), F.col(typical).alias("typical"), share.alias("share")) for name, typical, share in levels))
    return write_parquet(sizes.select("_lang", "_source", F.inline(each)), work_dir(regular.sparkSession, "quality-groups"))


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Statistics and verdict for every row of ``docs``, in place of its text.

    ``base_failed`` marks documents with under 20 words or over 30 % repeated
    words; of the others, those far from the documents of their language and
    source are rejected too (``kept`` is false). ``distance`` is a mean over the
    source, the language and the corpus, in which larger groups count more.
    Null languages and sources form groups like any other; an empty table gives
    no rows. Columns named like the added ones are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"]
    names = F.coalesce(F.col(lang), F.lit("")), F.coalesce(F.col(source), F.lit(""))
    grouped = docs.withColumn("_lang", names[0]).withColumn("_source", names[1]).drop(*(c for c in added if c != text))
    counted = text_statistics(grouped, text).withColumn(
        "base_failed", F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {round(100 * MOST_REPEATED)} * n_words")
    )
    stats = write_parquet(counted, work_dir(docs.sparkSession, "quality-statistics"))
    regular = stats.where("NOT base_failed")
    groups = _groups(regular)
    estimates = robust_estimates(_with_figures(regular, groups, ["_lang", "_source"]).select("judged_with", *(c.alias(n) for n, c in _features("typical").items())))
    judges = groups.join(estimates, "judged_with").groupBy("_lang", "_source").agg(F.sort_array(F.collect_list(F.struct("*"))).alias("_judges"))
    judged = _with_figures(stats, judges, ["_lang", "_source"], "left")
    distances = (
        F.col("_judges")[k]["share"] * _distance(list(_features(f"_judges[{k}].typical").values()), F.col("_judges")[k].getField) for k in range(3)
    )
    judged = judged.withColumn("distance", reduce(add, distances))
    kept = ~F.col("base_failed") & (F.col("distance") <= CUTOFF)
    others = [c for c in grouped.columns if c not in (text, "_lang", "_source")]
    return judged.withColumn("kept", F.coalesce(kept, F.lit(False))).select(*others, *added)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang", "source")
    return judge_quality(docs).drop("lang", "source")
