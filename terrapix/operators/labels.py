"""Curation and labelling of survey clusters.

The curated labels come from one plan: drop missing outcomes, count exact
repeats once and set aside conflicting ids, keep each country's best-covered
survey year, then class the outcome by quantile or fixed edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapix.functions.ids import country_of, year_of
from terrapix.functions.numeric import count_edges_below, is_missing, nan_to_null, threshold_class
from terrapix.operators.dedupe import flag_repeats, resolve_repeats
from terrapix.operators.quantiles import quantile_edges

# Fixed class edges of the three-class labellings (BMI, mortality); an edge belongs to the lower class.
BMI_THRESHOLDS = (19.9, 24.9)
MORTALITY_THRESHOLDS = (16.6, 33.2)


def with_country_year(df: DataFrame, id_col: str = "dhsid") -> DataFrame:
    """Add ``country`` (first two letters) and ``year`` (first four digits) of the id."""
    return df.withColumn("country", country_of(id_col)).withColumn("year", year_of(id_col))


def year_counts(df: DataFrame, id_col: str = "dhsid") -> DataFrame:
    """Distinct ids per country and id year."""
    ids = with_country_year(df.select(id_col).distinct(), id_col)
    return ids.groupBy("country", "year").agg(F.count(F.lit(1)).alias("n_clusters"))


def top_years(counts: DataFrame) -> DataFrame:
    """Per country the year with the most clusters, the earlier year on ties, and its number of years."""
    by_country = Window.partitionBy("country")
    best = Window.partitionBy("country").orderBy(F.col("n_clusters").desc(), F.col("year").asc())
    return (
        counts.withColumn("n_years", F.count(F.lit(1)).over(by_country).cast("int"))
        .withColumn("_r", F.row_number().over(best))
        .filter(F.col("_r") == 1)
        .drop("_r")
    )


def keep_top_year(df: DataFrame, id_col: str = "dhsid") -> DataFrame:
    """Keep the rows of each country's best-covered year (rows need ``country`` and ``year``)."""
    chosen = top_years(year_counts(df, id_col)).select("country", "year")
    # Country codes are two letters, so at most 52 * 52 countries exist: the
    # per-country table of chosen years is small enough to broadcast.
    return df.join(F.broadcast(chosen), ["country", "year"], "left_semi")


def flagged_outcomes(survey: DataFrame, outcome: str) -> DataFrame:
    """Survey ids with a present outcome, flagged as conflicting or not (see ``flag_repeats``).

    Returns ``(dhsid, country, year, <outcome>, conflict, n_rows)``.
    """
    present = survey.filter(~is_missing(F.col(outcome)))
    flagged = with_country_year(flag_repeats(present, ["dhsid"]))
    return flagged.select("dhsid", "country", "year", outcome, "conflict", "n_rows")


def add_quantile_class(df: DataFrame, outcome: str, class_col: str, q: int = 5, exact: bool = True) -> DataFrame:
    """Class ``outcome`` into ``q`` right-closed classes by its quantile edges over all rows of ``df``.

    The class is the number of inner edges strictly below the value, so the
    minimum is class 0. Exact edges fail when two are equal.
    """
    edges = quantile_edges(df, outcome, q=q, exact=exact)
    return df.withColumn(class_col, count_edges_below(F.col(outcome), edges[1:-1]).cast("int"))


def threshold_labels(survey: DataFrame) -> DataFrame:
    """Three fixed-edge classes of BMI and of under-5 mortality per non-conflicting id."""
    unique, _ = resolve_repeats(survey, ["dhsid"])
    return unique.select(
        F.col("dhsid").alias("cluster_id"),
        nan_to_null(F.col("mean_bmi")).alias("mean_bmi"),
        threshold_class(F.col("mean_bmi"), BMI_THRESHOLDS).alias("bmi_class"),
        nan_to_null(F.col("under5_mortality_rate")).alias("mortality"),
        threshold_class(F.col("under5_mortality_rate"), MORTALITY_THRESHOLDS).alias("mortality_class"),
    )


def class_counts(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Count and share of each class, within each ``by`` group."""
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("share", F.col("n") / total)
