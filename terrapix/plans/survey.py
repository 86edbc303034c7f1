"""Survey jobs: reading, curation, labelling, profiling and exports.

Each job takes the session and the folder holding the delivered tables (and,
where it writes, an output folder; by default a new folder under the
session's checkpoint root) and returns its result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions.ids import country_code, country_of, survey_folder, year_of
from terrapix.functions.numeric import clip_upper, is_missing, nan_to_null, round_even
from terrapix.operators.dedupe import resolve_repeats
from terrapix.operators.labels import (
    add_quantile_class,
    flagged_outcomes,
    keep_top_year,
    threshold_labels,
    top_years,
    with_country_year,
    year_counts,
)
from terrapix.operators.profile import histogram, outcome_ranges as _outcome_ranges, with_relative
from terrapix.operators.ranking import global_rank
from terrapix.session import table_path, work_dir
from terrapix.sources.io import write_parquet
from terrapix.sources.survey import read_survey_table as _read_survey, tidy_columns, urban_rural_flag
from terrapix.sources.survey_files import parse_survey_files
from terrapix.sources.tables import read_table

SURVEY = "survey_clusters"
OUTCOME_COLUMNS = ("mean_bmi", "median_bmi", "under5_mortality_rate", "fully_vaccinated_children_rate")


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURVEY)


def read_survey_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed survey rows with NaN as null; rows with unparseable ids are written to ``rejects``."""
    out = out_dir or work_dir(spark, "read_survey_table")
    accepted, rejects = _read_survey(_survey(spark, data_dir))
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return accepted


def _quintile_labels(survey: DataFrame, outcome: str, value_col: str, class_col: str, out: str, exact: bool = True) -> DataFrame:
    # One aggregation resolves repeats; its result is written once and both
    # the conflicts and the clean rows are read from it.
    flagged = write_parquet(flagged_outcomes(survey, outcome), f"{out}/resolved")
    flagged.filter("conflict").select("dhsid", "n_rows").write.mode("overwrite").parquet(f"{out}/conflicts")
    unique = flagged.filter(~F.col("conflict"))
    kept = keep_top_year(unique)
    rows = kept.select(
        F.col("dhsid").alias("cluster_id"), "country", "year", nan_to_null(F.col(outcome)).alias(value_col)
    )
    rows = write_parquet(rows, f"{out}/curated")
    labelled = add_quantile_class(rows, value_col, class_col, q=5, exact=exact)
    return write_parquet(labelled, f"{out}/labels")


def curate_quintile_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five BMI quantile classes over each country's best-covered survey year.

    Writes ``labels`` (the result, for later jobs) and ``conflicts`` (ids
    with differing rows) under ``out_dir``; fails on repeated quantile edges.
    """
    out = out_dir or work_dir(spark, "curate_quintile_labels")
    return _quintile_labels(_survey(spark, data_dir), "mean_bmi", "mean_bmi", "bmi_class", out)


def approx_quintile_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """BMI quintile classes as ``curate_quintile_labels`` with sketch-based edges for very large inputs."""
    out = out_dir or work_dir(spark, "approx_quintile_labels")
    return _quintile_labels(_survey(spark, data_dir), "mean_bmi", "mean_bmi", "bmi_class", out, exact=False)


def mortality_quintile_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five under-5 mortality quantile classes over each country's best-covered year; fails on repeated edges."""
    out = out_dir or work_dir(spark, "mortality_quintile_labels")
    return _quintile_labels(_survey(spark, data_dir), "under5_mortality_rate", "mortality", "mortality_class", out)


def bmi_quintile_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clusters per country and BMI quintile class of the curated labels."""
    labels = curate_quintile_labels(spark, data_dir, out_dir)
    return labels.groupBy("country", "bmi_class").agg(F.count(F.lit(1)).alias("n_clusters"))


def curate_threshold_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three fixed-edge classes of BMI and mortality per id, written as ``labels`` under ``out_dir``."""
    out = out_dir or work_dir(spark, "curate_threshold_labels")
    return write_parquet(threshold_labels(_survey(spark, data_dir)), f"{out}/labels")


def top_survey_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's year with the most labelled clusters (earlier year on ties)."""
    survey = _survey(spark, data_dir).filter(~is_missing(F.col("mean_bmi")))
    return top_years(year_counts(survey)).select("country", "year", "n_clusters", "n_years")


def filter_surveys(df: DataFrame, countries: Sequence[str], years: Sequence[int] | None = None) -> DataFrame:
    """Rows whose id country (case-insensitive) is listed and, if ``years`` is given, whose id year is too.

    A prefix predicate on the raw id is added for each case variant of each
    country, so Parquet row groups that hold none of them are skipped.
    """
    wanted = sorted({c.upper() for c in countries})
    prefixes = sorted({a + b for c in wanted for a in (c[0].upper(), c[0].lower()) for b in (c[1].upper(), c[1].lower())})
    pushed = F.lit(False)
    for p in prefixes:
        pushed = pushed | F.col("dhsid").startswith(p)
    keep = pushed & F.upper(F.substring("dhsid", 1, 2)).isin(wanted)
    if years is not None:
        keep = keep & year_of("dhsid").isin([int(y) for y in years])
    return df.filter(keep)


def filter_countries(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = ("KQ", "ZM", "LV"), years: Sequence[int] | None = None
) -> DataFrame:
    """Survey rows of the listed countries (and years), unchanged, repeats included."""
    return filter_surveys(_survey(spark, data_dir), countries, years)


def high_mortality_rural(spark: SparkSession, data_dir: str, threshold: float = 35.0) -> DataFrame:
    """Non-conflicting clusters with under-5 mortality above ``threshold``, with their U/R flag."""
    unique, _ = resolve_repeats(_survey(spark, data_dir), ["dhsid"])
    m = nan_to_null(F.col("under5_mortality_rate"))
    return unique.filter(m > F.lit(threshold)).select(
        F.col("dhsid").alias("cluster_id"), urban_rural_flag("urban_rura").alias("urban_rural"), m.alias("mortality")
    )


def tidy_survey_columns(spark: SparkSession, data_dir: str, keep: Sequence[str] | None = None) -> DataFrame:
    """The survey without index leftovers, optionally only the ``keep`` columns."""
    return tidy_columns(_survey(spark, data_dir), keep)


def parse_cluster_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country, year, numeric country code and survey folder of every distinct id."""
    ids = _survey(spark, data_dir).select(F.col("dhsid").alias("cluster_id")).distinct()
    country = country_of("cluster_id")
    year = year_of("cluster_id")
    return ids.select(
        "cluster_id",
        country.alias("country"),
        year.alias("year"),
        country_code(country).alias("country_code"),
        survey_folder(country, year).alias("survey_folder"),
    )


def export_coordinates(spark: SparkSession, data_dir: str, digits: int = 3, out_dir: str | None = None) -> DataFrame:
    """Distinct ids with coordinates rounded half to even, written as a CSV without an index column."""
    out = out_dir or work_dir(spark, "export_coordinates")
    coords = _survey(spark, data_dir).select(
        F.col("dhsid").alias("cluster_id"),
        round_even("latnum", digits).alias("lat"),
        round_even("longnum", digits).alias("lon"),
    ).distinct()
    coords.write.mode("overwrite").option("header", True).csv(f"{out}/coordinates")
    return coords


def country_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based index of each country in alphabetical order, with its numeric code."""
    countries = _survey(spark, data_dir).select(F.substring("dhsid", 1, 2).alias("country")).distinct()
    ranked = global_rank(countries, ["country"], rank_col="_rank")
    return ranked.select(
        "country",
        (F.col("_rank") - 1).cast("int").alias("country_index"),
        country_code("country").alias("country_code"),
    )


def survey_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clusters and labelled clusters per country and id year, with the survey folder."""
    per_id = _survey(spark, data_dir).groupBy("dhsid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max((~is_missing(F.col("mean_bmi"))).cast("int")).alias("labelled"),
    )
    per_id = with_country_year(per_id)
    return per_id.groupBy("country", "year").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_clusters"),
        F.sum("labelled").cast("long").alias("n_labelled"),
    ).select("country", "year", survey_folder("country", "year").alias("survey_folder"), "n_rows", "n_clusters", "n_labelled")


def distinct_class_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number, lowest and highest class of each labelling."""
    out = out_dir or work_dir(spark, "distinct_class_counts")
    quint = curate_quintile_labels(spark, data_dir, f"{out}/quintile").select(
        F.lit("bmi_quintile").alias("labelling"), F.col("bmi_class").alias("c")
    )
    thr = curate_threshold_labels(spark, data_dir, f"{out}/threshold")
    parts = quint.unionByName(thr.select(F.lit("bmi_threshold").alias("labelling"), F.col("bmi_class").alias("c")))
    parts = parts.unionByName(thr.select(F.lit("mortality_threshold").alias("labelling"), F.col("mortality_class").alias("c")))
    per_class = parts.filter(F.col("c").isNotNull()).groupBy("labelling", "c").count()
    return per_class.groupBy("labelling").agg(
        F.count(F.lit(1)).cast("int").alias("n_classes"),
        F.min("c").cast("int").alias("smallest"),
        F.max("c").cast("int").alias("largest"),
    )


def outcome_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, high, present and missing counts of each outcome over distinct rows."""
    return _outcome_ranges(_survey(spark, data_dir).distinct(), OUTCOME_COLUMNS)


def mortality_histogram(spark: SparkSession, data_dir: str, low: float = 0.0, high: float = 50.0, bins: int = 30) -> DataFrame:
    """Under-5 mortality histogram on ``[low, high]`` with each count relative to the largest."""
    rows = _survey(spark, data_dir).distinct()
    return with_relative(histogram(rows, "under5_mortality_rate", bins, low, high))


def bmi_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Mean BMI histogram over the observed range of distinct rows."""
    rows = _survey(spark, data_dir).distinct()
    v = nan_to_null(F.col("mean_bmi"))
    bounds = rows.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if bounds["lo"] is None:
        return histogram(rows.limit(0), "mean_bmi", bins, 0.0, 1.0)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    return histogram(rows, "mean_bmi", bins, lo, hi if hi > lo else lo + 1.0)


def urban_rural_mortality_histogram(spark: SparkSession, data_dir: str, low: float = 0.0, high: float = 40.0, bins: int = 10) -> DataFrame:
    """Rural and urban under-5 mortality histograms on shared edges."""
    rows = _survey(spark, data_dir).distinct().withColumn("urban_rural", urban_rural_flag("urban_rura"))
    rows = rows.filter(F.col("urban_rural").isNotNull())
    flags = rows.sparkSession.createDataFrame([("R",), ("U",)], "urban_rural string")
    return histogram(rows, "under5_mortality_rate", bins, low, high, by=["urban_rural"], groups=flags)


def nonzero_vaccination_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows where neither vaccination nor mortality is exactly 0 (missing values pass)."""
    rows = _survey(spark, data_dir).distinct()
    vac, mort = F.col("fully_vaccinated_children_rate"), F.col("under5_mortality_rate")
    kept = rows.filter(~vac.eqNullSafe(0.0) & ~mort.eqNullSafe(0.0))
    return kept.select(
        F.col("dhsid").alias("cluster_id"), nan_to_null(vac).alias("vaccination"), nan_to_null(mort).alias("mortality")
    )


def vaccination_mortality_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """One histogram each of vaccination and mortality over their observed range, of clusters where neither is 0."""
    rows = nonzero_vaccination_mortality(spark, data_dir)
    outcomes = ("vaccination", "mortality")
    ranges = rows.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in outcomes for f in (F.min, F.max))).first()
    parts = []
    for c in outcomes:
        low, high = ranges[f"min_{c}"], ranges[f"max_{c}"]
        counted = histogram(rows, c, bins, low or 0.0, high or 0.0)
        parts.append((counted if low is not None else counted.limit(0)).select(F.lit(c).alias("outcome"), "*"))
    return parts[0].unionByName(parts[1])


def load_survey_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Survey deliveries in CSV files as one typed table; unreadable rows and files go to ``rejects``."""
    out = out_dir or work_dir(spark, "load_survey_files")
    parsed = write_parquet(parse_survey_files(read_table(spark, data_dir, "survey_files")), f"{out}/parsed")
    parsed.filter("reason IS NOT NULL").select("file_name", "row_no", "reason").write.mode("overwrite").parquet(f"{out}/rejects")
    return parsed.filter("reason IS NULL").drop("row_no", "reason")


DELIVERED_NAMES = {
    "cluster_id": "dhsid", "survey_year": "dhsyear", "lat": "latnum", "lon": "longnum", "urban_rural": "urban_rura",
    "mortality": "under5_mortality_rate", "vaccination": "fully_vaccinated_children_rate",
}


def merge_deliveries(survey: DataFrame, delivered: DataFrame) -> DataFrame:
    """The delivered rows, and the survey rows of all clusters that were not delivered."""
    new = delivered.drop("file_name").withColumnsRenamed(DELIVERED_NAMES)
    return survey.join(new.select("dhsid"), "dhsid", "left_anti").unionByName(new, allowMissingColumns=True)


def relabel_after_delivery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How survey deliveries change the BMI class of each cluster: added, removed, moved or same.

    A delivery replaces all earlier rows of its clusters, and top years and
    class edges are found afresh. Writes the merged survey as
    ``survey_clusters.parquet``, so that other jobs can read it, the new labels
    as ``new/labels`` and unreadable rows and files as ``deliveries/rejects``.
    """
    out = out_dir or work_dir(spark, "relabel_after_delivery")
    survey = _survey(spark, data_dir)
    merged = write_parquet(merge_deliveries(survey, load_survey_files(spark, data_dir, f"{out}/deliveries")), table_path(out, SURVEY))
    old, new = (
        _quintile_labels(rows, "mean_bmi", "mean_bmi", "bmi_class", f"{out}/{name}").select("cluster_id", F.col("bmi_class").alias(f"{name}_class"))
        for name, rows in (("old", survey), ("new", merged))
    )
    change = F.when(F.col("old_class").isNull(), "added").when(F.col("new_class").isNull(), "removed").when(
        F.col("old_class") != F.col("new_class"), "moved"
    ).otherwise("same")
    return old.join(new, "cluster_id", "full").withColumn("change", change)


def outcome_map_layer(spark: SparkSession, data_dir: str, cap: float = 35.0) -> DataFrame:
    """Point table ``(cluster_id, lon, lat, value)`` of distinct rows, mean BMI capped at ``cap``."""
    rows = _survey(spark, data_dir).distinct()
    return rows.select(
        F.col("dhsid").alias("cluster_id"),
        F.col("longnum").alias("lon"),
        F.col("latnum").alias("lat"),
        clip_upper(nan_to_null(F.col("mean_bmi")), cap).alias("value"),
    )
