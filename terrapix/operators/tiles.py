"""Raw tile records: file listing, decoding, validation and de-duplication.

Band arrays never enter a shuffle. Records are de-duplicated on a projection
holding the band lengths and a 64-bit fingerprint of the whole record; pixel
jobs turn bands into byte images inside the scan's task first and shuffle only
those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapix.functions.ids import file_name_of, id_from_tile_name
from terrapix.functions.numeric import nan_to_null

BANDS = ("red", "green", "blue")
KEY = ["path", "record_no"]


def band_length(c: str) -> Column:
    """Number of values in a band; an absent band has length 0."""
    return F.coalesce(F.size(F.col(c)), F.lit(0)).cast("int")


def fingerprint(df: DataFrame) -> Column:
    """64-bit hash of every column of a record, bands included."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def manifest(tiles: DataFrame) -> DataFrame:
    """One row per tile file: folder, country, year, file name, id from the name, size and record count."""
    files = tiles.select("path", "record_no", "file_bytes").groupBy("path", "record_no").agg(
        F.max("file_bytes").alias("file_bytes")
    )
    per_file = files.groupBy("path").agg(
        F.max("file_bytes").alias("file_bytes"), F.count(F.lit(1)).cast("int").alias("n_records")
    )
    folder = F.split(F.col("path"), "/").getItem(1)
    return per_file.select(
        "path",
        folder.alias("folder"),
        F.substring(folder, 1, 2).alias("country"),
        F.substring(folder, 3, 4).try_cast("int").alias("year"),
        file_name_of("path").alias("file_name"),
        id_from_tile_name("path").alias("file_id"),
        "file_bytes",
        "n_records",
    )


def decoded_records(tiles: DataFrame, side: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed record rows without bands: both ids, outcomes, band lengths, validity and a fingerprint."""
    full = side * side
    lengths = {f"n_{b}": band_length(b) for b in BANDS}
    valid = (lengths["n_red"] == full) & (lengths["n_green"] == full) & (lengths["n_blue"] == full)
    return tiles.select(
        "path",
        "record_no",
        id_from_tile_name("path").alias("file_id"),
        F.col("dhsid").alias("record_id"),
        nan_to_null(F.col("mean_bmi").cast("double")).alias("mean_bmi"),
        nan_to_null(F.col("median_bmi").cast("double")).alias("median_bmi"),
        nan_to_null(F.col("under5_mortality_rate").cast("double")).alias("mortality"),
        *[v.alias(k) for k, v in lengths.items()],
        valid.alias("valid"),
        "ingested_at",
        fingerprint(tiles).alias("_fp"),
        *extra,
    )


def current_records(records: DataFrame, extra_key: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(path, record_no)``: exact repeats once, the latest ``ingested_at`` wins.

    ``records`` carry the fingerprint ``_fp`` of the raw record, so one
    aggregation with partial aggregation does both: equal records have equal
    ``(ingested_at, _fp)`` and collapse; records tied at the latest time keep
    the greatest fingerprint, so the choice is the same on every run.
    ``extra_key`` adds columns that the path determines (such as ``file_id``),
    so that an input already partitioned by them is not shuffled again.
    """
    key = [*extra_key, *KEY]
    others = [c for c in records.columns if c not in (*key, "ingested_at", "_fp")]
    best = F.max(F.struct("ingested_at", "_fp", *others)).alias("_best")
    agg = records.groupBy(*key).agg(best)
    return agg.select(*key, *[F.col("_best")[c].alias(c) for c in records.columns if c not in key])


def band_figures(band: str) -> Column:
    """Count, mean, squared deviations, least and greatest of a band's values, and the number of missing ones."""
    present = f"filter({band}, v -> v IS NOT NULL AND NOT isnan(v))"
    return F.expr(f"""named_struct(
        'moments', aggregate({present}, named_struct('n', 0D, 'mean', 0D, 'squares', 0D), (a, v) -> named_struct(
            'n', a.n + 1D,
            'mean', a.mean + (v - a.mean) / (a.n + 1D),
            'squares', a.squares + (v - a.mean) * (v - a.mean) * a.n / (a.n + 1D))),
        'low', CAST(array_min({present}) AS DOUBLE), 'high', CAST(array_max({present}) AS DOUBLE),
        'n_missing', CAST(size({band}) - size({present}) AS LONG))""")


def tile_figures(tiles: DataFrame, side: int) -> DataFrame:
    """``survey``, ``band`` and the band's figures for every valid tile.

    Equal records count once; of those that share path and number only the
    latest count. Bands are reduced to their figures before the shuffle.
    """
    valid = F.coalesce(F.forall(F.array(*map(band_length, BANDS)), lambda n: n == side * side), F.lit(False))
    figures = F.when(valid, F.array(*(F.struct(F.lit(b).alias("band"), band_figures(b).alias("f")) for b in BANDS)))
    reduced = tiles.select(*KEY, "ingested_at", fingerprint(tiles).alias("_fp"), figures.alias("figures"))
    records = reduced.groupBy(*KEY, "ingested_at", "_fp").agg(F.first("figures").alias("figures"))
    latest = F.max("ingested_at").over(Window.partitionBy(*KEY))
    current = records.withColumn("_latest", latest).where("ingested_at <=> _latest AND figures IS NOT NULL")
    return current.select(F.substring(file_name_of("path"), 1, 6).alias("survey"), F.explode("figures").alias("b")).select(
        "survey", "b.band", "b.f.moments.*", "b.f.low", "b.f.high", "b.f.n_missing"
    )


def band_statistics(figures: DataFrame) -> DataFrame:
    """Mean, spread and range of all pixels per survey and band, from ``tile_figures``, which is read twice."""
    by = ["survey", "band"]
    totals = figures.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_tiles"), F.sum("n_missing").alias("n_missing"), F.sum("n").alias("total"),
        F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n")).alias("centre"),
        F.min("low").alias("low"), F.max("high").alias("high"),
    )
    off = F.col("mean") - F.col("centre")
    squares = figures.join(totals.select(*by, "centre"), by).groupBy(*by).agg(F.sum(F.col("squares") + F.col("n") * off * off).alias("squares"))
    spread = F.when(F.col("low") == F.col("high"), F.lit(0.0)).otherwise(F.sqrt(F.try_divide("squares", "total")))
    return totals.join(squares, by, "left").select(
        *by, "n_tiles", "n_missing", F.col("centre").alias("mean"), spread.alias("std"), "low", "high"
    )


def reject_reason(side: int) -> Column:
    """The first band, in red, green, blue order, that does not hold ``side`` squared values."""
    full = side * side
    return (
        F.when(F.col("n_red") != full, F.lit("red_length"))
        .when(F.col("n_green") != full, F.lit("green_length"))
        .when(F.col("n_blue") != full, F.lit("blue_length"))
    )
