"""Dataset jobs: splits, batches, class weights, id lists and key joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapix.functions.ids import country_of, file_stem, id_from_tile_name, year_of
from terrapix.functions.numeric import is_missing, round_even
from terrapix.operators import joins as J
from terrapix.operators.embeddings import upsert_embeddings
from terrapix.operators.labels import class_counts
from terrapix.operators.ranking import global_rank
from terrapix.operators.splits import epoch_batches as _epoch_batches
from terrapix.operators.splits import holdout_split as _holdout_split
from terrapix.operators.splits import load_or_create_split as _load_or_create
from terrapix.operators.tiles import BANDS, band_length
from terrapix.plans.images import single_images
from terrapix.plans.survey import country_vocabulary, curate_quintile_labels
from terrapix.session import work_dir
from terrapix.sources.features import pack_features
from terrapix.sources.id_lists import clean_id_lists, id_set
from terrapix.sources.io import write_parquet
from terrapix.sources.tables import read_table

SEED = 231
FRACTION = 0.15


def labelled_split(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Curated quintile labels joined to their holdout split (written under ``out``)."""
    labels = curate_quintile_labels(spark, data_dir, f"{out}/labels")
    split = write_parquet(_holdout_split(labels, FRACTION, SEED), f"{out}/split")
    return labels.join(split, "cluster_id")


def holdout_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exactly floor(0.15 n) curated clusters held out by seeded MD5 order; the split table is written."""
    out = out_dir or work_dir(spark, "holdout_split")
    labels = curate_quintile_labels(spark, data_dir, f"{out}/labels")
    return write_parquet(_holdout_split(labels, FRACTION, SEED), f"{out}/split")


def load_or_create_split(spark: SparkSession, data_dir: str, split_path: str | None = None) -> DataFrame:
    """The saved split at ``split_path`` extended by new clusters, or a new saved holdout split."""
    out = work_dir(spark, "load_or_create_split")
    path = split_path or f"{out}/split"
    labels = curate_quintile_labels(spark, data_dir, f"{out}/labels")
    return _load_or_create(spark, labels, path, FRACTION, SEED)


def epoch_batches(spark: SparkSession, data_dir: str, size: int = 16, epochs: int = 10) -> DataFrame:
    """Per-epoch training batches and fixed validation batches of the holdout split."""
    split = holdout_split(spark, data_dir)
    return _epoch_batches(split, size=size, epochs=epochs, seed=SEED)


def label_distribution_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each BMI class in train, validation and all clusters."""
    rows = labelled_split(spark, data_dir, work_dir(spark, "label_distribution"))
    both = rows.select("split", "bmi_class").unionByName(rows.select(F.lit("all").alias("split"), "bmi_class"))
    return class_counts(both, "bmi_class", by=["split"]).select("split", "bmi_class", "n", "share")


def _train_class_counts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = labelled_split(spark, data_dir, work_dir(spark, name)).filter(F.col("split") == "train")
    counts = rows.groupBy("bmi_class").agg(F.count(F.lit(1)).alias("n"))
    # One row per class: the totals are a window over that small table.
    every_class = Window.partitionBy(F.lit(0))
    return counts.withColumn("total", F.sum("n").over(every_class)).withColumn("k", F.count(F.lit(1)).over(every_class))


def complement_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight ``1 - n_k / n`` of each class over the training clusters."""
    c = _train_class_counts(spark, data_dir, "complement_class_weights")
    return c.select("bmi_class", "n", (F.lit(1.0) - F.col("n") / F.col("total")).alias("weight"))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight ``n / (K n_k)`` of each class over the training clusters."""
    c = _train_class_counts(spark, data_dir, "balanced_class_weights")
    return c.select("bmi_class", "n", (F.col("total") / (F.col("k") * F.col("n"))).alias("weight"))


def read_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved id lists as clean ``(list_name, cluster_id, first_added)`` sets."""
    return clean_id_lists(read_table(spark, data_dir, "id_lists"))


def _survey_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = read_table(spark, data_dir, "survey_clusters")
    return survey.groupBy(F.col("dhsid").alias("cluster_id")).agg(F.count(F.lit(1)).alias("n_rows"))


def select_clusters_by_list(spark: SparkSession, data_dir: str, list_name: str = "review_hold") -> DataFrame:
    """Survey ids in the saved list, with their number of survey rows."""
    ids = id_set(read_table(spark, data_dir, "id_lists"), list_name)
    return J.select_by_ids(_survey_ids(spark, data_dir), ids)


def exclude_clusters_by_list(spark: SparkSession, data_dir: str, list_name: str = "no_features") -> DataFrame:
    """Survey ids not in the saved list, with their number of survey rows."""
    ids = id_set(read_table(spark, data_dir, "id_lists"), list_name)
    return J.exclude_ids(_survey_ids(spark, data_dir), ids)


def clusters_lacking_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled survey ids with no feature row; the list is written as ``ids`` under ``out_dir``."""
    out = out_dir or work_dir(spark, "clusters_lacking_features")
    survey = read_table(spark, data_dir, "survey_clusters")
    labelled = survey.filter(~is_missing(F.col("mean_bmi"))).select(F.col("dhsid").alias("cluster_id")).distinct()
    with_features = read_table(spark, data_dir, "cluster_features").select(F.col("dhsid").alias("cluster_id"))
    lacking = J.exclude_ids(labelled, with_features).select(
        "cluster_id", country_of("cluster_id").alias("country"), year_of("cluster_id").alias("year")
    )
    return write_parquet(lacking, f"{out}/ids")


def pack_cluster_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feature table with its 3,999 columns packed into ``features``; written as ``packed``."""
    out = out_dir or work_dir(spark, "pack_cluster_features")
    return write_parquet(pack_features(read_table(spark, data_dir, "cluster_features")), f"{out}/packed")


def _one_pair_per_id(df: DataFrame, side: str) -> None:
    bad = df.groupBy("cluster_id").count().filter(F.col("count") > 1).limit(1).collect()
    if bad:
        raise ValueError(f"{side}: id {bad[0]['cluster_id']} has two coordinate pairs")


def align_features_by_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair survey and feature rows by coordinate rank and show where the ids disagree.

    Fails when an id has two coordinate pairs on one side or the sides differ in size.
    """
    features = read_table(spark, data_dir, "cluster_features").select(
        F.col("dhsid").alias("cluster_id"), "lat", "lon"
    ).distinct()
    survey = read_table(spark, data_dir, "survey_clusters").select(
        F.col("dhsid").alias("cluster_id"),
        round_even("latnum", 4).alias("lat"),
        round_even("longnum", 4).alias("lon"),
    )
    left = J.select_by_ids(survey, features.select("cluster_id")).distinct()
    _one_pair_per_id(left, "survey")
    _one_pair_per_id(features, "features")
    n_left, n_right = left.count(), features.count()
    if n_left != n_right:
        raise ValueError(f"sides differ in count: {n_left} survey rows, {n_right} feature rows")
    order = ["lat", "lon", "cluster_id"]
    ranked_left = global_rank(left, order, rank_col="rank").select("rank", F.col("cluster_id").alias("survey_id"))
    ranked_right = global_rank(features, order, rank_col="rank").select("rank", F.col("cluster_id").alias("feature_id"))
    pairs = ranked_left.join(ranked_right, "rank")
    return pairs.select("rank", "survey_id", "feature_id", (F.col("survey_id") == F.col("feature_id")).alias("same"))


def attach_labels_to_images(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each image's survey BMI by the id in its file name; unlabelled images go to ``missing``."""
    out = out_dir or work_dir(spark, "attach_labels_to_images")
    embeddings = read_table(spark, data_dir, "image_embeddings").select("image_name", "model", "scored_at")
    images = embeddings.groupBy("image_name", "model").agg(F.max("scored_at").alias("scored_at"))
    images = images.withColumn("cluster_id", file_stem("image_name"))
    status = J.survey_label_status(read_table(spark, data_dir, "survey_clusters"))
    labelled, missing = J.attach_labels(images, status)
    missing.write.mode("overwrite").parquet(f"{out}/missing")
    return labelled.select("image_name", "model", "cluster_id", "mean_bmi")


def attach_features(spark: SparkSession, data_dir: str, model: str = "vit_b16", out_dir: str | None = None) -> DataFrame:
    """Feature vector of each image cluster; clusters without exactly one feature row go to ``missing``."""
    out = out_dir or work_dir(spark, "attach_features")
    embeddings = read_table(spark, data_dir, "image_embeddings").filter(F.col("model") == model)
    clusters = embeddings.select(file_stem("image_name").alias("cluster_id")).distinct()
    packed = pack_features(read_table(spark, data_dir, "cluster_features"), keep=())
    matched = write_parquet(J.unique_features(packed, clusters), f"{out}/matched")
    J.exclude_ids(clusters, matched.select("cluster_id")).write.mode("overwrite").parquet(f"{out}/missing")
    return matched


SHARD_ROWS = 64
SHARDS = "cluster_id string, label int, weight double, country_index int, pixels binary, features array<double>, split string, shard int"


def export_training_shards(spark: SparkSession, data_dir: str, side: int = 32, out_dir: str | None = None) -> DataFrame:
    """Complete training examples in mixed shards of 64, one Parquet file each, for training outside Spark.

    Files lie in ``shards/split=<split>/shard=<number>`` and keep the seeded
    order of the holdout split, so that exporting the same data again gives
    the same shards. Labelled clusters without exactly one image go to
    ``left_out``. Features are null where a cluster has no feature row, or
    differing ones.
    """
    out = out_dir or work_dir(spark, "export_training_shards")
    labels = curate_quintile_labels(spark, data_dir, f"{out}/labels").select("cluster_id", "country", F.col("bmi_class").alias("label"))
    labels = labels.join(write_parquet(_holdout_split(labels, FRACTION, SEED), f"{out}/split"), "cluster_id")
    images = single_images(spark, data_dir, labels.select(F.col("cluster_id").alias("file_id")), side, f"{out}/images")
    images = write_parquet(images.withColumnRenamed("file_id", "cluster_id"), f"{out}/images/single")
    J.exclude_ids(labels, images.select("cluster_id")).select("cluster_id", "split").write.mode("overwrite").parquet(f"{out}/left_out")

    used = J.select_by_ids(labels, images.select("cluster_id"))
    numbered = global_rank(used, ["position"], ["split"], rank_col="number")
    train = F.col("split") == "train"
    counts = used.groupBy("label").agg(F.count_if(train).alias("n_k"))  # one row per class
    share = F.try_divide("n_k", F.sum("n_k").over(Window.partitionBy(F.lit(0))))
    vocabulary = country_vocabulary(spark, data_dir).select("country", "country_index")
    features = J.unique_features(pack_features(read_table(spark, data_dir, "cluster_features"), keep=()), used)
    examples = (
        numbered.join(F.broadcast(counts.select("label", (1 - share).alias("weight"))), "label")
        .join(vocabulary, "country", "left").join(images, "cluster_id").join(features, "cluster_id", "left")
        .withColumn("shard", F.floor((F.col("number") - 1) / SHARD_ROWS).cast("int"))
    )
    mixed = examples.repartition("split", "shard").sortWithinPartitions("split", "shard", "number")
    columns = [field.split()[0] for field in SHARDS.split(", ")]
    write = mixed.select(*columns).write.mode("overwrite").option("partitionOverwriteMode", "static")
    write.partitionBy("split", "shard").parquet(f"{out}/shards")
    return spark.read.schema(SHARDS).parquet(f"{out}/shards").select("cluster_id", "split", "shard", *columns[1:-2])


def upsert_image_embeddings(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the scorings into the current embedding table, one row per image and model."""
    table = table_dir or f"{work_dir(spark, 'image_embeddings')}/table"
    return upsert_embeddings(spark, read_table(spark, data_dir, "image_embeddings"), table)


def training_coverage(spark: SparkSession, data_dir: str, side: int = 32, out_dir: str | None = None) -> DataFrame:
    """Per survey used in training, how many labelled clusters have a tile, a valid image, an embedding and features.

    Clusters without an image, embedding or features go to ``incomplete`` with
    the list of what they lack.
    """
    out = out_dir or work_dir(spark, "training_coverage")
    labels = curate_quintile_labels(spark, data_dir, f"{out}/labels").select("cluster_id", "country", "year")
    full = F.forall(F.array(*map(band_length, BANDS)), lambda n: n == side * side)
    tiles = read_table(spark, data_dir, "tile_records").select(id_from_tile_name("path").alias("cluster_id"), full.alias("image"))
    embeddings = read_table(spark, data_dir, "image_embeddings").filter("model = 'vit_b16'")
    parts = [
        tiles.groupBy("cluster_id").agg(F.lit(True).alias("file"), F.max("image").alias("image")),
        embeddings.select(file_stem("image_name").alias("cluster_id")).distinct().withColumn("embedding", F.lit(True)),
        read_table(spark, data_dir, "cluster_features").select(F.col("dhsid").alias("cluster_id")).distinct().withColumn("features", F.lit(True)),
    ]
    for part in parts:
        labels = labels.join(part, "cluster_id", "left")
    has = ("file", "image", "embedding", "features")
    clusters = write_parquet(labels.fillna(False, list(has)), f"{out}/clusters")
    lacks = F.filter(F.array(*(F.when(~F.col(c), F.lit(c)) for c in has)), lambda c: c.isNotNull())
    clusters.select("cluster_id", lacks.alias("lacks")).filter("size(lacks) > 0").write.mode("overwrite").parquet(f"{out}/incomplete")
    return clusters.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n_clusters"), *(F.count_if(F.col(c)).alias(f"n_{c}") for c in has),
        F.count_if(F.expr("image AND embedding AND features")).alias("n_complete"),
    )
