"""Tile and image jobs: listing, ingestion, validation, RGB conversion, tensors and attention."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapix.functions.arrays import predict_class
from terrapix.functions.ids import file_stem, id_from_tile_name, survey_folder
from terrapix.functions.numeric import is_missing
from terrapix.operators import images as I
from terrapix.operators import tiles as TL
from terrapix.plans.survey import curate_quintile_labels
from terrapix.session import work_dir
from terrapix.sources.images import load_arrays, read_npy_images, write_npy
from terrapix.sources.io import complete_tables, table_exists, write_parquet
from terrapix.sources.tables import read_table
from terrapix.sources.tfrecord import decode_files, decode_listed

SIDE = 32  # side of the delivered tiles; full-size tiles have 511


def _tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tile_records")


def tile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tile file with its survey folder, id from the name, size and record count."""
    return TL.manifest(_tiles(spark, data_dir))


def _current(spark: SparkSession, data_dir: str, side: int) -> DataFrame:
    return TL.current_records(TL.decoded_records(_tiles(spark, data_dir), side))


def ingest_tile_records(spark: SparkSession, data_dir: str, side: int = SIDE, out_dir: str | None = None) -> DataFrame:
    """The decoded record table, one row per (path, record_no); written as ``records`` with ``rejects``."""
    out = out_dir or work_dir(spark, "ingest_tile_records")
    current = _current(spark, data_dir, side).drop("_fp")
    records = write_parquet(current, f"{out}/records")
    records.filter(~F.col("valid")).withColumn("reason", TL.reject_reason(side)).write.mode("overwrite").parquet(f"{out}/rejects")
    return records.select(
        "path", "record_no", "file_id", "record_id", "mean_bmi", "median_bmi", "mortality",
        "n_red", "n_green", "n_blue", "valid", "ingested_at",
    )


def tile_rejects(spark: SparkSession, data_dir: str, side: int = SIDE) -> DataFrame:
    """Records with a short or empty band and the first failing band."""
    current = _current(spark, data_dir, side).filter(~F.col("valid"))
    return current.select("path", "record_no", TL.reject_reason(side).alias("reason"), "n_red", "n_green", "n_blue")


def tile_image_statistics(spark: SparkSession, data_dir: str, side: int = SIDE) -> DataFrame:
    """Mean, spread and range of each band over the valid tiles of every survey, to spot drift between deliveries."""
    figures = TL.tile_figures(_tiles(spark, data_dir), side)
    return TL.band_statistics(write_parquet(figures, work_dir(spark, "tile_figures")))


def decode_tile_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records of raw tile files, written as ``records``; damaged files and incomplete records go to ``rejects``."""
    out = out_dir or work_dir(spark, "decode_tile_files")
    decoded = write_parquet(decode_files(read_table(spark, data_dir, "tile_files")), f"{out}/decoded")
    decoded.filter("reason IS NOT NULL").select("path", "record_no", "reason").write.mode("overwrite").parquet(f"{out}/rejects")
    return write_parquet(decoded.filter("reason IS NULL").drop("reason"), f"{out}/records")


def list_tile_files(spark: SparkSession, root: str, surveys: DataFrame) -> DataFrame:
    """The files in the folders of the given surveys (``country``, ``year``) below ``root``, without opening any.

    A folder is named like ``KQ2004_2004``. Returns each file's ``path``,
    ``folder``, ``file_id`` (the cluster that its name gives) and ``file_bytes``.
    """
    names = surveys.select(survey_folder("country", "year")).distinct().collect()  # surveys are few, and other folders aren't listed
    folders = [folder for name in names if table_exists(spark, folder := f"{root}/{name[0]}")]
    if not folders:
        return spark.createDataFrame([], "path string, folder string, file_id string, file_bytes bigint")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders)
    folder = F.element_at(F.split("path", "/"), -2)
    listed = files.select("path", folder.alias("folder"), id_from_tile_name("path").alias("file_id"), F.col("length").alias("file_bytes"))
    return listed.where(F.col("folder").isin(*(name[0] for name in names)))


def convert_tile_folders(spark: SparkSession, data_dir: str, root: str, side: int = SIDE, out_dir: str | None = None) -> DataFrame:
    """Labelled RGB images straight from the raw tile files below ``root``.

    Only the folders of surveys with labels are listed, and only files of
    labelled clusters are opened. The result is written as ``images``; files
    and records that can't be decoded or lack a full band go to ``rejects``.
    """
    out = out_dir or work_dir(spark, "convert_tile_folders")
    labels = curate_quintile_labels(spark, data_dir, f"{out}/labels").select(F.col("cluster_id"), "mean_bmi", "bmi_class", "country", "year")
    listed = list_tile_files(spark, root, labels.select("country", "year"))
    wanted = listed.withColumnRenamed("file_id", "cluster_id").join(labels.select("cluster_id", "mean_bmi", "bmi_class"), "cluster_id")
    wanted = write_parquet(wanted, f"{out}/files")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    decoded = decode_listed(wanted.select("path").repartition(parts))  # a listing is small, the files aren't
    full = F.array(*(
        F.when((F.size(b) != side * side) | F.exists(b, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))), F.lit(f"{b}_incomplete"))
        for b in TL.BANDS
    ))
    checked = decoded.withColumn("reason", F.coalesce("reason", F.get(F.array_compact(full), F.lit(0)))).withColumn("valid", F.col("reason").isNull())
    columns = ("path", "record_no", "record_id", "reason", "valid", *TL.BANDS)
    composed = write_parquet(I.compose_images(checked.select(*columns), side), f"{out}/decoded")
    relative = F.array_join(F.slice(F.split("path", "/"), -3, 3), "/").alias("path")
    composed.where("NOT valid").select(relative, "record_no", "reason").write.mode("overwrite").parquet(f"{out}/rejects")
    images = composed.where("valid").join(wanted, "path")
    return write_parquet(images.select(relative, "record_no", "cluster_id", "record_id", "mean_bmi", "bmi_class", "pixels"), f"{out}/images")


def tile_id_mismatches(spark: SparkSession, data_dir: str, side: int = SIDE) -> DataFrame:
    """Records whose stored id differs from the id their file name gives."""
    tiles = _tiles(spark, data_dir).drop("red", "green", "blue")  # no band is read
    records = tiles.select(
        "path", "record_no", id_from_tile_name("path").alias("file_id"), F.col("dhsid").alias("record_id"), "ingested_at",
        TL.fingerprint(tiles).alias("_fp"),
    )
    current = TL.current_records(records)
    return current.filter(~F.col("record_id").eqNullSafe(F.col("file_id"))).select("path", "record_no", "file_id", "record_id")


def labelled_tile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile files whose file-name id is a survey id with a usable BMI, before any band is read."""
    files = _tiles(spark, data_dir).select("path").distinct().withColumn("file_id", id_from_tile_name("path"))
    survey = read_table(spark, data_dir, "survey_clusters")
    labelled = survey.filter(~is_missing(F.col("mean_bmi"))).select(F.col("dhsid").alias("file_id")).distinct()
    return files.join(labelled, "file_id", "left_semi").select("path", "file_id")


def _images(tiles: DataFrame, side: int, extra=()) -> DataFrame:
    """Current records with their RGB bytes (null for invalid records), bands dropped before the shuffle."""
    decoded = TL.decoded_records(tiles, side, extra=("red", "green", "blue", *extra))
    return TL.current_records(I.compose_images(decoded, side))


def compose_rgb_images(spark: SparkSession, data_dir: str, side: int = SIDE) -> DataFrame:
    """RGB bytes of every valid current record, scaled by one min and max over all bands."""
    images = _images(_tiles(spark, data_dir), side).filter("valid")
    return images.select("path", "record_no", "low", "high", "pixels")


def _image_table(spark: SparkSession, data_dir: str, side: int) -> DataFrame:
    images = compose_rgb_images(spark, data_dir, side)
    return images.withColumn("height", F.lit(side)).withColumn("width", F.lit(side)).withColumn("channels", F.lit(3))


def load_labelled_images(
    spark: SparkSession, data_dir: str, folder: str, loader, transform=None, out_dir: str | None = None
) -> DataFrame:
    """Images of any format below ``folder`` with their BMI class, ready for training.

    ``loader`` and ``transform`` are the caller's (see ``load_arrays``). A file
    belongs to the cluster that its name gives up to the first dot; files of
    unlabelled clusters are listed in ``unlabelled`` and never decoded.
    """
    out = out_dir or work_dir(spark, "load_labelled_images")
    labels = curate_quintile_labels(spark, data_dir, f"{out}/labels").select("cluster_id", F.col("bmi_class").alias("label"))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    files = files.select("path", "content", file_stem("path").alias("cluster_id"))
    files.select("path", "cluster_id").join(labels, "cluster_id", "left_anti").write.mode("overwrite").parquet(f"{out}/unlabelled")
    return load_arrays(files.join(labels, "cluster_id").select("cluster_id", "label", "content"), loader, transform)


def build_image_dataset(spark: SparkSession, data_dir: str, side: int = SIDE, out_dir: str | None = None) -> DataFrame:
    """From survey rows and raw tiles to labelled, validated, scaled RGB images written by survey.

    Writes under ``out_dir``: ``labels`` (first), ``rejects`` (records with a
    short or empty band and the reason), ``images`` (Parquet partitioned by
    country and year) and ``npy`` (one ``<cluster_id>.npy`` per cluster in
    ``country=/year=`` folders; a cluster with several records exports the
    one with the smallest path and record number). Every export has a folder of
    its own, and ``exports`` lists its files once it is complete.
    """
    out = out_dir or work_dir(spark, "build_image_dataset")
    labels = curate_quintile_labels(spark, data_dir, f"{out}/labels")
    labelled = labels.select(F.col("cluster_id").alias("file_id"))
    tiles = _tiles(spark, data_dir)
    # The rejects need band lengths only, so no image is composed for them.
    lengths = TL.current_records(TL.decoded_records(tiles, side).join(labelled, "file_id", "left_semi"))
    lengths.filter(~F.col("valid")).select(
        "path", "record_no", "file_id", "record_id", TL.reject_reason(side).alias("reason"), "n_red", "n_green", "n_blue"
    ).write.mode("overwrite").parquet(f"{out}/rejects")
    # Tiles without a label are dropped before their bands are composed. The
    # byte images are then partitioned once by file id, which both the
    # de-duplication and the label join reuse.
    decoded = TL.decoded_records(tiles, side, extra=("red", "green", "blue")).join(labelled, "file_id", "left_semi")
    composed = I.compose_images(decoded, side).repartition("file_id")
    current = TL.current_records(composed, extra_key=("file_id",))
    current = current.join(
        labels.select(F.col("cluster_id").alias("file_id"), "bmi_class", "country", "year"), "file_id"
    )
    images = current.filter("valid").select(
        "path", "record_no", F.col("file_id").alias("cluster_id"), "record_id", "bmi_class",
        F.lit(side).alias("height"), F.lit(side).alias("width"), F.lit(3).alias("channels"), "pixels", "country", "year",
    )
    written = write_parquet(images, f"{out}/images", partition_by=["country", "year"])
    first = Window.partitionBy("cluster_id").orderBy("path", "record_no")
    chosen = written.select("cluster_id", "path", "record_no").withColumn("_r", F.row_number().over(first)).filter("_r = 1")
    export = written.join(chosen.select("path", "record_no"), ["path", "record_no"], "left_semi")
    name = f"{len(complete_tables(spark, f'{out}/exports')):06d}-{uuid.uuid4().hex[:8]}"
    write_parquet(write_npy(export, f"{out}/npy/{name}"), f"{out}/exports/{name}")
    return written.select("path", "record_no", "cluster_id", "record_id", "bmi_class", "height", "width", "channels", "pixels")


def current_export(spark: SparkSession, dataset_dir: str) -> str:
    """The folder of the last complete ``.npy`` export of an image dataset."""
    name = complete_tables(spark, f"{dataset_dir}/exports")[-1].rsplit("/", 1)[-1]
    return f"{dataset_dir}/npy/{name}"


def read_images(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the images exported by ``build_image_dataset`` back from their ``.npy`` files."""
    out = out_dir or work_dir(spark, "read_images")
    build_image_dataset(spark, data_dir, out_dir=f"{out}/dataset")
    good, bad = read_npy_images(spark, current_export(spark, f"{out}/dataset"))
    bad.write.mode("overwrite").parquet(f"{out}/rejects")
    return good


def preprocess_eval_images(spark: SparkSession, data_dir: str, size: int = 224) -> DataFrame:
    """Evaluation tensors: short side resized, centre-cropped, standardised, channels first."""
    return I.to_tensors(_image_table(spark, data_dir, SIDE), mode="eval", size=size)


def preprocess_square_images(spark: SparkSession, data_dir: str, size: int = 224) -> DataFrame:
    """Square transformer tensors: resized to size x size and mapped to -1..1, channels first."""
    return I.to_tensors(_image_table(spark, data_dir, SIDE), mode="square", size=size)


def augment_training_images(spark: SparkSession, data_dir: str, epoch: int = 0, seed: int = 231, size: int = 224) -> DataFrame:
    """Randomly cropped and flipped tensors of every image for one epoch, seeded per image."""
    return I.augment(_image_table(spark, data_dir, SIDE), epoch=epoch, seed=seed, size=size)


def tensors_to_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte images recovered from unit-batch tensors of the RGB images."""
    return I.tensors_to_images(I.unit_tensors(_image_table(spark, data_dir, SIDE)))


def attention_rollout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class-token attention mask of every image and model; malformed rows are written to ``rejects``."""
    out = out_dir or work_dir(spark, "attention_rollout")
    masks, rejects = I.rollout(read_table(spark, data_dir, "attention_maps"))
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return masks


def explain_image_predictions(spark: SparkSession, data_dir: str, network_path: str) -> DataFrame:
    """Prediction, logits, embedding and attention mask of every image, from the network stored at ``network_path``."""
    found = I.network_outputs(_image_table(spark, data_dir, SIDE), network_path)
    return found.select("path", "record_no", predict_class("logits").alias("prediction"), "logits", "embedding", "mask")


def single_images(spark: SparkSession, data_dir: str, wanted: DataFrame, side: int, out: str) -> DataFrame:
    """``file_id`` and ``pixels`` of the ``wanted`` ids that match one first-record image; ids matching several go to ``rejects``.

    Ids are counted without composing any image, and only wanted tiles are composed.
    """
    first = _current(spark, data_dir, side).filter("valid AND record_no = 0").select("path", "record_no", "file_id")
    repeated = F.count(F.lit(1)).over(Window.partitionBy("file_id")) > 1
    listed = write_parquet(first.withColumn("repeated", repeated), f"{out}/listed")
    listed.filter("repeated").drop("repeated").write.mode("overwrite").parquet(f"{out}/rejects")
    matched = listed.filter("NOT repeated").join(wanted, "file_id", "left_semi").select("path")
    images = _images(_tiles(spark, data_dir).join(matched, "path", "left_semi"), side)
    return images.filter("valid AND record_no = 0").select("file_id", "pixels")


def attention_overlay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Images scaled by their attention masks, one row per image and model; ids matching several first-record images are rejected."""
    out = out_dir or work_dir(spark, "attention_overlay")
    masks = attention_rollout(spark, data_dir, f"{out}/rollout")
    wanted = read_table(spark, data_dir, "attention_maps").select(file_stem("image_name").alias("file_id"))
    single = single_images(spark, data_dir, wanted, SIDE, out)
    single = single.select("file_id", F.lit(SIDE).alias("height"), F.lit(SIDE).alias("width"), "pixels")
    joined = masks.withColumn("file_id", file_stem("image_name")).join(single, "file_id")
    return I.overlay(joined)
