"""Streaming ingestion of tile records into the current record, image and reject tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrapix.operators import images as I
from terrapix.operators import tiles as TL
from terrapix.schemas import TILE_RECORDS
from terrapix.sources.io import table_exists
from terrapix.streaming.common import batch_path, file_stream, start


def start_tile_ingest(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, side: int = 32,
    available_now: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Decode, validate and convert tile records as they land; late records are all kept.

    Each micro-batch writes its valid records with their RGB bytes under
    ``table_dir/images`` and the others under ``table_dir/rejects``. No
    watermark drops rows: a late record takes part in the merge like any other.
    """
    stream = file_stream(spark, source_dir, TILE_RECORDS, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = TL.decoded_records(batch, side, extra=("red", "green", "blue"))
        valid, others = decoded.filter("valid"), decoded.filter("NOT coalesce(valid, false)")
        I.compose_images(valid, side).write.mode("overwrite").parquet(batch_path(f"{table_dir}/images", batch_id))
        others.drop("red", "green", "blue").write.mode("overwrite").parquet(batch_path(f"{table_dir}/rejects", batch_id))

    return start(stream, handle, checkpoint_dir, available_now)


def current_tiles(spark: SparkSession, table_dir: str, side: int = 32) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(records, images, rejects)`` merged from every batch.

    One row per ``(path, record_no)``: equal records (also delivered again
    after a restart) count once and the latest ``ingested_at`` wins.
    """
    if not table_exists(spark, f"{table_dir}/images"):
        raise ValueError(f"no tile batches under {table_dir}")
    written = spark.read.parquet(f"{table_dir}/images").unionByName(spark.read.parquet(f"{table_dir}/rejects"), allowMissingColumns=True)
    current = TL.current_records(written.drop("batch_id"))
    records = current.select("path", "record_no", "file_id", "record_id", "valid", "ingested_at")
    images = current.filter("valid").select("path", "record_no", "file_id", "record_id", "low", "high", "pixels")
    rejects = current.filter(~F.col("valid")).select(
        "path", "record_no", TL.reject_reason(side).alias("reason"), "n_red", "n_green", "n_blue"
    )
    return records, images, rejects
