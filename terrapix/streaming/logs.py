"""Streaming ingestion of training log files into the evaluation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrapix.schemas import RUN_LOGS
from terrapix.sources.io import table_exists
from terrapix.sources.logs import ingest_run_logs
from terrapix.streaming.common import batch_path, file_stream, start

COLUMNS = [
    "run", "file_name", "eval_idx", "epoch", "step", "loss", "train_accuracy", "accuracy",
    "logged_balanced", "n_classes", "complete",
]


def start_log_ingest(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Parse log files as they land in ``source_dir`` into evaluation rows under ``table_dir``.

    Each micro-batch parses its files (one row per file, whole text) and
    writes their evaluation blocks, together with the file's ``written_at``.
    """
    stream = file_stream(spark, source_dir, RUN_LOGS, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A file delivered twice within a batch counts once, as its latest text.
        files = batch.groupBy("run", "file_name").agg(F.max(F.struct("written_at", "text")).alias("_last")).select("run", "file_name", "_last.*")
        blocks = ingest_run_logs(files).join(files.select("run", "file_name", "written_at"), ["run", "file_name"])
        blocks.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))

    return start(stream, handle, checkpoint_dir, available_now, name=None)


def current_evaluations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The evaluation table: for each log file, the blocks of its latest delivery.

    A file delivered again (also after a restart) replaces its earlier rows,
    so every file counts once.
    """
    if not table_exists(spark, table_dir):
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in COLUMNS)).limit(0)
    rows = spark.read.parquet(table_dir)
    latest = rows.groupBy("run", "file_name").agg(F.max(F.struct("written_at", "batch_id")).alias("_v"))
    latest = latest.select("run", "file_name", F.col("_v.written_at").alias("written_at"), F.col("_v.batch_id").alias("batch_id"))
    return rows.join(latest, ["run", "file_name", "written_at", "batch_id"], "left_semi").select(*COLUMNS)
