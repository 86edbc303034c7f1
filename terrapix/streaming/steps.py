"""Streaming monitor of training steps: running loss and accuracy kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from terrapix.operators.steps import resolve_steps, running_metrics
from terrapix.schemas import STEP_METRICS
from terrapix.sources.io import table_exists
from terrapix.streaming.common import batch_path, file_stream, start

GROUP = ["run", "epoch"]
# Stored step rows: the step schema plus the micro-batch folder they came from.
STORED = T.StructType(STEP_METRICS.fields + [T.StructField("batch_id", T.LongType())])


def start_run_monitor(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, every: int = 200,
    available_now: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep running figures per run and epoch current as step rows land in ``source_dir``.

    Each micro-batch appends its step rows to ``state_dir/steps`` (partitioned
    by run), then recomputes the running figures of the epochs it touched
    from all their steps, so late rows and later attempts of a step replace
    earlier figures instead of being dropped.
    """
    stream = file_stream(spark, source_dir, STEP_METRICS, files_per_batch)
    steps_dir, metrics_dir = f"{state_dir}/steps", f"{state_dir}/metrics"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("run").parquet(batch_path(steps_dir, batch_id))
        touched = batch.select(*GROUP).distinct()
        history = spark.read.schema(STORED).parquet(steps_dir).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        history = history.join(touched, GROUP, "left_semi").select(*[f.name for f in STEP_METRICS.fields])
        touched.write.mode("overwrite").parquet(batch_path(f"{state_dir}/touched", batch_id))
        latest, _ = resolve_steps(history)
        running_metrics(latest, every=every).write.mode("overwrite").parquet(batch_path(metrics_dir, batch_id))

    return start(stream, handle, checkpoint_dir, available_now)


def current_running_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    """Running figures of every run and epoch from the batch that last recomputed it, which may have left none."""
    metrics_dir = f"{state_dir}/metrics"
    if not table_exists(spark, metrics_dir):
        return spark.createDataFrame([], "run string, epoch int, step int, running_loss double, running_accuracy double, n_seen bigint")
    rows = spark.read.parquet(metrics_dir)
    last = spark.read.parquet(f"{state_dir}/touched").groupBy(*GROUP).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, [*GROUP, "batch_id"], "left_semi").select(
        "run", "epoch", "step", "running_loss", "running_accuracy", "n_seen"
    )
