"""Training step logs: resumed attempts and running figures within an epoch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapix.operators.dedupe import latest_per_key

STEP_KEY = ["run", "epoch", "step"]


def resolve_steps(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest attempt of each ``(run, epoch, step)``, and steps tied at the latest time."""
    latest, conflicts = latest_per_key(steps, STEP_KEY, "logged_at")
    cols = ["run", "epoch", "step", "n_rows", "loss", "n_correct", "logged_at", "attempts"]
    return latest.select(*cols), conflicts


def running_metrics(steps: DataFrame, every: int = 200) -> DataFrame:
    """Running mean loss, running accuracy and rows seen per run and epoch, at every ``every``-th step.

    The window is partitioned by run and epoch, so each task sorts one
    epoch's steps; totals restart at each epoch. A NaN loss makes the running
    mean NaN from there on; running accuracy is null when ``n_correct`` is.
    """
    upto = Window.partitionBy("run", "epoch").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    running = steps.select(
        "run", "epoch", "step",
        F.avg("loss").over(upto).alias("running_loss"),
        F.try_divide(F.sum("n_correct").over(upto), F.sum("n_rows").over(upto)).cast("double").alias("running_accuracy"),
        F.sum("n_rows").over(upto).cast("long").alias("n_seen"),
    )
    return running.filter(F.col("step") % F.lit(every) == 0)
