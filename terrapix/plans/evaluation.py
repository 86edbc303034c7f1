"""Evaluation jobs over validation scores of classification and regression runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapix.functions.ids import country_of
from terrapix.operators import metrics as M
from terrapix.operators.evaluations import best_per_group, improvements, with_eval_index
from terrapix.sources.tables import read_table

EVAL_KEY = list(M.EVAL_KEY)


def scored_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation score rows with exact repeats counted once and a ``prediction`` column."""
    return M.with_predictions(read_table(spark, data_dir, "val_logits").distinct())


def predicted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct score row with its predicted class and whether it is correct."""
    rows = scored_logits(spark, data_dir)
    return rows.select(
        *EVAL_KEY, "dhsid", "label", "prediction",
        F.when(F.col("prediction").isNotNull(), F.col("prediction") == F.col("label")).alias("correct"),
    )


def evaluation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and balanced accuracy of every evaluation of every run."""
    return M.accuracy_metrics(scored_logits(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """K x K confusion counts of every evaluation, zero cells included."""
    return M.confusion_cells(scored_logits(spark, data_dir))


def normalized_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts with their share of the true-class row."""
    return M.normalize_confusion(confusion_matrix(spark, data_dir))


def class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class true-positive, false-positive and true-negative rates of every evaluation."""
    return M.class_rates(confusion_matrix(spark, data_dir))


def weighted_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted and plain mean cross-entropy of every evaluation."""
    return M.weighted_cross_entropy(scored_logits(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error and correlation of every regression evaluation."""
    return M.regression_metrics(read_table(spark, data_dir, "val_regression").distinct())


def _indexed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_eval_index(evaluation_metrics(spark, data_dir))


def metric_improvements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluations whose balanced accuracy beats every earlier one of the run (and 0)."""
    evals = improvements(_indexed_metrics(spark, data_dir), "balanced_accuracy")
    return evals.select("run", "eval_idx", "epoch", "step", "balanced_accuracy", "improved")


def best_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run the evaluation with the best balanced accuracy, the earliest on ties."""
    evals = _indexed_metrics(spark, data_dir)
    evals = evals.withColumn("n_evaluations", F.count(F.lit(1)).over(Window.partitionBy("run")).cast("int"))
    best = best_per_group(evals, "balanced_accuracy")
    return best.select("run", "eval_idx", "epoch", "step", "balanced_accuracy", "n_evaluations")


def best_regression_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per regression run the evaluation with the lowest mean squared error, the earliest on ties."""
    evals = with_eval_index(regression_metrics(spark, data_dir))
    best = best_per_group(evals, "mse", mode="min")
    return best.select("run", "eval_idx", "epoch", "step", "mse")


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked by best balanced accuracy among runs with the same class count."""
    rows = scored_logits(spark, data_dir)
    widths = rows.filter(F.col("logits").isNotNull()).groupBy("run").agg(F.max(F.size("logits")).cast("int").alias("n_classes"))
    evals = _indexed_metrics(spark, data_dir)
    last = Window.partitionBy("run").orderBy(F.col("eval_idx").desc())
    final = evals.withColumn("_r", F.row_number().over(last)).filter("_r = 1").select("run", F.col("accuracy").alias("final_accuracy"))
    best = best_per_group(evals, "balanced_accuracy").select("run", F.col("balanced_accuracy").alias("best"), F.col("eval_idx").alias("best_idx"))
    board = best.join(final, "run").join(widths, "run", "left")
    place = F.rank().over(Window.partitionBy("n_classes").orderBy(F.col("best").desc()))
    return board.select("run", "n_classes", "best", "best_idx", "final_accuracy", place.cast("int").alias("place"))


def accuracy_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and balanced accuracy of each run's final evaluation per cluster country."""
    rows = scored_logits(spark, data_dir)
    final = rows.groupBy("run").agg(F.max(F.struct("epoch", "step")).alias("_last")).select(
        "run", F.col("_last.epoch").alias("epoch"), F.col("_last.step").alias("step")
    )
    last_rows = rows.join(final, EVAL_KEY, "left_semi").filter(F.col("prediction").isNotNull())
    last_rows = last_rows.withColumn("country", country_of("dhsid"))
    out = M.accuracy_metrics(last_rows, by=["run", "country"])
    return out.select("run", "country", "n", "accuracy", "balanced_accuracy")
