"""Evaluation aggregates over scored rows, grouped by any evaluation key.

Every metric is a two-level aggregation: rows are first reduced per
evaluation and class with map-side partial aggregation, then the small
per-class table is reduced per evaluation. No step holds one evaluation's rows
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapix.functions.arrays import cross_entropy_at, predict_class

EVAL_KEY = ("run", "epoch", "step")


def with_predictions(rows: DataFrame, logits: str = "logits") -> DataFrame:
    """Add ``prediction``, the first largest logit's zero-based position (null for null logits)."""
    return rows.withColumn("prediction", predict_class(logits))


def accuracy_metrics(rows: DataFrame, by: Sequence[str] = EVAL_KEY, label: str = "label") -> DataFrame:
    """Per group: scored and unscored rows, accuracy and balanced accuracy.

    ``rows`` need ``prediction`` (null when unscored). Balanced accuracy is the
    mean recall over the classes with at least one scored true row;
    ``n_classes_present`` is their number. Both ratios are null with no scored row.
    """
    by = list(by)
    scored = F.col("prediction").isNotNull()
    per_class = rows.groupBy(*by, label).agg(
        F.sum(scored.cast("long")).alias("n_k"),
        F.sum((scored & (F.col("prediction") == F.col(label))).cast("long")).alias("correct_k"),
        F.sum((~scored).cast("long")).alias("unscored_k"),
    )
    recall = F.when(F.col("n_k") > 0, F.col("correct_k") / F.col("n_k"))
    return per_class.groupBy(*by).agg(
        F.sum("n_k").alias("n"),
        F.sum("unscored_k").alias("n_unscored"),
        F.try_divide(F.sum("correct_k"), F.sum("n_k")).cast("double").alias("accuracy"),
        F.avg(recall).alias("balanced_accuracy"),
        F.count(recall).cast("int").alias("n_classes_present"),
    )


def confusion_cells(rows: DataFrame, by: Sequence[str] = EVAL_KEY, n_classes: DataFrame | None = None, label: str = "label") -> DataFrame:
    """K x K confusion counts per group, zero cells included.

    ``n_classes`` maps ``run`` to K; by default K is the longest logits array
    of the run. The class grid is generated from the (small) table of groups,
    not from a cross join.
    """
    by = list(by)
    scored = rows.filter(F.col("prediction").isNotNull())
    if n_classes is None:
        n_classes = scored.groupBy("run").agg(F.max(F.size("logits")).alias("_k"))
    groups = rows.select(*by).distinct().join(n_classes, "run")
    grid = (
        groups.withColumn(label, F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
        .withColumn("prediction", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
        .drop("_k")
    )
    counts = scored.groupBy(*by, F.col(label).cast("int").alias(label), "prediction").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, [*by, label, "prediction"], "left").select(
        *by, F.col(label).cast("int").alias(label), F.col("prediction").cast("int").alias("prediction"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def normalize_confusion(cells: DataFrame, by: Sequence[str] = EVAL_KEY) -> DataFrame:
    """Add ``share``: each cell over its true-class row total, null for an empty row."""
    total = F.sum("n").over(Window.partitionBy(*by, "label"))
    return cells.withColumn("share", F.when(total > 0, F.col("n") / total))


def class_rates(cells: DataFrame, by: Sequence[str] = EVAL_KEY, with_shares: bool = False) -> DataFrame:
    """Per class: true-positive, false-positive and true-negative rates from confusion cells.

    ``tpr = diag / row``, ``fpr = (col - diag) / (total - row)``, ``tnr = 1 - fpr``;
    a rate is null when its divisor is 0. With ``with_shares`` also the row's
    cells over the row total, in column order.
    """
    by = list(by)
    rows = cells.groupBy(*by, F.col("label").alias("class_id")).agg(
        F.sum("n").alias("row_k"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("diag_k"),
        F.sort_array(F.collect_list(F.struct("prediction", "n"))).alias("_cells"),
    )
    cols = cells.groupBy(*by, F.col("prediction").alias("class_id")).agg(F.sum("n").alias("col_k"))
    totals = cells.groupBy(*by).agg(F.sum("n").alias("total"))
    joined = rows.join(cols, [*by, "class_id"]).join(totals, by)
    fpr = F.when(F.col("total") - F.col("row_k") != 0, (F.col("col_k") - F.col("diag_k")) / (F.col("total") - F.col("row_k")))
    out = joined.select(
        *by,
        F.col("class_id").cast("int").alias("class_id"),
        F.when(F.col("row_k") != 0, F.col("diag_k") / F.col("row_k")).alias("tpr"),
        fpr.alias("fpr"),
        (F.lit(1.0) - fpr).alias("tnr"),
        *(
            [F.when(F.col("row_k") != 0, F.transform("_cells", lambda c: c["n"] / F.col("row_k"))).alias("shares")]
            if with_shares
            else []
        ),
    )
    return out


def weighted_cross_entropy(rows: DataFrame, by: Sequence[str] = EVAL_KEY, label: str = "label") -> DataFrame:
    """Class-weighted mean cross-entropy per group, weights ``1 - n_k / n`` from the group's own rows.

    ``sum_k w_k S_k / sum_k w_k n_k`` with ``S_k`` the summed loss of class k;
    ``unweighted_loss`` is the plain mean.
    """
    by = list(by)
    scored = rows.filter(F.col("logits").isNotNull()).withColumn("_loss", cross_entropy_at("logits", F.col(label)))
    per_class = scored.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n_k"), F.sum("_loss").alias("s_k"))
    n = F.sum("n_k").over(Window.partitionBy(*by))
    per_class = per_class.withColumn("_w", F.lit(1.0) - F.col("n_k") / n)
    return per_class.groupBy(*by).agg(
        F.try_divide(F.sum(F.col("_w") * F.col("s_k")), F.sum(F.col("_w") * F.col("n_k"))).alias("loss"),
        (F.sum("s_k") / F.sum("n_k")).alias("unweighted_loss"),
    )


def regression_metrics(rows: DataFrame, by: Sequence[str] = EVAL_KEY, output: str = "output", target: str = "target") -> DataFrame:
    """Row count, mean squared error and Pearson correlation per group, over all rows.

    The correlation is null when either column is constant.
    """
    o, t = F.col(output), F.col(target)
    varied = (F.min(o) < F.max(o)) & (F.min(t) < F.max(t))  # exact, where a rounded deviation may not be zero
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(o - t, 2)).alias("mse"),
        F.when(varied, F.try_divide(F.covar_pop(o, t), F.stddev_pop(o) * F.stddev_pop(t))).alias("correlation"),
    )


def balanced_accuracy_from_cells(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Total, accuracy and balanced accuracy (mean recall over non-empty rows) per matrix."""
    by = list(by)
    rows = cells.groupBy(*by, "label").agg(
        F.sum("n").alias("row_k"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("diag_k"),
    )
    recall = F.when(F.col("row_k") > 0, F.col("diag_k") / F.col("row_k"))
    return rows.groupBy(*by).agg(
        F.sum("row_k").alias("n"),
        F.try_divide(F.sum("diag_k"), F.sum("row_k")).cast("double").alias("accuracy"),
        F.avg(recall).alias("balanced_accuracy"),
        F.count(recall).cast("int").alias("n_classes_present"),
    )
