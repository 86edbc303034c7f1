"""Column functions over score and feature arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def predict_class(logits) -> Column:
    """Zero-based position of the largest score; the first one wins ties.

    Null scores give a null prediction.
    """
    a = _col(logits)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def log_sum_exp(logits) -> Column:
    """Numerically stable ``log(sum(exp(x)))`` of an array of doubles."""
    a = _col(logits)
    m = F.array_max(a)
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))
    return m + F.log(total)


def cross_entropy_at(logits, label) -> Column:
    """Minus the log softmax probability of the logits at a zero-based label."""
    a = _col(logits)
    at_label = F.try_element_at(a, (_col(label) + 1).cast("int"))
    return log_sum_exp(a) - at_label


def concat_features(*arrays) -> Column:
    """Concatenate numeric arrays into one double array (image vector, then side inputs)."""
    return F.concat(*[F.transform(_col(a), lambda x: x.cast("double")) for a in arrays])
