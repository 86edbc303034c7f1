"""Numeric column functions with the exact semantics the survey work needs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """The value, with NaN read as missing (null)."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def is_missing(c) -> Column:
    """True where a double is null or NaN."""
    x = _col(c)
    return x.isNull() | F.isnan(x)


def round_even(c, digits: int) -> Column:
    """Round on the stored binary value with halves to even, as NumPy does.

    ``round(x, d)`` in Spark rounds halves up on the decimal value; this one
    scales by ``10 ** digits``, takes ``rint`` and scales back, so 0.0025 with
    three digits gives 0.002.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clip_upper(c, cap: float) -> Column:
    """Replace values above ``cap`` by ``cap``; null stays null (``least`` would not)."""
    x = _col(c)
    return F.when(x > F.lit(cap), F.lit(float(cap))).otherwise(x)


def threshold_class(c, edges) -> Column:
    """Class by fixed edges: the first edge with ``x <= edge`` gives its index.

    Values above every edge get ``len(edges)``; null and NaN give null rather
    than the top class. Edges belong to the lower class.
    """
    x = nan_to_null(c)
    expr = F.when(x.isNull(), F.lit(None).cast("int"))
    for i, edge in enumerate(edges):
        expr = expr.when(x <= F.lit(float(edge)), F.lit(i))
    return expr.otherwise(F.lit(len(edges)))


def count_edges_below(c, edges) -> Column:
    """Number of ``edges`` strictly below the value, null for a missing value.

    With sorted inner quantile edges this gives right-closed classes in which
    the minimum is class 0.
    """
    x = nan_to_null(c)
    total = F.lit(0)
    for edge in edges:
        total = total + (x > F.lit(float(edge))).cast("int")
    return F.when(x.isNotNull(), total)
