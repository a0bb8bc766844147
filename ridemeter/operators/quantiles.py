"""Exact quantiles for arbitrarily large groups.

Spark's ``median`` and ``percentile`` buffer all distinct values of a group in one task's memory.
This module ranks rows with a chunked sort, then selects the target positions with a regular aggregate::

    with_positions(counts, ["band"], ["fare"], "count").groupBy("band").agg(exact_median("fare"))
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from ridemeter.operators.ordered import running_total


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Add the position columns the aggregates below require. Rows are weighted by ``weight_col``, or 1."""
    return running_total(
        df, keys, order_by, values=col(weight_col) if weight_col else lit(1)
    )


def exact_quantile(value_col: str, quantile: Fraction) -> Column:
    """Return an aggregate for the value at position ``ceil(quantile * n)`` of ``n`` sorted values."""
    numerator = quantile.numerator
    denominator = quantile.denominator
    return _value_at(
        value_col,
        f"(values_overall * {numerator} + {denominator - 1}) div {denominator}",
    )


def exact_median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values when the count is even."""
    lower = _value_at(value_col, "(values_overall + 1) div 2")
    upper = _value_at(value_col, "values_overall div 2 + 1")
    return (lower + upper) / 2


def _value_at(value_col: str, position_expr: str) -> Column:
    return F.max(when(expr(f"values_before < {position_expr}"), col(value_col)))
