"""Approximate aggregates in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
    xxhash64,
)

# 2^14 registers: at most 16 KB per sketch, nearly exact up to about 1,500 distinct values, with a
# standard error of 0.8% above that.
DISTINCT_SKETCH_BITS = 14
# About 20 KB per quantile sketch: exact up to this many values, with about 0.35% rank error above that.
QUANTILE_SKETCH_SIZE = 800


def distinct_sketch(column: str) -> Column:
    """Aggregate function: build a mergeable HyperLogLog sketch of a column's non-null values."""
    # Hash the values first because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(
        when(isnotnull(column), xxhash64(column)), DISTINCT_SKETCH_BITS
    )


def estimate_distinct(sketch: Column) -> Column:
    """Estimate the distinct count from a sketch, independent of insertion order."""
    # Union the sketch with itself because an unmerged sketch uses an order-dependent estimator.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approximate_median(column: str) -> Column:
    """Aggregate function: estimate the median with a KLL sketch. The group must have at least one value."""
    sketch = kll_sketch_agg_double(column, QUANTILE_SKETCH_SIZE)
    return kll_sketch_get_quantile_double(sketch, lit(0.5))
