"""Window functions for skewed groups that are too large for one task.

``Window.partitionBy("driver_id")`` sorts all rides of a fleet account in a single task, and an
unpartitioned window does that to the whole table. This module samples the input to find large groups
and range-partitions them into chunks of similar size. Windows run within each chunk, and only a small
summary is propagated to later chunks. Sampling affects the partitioning, never the results.

Inputs are read more than once, so materialize expensive ones first. Keys must not be null. Rows with
equal sort keys share a chunk, so add a unique tiebreaker column or pre-aggregate duplicates into counts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    greatest,
    inline,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from ridemeter.operators.projections import with_bucket_index
from ridemeter.session import CHUNK_ROWS, shuffle_partitions

# Chunks are hashed to shuffle partitions, so a few per partition are enough to balance the load.
CHUNKS_PER_PARTITION = 8
# A group with n split points has n + 1 chunks, so split groups total at most 2 * MAX_SPLIT_POINTS chunks.
# This bounds the size of the broadcasts in this module.
MAX_SPLIT_POINTS = 32_768
SAMPLES_PER_CHUNK = 16

CHUNK_COLUMN = "_chunk"
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class ChunkPlan:
    """A predicate selecting the split groups, their sort key (``place``) and split points (``cuts``)."""

    is_split: Column
    place: Column
    cuts: Sequence[dict]

    def label(self, rows: DataFrame) -> DataFrame:
        """Add a chunk index that increases with the sort key. It is null for groups that are not split."""
        return with_bucket_index(
            rows, CHUNK_COLUMN, when(self.is_split, self.place), self.cuts
        )

    def split_groups(self, rows: DataFrame) -> DataFrame:
        return self.label(rows.filter(self.is_split))


def plan_chunks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> ChunkPlan | None:
    """Plan how to split the large groups of ``rows``, or return None if every group fits in one task."""
    spark = rows.sparkSession
    row_count = rows.count()
    target_chunks = min(
        math.ceil(row_count / CHUNK_ROWS.get(spark)),
        CHUNKS_PER_PARTITION * shuffle_partitions(spark),
        MAX_SPLIT_POINTS,
    )
    if target_chunks < 2:
        return None

    sort_keys_df = rows.select(*keys, *order_by)
    sort_key = struct(*sort_keys_df.columns)
    group_hash = xxhash64(lit(0), *keys)
    split_points, split_hashes = (
        sort_keys_df.sample(
            min(1.0, target_chunks * SAMPLES_PER_CHUNK / row_count), seed=0
        )
        .withColumn(
            "_sampled", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(col("_sampled") % SAMPLES_PER_CHUNK == 0)
        .limit(target_chunks)
        .agg(
            to_json(sort_array(collect_list(sort_key)), _LOSSLESS_TIMESTAMP_OPTIONS),
            collect_set(group_hash),
        )
        .first()
    )
    return (
        ChunkPlan(group_hash.isin(split_hashes), sort_key, json.loads(split_points))
        if split_hashes
        else None
    )


def running_total(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Compute the cumulative sum of each named value within its group.

    Adds ``<name>_before``, the sum over preceding rows (0 for the first), and ``<name>_overall``, the
    sum over the whole group.
    """

    def null_safe_add(left: Column, right: Column) -> Column:
        return coalesce(left, lit(0)) + coalesce(right, lit(0))

    return _running_aggregate(rows, keys, order_by, values, F.sum, null_safe_add)


def running_max(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Like :func:`running_total`, but for the maximum. ``<name>_before`` is null for a group's first row."""
    return _running_aggregate(rows, keys, order_by, values, F.max, greatest)


def with_rolling_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
    **aggregates: Column,
) -> DataFrame:
    """Add each named aggregate over up to ``window_size`` preceding rows, excluding the current row."""
    chunk_plan = plan_chunks(rows, keys, order_by)
    if chunk_plan is None:
        frame = (
            Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(-window_size, -1)
        )
        return rows.withColumns(
            {name: value.over(frame) for name, value in aggregates.items()}
        )

    chunked_df = chunk_plan.label(rows).withColumn("_borrowed", lit(False))
    lookback_df = _chunk_lookback_rows(
        chunk_plan.split_groups(rows), keys, order_by, window_size
    )
    frame = (
        Window.partitionBy(*keys, CHUNK_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(-window_size, -1)
    )
    return (
        chunked_df.unionByName(lookback_df.withColumn("_borrowed", lit(True)))
        .withColumns({name: value.over(frame) for name, value in aggregates.items()})
        .filter(~col("_borrowed"))
        .drop(CHUNK_COLUMN, "_borrowed")
    )


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    chunk_plan = plan_chunks(rows, keys, order_by)
    if chunk_plan is None:
        partition_keys = list(keys)
        null_columns = {
            f"{name}_{suffix}": lit(None)
            for name in values
            for suffix in ("before", "overall")
        }
        rows = rows.withColumns(null_columns)
    else:
        partition_keys = [*keys, CHUNK_COLUMN]
        cross_chunk_df = _aggregate_across_chunks(
            chunk_plan.split_groups(rows), keys, values, agg_fn
        )
        rows = chunk_plan.label(rows).join(
            broadcast(cross_chunk_df), partition_keys, "left"
        )

    preceding_frame, full_frame = _window_specs(partition_keys, order_by)
    result_columns = {}
    for name, value in values.items():
        before_col = f"{name}_before"
        overall_col = f"{name}_overall"
        result_columns[before_col] = combine_fn(
            col(before_col), agg_fn(value).over(preceding_frame)
        )
        result_columns[overall_col] = coalesce(
            overall_col, agg_fn(value).over(full_frame)
        )
    return rows.withColumns(result_columns).drop(CHUNK_COLUMN)


def _aggregate_across_chunks(
    chunked_df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
) -> DataFrame:
    """For each chunk, aggregate over the preceding chunks of its group and over the whole group."""
    agg_exprs = [agg_fn(value).alias(name) for name, value in values.items()]
    per_chunk_df = chunked_df.groupBy(*keys, CHUNK_COLUMN).agg(*agg_exprs)
    preceding_frame, full_frame = _window_specs(keys, [CHUNK_COLUMN])
    return per_chunk_df.select(
        *keys,
        CHUNK_COLUMN,
        *[
            agg_fn(name).over(preceding_frame).alias(f"{name}_before")
            for name in values
        ],
        *[agg_fn(name).over(full_frame).alias(f"{name}_overall") for name in values],
    )


def _window_specs(
    keys: Sequence[str], order_by: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    """Return window specs for the preceding rows and for the entire partition."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    return window.rowsBetween(start, -1), window.rowsBetween(start, end)


def _chunk_lookback_rows(
    chunked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
) -> DataFrame:
    """For each chunk, return copies of the last ``window_size`` rows that precede it in its group."""
    desc_window = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(
        *[desc(name) for name in order_by]
    )
    tail_df = chunked_df.withColumn("_from_end", row_number().over(desc_window)).filter(
        col("_from_end") <= window_size
    )
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    row_struct = struct(*chunked_df.drop(CHUNK_COLUMN).columns)
    return (
        tail_df.select(
            CHUNK_COLUMN,
            lead(CHUNK_COLUMN).over(group_window).alias("_next_chunk"),
            collect_list(row_struct)
            .over(group_window.rowsBetween(1 - window_size, 0))
            .alias("_recent"),
        )
        .filter(col("_next_chunk") != col(CHUNK_COLUMN))
        .select(inline("_recent"), col("_next_chunk").alias(CHUNK_COLUMN))
    )
