"""Linear recurrences over arbitrarily long series.

Each step updates the level to ``memory * level + gain``. A block of steps composes into one step of
the same form, so blocks are reduced in parallel and the much shorter series of blocks is solved
recursively. No group ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from ridemeter.session import CHUNK_ROWS, materialize

# Maximum positions per block. At this size, two recursion levels cover forty years of 5-minute windows.
BLOCK_SIZE = 2048
# Smaller blocks would only increase the recursion depth.
MIN_BLOCK_SIZE = 64


def with_levels(steps: DataFrame, key: str, last_place: int) -> DataFrame:
    """Add ``level_before`` and ``level_after`` to the steps of each series, starting from level 0.

    Each step has a ``memory`` coefficient, an additive ``gain`` and a position, ``place``, from 0 to
    ``last_place``. Positions may have gaps and must be unique within a series, identified by ``key``.
    """
    block_size = max(
        MIN_BLOCK_SIZE, min(BLOCK_SIZE, CHUNK_ROWS.get(steps.sparkSession))
    )
    step = struct("place", *steps.drop("place").columns)
    blocks = steps.groupBy(key, expr(f"place div {block_size}").alias("block")).agg(
        sort_array(collect_list(step)).alias("steps")
    )
    if last_place < block_size:
        return _expand_blocks(blocks.withColumn("opening", lit(0.0)))

    blocks = materialize(blocks)
    reduced_blocks = blocks.select(
        key,
        col("block").alias("place"),
        aggregate("steps", lit(1.0), lambda acc, step: acc * step["memory"]).alias(
            "memory"
        ),
        aggregate("steps", lit(0.0), _apply_step).alias("gain"),
    )
    initial_levels = with_levels(reduced_blocks, key, last_place // block_size).select(
        key, col("place").alias("block"), col("level_before").alias("opening")
    )
    return _expand_blocks(blocks.join(initial_levels, [key, "block"]))


def _apply_step(level: Column, step: Column) -> Column:
    return step["memory"] * level + step["gain"]


def _expand_blocks(blocks: DataFrame) -> DataFrame:
    """Apply each block's ``steps`` in order from its initial level, ``opening``, and return one row per step."""

    def append_level(levels: Column, step: Column) -> Column:
        return concat(levels, array(_apply_step(element_at(levels, -1), step)))

    num_steps = size("steps")
    steps_with_levels = arrays_zip(
        "steps", F.slice("levels", 1, num_steps), F.slice("levels", 2, num_steps)
    )
    return (
        blocks.withColumn("levels", aggregate("steps", array("opening"), append_level))
        .select(inline(steps_with_levels).alias("step", "level_before", "level_after"))
        .select("step.*", "level_before", "level_after")
    )
