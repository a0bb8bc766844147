"""Split the pairwise comparisons of a large cell into tiles that can run in separate tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ridemeter.session import materialize


def _build_grid_struct(
    grid_id: int,
    is_reference: Column,
    is_query: Column,
    n_references: Column,
    n_queries: Column,
    tile_rows: int,
) -> Column:
    return struct(
        lit(grid_id).alias("grid"),
        is_reference.alias("hosting"),
        is_query.alias("visiting"),
        ceil(n_references / tile_rows).alias("height"),
        ceil(n_queries / tile_rows).alias("width"),
    )


def _with_grids(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Expand each cell assignment into one row for each of the cell's two grids, dropping empty grids.

    Grid 0 compares the reference nodes outside the cell's largest clique with all query nodes. Grid 1
    compares the reference nodes inside that clique with the query nodes outside it.
    """
    clique_counts = assignments.groupBy("cell", "clique").agg(
        count_if("at_home").alias("hosts"), count("*").alias("guests")
    )
    cell_counts = clique_counts.groupBy("cell").agg(
        F.sum("hosts").alias("hosts"),
        F.sum("guests").alias("guests"),
        F.max(struct("guests", "hosts", "clique")).alias("largest"),
    )
    is_primary = col("at_home")
    in_largest = col("clique") == col("largest.clique")
    n_references = col("hosts")
    n_queries = col("guests")
    n_clique_references = col("largest.hosts")
    n_clique_queries = col("largest.guests")
    grids = array(
        _build_grid_struct(
            0,
            is_primary & ~in_largest,
            lit(True),
            n_references - n_clique_references,
            n_queries,
            tile_rows,
        ),
        _build_grid_struct(
            1,
            is_primary & in_largest,
            ~in_largest,
            n_clique_references,
            n_queries - n_clique_queries,
            tile_rows,
        ),
    )
    # Materialize the counts so that Spark can apply skew join optimization to hot cells.
    grid_assignments = assignments.join(materialize(cell_counts), "cell").select(
        *assignments.columns, inline(grids)
    )
    return grid_assignments.filter("height > 0 AND width > 0")


def replicate_to_tiles(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each assignment (``cell``, ``node``, ``clique``, ``at_home``) to every ``tile`` that needs it.

    A node is a reference (``is_host``) in its primary cell (``at_home``) and a query (``is_guest``) in every
    cell it is assigned to. References are hashed to grid rows and queries to grid columns, so each
    reference-query pair occurs in exactly one tile, unless both are in the cell's largest clique. A tile
    holds about ``tile_rows`` nodes of each kind.
    """
    height = col("height")
    width = col("width")
    tile_idx = col("place")
    row = pmod(xxhash64("node"), height)
    column = pmod(xxhash64("node"), width)
    reference_tiles = when(col("hosting"), sequence(row * width, (row + 1) * width - 1))
    query_tiles = when(
        col("visiting"), sequence(column, (height - 1) * width + column, width)
    )
    tiles = array_union(
        reference_tiles.otherwise(array()), query_tiles.otherwise(array())
    )
    replicated = _with_grids(assignments, tile_rows).withColumn("place", explode(tiles))
    return replicated.select(
        *assignments.columns,
        (2 * tile_idx + col("grid")).alias("tile"),
        (col("hosting") & (floor(tile_idx / width) == row)).alias("is_host"),
        (col("visiting") & (tile_idx % width == column)).alias("is_guest"),
    )
