"""Joins of rides to smaller tables that stay balanced when the join key is heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, struct, unix_micros, when

from ridemeter.functions.lookup import array_literal
from ridemeter.operators.ordered import running_max
from ridemeter.operators.projections import with_bucket_index
from ridemeter.session import BROADCAST_ROWS, materialize

# Inlined versions are embedded in the query plan as a lookup expression, which should stay small.
MAX_INLINE_VERSIONS = 10_000


def join_summaries(
    df: DataFrame,
    summaries: DataFrame,
    join_key: str,
    size: str,
    length: int | None = None,
) -> DataFrame:
    """Inner join to a materialized table with one row per ``join_key`` and its row count in ``size``.

    A table within the broadcast limit is broadcast whole. Otherwise only the hot keys are broadcast,
    and the remaining keys, each with a small share of the rows, use a sort-merge join. Pass ``length``
    if the row count of ``summaries`` is already known.
    """
    broadcast_limit = BROADCAST_ROWS.get(df.sparkSession)
    if (summaries.count() if length is None else length) <= broadcast_limit:
        return df.join(broadcast(summaries), join_key)
    (total_rows,) = summaries.agg(F.sum(size)).first()
    # Fewer than `broadcast_limit` keys can exceed this threshold, so they are safe to broadcast.
    hot_keys = summaries.filter(col(size) > total_rows / broadcast_limit)
    unskewed_df = df.join(broadcast(hot_keys.select(join_key)), join_key, "left_anti")
    return df.join(broadcast(hot_keys), join_key).unionByName(
        unskewed_df.join(summaries.hint("merge"), join_key)
    )


def join_as_of(
    df: DataFrame, time_col: str, id_col: str, versions: DataFrame, valid_from_col: str
) -> DataFrame:
    """Join each row to the latest version whose ``valid_from_col`` is at or before ``time_col``.

    Adds the version's other columns, which are null for rows older than every version. Version values
    must be numeric and ``valid_from_col`` must be unique. A small version table is inlined to avoid a
    shuffle; a large one is unioned with the rows and forward-filled in time order.
    """
    value_schema = versions.drop(valid_from_col).schema
    timeline = versions.select(
        unix_micros(valid_from_col).alias("_at"),
        struct(*value_schema.names).alias("_version"),
    )
    inline_limit = min(BROADCAST_ROWS.get(df.sparkSession), MAX_INLINE_VERSIONS)
    version_rows = timeline.orderBy("_at").take(inline_limit + 1)
    if len(version_rows) <= inline_limit:
        values = array_literal(
            [row["_version"].asDict() for row in version_rows],
            value_schema.simpleString(),
        )
        bucketed_df = with_bucket_index(
            df, "_started", unix_micros(time_col), [row["_at"] for row in version_rows]
        )
        matched_df = bucketed_df.withColumn(
            "_version", get(values, col("_started") - 1)
        )
        return matched_df.select(*df.columns, "_version.*")

    # Versions have a null row id, so they sort before rows with the same timestamp.
    combined_df = df.withColumn("_at", unix_micros(time_col)).unionByName(
        materialize(timeline), allowMissingColumns=True
    )
    is_version = col("_version").isNotNull()
    version_struct = when(is_version, struct("_at", "_version"))
    filled_df = running_max(combined_df, [], ["_at", id_col], _latest=version_struct)
    return filled_df.filter(~is_version).select(
        *df.columns, "_latest_before._version.*"
    )
