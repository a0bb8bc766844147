"""Per-group linear regression of fare on distance.

Each group is aggregated into a *summary* of sufficient statistics: count, means, centred sums of products
and distance range. Summaries are mergeable and yield both the least-squares fit and the error of any
other linear model, so fitting and evaluation need only a single pass over the rides.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)


def summarize() -> Column:
    """Aggregate function: compute the regression summary of rides with a non-null distance and fare."""
    return expr("""struct(
            regr_count(fare_amount, distance_km) AS rides,
            regr_avgx(fare_amount, distance_km) AS mean_km,
            regr_avgy(fare_amount, distance_km) AS mean_fare,
            regr_sxx(fare_amount, distance_km) AS km_km,
            regr_sxy(fare_amount, distance_km) AS km_fare,
            regr_syy(fare_amount, distance_km) AS fare_fare,
            min(distance_km) FILTER (WHERE fare_amount IS NOT NULL) AS min_km,
            max(distance_km) FILTER (WHERE fare_amount IS NOT NULL) AS max_km)""")


def pool(summary: Column, over: WindowSpec | None = None) -> Column:
    """Merge summaries into one, as an aggregate or, if ``over`` is given, as a window function."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate if over is None else aggregate.over(over)

    count = summary["rides"]
    km = summary["mean_km"]
    fare = summary["mean_fare"]
    total_count = apply_window(F.sum(count))
    mean_km = try_divide(apply_window(F.sum(count * km)), total_count)
    mean_fare = try_divide(apply_window(F.sum(count * fare)), total_count)

    def merge_comoment(
        name: str, group_mean_product: Column, pooled_mean_product: Column
    ) -> Column:
        between_groups = (
            apply_window(F.sum(count * group_mean_product))
            - total_count * pooled_mean_product
        )
        return (apply_window(F.sum(summary[name])) + between_groups).alias(name)

    return struct(
        coalesce(total_count, lit(0)).alias("rides"),
        mean_km.alias("mean_km"),
        mean_fare.alias("mean_fare"),
        merge_comoment("km_km", km * km, mean_km * mean_km),
        merge_comoment("km_fare", km * fare, mean_km * mean_fare),
        merge_comoment("fare_fare", fare * fare, mean_fare * mean_fare),
        apply_window(F.min(summary["min_km"])).alias("min_km"),
        apply_window(F.max(summary["max_km"])).alias("max_km"),
    )


def distance_varies(summary: Column) -> Column:
    """Check whether there are at least two distinct distances, as required for a unique fit."""
    return summary["max_km"] > summary["min_km"]


def slope(summary: Column) -> Column:
    """Return the fitted price per kilometre: 0 if distance is constant, null if there are no rides."""
    fitted_slope = try_divide(summary["km_fare"], summary["km_km"])
    return when(distance_varies(summary), fitted_slope).when(summary["rides"] > 0, 0.0)


def intercept(summary: Column) -> Column:
    """Return the fitted base fare, or null if there are no rides."""
    return summary["mean_fare"] - slope(summary) * summary["mean_km"]


def rmse(summary: Column, base_fare: Column | float, per_km: Column | float) -> Column:
    """Return the root mean squared error of the given linear model on the summarized rides."""
    bias = summary["mean_fare"] - summary["mean_km"] * per_km - base_fare
    centred_rss = (
        summary["fare_fare"]
        + (summary["km_km"] * per_km - summary["km_fare"] * 2) * per_km
    )
    # Floating-point error can make the residual sum of squares slightly negative for a perfect fit.
    return sqrt(
        try_divide(greatest(centred_rss, lit(0.0)), summary["rides"]) + bias * bias
    )
