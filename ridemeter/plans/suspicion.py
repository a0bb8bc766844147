"""Unsupervised anomaly scoring and ranking of rides.

Each ride has three features: its price relative to the expected fare for its distance and time of
week, its distance, and its time of day. Each feature is standardised against the driver's own baseline,
so a driver who consistently charges more or always works nights is not flagged for that.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    cos,
    count,
    expr,
    lit,
    log1p,
    sin,
    sqrt,
    when,
)

from ridemeter.functions import clock
from ridemeter.functions.fares import total
from ridemeter.functions.values import clamp
from ridemeter.models.price_curve import PriceCurve, fit_price_curve
from ridemeter.operators.joins import join_summaries
from ridemeter.operators.ordered import running_total
from ridemeter.operators.projections import RIDE_COLUMNS
from ridemeter.session import materialize, new_work_dir
from ridemeter.sources.stored_table import StoredTable
from ridemeter.sources.tables import DISTANCE_FARE_COLUMNS, RideTables

# Time of day uses a cyclical encoding, so that 23:50 is close to 00:10.
ANOMALY_FEATURES = ("price", "length", "clock_x", "clock_y")
# Weight of the prior, in rides, when shrinking a driver's baseline towards the global baseline.
PRIOR_RIDES = 20
# Variance floor, so deviations of a few percent are never anomalous, even for very consistent drivers.
MIN_VARIANCE = 0.0025
# Baselines use prices clamped to about 0.5x to 2x the expected fare, so outliers do not distort them.
HABITUAL_PRICE_LIMIT = 0.7
# Below about a third of the expected fare, the price feature is dampened. Otherwise every refund and
# free ride would rank above the worst overcharge.
LOW_PRICE = -1.0
LOW_PRICE_WEIGHT = 0.2


def rank_suspicious_rides(rides: DataFrame, history: DataFrame) -> DataFrame:
    """Return each ride with its ``anomaly_score``, ``main_reason`` and ``anomaly_rank`` (1 = most anomalous).

    The score is the Euclidean norm of the three features' z-scores against the driver's baseline. The
    price curve and baselines are fitted on both inputs, whose rows must have a distance and a fare.
    Rides with a null driver share one baseline. Rides with a null event time get a time score of 0.
    """
    training_columns = ["driver_id", *DISTANCE_FARE_COLUMNS, "event_time"]
    training_rides = history.select(training_columns).unionByName(
        rides.select(training_columns)
    )
    curve = fit_price_curve(training_rides.dropna(subset="event_time"))
    baselines = _compute_driver_baselines(_with_anomaly_features(training_rides, curve))
    joined = join_summaries(
        _with_anomaly_features(rides, curve), baselines, "driver", size="price_count"
    )

    def abs_z_score(*features: str) -> Column:
        squared_deviation = " + ".join(
            f"pow({feature} - {feature}_mean, 2)" for feature in features
        )
        variance = " + ".join(f"{feature}_variance" for feature in features)
        return expr(
            f"coalesce(sqrt(({squared_deviation}) / greatest({variance}, {MIN_VARIANCE}D)), 0)"
        )

    feature_scores = {
        "price_score": abs_z_score("price"),
        "distance_score": abs_z_score("length"),
        "time_score": abs_z_score("clock_x", "clock_y"),
    }
    main_reason = expr("""CASE greatest(price_score, distance_score, time_score)
            WHEN price_score THEN if(price > price_mean, 'overcharged', 'undercharged')
            WHEN distance_score THEN 'unusual_distance'
            ELSE 'unusual_time' END""")
    scored = joined.withColumns(feature_scores).select(
        "arrival_id",
        *RIDE_COLUMNS,
        "expected_fare",
        *feature_scores,
        main_reason.alias("main_reason"),
        sqrt(sum(col(name) * col(name) for name in feature_scores)).alias(
            "anomaly_score"
        ),
    )
    # Write the scores to a table so they are computed once and the extra ranking passes read only two columns.
    scores_table = StoredTable(
        rides.sparkSession, new_work_dir(rides.sparkSession, "ride-scores")
    ).replace(scored)
    with_sort_key = scores_table.read().withColumn("normality", -col("anomaly_score"))
    ranked = running_total(with_sort_key, [], ["normality", "arrival_id"], rides=lit(1))
    return ranked.select(
        (col("rides_before") + 1).alias("anomaly_rank"), *scored.columns
    )


def _with_anomaly_features(rides: DataFrame, curve: PriceCurve) -> DataFrame:
    angle = clock.period_of_cycle("event_time", 1, clock.DAY) * (
        2 * math.pi / clock.DAY
    )
    # The asinh difference approximates a log ratio but is also defined for zero fares and refunds.
    log_ratio = asinh("fare_amount") - asinh("expected_fare")
    dampened_log_ratio = LOW_PRICE - LOW_PRICE_WEIGHT * log1p(LOW_PRICE - log_ratio)
    return rides.withColumn("expected_fare", curve.prediction()).withColumns(
        {
            "driver": coalesce(col("driver_id").cast("string"), lit("unknown")),
            "price": when(log_ratio < LOW_PRICE, dampened_log_ratio).otherwise(
                log_ratio
            ),
            "length": asinh("distance_km"),
            "clock_x": cos(angle),
            "clock_y": sin(angle),
        }
    )


def _compute_driver_baselines(ride_features: DataFrame) -> DataFrame:
    """Compute each feature's mean and variance per driver, with shrinkage towards the global values."""
    agg_exprs = []
    for feature in ANOMALY_FEATURES:
        agg_exprs.append(count(feature).alias(f"{feature}_count"))
        agg_exprs.append(total(feature).alias(f"{feature}_sum"))
        agg_exprs.append(total(col(feature) * col(feature)).alias(f"{feature}_squares"))
    clamped_price = clamp(col("price"), -HABITUAL_PRICE_LIMIT, HABITUAL_PRICE_LIMIT)
    driver_stats = materialize(
        ride_features.withColumn("price", clamped_price)
        .groupBy("driver")
        .agg(*agg_exprs)
    )
    global_stats = driver_stats.agg(
        *[F.sum(name).alias(name) for name in driver_stats.drop("driver").columns]
    ).first()

    def shrunk_mean(feature: str, stat: str) -> Column:
        prior = (
            PRIOR_RIDES
            * global_stats[f"{feature}_{stat}"]
            / global_stats[f"{feature}_count"]
        )
        return (col(f"{feature}_{stat}") + prior) / (
            col(f"{feature}_count") + PRIOR_RIDES
        )

    baseline_columns = []
    for feature in ANOMALY_FEATURES:
        mean = shrunk_mean(feature, "sum")
        baseline_columns.append(mean.alias(f"{feature}_mean"))
        baseline_columns.append(
            (shrunk_mean(feature, "squares") - mean * mean).alias(f"{feature}_variance")
        )
    return driver_stats.select("driver", "price_count", *baseline_columns)


def ride_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rides by how far their fare, distance and time of day deviate from the driver's baseline."""
    tables = RideTables(spark, data_dir)
    return rank_suspicious_rides(
        tables.events(*DISTANCE_FARE_COLUMNS), tables.history(*DISTANCE_FARE_COLUMNS)
    )
