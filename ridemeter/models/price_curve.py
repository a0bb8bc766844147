"""A nonlinear fare model: a piecewise-linear distance curve scaled by a time-of-day multiplier.

The curve captures minimum fares, cheaper long-distance rates and flat fares; the multipliers capture
rush hours and weekend nights. There is one set of multipliers for weekdays and one for weekends: a set
per day of the week would overfit to surges on its few training dates and generalize poorly.

Both are estimated from medians, which are robust to refunds and overcharges. Values are rounded and
counted before a median is computed, so a fit takes two aggregations, is deterministic, and holds only
a bounded number of values per group.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    get,
    lit,
    percentile,
    rint,
    sinh,
    try_divide,
)

from ridemeter.functions import clock
from ridemeter.functions.lookup import array_literal, create_literal_df
from ridemeter.functions.values import clamp
from ridemeter.models.linear import NoTrainingDataError
from ridemeter.sources.stored_table import StoredTable

# Knots are evenly spaced in asinh(distance), so about 8% apart on all but the shortest rides.
KNOTS_PER_UNIT = 12
# Knots with fewer rides are interpolated from their neighbours.
MIN_KNOT_RIDES = 5
SLOT_SECONDS = 30 * clock.MINUTE
SLOTS_PER_DAY = clock.DAY // SLOT_SECONDS
# Pseudo-count of rides that shrinks each slot's multiplier towards a prior of 1.
PRIOR_RIDES = 2
MAX_LEVEL = 10
# Values are rounded to about half a percent before medians are computed.
PRECISION = 0.005


@dataclass(frozen=True)
class PriceCurve:
    """Typical fares at consecutive knots starting at ``first_knot``, and a multiplier per time slot."""

    first_knot: int
    knot_fares: list[float]
    slot_levels: list[float]

    def typical_fare(self) -> Column:
        """Interpolate the fare at ``distance_km``. The curve is constant beyond its outer knots."""
        position = clamp(
            _knot_position() - self.first_knot, 0, len(self.knot_fares) - 1
        )
        fares = array_literal([*self.knot_fares, self.knot_fares[-1]], "double")
        knot_index = position.cast("int")
        left_fare = get(fares, knot_index)
        right_fare = get(fares, knot_index + 1)
        return left_fare + (right_fare - left_fare) * (position - knot_index)

    def prediction(self) -> Column:
        """Predict the fare from ``distance_km`` and ``event_time``. A null time gives the typical fare."""
        multiplier = get(array_literal(self.slot_levels, "double"), _time_slot())
        return self.typical_fare() * coalesce(multiplier, lit(1.0))

    def save(self, spark: SparkSession, path: str) -> None:
        schema = "first_knot int, knot_fares array<double>, slot_levels array<double>"
        StoredTable(spark, path).replace(
            create_literal_df(spark, [astuple(self)], schema)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceCurve:
        return cls(**StoredTable(spark, path).read().first().asDict())


def fit_price_curve(rides: DataFrame) -> PriceCurve:
    """Fit the distance curve, then the slot multipliers. Distance, fare and time must be non-null."""
    knots = _collect_medians(
        rides,
        rint(_knot_position()).cast("int"),
        sinh(_round_to_precision(asinh("fare_amount"))),
    )
    if not knots:
        raise NoTrainingDataError("No ride has a distance, a fare and a time")
    knots = [knot for knot in knots if knot.rides >= MIN_KNOT_RIDES] or knots
    positions = [knot.key for knot in knots]
    fares = np.interp(
        range(positions[0], positions[-1] + 1),
        positions,
        [knot.median for knot in knots],
    )
    curve = PriceCurve(positions[0], fares.tolist(), slot_levels=[])

    ratio = coalesce(try_divide("fare_amount", curve.typical_fare()), lit(1.0))
    multipliers = [1.0] * (2 * SLOTS_PER_DAY)
    for slot in _collect_medians(
        rides, _time_slot(), _round_to_precision(clamp(ratio, 0, MAX_LEVEL))
    ):
        multipliers[slot.key] = (slot.median * slot.rides + PRIOR_RIDES) / (
            slot.rides + PRIOR_RIDES
        )
    return replace(curve, slot_levels=multipliers)


def _knot_position() -> Column:
    return asinh(clamp(col("distance_km"), -1e6, 1e6)) * KNOTS_PER_UNIT


def _time_slot() -> Column:
    """Return a ride's half-hour slot index. Weekend slots are numbered after weekday slots."""
    half_hour = clock.period_of_cycle("event_time", SLOT_SECONDS, clock.DAY)
    return half_hour + clock.is_weekend("event_time").cast("int") * SLOTS_PER_DAY


def _round_to_precision(value: Column) -> Column:
    return rint(value / PRECISION) * PRECISION


def _collect_medians(rides: DataFrame, key: Column, rounded_value: Column) -> list[Row]:
    """Collect the ride count and median per ``key``, sorted by key. Expects low-cardinality columns."""
    counts = rides.groupBy(key.alias("key"), rounded_value.alias("value")).count()
    medians = counts.groupBy("key").agg(
        F.sum("count").alias("rides"),
        percentile("value", 0.5, col("count")).alias("median"),
    )
    return sorted(medians.collect())
