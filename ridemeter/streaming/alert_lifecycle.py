"""Raise, revise and withdraw fare alerts as trips and their corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, last, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from ridemeter.models.fare import ANOMALY_RMSE_MULTIPLIER, fit_fare_model, score_rides
from ridemeter.models.linear import LinearModel
from ridemeter.operators.ordered import with_rolling_aggregates
from ridemeter.session import materialize
from ridemeter.sources.tables import DISTANCE_FARE_COLUMNS, RideTables
from ridemeter.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    run_available_now,
    for_each_batch,
    output_table,
)

ARRIVAL_ORDER = ("received_at", "arrival_id")
DELIVERY_COLUMNS = (*ARRIVAL_ORDER, "trip_id", *DISTANCE_FARE_COLUMNS, "deviation")


def compute_alert_actions(
    scored_events: DataFrame, alert_log: DataFrame, threshold: float
) -> DataFrame:
    """Return the scored events that change their trip's alert state, each with its ``action``.

    An event is anomalous if its deviation exceeds ``threshold``. An alert is 'raised' by the first such
    event, 'revised' by another with a different distance or fare, and 'withdrawn' by a non-anomalous event.
    A trip's latest entry in ``alert_log`` determines whether its alert is open, and for which values.
    """
    new_events = scored_events.withColumns(
        {"anomalous": col("deviation") > threshold, "is_new": lit(True)}
    )
    logged_events = materialize(
        alert_log.join(scored_events.select("trip_id").distinct(), "trip_id", "semi")
    ).select(
        *DELIVERY_COLUMNS,
        (col("action") != "withdrawn").alias("anomalous"),
        lit(False).alias("is_new"),
    )
    all_events = new_events.unionByName(logged_events)
    # Most trips never have an alert, so filter them out to avoid sorting their events.
    alerted_trip_ids = materialize(
        all_events.filter("anomalous").select("trip_id").distinct()
    )
    ride_state = struct("anomalous", *DISTANCE_FARE_COLUMNS)
    with_previous_state = with_rolling_aggregates(
        materialize(all_events.join(alerted_trip_ids, "trip_id", "semi")),
        ["trip_id"],
        ["is_new", *ARRIVAL_ORDER],
        1,
        previous=last(ride_state),
    )
    was_open = coalesce("previous.anomalous", lit(False))
    action = (
        when(col("anomalous") & ~was_open, "raised")
        .when(col("anomalous") & (ride_state != col("previous")), "revised")
        .when(~col("anomalous") & was_open, "withdrawn")
    )
    return (
        with_previous_state.filter("is_new")
        .select(*DELIVERY_COLUMNS, action.alias("action"))
        .dropna(subset="action")
    )


def start_alert_lifecycle(
    rides: DataFrame,
    model: LinearModel,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each action exactly once to an alert log, which also stores the state of open alerts.

    Rides must have a trip id, a distance and a fare, and their files must be ingested in arrival order.
    """
    scored_events = score_rides(rides, model).select(*DELIVERY_COLUMNS)
    alert_log = output_table(rides.sparkSession, output).create(
        scored_events.withColumn("action", lit("")).schema
    )

    def append_actions(batch: DataFrame, batch_id: int) -> None:
        if not alert_log.holds_batch(batch_id):
            alert_log.append(
                compute_alert_actions(
                    batch, alert_log.read(), ANOMALY_RMSE_MULTIPLIER * model.rmse
                ),
                batch_id=batch_id,
            )

    return for_each_batch(scored_events, append_actions, output, trigger)


def alert_lifecycle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per anomalous trip, and revise or withdraw it when a later event updates the ride."""
    tables = RideTables(spark, data_dir)
    alert_log = run_available_now(
        start_alert_lifecycle,
        tables.event_stream("trip_id", *DISTANCE_FARE_COLUMNS),
        fit_fare_model(tables.history()),
    )
    return alert_log.select(
        "arrival_id", "trip_id", "action", "fare_amount", "deviation"
    )
