"""Individual stages of the two streaming jobs, each run in isolation on the stored tables.

Use these to inspect intermediate results when debugging a job's output.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from ridemeter.functions.fares import abs_deviation
from ridemeter.functions.json_lines import RIDE_FIELDS, decode_json
from ridemeter.functions.lookup import create_literal_df
from ridemeter.functions.values import finite
from ridemeter.models.fare import FARE_SPEC, fit_fare_model, score_rides
from ridemeter.models.features import assemble_features
from ridemeter.models.linear import LinearModel
from ridemeter.models.registry import find_model, fit_if_absent, load_model, save_model
from ridemeter.models.trend import TREND_SPEC, fit_trend_model, score_windows
from ridemeter.operators.projections import (
    RIDE_COLUMNS,
    cast_event_time,
    cast_measures,
    flatten_struct,
    parse_json,
    select_rename,
)
from ridemeter.operators.windows import (
    sliding_avg,
    time_features,
    tumbling_avg,
    window_bounds,
)
from ridemeter.session import new_work_dir
from ridemeter.sources.history import csv_scan
from ridemeter.sources.replay import history_as_csv
from ridemeter.sources.tables import (
    DISTANCE_FARE_COLUMNS,
    FARE_TIME_COLUMNS,
    RideTables,
)


def history_read_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history as CSV, with all columns as strings and empty fields as null."""
    return csv_scan(spark, history_as_csv(RideTables(spark, data_dir)), multi_line=True)


def history_with_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with distances and fares cast to numbers."""
    return cast_measures(RideTables(spark, data_dir).raw("ride_history"))


def history_with_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with the parsed event time alongside the raw timestamp string."""
    return cast_event_time(RideTables(spark, data_dir).raw("ride_history"))


def parsed_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw feed line with its parsed JSON fields."""
    return parse_json(
        RideTables(spark, data_dir).raw("ride_feed").select("line_id", "value")
    )


def feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed's five ride fields from the parsed struct into top-level columns."""
    flattened = flatten_struct(
        RideTables(spark, data_dir).raw("ride_feed"), decode_json("value")
    )
    return flattened.select(*RIDE_FIELDS).withColumns(
        {name: finite(name) for name in DISTANCE_FARE_COLUMNS}
    )


def events_under_feed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feed's fields from the archived rides, renamed to match the feed schema."""
    return select_rename(
        RideTables(spark, data_dir).events(), dict(zip(RIDE_FIELDS, RIDE_COLUMNS))
    )


def history_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and ride count of each 5-minute window in the history."""
    return history_window_means(spark, data_dir).drop("avg_fare")


def history_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare of each 5-minute window in the history, or null if all its fares are null."""
    return window_bounds(
        tumbling_avg(RideTables(spark, data_dir).history("event_time"))
    )


def trend_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend model's training windows with their time features."""
    return time_features(
        window_bounds(
            tumbling_avg(RideTables(spark, data_dir).history(*FARE_TIME_COLUMNS))
        )
    )


def trend_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MLlib feature vectors of the trend training windows, exploded to one row per element."""
    assembled = assemble_features(
        trend_training_rows(spark, data_dir), TREND_SPEC.features
    )
    elements = posexplode(vector_to_array("features")).alias(
        "feature_index", "feature_value"
    )
    return assembled.select("window_start", elements)


def event_sliding_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare of each sliding window over the archived rides."""
    return window_bounds(sliding_avg(RideTables(spark, data_dir).events("event_time")))


def scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived ride's predicted fare and the actual fare's deviation from it."""
    tables = RideTables(spark, data_dir)
    rides = tables.events("distance_km").drop("received_at", "event_time")
    return score_rides(rides, fit_fare_model(tables.history()))


def history_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical ride's absolute fare residual, or null if its distance or fare is missing."""
    history = RideTables(spark, data_dir).history()
    deviation = abs_deviation(predicted=fit_fare_model(history).prediction())
    return history.select(
        "trip_id", "distance_km", "fare_amount", deviation.alias("deviation")
    )


def scored_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend model's prediction for each sliding window over the archived rides."""
    model = fit_trend_model(RideTables(spark, data_dir).history())
    return score_windows(event_sliding_means(spark, data_dir), model)


def fare_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fare model on the history and return its coefficients."""
    return _model_terms_table(
        spark, fit_fare_model(RideTables(spark, data_dir).history())
    )


def trend_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trend model on the history and return its coefficients."""
    return _model_terms_table(
        spark, fit_trend_model(RideTables(spark, data_dir).history())
    )


def replaced_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the saved fare model with a refit on history plus archived rides, and return its coefficients."""
    tables = RideTables(spark, data_dir)
    path = new_work_dir(spark, "fare-model")
    history = tables.history().select(*DISTANCE_FARE_COLUMNS)
    for rides in (
        history,
        history.unionByName(tables.events().select(*DISTANCE_FARE_COLUMNS)),
    ):
        save_model(spark, fit_fare_model(rides), path)
    return _model_terms_table(spark, load_model(spark, path, FARE_SPEC))


def reused_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare model's coefficients after a restart, which reuses the saved model despite newer rides."""
    tables = RideTables(spark, data_dir)
    path = new_work_dir(spark, "fare-model")
    fit_if_absent(spark, path, FARE_SPEC, lambda: fit_fare_model(tables.history()))
    return _model_terms_table(
        spark,
        fit_if_absent(spark, path, FARE_SPEC, lambda: fit_fare_model(tables.events())),
    )


def saved_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each archived ride's fare with the latest complete saved model, or null if none exists."""
    tables = RideTables(spark, data_dir)
    model = find_model(spark, tables.path("saved_models"), FARE_SPEC)
    predicted = model.prediction() if model else lit(None).cast("double")
    return tables.events("distance_km").select(
        "arrival_id", "distance_km", predicted.alias("predicted_fare")
    )


def _model_terms_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    terms = [
        ("intercept", model.intercept),
        *zip(model.spec.features, model.coefficients),
    ]
    return create_literal_df(spark, terms, "term string, coefficient double")
