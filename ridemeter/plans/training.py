"""Training and retraining of the fare and trend models used by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ridemeter.functions.clock import utc_date
from ridemeter.functions.json_lines import RIDE_FIELDS
from ridemeter.functions.lookup import create_literal_df
from ridemeter.functions.values import read_number
from ridemeter.models.fare import FARE_SPEC, fit_fare_model
from ridemeter.models.linear import LinearModel, Moments
from ridemeter.models.registry import load_model, save_model
from ridemeter.models.trend import TREND_SPEC, fit_trend_model
from ridemeter.operators.projections import (
    cast_event_time,
    cast_measures,
    parse_json,
    type_history,
)
from ridemeter.session import cached, materialize, new_work_dir
from ridemeter.sources.history import csv_scan, write_history_csv
from ridemeter.sources.replay import history_as_csv
from ridemeter.sources.stored_table import StoredTable
from ridemeter.sources.tables import (
    DISTANCE_FARE_COLUMNS,
    DISTANCE_FARE_TIME_COLUMNS,
    FARE_TIME_COLUMNS,
    RideTables,
)

# Lookback window, in calendar days, for retraining the fare model.
RETRAINING_DAYS = 7


def _fit_and_quarantine(
    history: DataFrame,
    fit: Callable[[DataFrame], LinearModel],
    required_columns: Sequence[str],
    rejected_path: str,
) -> tuple[LinearModel, StoredTable]:
    """Fit a model and quarantine the raw rows in which any of ``required_columns`` is null after parsing.

    The history is parsed once, and only the required columns and the rejected rows are cached.
    """
    typed = cast_event_time(cast_measures(history.withColumn("raw", struct("*"))))
    is_invalid = expr(" OR ".join(f"{name} IS NULL" for name in required_columns))
    with cached(
        typed.select(*required_columns, when(is_invalid, col("raw")).alias("raw"))
    ) as parsed:
        model = fit(parsed)
        rejected = parsed.filter(isnotnull("raw")).select("raw.*")
        return model, StoredTable(history.sparkSession, rejected_path).replace(rejected)


def train_fare_model(
    history: DataFrame, model_path: str, rejected_path: str
) -> DataFrame:
    """Fit and save the fare model, then return a summary of the reloaded model.

    Rows missing a distance or a fare are quarantined in the table at ``rejected_path``. If all rows are
    rejected, the job fails before writing anything.
    """
    spark = history.sparkSession
    fitted, rejected = _fit_and_quarantine(
        history, fit_fare_model, DISTANCE_FARE_COLUMNS, rejected_path
    )
    save_model(spark, fitted, model_path)
    model = load_model(spark, model_path, FARE_SPEC)
    return rejected.read().agg(
        lit(model.intercept).alias("intercept"),
        lit(model.slope).alias("slope"),
        lit(model.observations).cast("bigint").alias("rides_used"),
        count("*").alias("rides_rejected"),
    )


def fare_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare model on the history CSV and save it."""
    history = csv_scan(
        spark, history_as_csv(RideTables(spark, data_dir)), multi_line=True
    )
    work_dir = new_work_dir(spark, "fare-training")
    return train_fare_model(history, f"{work_dir}/model", f"{work_dir}/rejected")


def train_trend_model(
    history: DataFrame, model_path: str, rejected_path: str
) -> DataFrame:
    """Fit and save the trend model as in :func:`train_fare_model`, requiring an event time and a fare."""
    spark = history.sparkSession
    fitted, _ = _fit_and_quarantine(
        history, fit_trend_model, FARE_TIME_COLUMNS, rejected_path
    )
    save_model(spark, fitted, model_path)
    model = load_model(spark, model_path, TREND_SPEC)
    return create_literal_df(
        spark,
        [
            (
                model.intercept,
                *model.coefficients,
                model.observations,
                model.measures["rides"],
            )
        ],
        "intercept double, hour_coef double, minute_coef double, windows_used bigint, rides_used bigint",
    )


def trend_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the trend model on the history CSV and save it."""
    history = csv_scan(
        spark, history_as_csv(RideTables(spark, data_dir)), multi_line=True
    )
    work_dir = new_work_dir(spark, "trend-training")
    return train_trend_model(history, f"{work_dir}/model", f"{work_dir}/rejected")


def write_next_history(history: DataFrame, feed: DataFrame, output_dir: str) -> None:
    """Upsert a recorded feed into the history and write rides with a fare as CSV to ``<output_dir>/history``.

    A trip's latest feed line replaces its earlier lines and all its history rows. Rides without a trip id
    are not deduplicated. Records without a fare go to the ``rejected_rows`` and ``rejected_lines`` tables.
    """
    spark = history.sparkSession
    has_fare = isnotnull("fare_amount")
    fields = [col(name).cast("string") for name in RIDE_FIELDS]
    rejected_text = when(~has_fare, col("value")).alias("value")
    lines = materialize(
        parse_json(feed).select("received_at", "line_id", *fields, rejected_text)
    )
    latest = F.max(struct("received_at", "line_id", *RIDE_FIELDS)).alias("last")
    updates = (
        lines.filter(has_fare & isnotnull("trip_id"))
        .groupBy("trip_id")
        .agg(latest)
        .select("last.*")
    )
    updates = materialize(updates.select(*RIDE_FIELDS))

    row_has_fare = isnotnull(read_number("fare_amount"))
    unchanged = (
        history.filter(row_has_fare)
        .select(*RIDE_FIELDS)
        .join(updates, "trip_id", "anti")
    )
    null_key_rows = lines.filter(has_fare & isnull("trip_id")).select(*RIDE_FIELDS)
    write_history_csv(
        unchanged.unionByName(updates).unionByName(null_key_rows),
        f"{output_dir}/history",
    )
    StoredTable(spark, f"{output_dir}/rejected_rows").replace(
        history.filter(~row_has_fare)
    )
    StoredTable(spark, f"{output_dir}/rejected_lines").replace(
        lines.filter(~has_fare).select(feed.columns)
    )


def retrain_models(
    history: DataFrame, feed: DataFrame, model_path: str, output_dir: str
) -> DataFrame:
    """Write the updated history, retrain and save both models, and return their reloaded coefficients.

    If either model has no training data, the job fails and saves neither.
    """
    spark = history.sparkSession
    write_next_history(history, feed, output_dir)
    updated_history = type_history(
        csv_scan(spark, f"{output_dir}/history", multi_line=True)
    )
    with cached(updated_history.select(*DISTANCE_FARE_TIME_COLUMNS)) as rides:
        fitted_models = [fit_fare_model(rides), fit_trend_model(rides)]
    for model in fitted_models:
        save_model(spark, model, model_path)
    terms = [
        (model.spec.name, term, coefficient, model.observations)
        for model in (
            load_model(spark, model_path, spec) for spec in (FARE_SPEC, TREND_SPEC)
        )
        for term, coefficient in zip(
            ("intercept", *model.spec.features), (model.intercept, *model.coefficients)
        )
    ]
    return create_literal_df(
        spark,
        terms,
        "model_name string, term string, coefficient double, observations bigint",
    )


def retrain_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the recorded feed and the existing history into a new training CSV, and retrain both models."""
    tables = RideTables(spark, data_dir)
    work_dir = new_work_dir(spark, "retraining")
    return retrain_models(
        tables.raw("ride_history"),
        tables.raw("ride_feed"),
        f"{work_dir}/model",
        work_dir,
    )


def refresh_fare_model(
    rides: DataFrame, model_path: str, lookback_days: int = RETRAINING_DAYS
) -> DataFrame:
    """Replace the saved fare model if a challenger has a lower RMSE on the latest arrival date.

    The challenger is fitted on the preceding ``lookback_days`` days. Rides must have a distance and a fare.
    """
    spark = rides.sparkSession
    daily_moments = rides.groupBy(utc_date("received_at").alias("date")).agg(
        Moments.aggregate(DISTANCE_FARE_COLUMNS)
    )
    latest = daily_moments.orderBy(desc("date")).take(lookback_days + 1)
    moments_by_age = {
        (latest[0].date - date).days: Moments.from_row(DISTANCE_FARE_COLUMNS, row)
        for date, row in latest
    }
    test = moments_by_age.get(0)
    train = Moments.pool(
        moments for age, moments in moments_by_age.items() if 0 < age <= lookback_days
    )

    current_rmse = test.rmse(load_model(spark, model_path, FARE_SPEC)) if test else None
    challenger = (
        train.fit(FARE_SPEC) if train and train.deviation("distance_km") > 0 else None
    )
    challenger_rmse = test.rmse(challenger) if challenger else None
    promoted = challenger is not None and challenger_rmse < current_rmse
    if promoted:
        save_model(spark, challenger, model_path)

    active_model = load_model(spark, model_path, FARE_SPEC)
    counts = [moments.count if moments else 0 for moments in (train, test)]
    return create_literal_df(
        spark,
        [
            (
                *counts,
                current_rmse,
                challenger_rmse,
                promoted,
                active_model.intercept,
                active_model.slope,
            )
        ],
        "train_rides bigint, test_rides bigint, current_rmse double, challenger_rmse double, "
        "promoted boolean, intercept double, slope double",
    )


def fare_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fare model fitted on the history, then evaluate a challenger fitted on the past week."""
    tables = RideTables(spark, data_dir)
    model_path = new_work_dir(spark, "fare-model")
    save_model(spark, fit_fare_model(tables.history()), model_path)
    return refresh_fare_model(tables.events(*DISTANCE_FARE_COLUMNS), model_path)
