"""Streaming fare model operations: hot swapping, online training, error monitoring and shadow testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, expr, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from ridemeter.functions import line_fit
from ridemeter.functions.clock import utc_date
from ridemeter.functions.fares import abs_deviation, root_mean_square
from ridemeter.models.fare import FARE_SPEC, fit_fare_model
from ridemeter.models.linear import LinearModel
from ridemeter.models.registry import (
    filter_valid_versions,
    find_model,
    read_model_versions,
    save_model,
)
from ridemeter.operators.joins import join_as_of
from ridemeter.operators.windows import hourly_report
from ridemeter.sources.stored_table import StoredTable
from ridemeter.sources.tables import DISTANCE_FARE_TIME_COLUMNS, RideTables
from ridemeter.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_to_table,
    run_available_now,
    for_each_batch,
    output_table,
)

# An hour is flagged as degraded when its RMSE exceeds this multiple of the training RMSE.
DEGRADED_RMSES = 1.25


def score_by_arrival(rides: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Score each ride with the fare model version that was active when the ride was received."""
    model_struct = struct(
        "model_id", "intercept", col("coefficients")[0].alias("slope")
    )
    deduplicated = (
        filter_valid_versions(model_versions, FARE_SPEC)
        .groupBy("saved_at")
        .agg(F.max(model_struct).alias("save"))
    )
    versions = deduplicated.select("saved_at", "save.*")
    rides_with_model = join_as_of(
        rides, "received_at", "arrival_id", versions, "saved_at"
    )
    predicted = expr("intercept + slope * distance_km")
    return rides_with_model.select(
        "arrival_id",
        "model_id",
        predicted.alias("predicted_fare"),
        abs_deviation(predicted=predicted).alias("deviation"),
    )


def start_model_swapping(
    rides: DataFrame,
    model_path: str,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append scored rides, reloading the model versions from ``model_path`` before every batch."""
    table = output_table(rides.sparkSession, output)
    table.create(
        "arrival_id bigint, model_id bigint, predicted_fare double, deviation double"
    )

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.holds_batch(batch_id):
            model_versions = read_model_versions(batch.sparkSession, model_path)
            table.append(score_by_arrival(batch, model_versions), batch_id=batch_id)

    scoring_input = rides.select(
        "arrival_id", "received_at", "distance_km", "fare_amount"
    )
    return for_each_batch(scoring_input, score_batch, output, trigger)


def fare_model_swap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot-swap newly saved fare models while the stream runs, and record which model scored each ride."""
    tables = RideTables(spark, data_dir)
    return run_available_now(
        start_model_swapping,
        tables.event_stream("distance_km"),
        tables.path("saved_models"),
    )


def start_online_training(
    rides: DataFrame,
    history: DataFrame,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain a table with one fare model version per arrival date.

    Each version is fitted on ``history`` plus all rides received up to its date. Versions are computed by
    merging daily summary statistics, so no ride is read twice. The history is summarized only on the
    first run. After each batch, the latest version is also saved to ``<output>/model``, where the live
    jobs can load it.
    """
    spark = rides.sparkSession
    model_path = f"{output}/model"
    summary = line_fit.summarize().alias("summary")
    summaries = StoredTable(spark, f"{output}/summaries")
    if not summaries.exists():
        summaries.replace(
            history.agg(lit(None).cast("date").alias("model_date"), summary)
        )
    versions = output_table(spark, output).create(
        _daily_versions(summaries.read()).schema
    )

    def publish_versions(updated_summaries: DataFrame, _: int) -> None:
        versions.replace(
            _daily_versions(summaries.upsert(updated_summaries, ["model_date"]).read())
        )
        if (
            latest := versions.read()
            .filter("rides > 0")
            .orderBy(desc("model_date"))
            .first()
        ):
            model = LinearModel(FARE_SPEC, latest.intercept, (latest.slope,))
            save_model(
                spark,
                model.with_measures(observations=latest.rides, rmse=latest.rmse),
                model_path,
            )

    daily_summaries = rides.groupBy(utc_date("received_at").alias("model_date")).agg(
        summary
    )
    return for_each_batch(daily_summaries, publish_versions, output, trigger, "update")


def _daily_versions(summaries: DataFrame) -> DataFrame:
    """Fit one model per date from cumulative summaries. The history summary has a null date and sorts first.

    The unpartitioned window is safe because there are at most 366 rows per year, regardless of ride volume.
    """
    cumulative_window = Window.orderBy("model_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    pooled = col("pooled")
    intercept = line_fit.intercept(pooled)
    slope = line_fit.slope(pooled)
    return (
        summaries.withColumn(
            "pooled", line_fit.pool(col("summary"), over=cumulative_window)
        )
        .filter(isnotnull("model_date"))
        .select(
            "model_date",
            pooled["rides"].alias("rides"),
            intercept.alias("intercept"),
            slope.alias("slope"),
            line_fit.rmse(pooled, intercept, slope).alias("rmse"),
        )
    )


def fare_model_online_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare model incrementally on the stream, producing one version per day."""
    tables = RideTables(spark, data_dir)
    return run_available_now(
        start_online_training, tables.event_stream(), tables.history()
    )


def start_error_monitor(
    rides: DataFrame,
    model: LinearModel,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append the model's error metrics for each closed hourly window. Requires ``model.rmse`` to be set."""
    rmse = root_mean_square("residual")
    hourly_metrics = hourly_report(
        rides.select("event_time", model.residual().alias("residual")),
        [],
        avg("residual").alias("mean_residual"),
        rmse.alias("hour_rmse"),
        (rmse > DEGRADED_RMSES * model.rmse).alias("degraded"),
    )
    return append_to_table(hourly_metrics, output, trigger)


def fare_error_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the fare model's hourly RMSE and flag degradation relative to the training RMSE."""
    tables = RideTables(spark, data_dir)
    rides = tables.event_stream(*DISTANCE_FARE_TIME_COLUMNS)
    return run_available_now(
        start_error_monitor, rides, fit_fare_model(tables.history())
    )


def start_shadow_test(
    rides: DataFrame,
    current: LinearModel | None,
    candidate: LinearModel,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append both models' MAE per closed hour, and the number of rides where the candidate's error is lower.

    If ``current`` is None, ``current_mae`` is null and ``candidate_closer`` is 0.
    """
    errors = rides.select(
        "event_time",
        F.abs(current.residual() if current else lit(None).cast("double")).alias(
            "current_error"
        ),
        F.abs(candidate.residual()).alias("candidate_error"),
    )
    hourly_metrics = hourly_report(
        errors,
        [],
        avg("current_error").alias("current_mae"),
        avg("candidate_error").alias("candidate_mae"),
        count_if(col("candidate_error") < col("current_error")).alias(
            "candidate_closer"
        ),
    )
    return append_to_table(hourly_metrics, output, trigger)


def fare_model_shadow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shadow-test a newly fitted fare model against the saved model on the stream before promotion."""
    tables = RideTables(spark, data_dir)
    current = find_model(spark, tables.path("saved_models"), FARE_SPEC)
    rides = tables.event_stream(*DISTANCE_FARE_TIME_COLUMNS)
    return run_available_now(
        start_shadow_test, rides, current, fit_fare_model(tables.history())
    )
