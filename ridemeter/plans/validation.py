"""Fare model validation: model selection, retraining backtests and uncertainty estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    desc,
    explode,
    expr,
    get,
    lit,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from ridemeter.functions import clock, line_fit
from ridemeter.functions.fares import root_mean_square
from ridemeter.functions.lookup import rows_literal, create_literal_df
from ridemeter.models.bootstrap import bootstrap_lines
from ridemeter.models.fare import FARE_SPEC, fit_fare_model
from ridemeter.models.linear import EPSILON, LinearModel, ModelSpec, Moments
from ridemeter.operators.projections import aggregate_rows
from ridemeter.plans.training import RETRAINING_DAYS
from ridemeter.sources.tables import (
    DISTANCE_FARE_COLUMNS,
    DISTANCE_FARE_TIME_COLUMNS,
    RideTables,
)

CANDIDATES = ("constant", "line", "quadratic", "hourly_lines")
QUADRATIC = ModelSpec(
    "quadratic", features=("distance_km", "km_squared"), label="fare_amount"
)


def cross_validate(rides: DataFrame, num_folds: int = 5) -> DataFrame:
    """Compare four candidate fare models using k-fold cross-validation, grouped by day.

    Rides are scanned twice regardless of the number of models: once to compute the moments per fold and
    hour of day, from which all models are fitted, and once to score the models.
    """
    schema = "candidate string, rides bigint, rmse double, mae double, is_best boolean"
    rides = rides.select(
        *DISTANCE_FARE_COLUMNS,
        expr("distance_km * distance_km").alias("km_squared"),
        clock.period_of_cycle("event_time", clock.DAY, num_folds * clock.DAY).alias(
            "fold"
        ),
        clock.hour_of_day("event_time").alias("hour"),
    )
    columns = (*QUADRATIC.features, QUADRATIC.label)
    summaries = rides.groupBy("fold", "hour").agg(Moments.aggregate(columns)).collect()
    fold_hour_moments = {
        (fold, hour): Moments.from_row(columns, summary)
        for fold, hour, summary in summaries
    }
    if len({fold for fold, _ in fold_hour_moments}) < 2:
        return create_literal_df(rides.sparkSession, [], schema)

    fits = [
        fit
        for fold in range(num_folds)
        for fit in _fit_excluding_fold(fold, fold_hour_moments)
    ]
    metrics = []
    for name in CANDIDATES:
        polynomials = rows_literal(
            [fit[name] for fit in fits], "a double, b double, c double"
        )
        fit = get(polynomials, expr("fold * 24 + hour"))
        predicted = (
            fit["a"] + fit["b"] * col("distance_km") + fit["c"] * col("km_squared")
        )
        error = F.abs(col("fare_amount") - predicted)
        metrics.append(array(root_mean_square(error), avg(error)).alias(name))
    count, *errors = rides.agg(F.count("*"), *metrics).first()

    rmses = [rmse for rmse, _ in errors]
    best = next(
        name
        for name, rmse in zip(CANDIDATES, rmses)
        if rmse - min(rmses) <= EPSILON * max(rmses)
    )
    rows = [
        (name, count, rmse, mae, name == best)
        for name, (rmse, mae) in zip(CANDIDATES, errors)
    ]
    return create_literal_df(rides.sparkSession, rows, schema)


def _fit_excluding_fold(
    fold: int, fold_hour_moments: dict[tuple[int, int], Moments]
) -> list[dict[str, tuple]]:
    """Fit each candidate with ``fold`` held out and return the polynomial coefficients per hour of day."""
    training = {
        key: moments for key, moments in fold_hour_moments.items() if key[0] != fold
    }
    pooled_moments = Moments.pool(training.values())
    linear_model = pooled_moments.fit(FARE_SPEC)

    def get_coefficients_with_fallback(model: LinearModel) -> tuple:
        selected = model if model.measures["unique"] else linear_model
        return (selected.intercept, *selected.coefficients, 0.0)[:3]

    global_fits = {
        "constant": (pooled_moments.average("fare_amount"), 0.0, 0.0),
        "line": get_coefficients_with_fallback(linear_model),
        "quadratic": get_coefficients_with_fallback(pooled_moments.fit(QUADRATIC)),
    }
    hourly_moments = [
        Moments.pool(m for key, m in training.items() if key[1] == hour)
        for hour in range(24)
    ]
    return [
        {
            **global_fits,
            "hourly_lines": get_coefficients_with_fallback(
                m.fit(FARE_SPEC) if m else linear_model
            ),
        }
        for m in hourly_moments
    ]


def fare_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best fare model by cross-validation on the ride history, grouped by day."""
    return cross_validate(
        RideTables(spark, data_dir).history(*DISTANCE_FARE_TIME_COLUMNS)
    )


def walk_forward_validate(
    rides: DataFrame, frozen_model: LinearModel, days: int = RETRAINING_DAYS
) -> DataFrame:
    """For each date, compare the RMSE of a model fitted on the preceding ``days`` with ``frozen_model``.

    Rides are aggregated once per date, and only these aggregates are exploded into later training windows.
    """
    daily_stats = rides.groupBy(clock.utc_date("event_time").alias("date")).agg(
        line_fit.summarize().alias("summary")
    )
    summary, age = col("summary"), col("age")
    splits = (
        daily_stats.withColumn("age", explode(sequence(lit(0), lit(days))))
        .groupBy(date_add("date", age).alias("test_date"))
        .agg(
            line_fit.pool(when(age > 0, summary)).alias("train"),
            F.max(when(age == 0, summary)).alias("test"),
        )
    )
    train, test = col("train"), col("test")
    intercept = line_fit.intercept(train)
    slope = line_fit.slope(train)
    return splits.filter(test.isNotNull() & line_fit.distance_varies(train)).select(
        "test_date",
        train["rides"].alias("train_rides"),
        test["rides"].alias("test_rides"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        line_fit.rmse(test, intercept, slope).alias("rmse"),
        line_fit.rmse(test, frozen_model.intercept, frozen_model.slope).alias(
            "frozen_rmse"
        ),
    )


def fare_model_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining on the past week against a frozen baseline model."""
    tables = RideTables(spark, data_dir)
    return walk_forward_validate(
        tables.events(*DISTANCE_FARE_TIME_COLUMNS), fit_fare_model(tables.history())
    )


def evaluate_training_spans(
    rides: DataFrame, history: DataFrame, spans: Sequence[int] = (1, 2, 4, 7, 14, 28)
) -> DataFrame:
    """For each span of N days, fit a model on the last N days of ``history`` and test it on later ``rides``.

    Spans are in calendar days, and a span longer than the history uses all of it. Each table is scanned
    once regardless of the number of spans. ``test_rmse`` is null if there are no test rides.
    """
    by_date = history.groupBy(clock.period_number("event_time", clock.DAY).alias("day"))
    latest = (
        by_date.agg(Moments.aggregate(DISTANCE_FARE_COLUMNS))
        .orderBy(desc("day"))
        .take(max(spans))
    )
    moments_by_age = {
        latest[0].day - day: Moments.from_row(DISTANCE_FARE_COLUMNS, summary)
        for day, summary in latest
    }
    models = {
        span: Moments.pool(
            moments for age, moments in moments_by_age.items() if age < span
        ).fit(FARE_SPEC)
        for span in spans
        if moments_by_age
    }
    test = Moments.of(rides, DISTANCE_FARE_COLUMNS)
    rows = [
        (
            span,
            model.observations,
            model.intercept,
            model.slope,
            model.rmse,
            test.rmse(model) if test else None,
        )
        for span, model in models.items()
    ]
    schema = (
        "span_days int, train_rides bigint, intercept double, slope double, "
        "train_rmse double, test_rmse double"
    )
    return create_literal_df(rides.sparkSession, rows, schema)


def training_span_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the length of the training window affects the fare model's error."""
    tables = RideTables(spark, data_dir)
    return evaluate_training_spans(
        tables.events(*DISTANCE_FARE_COLUMNS),
        tables.history(*DISTANCE_FARE_TIME_COLUMNS),
    )


def bootstrap_standard_errors(
    rides: DataFrame, num_resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Return the intercept and slope with bootstrap standard errors, or no rows if distance is constant."""
    moments = Moments.of(rides, DISTANCE_FARE_COLUMNS)
    if moments is None or moments.deviation("distance_km") == 0:
        schema = "term string, estimate double, std_error double, rides bigint"
        return create_literal_df(rides.sparkSession, [], schema)
    model = moments.fit(FARE_SPEC)
    terms = [
        struct(
            lit(term).alias("term"),
            lit(estimate).alias("estimate"),
            stddev_samp(term).alias("std_error"),
            lit(moments.count).cast("bigint").alias("rides"),
        )
        for term, estimate in [("intercept", model.intercept), ("slope", model.slope)]
    ]
    bootstrap_fits = bootstrap_lines(
        rides, model, moments.average("distance_km"), num_resamples, seed
    )
    return aggregate_rows(bootstrap_fits, terms)


def fare_model_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bootstrap standard errors for the base fare and the price per kilometre."""
    return bootstrap_standard_errors(
        RideTables(spark, data_dir).history(*DISTANCE_FARE_COLUMNS)
    )


def find_influential_rides(rides: DataFrame) -> DataFrame:
    """Return the rides whose Cook's distance exceeds the conventional threshold of 4 / n.

    The result is empty if the fare regression has no unique solution or fits perfectly.
    """
    moments = Moments.of(rides, DISTANCE_FARE_COLUMNS)
    model = moments.fit(FARE_SPEC) if moments and moments.count > 2 else None
    if not model or not model.measures["unique"] or _fits_perfectly(model, moments):
        schema = (
            "trip_id string, distance_km double, fare_amount double, "
            "residual double, leverage double, cooks_distance double"
        )
        return create_literal_df(rides.sparkSession, [], schema)

    count = moments.count
    error_variance = model.rmse**2 * count / (count - 2)
    distance_zscore = (
        col("distance_km") - moments.average("distance_km")
    ) / moments.deviation("distance_km")
    leverage = (1 + distance_zscore * distance_zscore) / count
    leave_one_out_error = try_divide(model.residual(), 1 - leverage)
    return rides.select(
        "trip_id",
        *DISTANCE_FARE_COLUMNS,
        model.residual().alias("residual"),
        leverage.alias("leverage"),
        (
            leave_one_out_error * leave_one_out_error * leverage / (2 * error_variance)
        ).alias("cooks_distance"),
    ).filter((col("leverage") < 1 - EPSILON) & (col("cooks_distance") > 4 / count))


def _fits_perfectly(model: LinearModel, moments: Moments) -> bool:
    fare_variance = moments.deviation("fare_amount") ** 2
    return fare_variance == 0 or model.rmse**2 <= EPSILON * fare_variance


def influential_training_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the historical rides that most influence the fare model, for review before retraining."""
    return find_influential_rides(
        RideTables(spark, data_dir).history(*DISTANCE_FARE_COLUMNS)
    )
