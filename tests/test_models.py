"""Tests for fitting, saving and loading the least-squares models."""

import math

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from ridemeter.models.fare import FARE_SPEC, fit_fare_model, score_rides
from ridemeter.models.features import assemble_features
from ridemeter.models.linear import LinearModel, Moments, NoTrainingDataError
from ridemeter.models.registry import (
    as_mllib_model,
    find_model,
    fit_if_absent,
    load_model,
    save_model,
)
from ridemeter.models.trend import TREND_SPEC, fit_trend_model
from ridemeter.plans.stages import trend_training_rows
from ridemeter.plans.training import (
    refresh_fare_model,
    train_fare_model,
    train_trend_model,
)
from ridemeter.sources.tables import DISTANCE_FARE_COLUMNS, RideTables
from tests.comparing import assert_rows
from tests.made_up import at, table, write_table

FARE_SCHEMA = "distance_km double, fare_amount double"
OLD = LinearModel(FARE_SPEC, 3.0, (2.0,))
NEW = LinearModel(FARE_SPEC, 0.1 + 0.2, (1 / 3,), {"rmse": 1.5})


def terms(model):
    return [model.intercept, *model.coefficients]


@pytest.mark.parametrize(
    "rides, expected",
    [
        ([(1, 5), (2, 7), (3, 9), (4, 11), (None, 50), (9, None)], [3, 2]),
        ([(0.1, 5), (0.1, 7), (0.1, 12)], [8, 0]),
        ([(4, -2)], [-2, 0]),
        ([(1e9 + km, 2 * km) for km in range(4)], [-2e9, 2]),
    ],
    ids=["planted line", "constant distance", "single ride", "far from zero"],
)
def test_fare_model_recovers_known_coefficients(spark, rides, expected):
    assert terms(fit_fare_model(table(spark, FARE_SCHEMA, rides))) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "fares, expected",
    [
        (
            {
                "08:00:00": 20,
                "08:04:59": 32,
                "08:05:00": 28.5,
                "09:00:10": 28,
                "09:10:00": 33,
            },
            [10, 2, 0.5],
        ),
        ({"08:00:00": 20, "08:04:59": 32, "09:30:00": None}, [26, 0, 0]),
        (
            {
                "08:00:00": 0,
                "08:01:00": 0,
                "08:02:00": 0,
                "08:05:00": 30,
                "08:10:00": 0,
            },
            [10, 0, 0],
        ),
    ],
    ids=["planted plane", "single window", "windows weigh the same"],
)
def test_trend_model_recovers_known_coefficients(spark, fares, expected):
    rides_df = table(
        spark,
        "event_time timestamp, fare_amount double",
        zip(map(at, fares), fares.values()),
    )
    assert terms(fit_trend_model(rides_df)) == pytest.approx(expected, abs=1e-9)


def test_collinear_features_still_fit_exactly(spark):
    rides_df = table(
        spark,
        "event_time timestamp, fare_amount double",
        [(at("08:00:00"), 20), (at("09:05:00"), 30)],
    )
    metrics = fit_trend_model(rides_df).measures
    assert not metrics["unique"]
    assert metrics["rmse"] == pytest.approx(0, abs=1e-6)


def test_both_models_match_models_saved_by_mllib(spark, data_dir, tmp_path):
    tables = RideTables(spark, data_dir)
    for model, train_df in [
        (fit_fare_model(tables.history()), tables.history(*DISTANCE_FARE_COLUMNS)),
        (fit_trend_model(tables.history()), trend_training_rows(spark, data_dir)),
    ]:
        spec = model.spec
        path = f"{tmp_path}/{model.spec.name}"
        LinearRegression(labelCol=spec.label).fit(
            assemble_features(train_df, spec.features)
        ).save(path)
        assert terms(load_model(spark, path, spec)) == pytest.approx(
            terms(model), rel=1e-9
        )


@pytest.mark.parametrize(
    "model",
    [
        NEW,
        LinearModel(TREND_SPEC, 20.0, (0.5, -0.01)),
        LinearModel(TREND_SPEC, 92.5, (0.0, 0.0)),
    ],
)
def test_mllib_conversion_preserves_coefficients(spark, model):
    mllib_model = as_mllib_model(spark, model)
    assert terms(mllib_model) == pytest.approx(terms(model), rel=1e-9)


def test_pooled_moments_match_full_dataset(spark, data_dir):
    df = RideTables(spark, data_dir).events(*DISTANCE_FARE_COLUMNS)
    partials = [
        Moments.of(df.filter(f"pmod(arrival_id, 3) = {bucket}"), DISTANCE_FARE_COLUMNS)
        for bucket in range(3)
    ]
    pooled = Moments.pool(partials)
    expected = Moments.of(df, DISTANCE_FARE_COLUMNS)
    for name in ("count", "mean", "low", "high", "products"):
        np.testing.assert_allclose(getattr(pooled, name), getattr(expected, name))


def test_predictions_are_not_clamped_and_do_not_require_fare(spark):
    scored_df = score_rides(
        table(spark, FARE_SCHEMA, [(-4, 1), (2, None), (None, 3)]), OLD
    )
    assert_rows(scored_df, [(-4, 1, -5, 6), (2, None, 7, None), (None, 3, None, None)])


def test_assemble_features_fails_on_missing_values_unless_skipped(spark):
    rides_df = table(spark, FARE_SCHEMA, [(1, 5), (None, 7), (math.nan, 9)])
    assert (
        assemble_features(rides_df, FARE_SPEC.features, on_invalid="skip").count() == 1
    )
    with pytest.raises(Exception, match="handleInvalid"):
        assemble_features(rides_df, FARE_SPEC.features).collect()


def test_saved_model_is_reused_unless_refit_is_requested(spark, tmp_path):
    path = f"{tmp_path}/models"
    assert fit_if_absent(spark, path, FARE_SPEC, lambda: OLD) == OLD
    assert (
        fit_if_absent(spark, path, FARE_SPEC, lambda: pytest.fail("Fitted again"))
        == OLD
    )
    assert fit_if_absent(spark, path, FARE_SPEC, lambda: NEW, refit=True) == NEW
    assert find_model(spark, path, TREND_SPEC) is None


def test_metadata_only_directory_is_treated_as_missing_model(spark, tmp_path):
    (tmp_path / "metadata").mkdir()
    (tmp_path / "metadata" / "part-00000").write_text("{}")
    assert fit_if_absent(spark, str(tmp_path), FARE_SPEC, lambda: NEW) == NEW


def test_newly_saved_model_supersedes_future_dated_model(spark, tmp_path):
    future_time = at("00:00:00").replace(year=2200)
    write_table(
        tmp_path / "earlier.parquet",
        "saved_models",
        [(7, "fare", future_time, "", 3.0, [2.0])],
    )
    assert load_model(spark, str(tmp_path), FARE_SPEC) == OLD
    save_model(spark, NEW, str(tmp_path))
    assert load_model(spark, str(tmp_path), FARE_SPEC) == NEW


@pytest.mark.parametrize("train", [train_fare_model, train_trend_model])
def test_training_without_valid_rows_fails_and_writes_nothing(spark, tmp_path, train):
    history_df = table(
        spark, "ride_history", [("t", "1", "2.5", "N/A", "2025-03-01 10:00:00")]
    )
    with pytest.raises(NoTrainingDataError):
        train(history_df, f"{tmp_path}/model", f"{tmp_path}/rejected")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("latest_fare, promoted", [(19, True), (9, False), (14, False)])
def test_challenger_is_promoted_only_if_strictly_better(
    spark, tmp_path, latest_fare, promoted
):
    path = f"{tmp_path}/models"
    save_model(spark, OLD, path)
    rides = [(1, 999, 1), (1, 13, 2), (2, 16, 8), (3, latest_fare, 9)]
    rows = [(km, fare, at("12:00:00", day)) for km, fare, day in rides]
    report = refresh_fare_model(
        table(spark, f"{FARE_SCHEMA}, received_at timestamp", rows), path
    ).first()
    assert (report.train_rides, report.promoted) == (2, promoted)
    assert terms(load_model(spark, path, FARE_SPEC)) == pytest.approx(
        [10, 3] if promoted else [3, 2]
    )
