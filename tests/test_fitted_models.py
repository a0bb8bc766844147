"""Tests for models with no SQL equivalent, using brute-force references on rides read by DuckDB."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from ridemeter.catalog import discover_table_jobs
from ridemeter.functions.clock import DAY, add_seconds
from ridemeter.models.fare import FARE_SPEC
from ridemeter.models.registry import load_model
from ridemeter.plans import fare_models
from ridemeter.plans.drivers import driver_and_hour_effects
from ridemeter.plans.suspicion import rank_suspicious_rides, ride_anomaly_ranking
from ridemeter.plans.validation import fare_model_bootstrap, fare_model_cross_validation
from ridemeter.sources.tables import (
    DISTANCE_FARE_COLUMNS,
    DISTANCE_FARE_TIME_COLUMNS,
    RideTables,
)
from tests.comparing import (
    assert_rows,
    assert_same_rows,
    to_pandas,
    read_non_null_rides,
)
from tests.made_up import at, table, make_tariff_rows, write_tables

FARE_SCHEMA = "distance_km double, fare_amount double"


def get_distances_and_fares(rides):
    return rides.distance_km.to_numpy(), rides.fare_amount.to_numpy()


def get_epoch_days(rides):
    return (rides.event_time - pd.Timestamp(0)).dt.days


def test_cross_validation_matches_per_fold_refit(spark, data_dir):
    rides = read_non_null_rides(data_dir, "history", *DISTANCE_FARE_TIME_COLUMNS)
    (km, fare), fold, hour = (
        get_distances_and_fares(rides),
        get_epoch_days(rides) % 5,
        rides.event_time.dt.hour,
    )

    def cross_validate(degree, by_hour=False):
        residuals = np.zeros(len(rides))
        for test_fold, test_hour in set(zip(fold, hour)):
            test = (fold == test_fold) & (hour == test_hour)
            other_folds = fold != test_fold
            train = other_folds & (hour == test_hour) if by_hour else other_folds
            train = train if len(set(km[train])) > degree else other_folds
            residuals[test] = fare[test] - np.polyval(
                np.polyfit(km[train], fare[train], degree), km[test]
            )
        return np.sqrt(np.mean(residuals**2)), np.mean(np.abs(residuals))

    scores = {
        "constant": cross_validate(0),
        "line": cross_validate(1),
        "quadratic": cross_validate(2),
        "hourly_lines": cross_validate(1, True),
    }
    expected = [
        (name, len(rides), *score, score == min(scores.values()))
        for name, score in scores.items()
    ]
    assert_rows(fare_model_cross_validation(spark, data_dir), expected)


def fit_huber_irls(km, fare):
    coefficients = np.array([0.0, np.median(fare)])
    sigma = 1.0
    for _ in range(500):
        abs_residuals = np.abs(fare - np.polyval(coefficients, km))
        sigma = np.sqrt(np.mean(np.minimum(abs_residuals, 1.35 * sigma) ** 2))
        coefficients = np.polyfit(
            km, fare, 1, w=np.maximum(abs_residuals, 1.35 * sigma) ** -0.5
        )
    return coefficients[1], coefficients[0], sigma, len(km)


def test_huber_regression_matches_irls_reference(spark, data_dir):
    expected = fit_huber_irls(
        *get_distances_and_fares(
            read_non_null_rides(data_dir, "history", *DISTANCE_FARE_COLUMNS)
        )
    )
    assert tuple(
        fare_models.fare_huber_model(spark, data_dir).first()
    ) == pytest.approx(expected, rel=0.002)


@pytest.mark.parametrize("overcharge", [1e3, 1e9])
def test_huber_regression_is_robust_to_outlier_magnitude(spark, tmp_path, overcharge):
    km = np.arange(40.0)
    fare = 3 + 2 * km + np.sin(km)
    rides = table(spark, FARE_SCHEMA, [*zip(km, fare), (5, overcharge)])
    fitted = fare_models.train_huber_line(rides, str(tmp_path)).first()
    assert tuple(fitted) == pytest.approx(
        fit_huber_irls(np.append(km, 5), np.append(fare, 500)), rel=0.002
    )
    assert load_model(spark, str(tmp_path), FARE_SPEC).slope == fitted.slope


def test_trimmed_refit_matches_row_level_reference(spark, data_dir):
    km, fare = get_distances_and_fares(
        read_non_null_rides(data_dir, "history", *DISTANCE_FARE_COLUMNS)
    )
    expected = []
    while not expected or expected[-1][-1]:
        slope, intercept = np.polyfit(km, fare, 1)
        abs_residuals = np.abs(fare - intercept - slope * km)
        rmse = np.sqrt(np.mean(abs_residuals**2))
        is_inlier = abs_residuals <= max(3 * rmse, 0.01)
        expected.append(
            (
                len(expected) + 1,
                len(km),
                intercept,
                slope,
                rmse,
                len(km) - is_inlier.sum(),
            )
        )
        km, fare = km[is_inlier], fare[is_inlier]
    assert_rows(fare_models.fare_trimmed_refit(spark, data_dir), expected)


def quantile_loss(residuals, quantile):
    return np.mean(np.maximum(quantile * residuals, (quantile - 1) * residuals))


def assert_near_minimum_loss(fits, km, fare):
    assert [fit.fare_percentile for fit in fits] == [10, 50, 90]
    for fit in fits:
        quantile = fit.fare_percentile / 100
        residuals_by_slope = (fare - slope * km for slope in np.linspace(0, 5, 1001))
        min_loss = min(
            quantile_loss(r - np.quantile(r, quantile, method="inverted_cdf"), quantile)
            for r in residuals_by_slope
        )
        assert fit.mean_loss == pytest.approx(
            quantile_loss(fare - fit.intercept - fit.slope * km, quantile)
        )
        assert fit.mean_loss <= 1.005 * min_loss + 1e-9
        assert fit.rides == len(km)


def test_quantile_regression_matches_slope_grid_search(spark, data_dir):
    fits = fare_models.fare_quantile_lines(spark, data_dir).collect()
    assert_near_minimum_loss(
        fits,
        *get_distances_and_fares(
            read_non_null_rides(data_dir, "history", *DISTANCE_FARE_COLUMNS)
        ),
    )


@pytest.mark.parametrize(
    "fares", [[5, 7], [5, 7, 9, 11], [5, 7, 900, 11, 13, 15], [8, 8, 8]]
)
def test_quantile_regression_on_small_inputs(spark, fares):
    km = np.arange(len(fares), dtype=float)
    fits = fare_models.fit_quantile_regressions(
        table(spark, FARE_SCHEMA, zip(km, fares))
    ).collect()
    assert_near_minimum_loss(fits, km, np.array(fares))


def test_hourly_rates_match_coordinate_descent(spark, data_dir):
    rides = read_non_null_rides(data_dir, "history", *DISTANCE_FARE_TIME_COLUMNS)
    km, fare = get_distances_and_fares(rides)
    features = np.column_stack(
        [km, *[km * (rides.event_time.dt.hour == hour) for hour in range(24)]]
    )
    feature_std = features.std(axis=0)
    l2_penalty = 0.1 / fare.std()

    def objective(intercept, coefficients):
        weights = coefficients * feature_std
        residuals = fare - intercept - features @ coefficients
        return (
            np.mean(residuals**2) / 2
            + 0.1 * np.abs(weights).sum()
            + l2_penalty * weights @ weights / 2
        )

    standardized = (features - features.mean(axis=0)) / feature_std
    gram = standardized.T @ standardized / len(km)
    target_cov = standardized.T @ fare / len(km)
    beta = np.zeros(25)
    for j in list(range(25)) * 3000:
        unpenalized = target_cov[j] - gram[j] @ beta + beta[j]
        beta[j] = (
            np.sign(unpenalized) * max(abs(unpenalized) - 0.1, 0) / (1 + l2_penalty)
        )
    min_loss = objective(
        np.mean(fare - features @ (beta / feature_std)), beta / feature_std
    )

    terms = dict(fare_models.fare_hourly_rate_model(spark, data_dir).collect())
    assert list(terms) == [
        "intercept",
        "distance_km",
        *[f"km_hour_{hour:02}" for hour in range(24)],
    ]
    assert objective(
        terms.pop("intercept"), np.array(list(terms.values()))
    ) == pytest.approx(min_loss, rel=1e-4)


def test_driver_effects_solve_joint_normal_equations(spark, data_dir, either_route):
    rides = read_non_null_rides(
        data_dir, "scored_events", "driver_id", *DISTANCE_FARE_TIME_COLUMNS
    )
    hour = rides.event_time.dt.floor("h")
    by_driver = rides.groupby("driver_id").residual
    by_hour = rides.groupby(hour).residual
    ride_counts = pd.crosstab(rides.driver_id, hour).to_numpy()
    normal_matrix = np.block(
        [
            [np.diag(by_driver.size() + 10), ride_counts],
            [ride_counts.T, np.diag(by_hour.size())],
        ]
    )
    effects = np.linalg.solve(
        normal_matrix, np.concatenate([by_driver.sum(), by_hour.sum()])
    )[: len(by_driver)]

    actual = to_pandas(driver_and_hour_effects(spark, data_dir)).sort_values(
        "driver_id"
    )
    assert list(zip(actual.driver_id, actual.rides)) == list(by_driver.size().items())
    np.testing.assert_allclose(actual.mean_residual, by_driver.mean(), atol=1e-8)
    np.testing.assert_allclose(actual.driver_effect, effects, atol=0.005)


def test_price_curve_outperforms_linear_baseline_on_holdout(spark, table_folders):
    rides = read_non_null_rides(
        table_folders["sample"], "events", *DISTANCE_FARE_TIME_COLUMNS
    ).sort_values("arrival_id")
    is_holdout = get_epoch_days(rides) % 5 == 0
    scored = to_pandas(
        fare_models.fare_nonlinear_model(spark, table_folders["sample"])
    ).sort_values("arrival_id")
    assert list(scored.arrival_id) == list(rides.arrival_id[is_holdout])
    linear_fit = np.polyfit(*get_distances_and_fares(rides[~is_holdout]), 1)
    np.testing.assert_allclose(
        scored.line_fare, np.polyval(linear_fit, rides.distance_km[is_holdout])
    )
    mae = (
        scored[["line_fare", "predicted_fare"]]
        .sub(scored.fare_amount, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_fare < 0.9 * mae.line_fare


@pytest.mark.parametrize("weeks", [1, 2, 3, 4])
def test_price_curve_outperforms_linear_baseline_on_other_splits(
    spark, table_folders, tmp_path, weeks
):
    rides = RideTables(spark, table_folders["sample"]).events(
        *DISTANCE_FARE_TIME_COLUMNS
    )
    shifted_rides = rides.withColumn(
        "event_time", add_seconds("event_time", weeks * 7 * DAY)
    )
    scored = to_pandas(
        fare_models.train_and_evaluate_price_curve(shifted_rides, str(tmp_path))
    )
    mae = (
        scored[["line_fare", "predicted_fare"]]
        .sub(scored.fare_amount, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_fare < 0.9 * mae.line_fare


def test_price_curve_recovers_known_tariff(spark, tmp_path):
    scored = to_pandas(
        fare_models.fare_nonlinear_model(
            spark, write_tables(tmp_path, **make_tariff_rows())
        )
    )
    paid_rides = scored[scored.fare_amount > 0]
    assert len(paid_rides) > 50
    np.testing.assert_allclose(
        paid_rides.predicted_fare, paid_rides.fare_amount, rtol=0.05
    )


def test_holdout_fares_do_not_leak_into_predictions(spark, table_folders, tmp_path):
    rides = RideTables(spark, table_folders["awkward"]).events(
        *DISTANCE_FARE_TIME_COLUMNS
    )
    perturbed_fare = expr(
        "if(pmod(floor(unix_seconds(event_time) / 86400), 5) = 0, 999, fare_amount)"
    )
    before = fare_models.train_and_evaluate_price_curve(rides, f"{tmp_path}/before")
    after = fare_models.train_and_evaluate_price_curve(
        rides.withColumn("fare_amount", perturbed_fare), f"{tmp_path}/after"
    )
    assert np.isfinite(to_pandas(before).predicted_fare).all() and not before.isEmpty()
    assert_same_rows(after.drop("fare_amount"), before.drop("fare_amount"))


def assert_good_segments(segments, rides):
    rides = rides.merge(to_pandas(segments), how="outer").sort_values(
        ["distance_km", "arrival_id"]
    )
    points = rides[list(DISTANCE_FARE_COLUMNS)].to_numpy()
    scale = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf)
    centroids = np.unique(rides[["centre_km", "centre_fare"]].to_numpy(), axis=0)
    labels = rides.segment.to_numpy() - 1
    assert len(centroids) == min(5, len(np.unique(points, axis=0)))
    assert (centroids[labels] == rides[["centre_km", "centre_fare"]].to_numpy()).all()

    sq_distances = (((points[:, None] - centroids) / scale) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        sq_distances[np.arange(len(points)), labels], sq_distances.min(axis=1)
    )
    for label, centroid in enumerate(centroids):
        assert (
            np.linalg.norm((points[labels == label].mean(axis=0) - centroid) / scale)
            <= 0.05
        )
    quintiles = np.array_split(points / scale, min(5, len(points)))
    assert (
        sq_distances.min(axis=1).sum()
        <= sum(group.var(axis=0).sum() * len(group) for group in quintiles) + 1e-9
    )


def test_segments_converge_and_are_no_worse_than_quintiles(spark, data_dir):
    assert_good_segments(
        fare_models.ride_segments(spark, data_dir),
        read_non_null_rides(data_dir, "events", *DISTANCE_FARE_COLUMNS),
    )


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 7)] * 3,
        [(1, 5), (2, 7), (2, 7), (9, 0)],
        [(4, fare) for fare in [1, 2, 3, 50, 51, 52, 80, 81, 200, 201]],
        [(3, 9)] * 50 + [(3, 9 + cents / 100) for cents in range(1, 5)] + [(900, 2000)],
    ],
    ids=["one point", "three points", "constant distance", "crowd and outlier"],
)
def test_segmentation_on_small_inputs(spark, points):
    rides = table(
        spark,
        f"arrival_id bigint, {FARE_SCHEMA}",
        [(arrival_id, *point) for arrival_id, point in enumerate(points)],
    )
    assert_good_segments(fare_models.segment_rides(rides), to_pandas(rides))


def test_bootstrap_standard_errors_approximate_sandwich_estimator(spark, data_dir):
    km, fare = get_distances_and_fares(
        read_non_null_rides(data_dir, "history", *DISTANCE_FARE_COLUMNS)
    )
    design = np.column_stack([np.ones(len(km)), km])
    pseudoinverse = np.linalg.pinv(design)
    estimates = pseudoinverse @ fare
    actual = to_pandas(fare_model_bootstrap(spark, data_dir))
    assert list(zip(actual.term, actual.rides)) == [
        ("intercept", len(km)),
        ("slope", len(km)),
    ]
    np.testing.assert_allclose(actual.estimate, estimates)
    np.testing.assert_allclose(
        actual.std_error,
        np.sqrt(pseudoinverse**2 @ (fare - design @ estimates) ** 2),
        rtol=0.2,
    )


def test_ranks_all_priced_rides_by_anomaly_score(spark, data_dir, either_route):
    ranked = to_pandas(ride_anomaly_ranking(spark, data_dir)).sort_values(
        "anomaly_rank"
    )
    assert sorted(ranked.arrival_id) == sorted(
        read_non_null_rides(data_dir, "events", *DISTANCE_FARE_COLUMNS).arrival_id
    )
    assert list(ranked.anomaly_rank) == list(range(1, len(ranked) + 1))
    assert (
        ranked.anomaly_score.is_monotonic_decreasing
        and np.isfinite(ranked.anomaly_score).all()
    )


def ride(driver, km, fare_multiplier, time_of_day="11:00:00"):
    return ("t", driver, km, (4 + 2 * km) * fare_multiplier, at(time_of_day))


def get_top_anomalies(spark, anomalies):
    """Inject N anomalies among normal rides from five drivers, one consistently expensive, and return the top N."""
    normal_rides = [
        ride(driver, 4 + i % 7, 1.5 if driver == 0 else 1, f"{10 + i % 3}:00:00")
        for driver in range(5)
        for i in range(300)
    ]
    events = [
        (i, at("23:30:00"), *fields)
        for i, fields in enumerate([*anomalies, *normal_rides])
    ]
    rides = table(spark, "ride_events", events)
    return rank_suspicious_rides(rides, history=rides.limit(0)).where(
        col("anomaly_rank") <= len(anomalies)
    )


def test_injected_anomalies_outrank_consistently_expensive_driver(spark):
    anomalies = {
        "overcharged": ride(1, 6, 1.5),
        "undercharged": ride(2, 6, -1),
        "unusual_distance": ride(3, 300, 0.04),
        "unusual_time": ride(4, 6, 1, "23:00:00"),
    }
    assert_rows(
        get_top_anomalies(spark, anomalies.values()).select(
            "arrival_id", "main_reason"
        ),
        enumerate(anomalies),
    )


def test_larger_refund_outranks_smaller_refund(spark):
    top_anomalies = get_top_anomalies(spark, [ride(1, 6, -1), ride(1, 6, -5)])
    assert_rows(top_anomalies.select("anomaly_rank", "arrival_id"), [(1, 1), (2, 0)])


def test_quantile_regression_raises_when_optimality_is_unproven(
    spark, table_folders, monkeypatch
):
    monkeypatch.setattr("ridemeter.models.quantile_lines.RESOLUTIONS", (1,))
    with pytest.raises(ArithmeticError, match="proven"):
        discover_table_jobs()["fare_quantile_lines"](spark, table_folders["awkward"])


def test_effects_solver_raises_when_stalled(spark, table_folders, monkeypatch):
    monkeypatch.setattr("ridemeter.models.effects.MAX_STALLED_STEPS", -1)
    with pytest.raises(ArithmeticError, match="stalled"):
        discover_table_jobs()["driver_and_hour_effects"](
            spark, table_folders["awkward"]
        )


def test_large_overcharge_outranks_refund(spark):
    top_anomalies = get_top_anomalies(spark, [ride(1, 6, -1), ride(2, 6, 6)])
    assert_rows(
        top_anomalies.select("anomaly_rank", "main_reason"),
        [(1, "overcharged"), (2, "undercharged")],
    )
