"""Tests for the physical plan properties that determine job performance at scale."""

import re
from datetime import date

import pytest

from ridemeter.functions.clock import is_on_dates
from ridemeter.models.fare import FARE_SPEC
from ridemeter.models.linear import LinearModel
from ridemeter.models.trend import TREND_SPEC
from ridemeter.plans.anomalies import top_deviations
from ridemeter.sources.tables import (
    DISTANCE_FARE_COLUMNS,
    DISTANCE_FARE_TIME_COLUMNS,
    RideTables,
)
from ridemeter.streaming.scoring import score_fares, score_trend

FARE_MODEL = LinearModel(FARE_SPEC, 4.0, (2.0,))


@pytest.fixture
def tables(spark, table_folders):
    return RideTables(spark, table_folders["sample"])


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_fare_scoring_parses_once_without_shuffle_or_python_udfs(tables, plan_of):
    plan = plan_of(
        score_fares(tables.raw("ride_feed"), FARE_MODEL).filter(
            "section = 'rides' AND deviation > 9"
        )
    )
    assert not [
        operator
        for operator in steps(plan)
        if re.search("Exchange|Python|Arrow", operator)
    ]
    assert plan.count('{"rides":[') == 1


def test_windows_are_partially_aggregated_before_single_shuffle(tables, plan_of):
    operators = steps(
        plan_of(
            score_trend(
                tables.raw("ride_feed"), LinearModel(TREND_SPEC, 20.0, (0.5, 0.1))
            )
        )
    )
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_training_scan_prunes_unused_columns(tables, plan_of):
    plan = plan_of(
        tables.history(*DISTANCE_FARE_COLUMNS).select(*DISTANCE_FARE_COLUMNS)
    )
    assert "ReadSchema: struct<distance_km:string,fare_amount:string>" in plan


def test_required_value_and_date_filters_are_pushed_down(tables, plan_of):
    plan = plan_of(
        tables.events("fare_amount").filter(
            is_on_dates("event_time", [date(2025, 3, 9)])
        )
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert "LessThan(fare_amount,Infinity)" in pushed_filters
    assert "GreaterThanOrEqual(event_time" in pushed_filters


def test_top_deviations_applies_window_group_limit_before_shuffle(tables, plan_of):
    operators = steps(
        plan_of(top_deviations(tables.events(*DISTANCE_FARE_TIME_COLUMNS), FARE_MODEL))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
