"""Registry of the streaming services that run alongside the two live jobs, and their dependencies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridemeter.models.fare import FARE_SPEC, fit_fare_model
from ridemeter.models.linear import LinearModel
from ridemeter.models.registry import fit_if_absent, load_model
from ridemeter.models.trend import TREND_SPEC
from ridemeter.sources.tables import (
    DISTANCE_FARE_COLUMNS,
    DISTANCE_FARE_TIME_COLUMNS,
    FARE_TIME_COLUMNS,
    RideTables,
)
from ridemeter.streaming import (
    alert_lifecycle,
    alerts,
    drivers,
    feed_care,
    live_models,
    trends,
)
from ridemeter.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger


@dataclass(frozen=True)
class ServiceInputs:
    """Lazily loaded dependencies available to a service in addition to its input stream."""

    tables: RideTables
    model_path: str
    output: str

    def fare_model(self) -> LinearModel:
        return load_model(self.tables.spark, self.model_path, FARE_SPEC)

    def trend_model(self) -> LinearModel:
        return load_model(self.tables.spark, self.model_path, TREND_SPEC)

    def history(self) -> DataFrame:
        return self.tables.history()

    def shared_models(self) -> str:
        return self.model_path

    def own_models(self) -> str:
        """Return the path for this service's private models, which other jobs should not load."""
        return f"{self.output}/model"

    def candidate(self) -> LinearModel:
        """Return the candidate fare model, fitted on the first run so restarts evaluate the same model."""
        spark = self.tables.spark
        return fit_if_absent(
            spark, self.own_models(), FARE_SPEC, lambda: fit_fare_model(self.history())
        )


@dataclass(frozen=True)
class Service:
    """A ``start_*`` function and the providers (``needs``) of the arguments that follow its stream.

    Reads the raw feed by default. If ``events_with`` is set, reads archived rides and requires those columns.
    """

    start: Callable[..., StreamingQuery]
    needs: Sequence[Callable[[ServiceInputs], object]] = ()
    events_with: Sequence[str] | None = None


SERVICES = {
    "archive": Service(feed_care.start_feed_archive),
    "health": Service(feed_care.start_feed_health),
    "late-rides": Service(feed_care.start_late_rides),
    "unique-rides": Service(feed_care.start_unique_scoring, [ServiceInputs.fare_model]),
    "alerts": Service(alerts.start_fare_alerts, [ServiceInputs.fare_model]),
    "trend-alerts": Service(alerts.start_trend_alerts, [ServiceInputs.history]),
    "alert-log": Service(
        alert_lifecycle.start_alert_lifecycle,
        [ServiceInputs.fare_model],
        ["trip_id", *DISTANCE_FARE_COLUMNS],
    ),
    "surge-adjustment": Service(
        alerts.start_surge_adjustment,
        [ServiceInputs.fare_model],
        DISTANCE_FARE_TIME_COLUMNS,
    ),
    "live-trend": Service(trends.start_live_trend, [ServiceInputs.trend_model]),
    "median-trend": Service(trends.start_median_trend, events_with=FARE_TIME_COLUMNS),
    "active-drivers": Service(trends.start_active_drivers, events_with=["event_time"]),
    "next-window": Service(
        trends.start_next_window_forecast,
        [ServiceInputs.history, ServiceInputs.own_models],
        FARE_TIME_COLUMNS,
    ),
    "model-errors": Service(
        live_models.start_error_monitor,
        [ServiceInputs.fare_model],
        DISTANCE_FARE_TIME_COLUMNS,
    ),
    "model-swap": Service(
        live_models.start_model_swapping, [ServiceInputs.shared_models], ["distance_km"]
    ),
    "online-model": Service(
        live_models.start_online_training, [ServiceInputs.history], events_with=[]
    ),
    "shadow-model": Service(
        live_models.start_shadow_test,
        [ServiceInputs.fare_model, ServiceInputs.candidate],
        DISTANCE_FARE_TIME_COLUMNS,
    ),
    "driver-totals": Service(
        drivers.start_driver_totals, [ServiceInputs.fare_model], ["driver_id"]
    ),
    "driver-shifts": Service(
        drivers.start_driver_shifts,
        [ServiceInputs.fare_model],
        ["driver_id", "event_time"],
    ),
    "driver-escalations": Service(
        drivers.start_driver_escalations,
        [ServiceInputs.fare_model],
        ["driver_id", *DISTANCE_FARE_TIME_COLUMNS],
    ),
}


def start_service(
    name: str,
    tables: RideTables,
    model_path: str,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a service on the files arriving in ``tables``, resuming from any checkpoint in ``output``."""
    service = SERVICES[name]
    inputs = ServiceInputs(tables, model_path, output)
    if service.events_with is None:
        stream = tables.raw_stream("ride_feed")
    else:
        stream = tables.event_stream(*service.events_with)
    return service.start(
        stream,
        *[provider(inputs) for provider in service.needs],
        output=output,
        trigger=trigger,
    )
