"""The command line. Each command is a function below, and its docstring is its help text."""

from __future__ import annotations

import datetime
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ridemeter.catalog import get_job_description, discover_table_jobs
from ridemeter.models.fare import FARE_SPEC
from ridemeter.models.registry import as_mllib_model, load_model
from ridemeter.models.robust import MAX_REFITS
from ridemeter.models.trend import TREND_SPEC
from ridemeter.operators.projections import filter_not_null, type_history
from ridemeter.plans import backfills
from ridemeter.plans.csv_exports import ExportArchive
from ridemeter.plans.deliveries import count_from_sketches, store_daily_sketches
from ridemeter.plans.drivers import publish_driver_models
from ridemeter.plans.fare_models import train_huber_line, train_trimmed_line
from ridemeter.plans.history_upkeep import TripHistory, profile_history
from ridemeter.plans.training import (
    refresh_fare_model,
    retrain_models,
    train_fare_model,
    train_trend_model,
)
from ridemeter.session import build_session
from ridemeter.sources.feed import DEFAULT_HOST, DEFAULT_PORT, json_lines_feed
from ridemeter.sources.history import open_history
from ridemeter.sources.stored_table import StoredTable
from ridemeter.sources.tables import DISTANCE_FARE_COLUMNS, RideTables, open_events
from ridemeter.streaming.scoring import JobSettings, start_fare_job, start_trend_job
from ridemeter.streaming.services import SERVICES, start_service
from ridemeter.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger

# The locations that commands take, each as a required option of this name.
PATH_OPTIONS = {
    "history": "ride history: CSV files with a header, or a *.parquet table of text columns",
    "events": "archived rides, as a Parquet table",
    "model": "where models are saved",
    "output": "where the result is written",
    "rejected": "where the history rows that cannot be trained on are written",
    "exports": "a folder of CSV files, each with its own header",
    "tables": "a folder of ride tables, such as ride_history.parquet",
    "table": "a table that another command wrote, such as the folder `table` in a stream's output",
}
MODELS = {spec.name: spec for spec in (FARE_SPEC, TREND_SPEC)}
ROBUST_TRAINERS = {"huber": train_huber_line, "trimmed": train_trimmed_line}


def list_jobs(_: Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in sorted(discover_table_jobs().items()):
        print(f"{name}: {get_job_description(job)}")


def run(options: Namespace) -> None:
    """Run a job over a folder of ride tables, and show its result or write it as Parquet."""
    result = discover_table_jobs()[options.job](build_session(), options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def score(options: Namespace) -> None:
    """Score a feed with the fare or trend model, which is trained first unless one is saved."""
    settings = JobSettings(
        options.history,
        options.feed,
        options.model,
        options.output,
        strict=options.strict,
        refit=options.refit,
        multi_line=options.multi_line,
        batch_bytes=options.batch_bytes,
        trigger=_get_trigger(options),
        printed=options.print,
    )
    start = {"fare": start_fare_job, "trend": start_trend_job}[options.kind]
    start(build_session(), settings).awaitTermination()


def follow(options: Namespace) -> None:
    """Run one of the other streaming jobs on the files that arrive in a folder of ride tables."""
    tables = RideTables(build_session(), options.tables, options.batch_bytes)
    model_path = options.model or tables.path("saved_models")
    start_service(
        options.service, tables, model_path, options.output, _get_trigger(options)
    ).awaitTermination()


def train(options: Namespace) -> None:
    """Train the fare or trend model on the history and save it."""
    train_model = {"fare": train_fare_model, "trend": train_trend_model}[options.kind]
    train_model(
        _load_history(build_session(), options), options.model, options.rejected
    ).show(truncate=False)


def train_robust(options: Namespace) -> None:
    """Train a fare model that refunds and overcharges cannot drag, and save it for the live jobs."""
    rides = filter_not_null(
        type_history(_load_history(build_session(), options)), *DISTANCE_FARE_COLUMNS
    )
    ROBUST_TRAINERS[options.method](rides, options.model).show(
        MAX_REFITS, truncate=False
    )


def export_model(options: Namespace) -> None:
    """Write the saved fare or trend model to a new folder that MLlib's LinearRegressionModel loads."""
    spark = build_session()
    as_mllib_model(spark, load_model(spark, options.model, MODELS[options.kind])).save(
        options.output
    )


def retrain(options: Namespace) -> None:
    """Write the history and a recorded feed as the next training CSV, and retrain both models on it."""
    tables = RideTables(build_session(), options.tables)
    retrain_models(
        tables.raw("ride_history"),
        tables.raw("ride_feed"),
        options.model,
        options.output,
    ).show()


def refresh(options: Namespace) -> None:
    """Replace the saved fare model if one fitted on the past week does better on the latest day."""
    rides = open_events(build_session(), options.events, "distance_km", "fare_amount")
    refresh_fare_model(rides, options.model).show(truncate=False)


def rescore_rides(options: Namespace) -> None:
    """Score archived rides with the saved fare model into a table laid out by date."""
    spark = build_session()
    rides = open_events(spark, options.events, "distance_km")
    backfills.backfill_fares(
        rides, load_model(spark, options.model, FARE_SPEC), options.output, options.date
    )


def rebuild_trend(options: Namespace) -> None:
    """Rebuild the whole sliding trend of archived rides with the saved trend model."""
    spark = build_session()
    rides = open_events(spark, options.events, "event_time")
    backfills.backfill_trend(
        rides, load_model(spark, options.model, TREND_SPEC), options.output
    )


def repair_trend(options: Namespace) -> None:
    """Merge the late ones among archived rides into a trend table, which starts out with the others."""
    spark = build_session()
    rides = open_events(spark, options.events, "event_time")
    if not StoredTable(spark, options.output).exists():
        backfills.publish_on_time_trend(rides, options.output)
    backfills.repair_trend(rides, options.output).groupBy("merge_action").count().show()


def roll_up(options: Namespace) -> None:
    """Replace a table of the archived rides' fares per 5 minutes, hour and day."""
    backfills.roll_up_fares(
        open_events(build_session(), options.events, "event_time"), options.output
    )


def fit_drivers(options: Namespace) -> None:
    """Replace a table of one fare line per driver, fitted on archived rides."""
    publish_driver_models(
        open_events(
            build_session(), options.events, "driver_id", *DISTANCE_FARE_COLUMNS
        ),
        options.output,
    )


def count_trips(options: Namespace) -> None:
    """Add whole days of archived rides to a table of summaries, and show the latest periods' counts."""
    spark = build_session()
    store_daily_sketches(open_events(spark, options.events), options.output)
    count_from_sketches(spark, options.output).orderBy(
        "period_start", ascending=False
    ).show()


def compact(options: Namespace) -> None:
    """Merge the many small files that a stream has added to a table. Stop the stream first."""
    table = StoredTable(build_session(), options.table)
    table.replace(table.read())


def check(options: Namespace) -> None:
    """Count the missing, unreadable and implausible values in each column of the history."""
    profile_history(_load_history(build_session(), options)).show(truncate=False)


def load_exports(options: Namespace) -> None:
    """Add the CSV exports that are not loaded yet to a typed table, quarantining their bad lines."""
    archive = ExportArchive(build_session(), options.output)
    archive.load_folder(options.exports)
    archive.lines().groupBy("status").count().show()


def merge_trips(options: Namespace) -> None:
    """Upsert archived rides into a table of trips, which starts out as the history."""
    spark = build_session()
    trips = TripHistory(spark, options.output)
    if not trips.exists():
        trips.load(type_history(_load_history(spark, options)))
    trips.merge(open_events(spark, options.events))


def export_feed(options: Namespace) -> None:
    """Write archived rides as a folder of JSON lines that `score` can replay."""
    json_lines_feed(open_events(build_session(), options.events), options.output)


def _load_history(spark: SparkSession, options: Namespace) -> DataFrame:
    return open_history(spark, options.history, options.multi_line)


def _get_trigger(options: Namespace) -> Trigger:
    return AVAILABLE_NOW_TRIGGER if options.once else {"processingTime": options.every}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ridemeter", description="Fare analytics on tables and streams of rides."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable[[Namespace], None], *locations: str) -> ArgumentParser:
        summary = inspect.getdoc(action)
        added = commands.add_parser(
            action.__name__.replace("_", "-"), help=summary, description=summary
        )
        added.set_defaults(action=action)
        for name in locations:
            added.add_argument(f"--{name}", required=True, help=PATH_OPTIONS[name])
        if "history" in locations:
            added.add_argument(
                "--multi-line",
                action="store_true",
                help="CSV fields may hold line breaks",
            )
        return added

    scoring = command(score, "history", "model")
    scoring.add_argument("kind", choices=list(MODELS))
    scoring.add_argument(
        "--feed",
        default=f"tcp://{DEFAULT_HOST}:{DEFAULT_PORT}",
        help="tcp://host:port, a folder of JSON lines or a recorded *.parquet feed (default: %(default)s)",
    )
    scoring.add_argument(
        "--output", help="the job's folder, from which it resumes; without it, print"
    )
    scoring.add_argument(
        "--strict", action="store_true", help="stop at the first unusable row"
    )
    scoring.add_argument(
        "--refit", action="store_true", help="train even if a model is saved"
    )
    scoring.add_argument(
        "--print",
        action="store_true",
        help="print results and keep a transcript in --output",
    )

    following = command(follow, "tables", "output")
    following.add_argument("service", choices=list(SERVICES))
    following.add_argument(
        "--model", help="where models are saved (default: the tables' saved_models)"
    )

    for streaming in (scoring, following):
        pace = streaming.add_mutually_exclusive_group()
        pace.add_argument(
            "--once", action="store_true", help="process what is waiting, then stop"
        )
        pace.add_argument(
            "--every",
            default="0 seconds",
            help="time between batches, such as '1 minute'",
        )
        streaming.add_argument(
            "--batch-bytes",
            type=int,
            help="read a backlog in batches of this size; windows close in between",
        )

    command(train, "history", "model", "rejected").add_argument(
        "kind", choices=list(MODELS)
    )
    command(train_robust, "history", "model").add_argument(
        "method", choices=list(ROBUST_TRAINERS)
    )
    command(export_model, "model", "output").add_argument("kind", choices=list(MODELS))
    command(refresh, "events", "model")
    command(rescore_rides, "events", "model", "output").add_argument(
        "--date",
        action="append",
        type=datetime.date.fromisoformat,
        help="replace only this date; repeatable",
    )
    command(rebuild_trend, "events", "model", "output")
    for action in (repair_trend, roll_up, fit_drivers, count_trips):
        command(action, "events", "output")
    command(retrain, "tables", "model", "output")
    command(compact, "table")
    command(check, "history")
    command(load_exports, "exports", "output")
    command(merge_trips, "history", "events", "output")
    command(export_feed, "events", "output")

    command(list_jobs)
    running = command(run, "tables")
    running.add_argument(
        "job",
        choices=sorted(discover_table_jobs()),
        metavar="JOB",
        help="a name from `list-jobs`",
    )
    running.add_argument("--output", help="a new folder for the whole result")
    running.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --output"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    options.action(options)
