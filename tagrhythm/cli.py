"""Find the building sensors that follow the calendar, and rate the risk of each of their time slots."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tagrhythm.config import DEFAULTS, THRESHOLD_SCOPES, Settings
from tagrhythm.operators.curves import DAILY, preview_curves
from tagrhythm.operators.jobs import as_of_trigger, job_windows
from tagrhythm.operators.spikes import SPIKE_THRESHOLD_FACTOR, HALF_WINDOW
from tagrhythm.plans import archive as archiving
from tagrhythm.plans import cleaning, diagnostics, ingestion, monitoring, publishing
from tagrhythm.plans.analysis import Analysis
from tagrhythm.plans.preparation import Preparation
from tagrhythm.queries import all_queries
from tagrhythm.queries.common import analysed_catalog, analysed_readings
from tagrhythm.schemas import INPUT_SCHEMAS
from tagrhythm.session import build_session
from tagrhythm.sources.database import read_catalog
from tagrhythm.sources.inputs import Inputs, create_jobs_df, read_inputs, read_table
from tagrhythm.sources.stores import Store
from tagrhythm.streaming import feed
from tagrhythm.streaming.analysis import LowLoadMask, ModelRefresh, RiskAlerts

STREAMS = {
    "ingest_payloads": feed.PayloadIngest,
    "latest_readings": feed.LatestReadings,
    "quarter_hour_means": feed.QuarterHourMeans,
    "weekly_profile": feed.WeeklyProfile,
    "reporting_sessions": feed.ReportingSessions,
    "model_refresh": ModelRefresh,
    "low_load_mask": LowLoadMask,
    "risk_alerts": RiskAlerts,
}


def _build_settings(
    args: argparse.Namespace, defaults: Settings = DEFAULTS
) -> Settings:
    given = {field.name: getattr(args, field.name, None) for field in fields(Settings)}
    return replace(
        defaults, **{name: value for name, value in given.items() if value is not None}
    )


def _create_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.store, n_buckets=args.buckets)


def _load_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    given = {}
    if args.jobs:
        given["curve_jobs"] = spark.read.schema(INPUT_SCHEMAS["curve_jobs"]).parquet(
            args.jobs
        )
    if args.job:
        given["curve_jobs"] = create_jobs_df(spark, args.job)
    if args.database:
        database = json.loads(args.database.read_text(encoding="utf-8"))
        given |= read_catalog(spark, database["connection"], database.get("tables"))
    if args.fetched:
        given["readings"] = ingestion.as_readings(
            _create_store(spark, args).fetched_readings.read()
        )
    return read_inputs(spark, args.data, **given)


def _trigger_date_override(args: argparse.Namespace) -> dict[str, datetime.date]:
    return {"TriggerTime": args.trigger_date} if args.trigger_date else {}


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the jobs and store their regular tags and their daily and weekly curves."""
    inputs = _load_inputs(spark, args)
    store = _create_store(spark, args)
    settings = _build_settings(args)
    if args.only == "unfinished":
        publishing.publish_unfinished(inputs, store, settings)
    elif args.only == "late":
        publishing.publish_late(inputs, store, settings)
    elif args.as_of_trigger:
        publishing.publish(
            inputs,
            store,
            settings,
            as_of_trigger(job_windows(inputs.curve_jobs, settings.zone)),
        )
    else:
        publishing.publish(inputs, store, settings)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode the raw payloads into the store, and quarantine those that cannot be read."""
    store = _create_store(spark, args)
    decoded = ingestion.ingest(read_table(spark, args.data, "reading_payloads"), store)
    if args.merge:
        ingestion.merge_into_history(ingestion.as_readings(decoded), store)


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the readings by time and tag, and list what the archive then holds."""
    store = _create_store(spark, args)
    zone = _build_settings(args).zone
    archiving.archive(read_table(spark, args.data, "readings"), store, zone)
    _write_or_show(archiving.summarise_archive(store, zone), args.output)


def fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read some tags' time range from the archive."""
    _write_or_show(
        archiving.read_archived_readings(
            _create_store(spark, args), args.tag, args.from_s, args.to_s
        ),
        args.output,
    )


def despike(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the analysed tags' plausible readings, and quarantine and list their spikes."""
    store = _create_store(spark, args)
    cleaning.despike(
        analysed_readings(spark, args.data, DEFAULTS), store, args.reach, args.factor
    )
    _write_or_show(store.spikes.read().where("is_spike"), args.output)


def trace(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow each timestamp of one device from its readings to its risk index."""
    inputs = read_inputs(spark, args.data)
    _write_or_show(
        diagnostics.drill_down(inputs, args.device, args.tag, _build_settings(args)),
        args.output,
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """From the stored curves, write JSON documents and update the table of each building's newest curves."""
    store = _create_store(spark, args)
    publishing.export_documents(
        store.both_curves(**_trigger_date_override(args)), store
    )
    publishing.serve_newest(
        store.curves(DAILY).find(**_trigger_date_override(args)), store
    )


def preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of a building's stored curves."""
    curves = _create_store(spark, args).both_curves(
        BuildingId=args.building, **_trigger_date_override(args)
    )
    _write_or_show(
        preview_curves(curves).orderBy("Curve", "TriggerTime", "DeviceId", "Position"),
        args.output,
    )


def fit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and store the regular tags' models and thresholds, for scoring and alerting."""
    monitoring.save_models(
        Analysis(Preparation(_load_inputs(spark, args), _build_settings(args))),
        _create_store(spark, args),
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Judge the days after each trigger date by the stored models, without refitting."""
    inputs = _load_inputs(spark, args)
    store = _create_store(spark, args)
    _write_or_show(
        monitoring.score_following_days(
            inputs, store, _build_settings(args), args.days
        ),
        args.output,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries."""
    function = all_queries()[args.name]
    defaults = inspect.signature(function).parameters["settings"].default
    _write_or_show(
        function(spark, args.data, _build_settings(args, defaults)), args.output
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    kind = STREAMS[args.name]
    settings = _build_settings(args)
    needs = []
    if kind in (LowLoadMask, RiskAlerts) and not args.data:
        raise SystemExit(f"{args.name} needs --data, the folder of the input tables")
    if kind is LowLoadMask:
        needs.append(analysed_catalog(spark, args.data, settings))
    if kind is RiskAlerts:
        jobs = job_windows(read_table(spark, args.data, "curve_jobs"), settings.zone)
        needs.append(monitoring.models_in_force(jobs, _create_store(spark, args)))
    job = kind(spark, f"{args.store}/streams/{args.name}", *needs, settings)
    if args.history:
        job.replay(
            spark.read.schema(INPUT_SCHEMAS[job.source]).parquet(args.history),
            args.landing,
        )
    if args.every:
        job.follow(args.landing, processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(args.landing)
        _write_or_show(job.result(), args.output)


def job_entry(text: str) -> tuple[int, datetime.date, datetime.date]:
    building_id, start_date, trigger_date = text.split(":")
    return (
        int(building_id),
        datetime.date.fromisoformat(start_date),
        datetime.date.fromisoformat(trigger_date),
    )


def _build_parser() -> argparse.ArgumentParser:
    data, store, sources, rules, output, date = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    data.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, each as <name>.parquet",
    )
    store.add_argument("--store", required=True, help="folder of the stored results")
    store.add_argument(
        "--buckets",
        type=int,
        help="how many buckets a new store splits buildings and tags into",
    )
    output.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else 20 rows are printed",
    )
    date.add_argument(
        "--trigger-date", type=datetime.date.fromisoformat, help="only this date"
    )

    jobs = sources.add_mutually_exclusive_group()
    jobs.add_argument("--jobs", help="Parquet job list to use instead of curve_jobs")
    jobs.add_argument(
        "--job",
        action="append",
        type=job_entry,
        metavar="BUILDING:START:TRIGGER",
        help="repeatable",
    )
    sources.add_argument(
        "--database",
        type=Path,
        help="JSON file with the catalog's JDBC connection and tables",
    )
    sources.add_argument(
        "--fetched",
        action="store_true",
        help="use the store's ingested payloads as readings",
    )

    rules.add_argument(
        "--zone", help=f"time zone of dates and slots (default {DEFAULTS.zone})"
    )
    rules.add_argument(
        "--min-r2",
        type=float,
        help=f"training R² that makes a tag regular (default {DEFAULTS.min_r2})",
    )
    rules.add_argument(
        "--grid-s",
        type=int,
        help="round reading times down to a multiple of this many seconds",
    )
    rules.add_argument(
        "--threshold-scope",
        choices=THRESHOLD_SCOPES,
        help="whose thresholds band a tag",
    )
    rules.add_argument(
        "--end-inclusive",
        action="store_const",
        const=True,
        help="include the closing midnight",
    )

    parser = argparse.ArgumentParser(prog="tagrhythm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    scope = command(publish, data, store, sources, rules).add_mutually_exclusive_group()
    scope.add_argument(
        "--only",
        choices=["unfinished", "late"],
        help="resume a run, or redo jobs with late readings",
    )
    scope.add_argument(
        "--as-of-trigger",
        action="store_true",
        help="ignore readings received after the trigger",
    )
    command(ingest, data, store).add_argument(
        "--merge", action="store_true", help="also upsert into the history"
    )
    command(export, store, date)
    command(preview, store, date, output).add_argument(
        "--building", type=int, required=True
    )
    command(archive, data, store, rules, output)
    fetching = command(fetch, store, output)
    fetching.add_argument(
        "--tag", type=int, action="append", required=True, help="repeatable"
    )
    fetching.add_argument(
        "--from-s", type=int, required=True, help="first epoch second"
    )
    fetching.add_argument(
        "--to-s", type=int, required=True, help="epoch second after the last"
    )
    despiking = command(despike, data, store, output)
    despiking.add_argument(
        "--reach",
        type=int,
        default=HALF_WINDOW,
        help="neighbours to either side (default %(default)s)",
    )
    despiking.add_argument(
        "--factor",
        type=float,
        default=SPIKE_THRESHOLD_FACTOR,
        help="a spike, in spreads (default %(default)s)",
    )
    tracing = command(trace, data, rules, output)
    tracing.add_argument("--device", type=int, required=True)
    tracing.add_argument("--tag", type=int, help="only this tag of the device")
    command(fit, data, store, sources, rules)
    command(score, data, store, sources, rules, output).add_argument(
        "--days", type=int, default=7
    )
    command(query, data, rules, output).add_argument(
        "name", choices=all_queries(), metavar="name", help="%(choices)s"
    )

    streams = command(stream, store, rules, output)
    streams.add_argument("name", choices=STREAMS)
    streams.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    streams.add_argument(
        "--data", help="folder of the input tables, for low_load_mask and risk_alerts"
    )
    streams.add_argument(
        "--history", help="Parquet table to feed through a new job before anything else"
    )
    streams.add_argument(
        "--every", help='keep running with a batch this often, such as "1 minute"'
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and run its command."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    try:
        _build_settings(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tagrhythm").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
