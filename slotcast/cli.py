"""Road-demand forecasting on Spark."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotcast import queries
from slotcast.errors import DataCheckError
from slotcast.models.settings import FULL_BUDGET, Budget
from slotcast.operators.lags import REFERENCE_DAY
from slotcast.plans.forecast import SCHEMES, STAGES, run_forecast
from slotcast.plans.publishing import ForecastTable
from slotcast.queries.data import OUTPUT_DIR_CONFIG_KEY, stream
from slotcast.session import build_session
from slotcast.sources.folders import Folder
from slotcast.sources.inputs import FILE_FORMATS
from slotcast.sources.tables import read_table
from slotcast.sources.versions import VersionedTable
from slotcast.streaming.feed import ArchivingFeedIngest, DistrictHourly, FeedIngest
from slotcast.streaming.scores import (
    ArchivingErrorMonitor,
    ArchivingScoreBlend,
    ErrorMonitor,
    ScoreBlend,
)
from slotcast.streaming.serving import FeatureServing, ModelServing
from slotcast.streaming.statistics import CellSlotEncoding, RollingState

# Streaming job name -> (job class, tables read as streaming sources).
STREAMS = {
    "feed_ingest": (FeedIngest, ["demand_feed"]),
    "feed_archive": (ArchivingFeedIngest, ["demand_feed"]),
    "district_hourly": (DistrictHourly, ["demand_feed"]),
    "target_encoding": (CellSlotEncoding, ["demand_train"]),
    "rolling_state": (RollingState, ["demand_train"]),
    "test_features": (FeatureServing, ["demand_test"]),
    "model_scoring": (ModelServing, ["demand_test"]),
    "score_blend": (ScoreBlend, ["past_scores"]),
    "score_archive": (ArchivingScoreBlend, ["past_scores"]),
    "error_monitor": (ErrorMonitor, ["past_rows", "past_scores"]),
    "error_archive": (ArchivingErrorMonitor, ["past_rows", "past_scores"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Returns exit status 1 if a data check fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("slotcast").setLevel(logging.INFO)
    try:
        options.command(options)
    except DataCheckError as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    return 0


def get_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in jobs in `slotcast.queries`, keyed by name."""
    jobs = {}
    for _, module_name, _ in pkgutil.iter_modules(queries.__path__):
        if module_name != "data" and not module_name.endswith("_sql"):
            module = importlib.import_module(f"{queries.__name__}.{module_name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slotcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)

    run = add_command("run", _run)
    run.add_argument("job", choices=sorted(get_jobs()), metavar="job")
    run.add_argument(
        "--out", help="a new folder for all it writes; without it, show some rows"
    )

    forecast = add_command("forecast", _forecast)
    forecast.add_argument("--train", required=True, help="readings with demand")
    forecast.add_argument("--test", required=True, help="rows to forecast")
    forecast.add_argument("--scheme", choices=SCHEMES, default="guarded_stack")
    forecast.add_argument(
        "--format", choices=FILE_FORMATS, help="default: by the paths' endings"
    )
    forecast.add_argument("--reference-day", type=int, default=REFERENCE_DAY)
    forecast.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    forecast.add_argument(
        "--publish-to", help="a table that gets the forecast as its next version"
    )

    versions = add_command("versions", _versions)
    versions.add_argument("table", help="the folder of a table of versions")
    versions.add_argument(
        "--keep", type=int, help="first expire all but this many of the newest"
    )

    streaming = add_command("stream", _stream)
    streaming.add_argument("job", choices=list(STREAMS))
    streaming.add_argument(
        "--every", help="such as '1 minute'; without it, stop once caught up"
    )

    for command in (run, streaming):
        command.add_argument(
            "--data", required=True, help="the folder of <table>.parquet inputs"
        )
    for command in (forecast, streaming):
        command.add_argument(
            "--out", required=True, help="the job's folder; use it again to resume"
        )
    for command in (run, forecast, streaming):
        command.add_argument(
            "--round-limit", type=int, help="default: each model's own limit"
        )
        command.add_argument(
            "--min-refit-rounds", type=int, default=FULL_BUDGET.min_refit_rounds
        )
        command.add_argument(
            "--partition-rows", type=int, default=FULL_BUDGET.partition_rows
        )
        command.add_argument(
            "--forest-step", type=float, default=FULL_BUDGET.forest_step
        )
        command.add_argument(
            "--stride",
            type=int,
            default=FULL_BUDGET.stride,
            help="for short trial runs",
        )
    return parser


def _budget_from_options(options: argparse.Namespace) -> Budget:
    return Budget(
        **{field.name: getattr(options, field.name) for field in fields(Budget)}
    )


def _list(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in sorted(get_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    spark = build_session().newSession()
    job = get_jobs()[options.job]
    if "budget" in inspect.signature(job).parameters:
        job = partial(job, budget=_budget_from_options(options))
    if not options.out:
        job(spark, options.data).show()
        return
    output_dir = Folder(spark, options.out)
    if output_dir.exists():
        raise DataCheckError(f"{output_dir.path} exists already")
    # Parquet readers ignore underscore-prefixed folders, so these files stay out of the result.
    spark.conf.set(OUTPUT_DIR_CONFIG_KEY, (output_dir / "_files").path)
    job(spark, options.data).write.mode("append").parquet(output_dir.path)


def _forecast(options: argparse.Namespace) -> None:
    """Start or resume a forecast, and print its report."""
    run = run_forecast(
        build_session(),
        options.scheme,
        options.train,
        options.test,
        options.out,
        budget=_budget_from_options(options),
        reference_day=options.reference_day,
        file_format=options.format,
        stop_after=options.stop_after,
    )
    if run.finished():
        if options.publish_to:
            run.publish_to(ForecastTable(Folder(run.folder.spark, options.publish_to)))
        print(json.dumps(run.report(), indent=2))


def _versions(options: argparse.Namespace) -> None:
    """List the readable versions of a published table."""
    table = VersionedTable(Folder(build_session(), options.table))
    unused_parts = [] if options.keep is None else table.expire(options.keep)
    for version in table.live_numbers():
        print(f"{version}: {json.dumps(table.version(version).facts)}")
    for part in unused_parts:
        print(f"no longer needed: {part.path}")


def _stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    spark = build_session()
    job_class, tables = STREAMS[options.job]
    job = job_class(Folder(spark, options.out))
    if isinstance(job, FeatureServing):
        job.fit(read_table(spark, options.data, "demand_train"))
    elif isinstance(job, ModelServing):
        job.fit(
            read_table(spark, options.data, "demand_train"),
            budget=_budget_from_options(options),
        )
    sources = (stream(spark, options.data, name) for name in tables)
    job.start(*sources, every=options.every).awaitTermination()
    job.result().show()
