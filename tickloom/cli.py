"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date, timedelta
from functools import partial
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.jobs import (
    bar_tables,
    credit,
    forecasts,
    ingest,
    memberships,
    price_history,
    stock_models,
)
from tickloom.jobs.scoring import score_table
from tickloom.plans.registry import discover_queries
from tickloom.session import build_session
from tickloom.sources.files import FORMATS, write_and_read_back
from tickloom.streaming import archive, live_tables, scoring, surveillance, windows

JOBS = (
    ingest.load_exports_strict,
    ingest.load_exports_with_quarantine,
    ingest.load_responses,
    ingest.convert_formats,
    price_history.merge_price_history,
    price_history.publish_checked_prices,
    memberships.update_memberships,
    bar_tables.build_daily_bars,
    bar_tables.refresh_daily_bars,
    forecasts.forecast_with_trees,
    forecasts.forecast_with_network,
    forecasts.walk_forward,
    forecasts.select_stocks,
    stock_models.forecast_each_stock,
    stock_models.build_factor_model,
    credit.prepare_training_set,
    credit.classify_defaults,
    credit.grade_with_trees,
    credit.grade_with_network,
    credit.logistic_baseline,
    credit.train_spread_model,
    credit.explain_spreads,
    credit.explain_predictions,
    credit.calibrate_scores,
    credit.comparable_reviews,
    credit.tune_spread_model,
    score_table,
    windows.stream_bars,
    windows.stream_sliding_stats,
    windows.stream_trade_bursts,
    archive.stream_tick_archive,
    live_tables.stream_latest_quotes,
    live_tables.stream_price_alerts,
    surveillance.stream_trades_outside_quote,
    scoring.stream_score_reviews,
)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None, file_format: str
) -> DataFrame:
    """Run a registered query on a directory of raw tables and optionally write the result."""
    result = discover_queries()[name](spark, data_dir)
    return write_and_read_back(result, output, file_format) if output else result


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "").replace("%", "%%")


def _seconds(text: str) -> timedelta:
    try:
        return timedelta(seconds=float(text))
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a number of seconds"
        ) from None


def _settings(kind: type, text: str):
    try:
        return kind(**json.loads(text))
    except (TypeError, ValueError):
        example = json.dumps(asdict(kind()))
        raise argparse.ArgumentTypeError(f"expected some of {example}") from None


def _format_default(default) -> str:
    """Format a default value as it would be passed on the command line."""
    if isinstance(default, timedelta):
        return f"{default.total_seconds():g}"
    if isinstance(default, tuple):
        return " ".join(map(str, default)) or "None"
    return json.dumps(asdict(default)) if is_dataclass(default) else str(default)


def _get_argument_options(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if annotation is timedelta:
        return {"type": _seconds, "metavar": "SECONDS"}
    if is_dataclass(annotation):
        return {"type": partial(_settings, annotation), "metavar": "JSON"}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    return {"type": annotation}


def _add_job_parser(subparsers, job: Callable) -> None:
    parser = subparsers.add_parser(
        job.__name__, help=_get_doc_summary(job), description=inspect.getdoc(job)
    )
    parser.set_defaults(run=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            extra_options = {"required": True}
        else:
            default_text = _format_default(parameter.default)
            extra_options = {
                "default": parameter.default,
                "help": f"default: {default_text}",
            }
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, **_get_argument_options(parameter.annotation), **extra_options
        )


def _add_query_parsers(subparsers) -> None:
    parser = subparsers.add_parser("query", help=_get_doc_summary(run_query))
    parser.set_defaults(run=run_query)
    query_subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in discover_queries().items():
        query_parser = query_subparsers.add_parser(
            name, help=_get_doc_summary(query), description=inspect.getdoc(query)
        )
        query_parser.add_argument(
            "data_dir", help="the folder that holds the raw tables"
        )
        query_parser.add_argument("--output", help="a new folder for the result")
        query_parser.add_argument("--file-format", choices=FORMATS, default="parquet")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all job and query subcommands."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Run a job or a query on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_query_parsers(subparsers)
    for job in JOBS:
        _add_job_parser(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then await its streaming query or show the first rows of its result."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    result = arguments.pop("run")(build_session(), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show()
