"""Run any job from the command line: python -m shopwarden JOB DATA_DIR [options]."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from functools import cache
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from shopwarden import models, plans, streaming
from shopwarden.policy import DEFAULT_POLICY, Desk, Policy
from shopwarden.session import build_session

Job = Callable[..., DataFrame]


def _is_job(function: Any) -> bool:
    positional = [
        p.name
        for p in inspect.signature(function).parameters.values()
        if p.kind is not p.KEYWORD_ONLY
    ]
    return positional == ["spark", "data_dir"] and not function.__name__.startswith("_")


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs by name. A job is a public function taking `spark`, `data_dir` and keyword options."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: f
        for name, f in functions
        if f.__module__ == module.__name__ and _is_job(f)
    }


@cache
def jobs() -> dict[str, Job]:
    registry = {}
    for package in (plans, streaming, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            registry |= discover_jobs(importlib.import_module(module.name))
    return dict(sorted(registry.items()))


def load_settings(path: str | None) -> dict[str, Policy | Desk]:
    """Load the policy and desk settings, applying overrides from a TOML file's [policy] and [desk] tables."""
    overrides = {}
    if path:
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
    policy_args = overrides.pop("policy", {})
    policy_args |= {
        metric.name: replace(metric, **policy_args.get(metric.name, {}))
        for metric in DEFAULT_POLICY.metrics
    }
    settings = {
        "policy": Policy(**policy_args),
        "desk": Desk(**overrides.pop("desk", {})),
    }
    if overrides:
        raise ValueError(f"unknown settings in {path}: {', '.join(overrides)}")
    return settings


def day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def moment(text: str) -> datetime:
    if text == "now":
        return datetime.now(timezone.utc).replace(microsecond=0)
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_PARSERS = {date: (day, "YYYY-MM-DD|today"), datetime: (moment, "ISO-TIME|now")}

# Required on the CLI so that omitting one cannot send notices for the library's hard-coded default week.
_REQUIRED_OPTIONS = {"run_date", "run_at", "mondays", "cutoff", "day"}

_OPTION_HELP = {
    "run_date": "any day of the week to report on; a Sunday means the next day",
    "run_at": "the time of the run; UTC unless it names a zone",
    "mondays": "the weeks to merge",
    "cutoff": "learn from messages sent before this time",
    "start_date": "when streaks start counting, instead of the policy's date",
    "market": "the market to score, instead of the policy's",
    "output_dir": "folder to write to; by default a new one under spark.checkpoint.dir",
    "ledger_dir": "folder of the tracking ledger and the notice logs",
    "day": "the snapshot date to replace",
    "only_market": "replace just this market on that date",
    "seller_ids": "the sellers to look up, instead of those that the request or update table names",
    "draft": "an HTML body to check beside the stored templates",
    "csv_dir": "folder of CSV files to use instead of the report_csv_files table",
    "sheet_csv": "CSV file or folder to use instead of the report_sheet table",
}


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        param_type = hints[name]
        if parameter.kind is not parameter.KEYWORD_ONLY or param_type in (Policy, Desk):
            continue
        if get_origin(param_type) is UnionType:
            (param_type,) = set(get_args(param_type)) - {NoneType}
        is_sequence = get_origin(param_type) is Sequence
        param_type = get_args(param_type)[0] if is_sequence else param_type
        parse, metavar = _PARSERS.get(param_type, (param_type, None))
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=parse,
            metavar=metavar,
            nargs="*" if is_sequence else None,
            default=argparse.SUPPRESS,
            required=parameter.default is parameter.empty or name in _REQUIRED_OPTIONS,
            help=_OPTION_HELP.get(name, f"default: {parameter.default}"),
        )


def _build_parser(available: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopwarden", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in available.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--settings", help="TOML file that changes the policy or the desk"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save",
            help="new folder for the result as Parquet; otherwise its first rows are shown",
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, available: dict[str, Job] | None = None
) -> None:
    available = available or jobs()
    options = vars(_build_parser(available).parse_args(argv))
    job = available[options.pop("job")]
    master = options.pop("master")
    save_path = options.pop("save")
    settings = load_settings(options.pop("settings"))
    options |= {
        name: value
        for name, value in settings.items()
        if name in inspect.signature(job).parameters
    }
    result_df = job(build_session(master), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()
