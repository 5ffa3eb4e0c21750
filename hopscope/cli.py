"""Command-line interface: ``python -m hopscope JOB DATA_DIR [options]``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from hopscope.plans import (
    analysis,
    captures,
    clocks,
    dashboards,
    experiments,
    health,
    history,
    housekeeping,
    inspection,
    local_time,
    maintenance,
    polling,
    probes,
    run_sheet,
    segments,
)
from hopscope.session import build_session
from hopscope.sources.csv_files import write_csv
from hopscope.streaming import collectors, handover, ledger, live, polled

_JOB_MODULES = (
    *(
        captures,
        probes,
        clocks,
        segments,
        polling,
        experiments,
        dashboards,
        health,
        analysis,
    ),
    *(history, inspection, local_time, run_sheet, maintenance, housekeeping),
    *(collectors, live, polled, handover, ledger),
)

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}

_PERIOD_UNITS = {
    "us": "microseconds",
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as ``500us``, ``5m`` or ``30d``."""
    match = re.fullmatch(rf"([0-9]+(?:\.[0-9]+)?)({'|'.join(_PERIOD_UNITS)})", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_PERIOD_UNITS[match[2]]: float(match[1])})


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="hopscope", description="Per-hop latency jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="a folder of input tables, or a store")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        group = subparser.add_argument_group("running and output")
        group.add_argument(
            "--master", help="the Spark master, if spark-submit doesn't set it"
        )
        group.add_argument(
            "--output", help="a new folder for the result, instead of showing it"
        )
        group.add_argument("--format", choices=("parquet", "csv"), default="parquet")
        group.add_argument("--show", type=int, default=20, help="how many rows to show")
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Jobs = JOBS,
) -> None:
    """Run one of ``jobs``, and show or write its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, output_path, file_format, num_rows = (
        options.pop(key) for key in ("job", "master", "output", "format", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    result_df = jobs[job_name](spark or build_session(master), **options)
    if not output_path:
        result_df.show(num_rows, truncate=False)
    elif file_format == "csv":
        write_csv(result_df, output_path)
    else:
        result_df.write.parquet(output_path)


class _StoreDictAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, dict(values))


def _get_converter(hint: type) -> Callable[[str], object]:
    return {timedelta: parse_duration, datetime: instant, date: date.fromisoformat}.get(
        hint, hint
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    hint, default = parameter.annotation, parameter.default
    if isinstance(hint, UnionType):
        (hint,) = set(get_args(hint)) - {NoneType}

    def pair(text: str) -> tuple[str, object]:
        key, value = text.split("=", 1)
        return key, _get_converter(get_args(hint)[1])(value)

    if hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(hint) is Literal:
        kwargs = {"choices": get_args(hint)}
    elif get_origin(hint) is Sequence:
        kwargs = {"nargs": "*", "type": _get_converter(get_args(hint)[0])}
        default = " ".join(map(str, default or ())) or None
    elif get_origin(hint) is Mapping:
        kwargs = {
            "nargs": "+",
            "type": pair,
            "action": _StoreDictAction,
            "metavar": "NAME=VALUE",
        }
        default = " ".join(default or ()) or None
    else:
        kwargs = {"type": _get_converter(hint)}
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=argparse.SUPPRESS,
        help=None if default is None else f"default: {default}",
        **kwargs,
    )
