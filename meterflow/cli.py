"""Command-line interface that runs any job by name and exposes its keyword parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from functools import partial
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from meterflow.jobs import Job, discover_jobs
from meterflow.session import get_session
from meterflow.sources.tables import FORMAT_OPTIONS

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
_VALUE_FORMS = """Times are ISO 8601 (UTC unless they have an offset) and lengths of time look like 90s, 5m, 24h or 7d.
Lists, filters and other structured values are JSON, and null leaves a parameter open."""


def _convert_value(value: Any, wanted: Any) -> Any:
    """Convert a decoded JSON value to a parameter's annotated type."""
    origin = get_origin(wanted)
    type_args = get_args(wanted)
    if value is None:
        return None
    if origin is UnionType:
        return _convert_value(
            value, next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Sequence:
        return tuple(
            _convert_value(item, type_args[0])
            for item in (value if isinstance(value, list) else [value])
        )
    if origin is tuple:
        return tuple(
            _convert_value(item, item_type)
            for item, item_type in zip(value, type_args, strict=True)
        )
    if dataclasses.is_dataclass(wanted):
        field_types = get_type_hints(wanted)
        return wanted(
            **{
                name: _convert_value(field_value, field_types[name])
                for name, field_value in value.items()
            }
        )
    if wanted is datetime:
        dt = datetime.fromisoformat(value)
        return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    if wanted is timedelta:
        number, unit = re.fullmatch(r"(\d+)([smhd])", value).groups()
        return timedelta(**{_UNITS[unit]: int(number)})
    if wanted is bool and not isinstance(value, bool):
        raise ValueError("expected true or false")
    return wanted(str(value)) if wanted in (str, int, float, Decimal) else value


def parse_value(text: str, wanted: Any) -> Any:
    """Parse a command-line option value into its parameter's annotated type."""
    try:
        value = json.loads(text)
    except ValueError:
        value = text
    try:
        return _convert_value(
            text if value is not None and wanted in (str, str | None) else value, wanted
        )
    except (AttributeError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot use {text!r}: {error}") from error


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterflow", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        type_hints = get_type_hints(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, epilog=_VALUE_FORMS
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it, the first rows are shown",
        )
        subparser.add_argument(
            "--format",
            choices=FORMAT_OPTIONS,
            default="parquet",
            help="the format of --output",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=partial(parse_value, wanted=type_hints[parameter.name]),
                default=argparse.SUPPRESS,
                help=f"default: {parameter.default}".replace("%", "%%"),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line. `jobs` defaults to the jobs that read the gateway's tables."""
    jobs = jobs or discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, data_dir, output, file_format = (
        options.pop(name) for name in ("job", "data_dir", "output", "format")
    )
    result_df = jobs[job_name](get_session(), data_dir, **options)
    if output:
        result_df.write.save(output, file_format, **FORMAT_OPTIONS[file_format])
    else:
        result_df.show()
