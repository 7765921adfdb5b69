"""Command-line interface. A job's sources and options are derived from its function signature."""

import argparse
import inspect
import json
import re
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from shoptrail.functions.timestamps import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    ZERO_DURATION,
    SECOND,
)
from shoptrail.jobs.catalog import JOBS
from shoptrail.jobs.run import Mode, OnMalformed, Run
from shoptrail.operators.windows import SlidingWindows
from shoptrail.queries.catalog import QUERIES
from shoptrail.session import build_session
from shoptrail.sinks.console import print_rows
from shoptrail.sinks.relational import JdbcTable
from shoptrail.sinks.tables import Table
from shoptrail.sources.readers import KafkaTopic, Source, source_from_text

_UNITS = {"d": DAY, "h": HOUR, "m": MINUTE, "s": SECOND, "ms": MILLISECOND}
_SOURCE_HELP = "log files, parquet:PATH, kafka://SERVERS/TOPIC or socket://HOST:PORT"


def duration(text: str) -> timedelta:
    """Parse a duration such as ``40ms``, ``15s`` or ``1h``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number followed by one of {', '.join(_UNITS)}"
        )
    return int(match[1]) * _UNITS[match[2]]


def windows(text: str) -> SlidingWindows:
    """Parse a window size and slide interval such as ``1h/5m``."""
    size, _, slide = text.partition("/")
    return SlidingWindows(duration(size), duration(slide or size))


def topic(text: str) -> KafkaTopic:
    source = source_from_text(text)
    if not isinstance(source, KafkaTopic):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not of the form kafka://SERVERS/TOPIC"
        )
    return source


def database(path: str) -> JdbcTable:
    """Read ``url``, ``name`` and ``properties`` from a JSON file, which keeps passwords off the command line."""
    return JdbcTable(**json.loads(Path(path).read_text(encoding="utf-8")))


_ARG_PARSERS: dict[type, Callable[[str], object]] = {
    int: int,
    str: str,
    date: date.fromisoformat,
    timedelta: duration,
    SlidingWindows: windows,
    Source: source_from_text,
    KafkaTopic: topic,
    JdbcTable: database,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shoptrail", description="Analytics for the event logs of an online shop."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    job_parsers = subparsers.add_parser("job", help="run a job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        _add_job_arguments(
            job_parsers.add_parser(
                name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
            ),
            job,
        )

    query_parsers = subparsers.add_parser(
        "query", help="query stored logs"
    ).add_subparsers(required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = query_parsers.add_parser(
            name, help=_get_docstring_summary(query), description=inspect.getdoc(query)
        )
        subparser.add_argument(
            "folder", help="the folder that holds the logs as Parquet tables"
        )
        subparser.add_argument(
            "--output", help="the table to write; without it the rows are printed"
        )
        subparser.set_defaults(action=_run_query, query=query)

    for name, action in (("show", _show_table), ("compact", _compact_table)):
        subparser = subparsers.add_parser(name, help=_get_docstring_summary(action))
        subparser.add_argument("table", help="a table's folder inside a job's output")
        subparser.set_defaults(action=action)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.action(build_session(), options)


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., None]
) -> None:
    for parameter in _get_job_parameters(job):
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        if parameter.kind != parameter.KEYWORD_ONLY:
            parser.add_argument(
                parameter.name, type=source_from_text, help=_SOURCE_HELP
            )
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=_ARG_PARSERS[arg_type], required=True)
        else:
            help_text = (
                None
                if parameter.default is None
                else f"default: {_format_value(parameter.default)}"
            )
            parser.add_argument(
                flag,
                type=_ARG_PARSERS[arg_type],
                default=parameter.default,
                help=help_text,
            )
    parser.add_argument(
        "--output", help="the folder for the job's tables; without it they are printed"
    )
    parser.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.BATCH
    )
    parser.add_argument(
        "--on-malformed",
        choices=[policy.value for policy in OnMalformed],
        default=OnMalformed.STOP,
    )
    parser.add_argument("--label", help="put before every printed line")
    parser.add_argument(
        "--interval",
        type=duration,
        default=ZERO_DURATION,
        help="time between micro-batches",
    )
    parser.add_argument(
        "--batch-limit", type=int, help="most files or messages in one micro-batch"
    )
    parser.add_argument(
        "--most-ahead",
        type=duration,
        default=DAY,
        help="how far in the future a live event may lie",
    )
    parser.set_defaults(action=_run_job, job=job)


def _get_job_parameters(job: Callable[..., None]) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading ``Run``."""
    return list(inspect.signature(job).parameters.values())[1:]


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0].replace("``", "")


def _format_value(value: object) -> str:
    if isinstance(value, SlidingWindows):
        return f"{_format_value(value.size)}/{_format_value(value.slide)}"
    if isinstance(value, timedelta):
        return next(
            f"{value // unit}{suffix}"
            for suffix, unit in _UNITS.items()
            if not value % unit
        )
    return str(value)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    run = Run(
        spark,
        options.output,
        mode=options.mode,
        on_malformed=options.on_malformed,
        label=options.label,
        interval=options.interval,
        batch_limit=options.batch_limit,
        most_ahead=options.most_ahead,
    )
    run.execute(
        options.job,
        **{
            param.name: getattr(options, param.name)
            for param in _get_job_parameters(options.job)
        },
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = options.query(spark, options.folder)
    if options.output:
        Table(spark, options.output).replace(result_df)
    else:
        print_rows(result_df)


def _show_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the current contents of a table."""
    print_rows(Table(spark, options.table).read())


def _compact_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a table's incremental writes into one directory. Its job must be stopped."""
    Table(spark, options.table).compact()
