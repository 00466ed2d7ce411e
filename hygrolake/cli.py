"""Lake, marts, dashboards and alerts for a fleet of temperature and humidity loggers.

Every command can be run again after a stop. The exit code is 3 if data fails a test.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from hygrolake import commands, queries, runtime
from hygrolake.functions.times import as_utc
from hygrolake.plans.alerts import DEFAULT_RULE
from hygrolake.plans.export import NO_OVERLAP
from hygrolake.plans.warehouse import MARTS
from hygrolake.settings import MAX_GAP, MAX_SILENCE

EXIT_DATA_FAILURE = 3


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit code."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hygrolake").setLevel(logging.INFO)
    passed = options.command(runtime.session(f"hygrolake {options.name}"), options)
    return EXIT_DATA_FAILURE if passed is False else 0


def build_parser() -> ArgumentParser:
    """The subcommands and their options."""
    parser = ArgumentParser(prog="hygrolake", description=__doc__)
    subcommands = parser.add_subparsers(dest="name", metavar="COMMAND", required=True)

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        sub = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        sub.description = command.__doc__
        sub.set_defaults(command=command)
        for add_options in option_groups:
            add_options(sub)
        return sub

    add(commands.run, _source, _now, _lake, _schema, _overlap)
    add(commands.export, _source, _now, _lake, _marks, _overlap)

    merge = add(commands.merge, _lake, _marks, _bronze)
    merge.add_argument(
        "--full",
        action="store_true",
        help="build silver anew from all logger files and the export",
    )
    add(commands.compact, partial(_bronze, required=True), _output)
    add(commands.compact_silver, _lake)

    add(commands.backfill, _source, _now, _lake)

    build = add(commands.build, _source, _now, _marts)
    build.add_argument(
        "--only",
        nargs="+",
        choices=list(MARTS),
        help="the marts to build (default: all)",
    )

    add(commands.update_daily, _source, _now, _output)
    add(commands.test, _source, _now, _marts)

    freshness = add(commands.freshness, _source, _now, _output)
    freshness.add_argument(
        "--warn-after", type=_hours, default=MAX_GAP, metavar="HOURS"
    )
    freshness.add_argument(
        "--error-after", type=_hours, default=MAX_SILENCE, metavar="HOURS"
    )

    add(commands.dashboard, _source, _now, _marts, _range, _output)
    add(commands.charts, _source, _now, _marts, _range, _output)
    add(commands.alerts, _source, _now, _rule, _output)
    add(commands.forecast, _source, _now, _output)

    stream = add(commands.stream, _rule, _output)
    stream.add_argument("job", choices=list(commands.STREAM_JOBS))
    stream.add_argument(
        "--input", required=True, help="folder in which the Parquet files arrive"
    )
    stream.add_argument(
        "--every", help='keep running, with a batch this often, such as "1 minute"'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all that are waiting"
    )

    replay = add(commands.replay, _rule, _output)
    replay.add_argument("job", choices=list(commands.STREAM_JOBS))
    replay.add_argument("--input", required=True, help="the stored Parquet table")
    replay.add_argument(
        "--cuts",
        type=_time,
        nargs="+",
        required=True,
        metavar="TIME",
        help="where batches end",
    )

    sql = add(commands.sql, _source, _now, _marts, _output)
    sql.add_argument("statement")

    report = add(commands.report, _now, _output)
    report.add_argument(
        "query",
        choices=sorted(queries.catalog()),
        metavar="QUERY",
        help="one of: %(choices)s",
    )
    report.add_argument(
        "--data",
        required=True,
        help="folder with <table>.parquet for the tables that it reads",
    )
    return parser


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _now(parser: ArgumentParser) -> None:
    present = as_utc(datetime.now(UTC))
    parser.add_argument(
        "--now",
        type=_time,
        default=present,
        metavar="TIME",
        help="ISO time, UTC without an offset",
    )


def _source(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="the readings: a Parquet path, table:<name> or a jdbc: URL",
    )
    parser.add_argument(
        "--sensor-id",
        type=int,
        help="the source is this one logger's: a timestamp and the measures",
    )
    parser.add_argument(
        "--db-table",
        default="readings",
        help="table of a jdbc: source (default: %(default)s)",
    )
    parser.add_argument(
        "--db-days",
        type=int,
        default=7,
        help="recent days across which a jdbc: scan is split",
    )


def _lake(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, help="root folder of bronze, silver, marts and marks"
    )


def _marks(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--marks", help="folder of the saved progress (default: inside the lake)"
    )
    parser.add_argument(
        "--initial-marks",
        help="marks to start from: a Parquet table, or JSON with --sensor-id",
    )


def _overlap(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--overlap",
        type=_hours,
        default=NO_OVERLAP,
        metavar="HOURS",
        help="export this much again, for late readings",
    )


def _marts(parser: ArgumentParser) -> None:
    parser.add_argument("--marts", required=True, help="folder of the mart tables")
    _schema(parser)


def _schema(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--schema", help="keep the marts as tables in this schema of Spark's catalog"
    )


def _bronze(parser: ArgumentParser, required: bool = False) -> None:
    bronze = parser.add_mutually_exclusive_group(required=required)
    bronze.add_argument(
        "--bronze-folder",
        help="gzip files at <folder>/sensor_id=<id>/raw/readings/year=/month=",
    )
    bronze.add_argument(
        "--bronze-table", help="Parquet table with one row per logger file"
    )
    parser.add_argument(
        "--sensor-id",
        type=int,
        help="the folder is this one logger's store, without sensor_id=<id>",
    )


def _range(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--range-from",
        type=_time,
        metavar="TIME",
        help="default: 90 days before its end",
    )
    parser.add_argument("--range-to", type=_time, metavar="TIME", help="default: now")


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        help="folder below which the command keeps its tables",
    )


def _rule(parser: ArgumentParser) -> None:
    rule = parser.add_argument_group("alert rule")
    rule.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_RULE.threshold,
        help="default: %(default)s percent",
    )
    rule.add_argument(
        "--window-hours",
        type=int,
        default=DEFAULT_RULE.window_hours,
        help="default: %(default)s",
    )
    rule.add_argument(
        "--cooldown-hours",
        type=float,
        default=DEFAULT_RULE.cooldown_hours,
        help="default: %(default)s",
    )
