"""Command-line interface: ``python -m sojourn run | job | stream | sql | convert | list``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from sojourn.functions.months import register_stay_months, register_visited_months
from sojourn.jobs import JOBS
from sojourn.plans.reports.run import build_reports, run_reports
from sojourn.plans.upkeep.formats import convert_tables
from sojourn.session import session_builder
from sojourn.sources.feeds import FEED_SCHEMAS, read_raw_feed, read_feed
from sojourn.sources.warehouse import Warehouse
from sojourn.streaming.intake import BookingIngest, BusiestHotels, WeeklyBookings
from sojourn.streaming.live import LiveBookings
from sojourn.streaming.readings import MonthlyTemperatures, TemperatureSwings
from sojourn.streaming.sessions import BookingSessions
from sojourn.streaming.stay_trends import StayTrends

STREAMS = {
    stream.name: stream
    for stream in (
        BookingIngest,
        BusiestHotels,
        WeeklyBookings,
        BookingSessions,
        LiveBookings,
        MonthlyTemperatures,
        TemperatureSwings,
        StayTrends,
    )
}
FEED_FOLDER_HELP = "folder with the feeds, named <feed>.parquet or <feed>.avro"

log = logging.getLogger("sojourn")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except Exception:
        log.exception(
            "The command failed; every table is as its last complete write left it"
        )
        return 1
    return 0


def _run_reports(options: argparse.Namespace) -> None:
    warehouse = _create_warehouse(options)

    def read_input(feed: str, path: str | None, file_format: str | None) -> DataFrame:
        if not (path or options.input):
            raise ValueError(f"Give --input, or the path of the {feed} files")
        return read_raw_feed(warehouse.spark, options.input, feed, file_format, path)

    sizes_df = run_reports(
        warehouse,
        read_input("bookings", options.bookings, options.bookings_format),
        read_input("hotel_weather", options.weather, options.weather_format),
        strict=options.strict,
        run_id=options.run_id,
    )
    for name, report_df in (
        build_reports(warehouse) | {"stored outputs": sizes_df}
    ).items():
        _show(name, report_df, report_df.count())


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    warehouse = _create_warehouse(options)
    job_kwargs = _parse_overrides(job, options.set)
    if "warehouse" in inspect.signature(job).parameters:
        job_kwargs["warehouse"] = warehouse
    result_df = job(warehouse.spark, options.input, **job_kwargs)
    if options.save_as:
        result_df = warehouse.overwrite(options.save_as, result_df)
    _show(options.name, result_df, options.rows)


def _run_stream(options: argparse.Namespace) -> None:
    job_cls = STREAMS[options.name]
    warehouse = _create_warehouse(options)
    feeds = [
        feed for feed in FEED_SCHEMAS if feed in inspect.signature(job_cls).parameters
    ]
    if feeds and not options.input:
        raise ValueError(
            f"{options.name} needs --input, the folder that holds {', '.join(feeds)}"
        )
    static_tables = {
        feed: read_feed(warehouse.spark, options.input, feed) for feed in feeds
    }
    job = job_cls(warehouse, **static_tables, **_parse_overrides(job_cls, options.set))
    job.start(
        options.inbox,
        files_per_batch=options.files_per_batch,
        interval=options.interval,
    ).awaitTermination()
    _show(options.name, job.result(), options.rows)


def _run_sql(options: argparse.Namespace) -> None:
    warehouse = _create_warehouse(options)
    log.info("Tables: %s", ", ".join(warehouse.register_all()))
    warehouse.make_current()
    register_stay_months(warehouse.spark, strict=options.strict)
    register_visited_months(warehouse.spark, strict=options.strict)
    _show(options.query, warehouse.spark.sql(options.query), options.rows)


def _convert_feeds(options: argparse.Namespace) -> None:
    converted = convert_tables(_create_warehouse(options), options.to)
    print(f"Converted to {options.to}: {', '.join(converted) or 'nothing'}")


def _list_jobs(options: argparse.Namespace) -> None:
    if options.name:
        job = JOBS[options.name]
        print(inspect.getdoc(job))
        for name, default in _get_default_params(job).items():
            text = (
                default
                if isinstance(default, str | datetime | None)
                else json.dumps(default)
            )
            print(f"  --set '{name}={text or ''}'")
        return
    for name, job in JOBS.items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _create_warehouse(options: argparse.Namespace) -> Warehouse:
    spark = session_builder().getOrCreate()
    return Warehouse(spark, options.output, options.database, options.table_format)


def _show(title: str, df: DataFrame, num_rows: int) -> None:
    print(title)
    df.show(num_rows, truncate=False)


def _get_default_params(target: Callable) -> dict[str, object]:
    """Return the defaults of the parameters that ``--set`` can override."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(target).parameters.items()
        if parameter.default is not parameter.empty and name != "warehouse"
    }


def _parse_overrides(target: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments based on each default's type."""
    defaults = _get_default_params(target)
    overrides = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"Unknown setting {name!r}; choose from {sorted(defaults)}"
            )
        if isinstance(defaults[name], datetime):
            timestamp = datetime.fromisoformat(text)
            overrides[name] = timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
        else:
            overrides[name] = (
                text if isinstance(defaults[name], str | None) else json.loads(text)
            )
    return overrides


def _build_parser() -> argparse.ArgumentParser:
    storage = argparse.ArgumentParser(add_help=False)
    storage.add_argument("--output", required=True, help="folder for the stored tables")
    storage.add_argument(
        "--database", default="sojourn", help="database that lists them"
    )
    storage.add_argument(
        "--table-format", help="for tables written whole; else they keep theirs"
    )

    params = argparse.ArgumentParser(add_help=False)
    params.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a parameter",
    )
    params.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="sojourn", description="Hotel stay and weather analytics"
    )
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", parents=[storage], help="ingest, analyse and print reports"
    )
    run.add_argument("--input", help=FEED_FOLDER_HELP)
    for feed in ("bookings", "weather"):
        run.add_argument(
            f"--{feed}", metavar="PATH", help="these files, if they lie elsewhere"
        )
        run.add_argument(
            f"--{feed}-format", metavar="FORMAT", help="such as avro or parquet"
        )
    run.add_argument(
        "--run-id", help="such as the date; a restart under it keeps finished tables"
    )
    run.add_argument(
        "--strict", action="store_true", help="fail on malformed booking dates"
    )
    run.set_defaults(command=_run_reports)

    job = commands.add_parser("job", parents=[storage, params], help="run one job")
    job.add_argument(
        "name", choices=JOBS, metavar="NAME", help="see the command 'list'"
    )
    job.add_argument("--input", required=True, help=FEED_FOLDER_HELP)
    job.add_argument(
        "--save-as", metavar="TABLE", help="also store the result under this name"
    )
    job.set_defaults(command=_run_job)

    stream = commands.add_parser(
        "stream", parents=[storage, params], help="follow arriving files"
    )
    stream.add_argument("name", choices=STREAMS, help="the table to keep current")
    stream.add_argument(
        "--inbox", required=True, help="folder with one subfolder per feed"
    )
    stream.add_argument(
        "--input", help="folder with the feeds that the job reads as fixed tables"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.set_defaults(command=_run_stream)

    sql = commands.add_parser("sql", parents=[storage], help="query the stored tables")
    sql.add_argument(
        "query", help="Spark SQL, which may call stay_months and visited_months"
    )
    sql.add_argument(
        "--strict", action="store_true", help="let those two fail on bad dates"
    )
    sql.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    sql.set_defaults(command=_run_sql)

    convert = commands.add_parser(
        "convert", parents=[storage], help="change all tables' format"
    )
    convert.add_argument("to", metavar="FORMAT", help="such as orc, avro or parquet")
    convert.set_defaults(command=_convert_feeds)

    list_parser = commands.add_parser("list", help="list the jobs, or describe one")
    list_parser.add_argument("name", nargs="?", choices=JOBS, metavar="NAME")
    list_parser.set_defaults(command=_list_jobs)
    return parser
