"""Find close encounters between vessels in AIS position reports."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from inspect import signature

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from closequarters.plans.collision_report import NoEncounterError, run_collision_report
from closequarters.plans.increments import DailyEncounters
from closequarters.plans.landing import FileLanding
from closequarters.queries.catalog import QUERIES
from closequarters.sources.report_files import watch_report_files
from closequarters.streaming.detection import (
    LiveAlerts,
    LiveCleaning,
    LiveEpisodes,
    LiveTopEncounters,
)
from closequarters.streaming.landing import FeedLanding
from closequarters.streaming.monitoring import (
    AreaTraffic,
    LatestPositions,
    SilenceAlerts,
)
from closequarters.study import Study

FEED_JOBS = {
    "land": FeedLanding,
    "clean": LiveCleaning,
    "alerts": LiveAlerts,
    "top": LiveTopEncounters,
    "episodes": LiveEpisodes,
    "latest": LatestPositions,
    "traffic": AreaTraffic,
    "silences": SilenceAlerts,
}

# Disable the Spark UI, and write timestamps as a Parquet type that supports data skipping in later scans.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "TIME"},
    "float": {"type": float, "metavar": "X"},
    "int": {"type": int, "metavar": "N"},
    "tuple[str, ...]": {
        "type": lambda text: tuple(filter(None, text.split(","))),
        "metavar": "WORD,WORD",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a report found no encounter and 2 for invalid arguments."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.study = Study(
            **{
                f.name: getattr(options, f.name)
                for f in fields(Study)
                if f.name in options
            }
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("closequarters").setLevel(logging.INFO)
    try:
        options.run(options)
    except NoEncounterError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _report(options: Namespace) -> None:
    """Find the closest encounter in daily report files; write its candidates, tracks, map and summary."""
    summary = run_collision_report(
        _create_spark_session(options), options.input, options.output_dir, options.study
    )
    print(
        summary.select(
            F.to_json(F.struct("*"), {"timeZone": "UTC", "pretty": "true"})
        ).first()[0]
    )


def _land(options: Namespace) -> None:
    """Incrementally load new report files into a typed table and a quarantine table."""
    spark = _create_spark_session(options)
    FileLanding(spark, options.folder, options.study).load(
        watch_report_files(spark, options.input)
    )


def _extend(options: Namespace) -> None:
    """Incrementally update the clean points and candidates tables with unprocessed landed days."""
    spark = _create_spark_session(options)
    tables = DailyEncounters(spark, options.folder, options.study)
    is_pending = F.col("event_day").between(
        tables.first_unfinished_day(), options.through
    )
    tables.extend(FileLanding(spark, options.landing).positions().filter(is_pending))


def _stream(options: Namespace) -> None:
    """Run a streaming job on the live feed, resuming from its checkpoint."""
    job = FEED_JOBS[options.job](
        _create_spark_session(options), options.folder, options.study
    )
    if options.every:
        job.follow(options.inbox, options.every).awaitTermination()
    else:
        job.catch_up(options.inbox)


def _query(options: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    query = QUERIES[options.name]
    query_kwargs = (
        {"study": options.study} if "study" in signature(query).parameters else {}
    )
    result = query(_create_spark_session(options), options.data_dir, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list(options: Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__}")


def _create_spark_session(options: Namespace) -> SparkSession:
    return (
        SparkSession.builder.appName("closequarters")
        .config(map=SESSION_SETTINGS | dict(options.conf))
        .getOrCreate()
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    session = ArgumentParser(add_help=False)
    session.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="for Spark",
    )
    study = ArgumentParser(add_help=False, parents=[session])
    thresholds = study.add_argument_group("study")
    for field in fields(Study):
        kwargs = _ARGPARSE_KWARGS_BY_TYPE[field.type.removesuffix(" | None")]
        help_text = f"{field.metadata['meaning']} (default: %(default)s)"
        thresholds.add_argument(
            "--" + field.name.replace("_", "-"),
            default=field.default,
            help=help_text,
            **kwargs,
        )

    parser = ArgumentParser("closequarters", description=__doc__)
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    report = add_command("report", _report, study)
    report.add_argument("--input", required=True, help="glob or folder of report files")
    report.add_argument(
        "--output-dir",
        required=True,
        help="folder for the report; an earlier one is replaced",
    )

    land = add_command("land", _land, study)
    land.add_argument(
        "--input", required=True, help="glob or folder in which report files arrive"
    )
    land.add_argument("--folder", required=True, help="folder of the landed tables")

    extend = add_command("extend", _extend, study)
    extend.add_argument(
        "--landing", required=True, help="the folder of the command 'land'"
    )
    extend.add_argument(
        "--through",
        required=True,
        type=date.fromisoformat,
        help="last UTC day that is complete",
    )
    extend.add_argument(
        "--folder", required=True, help="folder of the clean points and candidates"
    )

    stream = add_command("stream", _stream, study)
    stream.add_argument("job", choices=FEED_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the feed's Parquet files arrive"
    )
    stream.add_argument(
        "--folder", required=True, help="folder of the job's tables and checkpoint"
    )
    stream.add_argument(
        "--every",
        help="keep running with this trigger, such as '1 minute'; else catch up and stop",
    )

    query = add_command("query", _query, study)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command 'list'"
    )
    query.add_argument("--data-dir", required=True, help="folder of the input tables")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; else its first rows are shown",
    )

    add_command("list", _list)
    return parser
