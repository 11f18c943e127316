"""Command-line interface with one subcommand per job, plus `query` for the built-in analyses."""

import argparse
import dataclasses
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from placewise.columns import FEATURE_COLUMNS
from placewise.jobs.any_panel import analyse_panel
from placewise.jobs.clustering import cluster_report, compare_methods_on
from placewise.jobs.ingest import cross_sections, bootstrap_tables
from placewise.jobs.maps import read_daily_map, write_daily_maps
from placewise.jobs.presets import Presets
from placewise.jobs.report import build_report
from placewise.jobs.revisions import get_revised_panel_table
from placewise.operators.clustering.density import EPS, MIN_SAMPLES
from placewise.operators.clustering.study import METHODS, Method
from placewise.queries import (
    clusters,
    loading,
    other_panels,
    reports,
    similarity,
    statistics,
    streams,
)
from placewise.session import build_session
from placewise.sources.datasets import (
    read_panel,
    read_panel_for_dates,
    write_monthly_panel,
)
from placewise.sources.outputs import exists, load, store
from placewise.sources.roles import Roles
from placewise.streaming.ingest import ingest_exports, upsert_revisions
from placewise.streaming.runner import read_parquet_stream


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in get_builtin_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("placewise").setLevel(logging.INFO)
    try:
        _validate_parameters(options)
    except (OSError, TypeError, ValueError) as exc:
        parser.error(str(exc))
    options.run(build_session(options.master, dict(options.conf)), options).show(
        truncate=80
    )


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the `queries` package, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            statistics,
            clusters,
            similarity,
            reports,
            streams,
            other_panels,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _validate_parameters(options: argparse.Namespace) -> None:
    """Build the job's config objects on `options`, so that invalid parameters are reported before Spark starts."""
    if options.command == "cluster":
        options.method = Method(
            options.method, options.k, options.eps, options.min_samples
        )
    if options.command == "analyse":
        options.roles = Roles(
            **{
                role.name: getattr(options, role.name)
                for role in dataclasses.fields(Roles)
            }
        )
    if options.command == "report":
        options.presets = Presets.from_json(
            options.presets.read_text(encoding="utf-8") if options.presets else "{}"
        )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = get_builtin_queries()[options.name]
    writes_tables = "out" in inspect.signature(query).parameters
    result_df = (
        query(spark, options.data, out=options.out)
        if writes_tables
        else query(spark, options.data)
    )
    return store(result_df, options.out, options.name) if options.out else result_df


def _start_up(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return bootstrap_tables(spark, options.exports, options.out, options.multiline)


def _analyse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return analyse_panel(spark.read.parquet(options.table), options.roles, options.out)[
        "bands"
    ]


def _days(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return store(
        cross_sections(spark, options.data, options.dates),
        options.out,
        "cross_sections",
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return build_report(read_panel(spark, options.data), options.presets, options.out)


def _cluster(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    panel = (
        read_panel_for_dates(spark, options.data)
        if options.date
        else read_panel(spark, options.data)
    )
    cluster_report(panel, options.method, options.out, options.features, options.date)
    return (
        load(spark, options.out, "profiles")
        .select("cluster", "label", "members")
        .orderBy("cluster")
    )


def _compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    comparison_df = compare_methods_on(
        read_panel_for_dates(spark, options.data), options.dates, options.out
    )
    return store(comparison_df, options.out, "comparison").select(
        "date", "method", "n_clusters", "silhouette"
    )


def _map(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.rebuild or not exists(spark, options.out, "maps"):
        write_daily_maps(read_panel(spark, options.data), options.out)
    return read_daily_map(spark, options.out, options.date, options.per_million)


def _by_month(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return write_monthly_panel(spark, options.data).groupBy().count()


def _watch_exports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    ingest_exports(
        spark, options.exports, options.out, options.interval
    ).awaitTermination()
    return load(spark, options.out, "panel").groupBy().count()


def _watch_revisions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    upsert_revisions(
        read_parquet_stream(spark, options.revisions), options.out, options.interval
    ).awaitTermination()
    return get_revised_panel_table(spark, options.out).read().groupBy().count()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="placewise", description="Analyse place-by-date epidemic panels on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, handler: Callable, help_text: str, input_flag: str, input_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(input_flag, required=True, help=input_help)
        if name != "by-month":
            subparser.add_argument(
                "--out", required=name != "query", help="folder for the output tables"
            )
        subparser.set_defaults(run=handler)
        return subparser

    data_arg = "--data", "folder that holds the input tables"
    exports_arg = "--exports", "folder of CSV files, or a .parquet table of their texts"
    revisions_arg = "--revisions", "folder that receives Parquet files of revisions"

    query_parser = add_command("query", _query, "run a ready-made query", *data_arg)
    query_parser.add_argument("name", choices=get_builtin_queries(), metavar="NAME")
    startup_parser = add_command(
        "startup",
        _start_up,
        "load CSV exports and build the catalogs and the graph",
        *exports_arg,
    )
    startup_parser.add_argument(
        "--multiline", action="store_true", help="quoted cells may hold line breaks"
    )
    report_parser = add_command(
        "report", _report, "build every table of the report", *data_arg
    )
    report_parser.add_argument(
        "--presets", type=Path, help="JSON file that overrides some presets"
    )

    cluster_parser = add_command(
        "cluster", _cluster, "cluster the places and explain the clusters", *data_arg
    )
    cluster_parser.add_argument("method", choices=METHODS)
    cluster_parser.add_argument(
        "--k", type=int, help="number of clusters; chosen by silhouette if not given"
    )
    cluster_parser.add_argument(
        "--eps", type=float, default=EPS, help="DBSCAN's radius, in standard deviations"
    )
    cluster_parser.add_argument(
        "--min-samples",
        type=int,
        default=MIN_SAMPLES,
        help="points that make a core point",
    )
    cluster_parser.add_argument(
        "--features", nargs="+", default=FEATURE_COLUMNS, help="columns to cluster on"
    )
    cluster_parser.add_argument(
        "--date",
        type=datetime.date.fromisoformat,
        help="use this day's reports, not the latest",
    )

    compare_parser = add_command(
        "compare",
        _compare,
        "compare the three clustering methods on given days",
        *data_arg,
    )
    compare_parser.add_argument(
        "dates", nargs="+", type=datetime.date.fromisoformat, metavar="DATE"
    )
    map_parser = add_command("map", _map, "show the map table of any day", *data_arg)
    map_parser.add_argument("date", type=datetime.date.fromisoformat)
    map_parser.add_argument(
        "--per-million", action="store_true", help="scale by population"
    )
    map_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="store all days' maps anew, even if they exist",
    )
    days_parser = add_command(
        "days", _days, "extract all reports of given days", *data_arg
    )
    days_parser.add_argument(
        "dates", nargs="+", type=datetime.date.fromisoformat, metavar="DATE"
    )
    add_command(
        "by-month",
        _by_month,
        "add a copy of the panel from which single days are read quickly",
        *data_arg,
    )

    analyse_parser = add_command(
        "analyse",
        _analyse,
        "analyse any table of entities and dates",
        "--table",
        "a Parquet table",
    )
    analyse_parser.add_argument(
        "--entity", required=True, help="column that says who reports"
    )
    analyse_parser.add_argument("--date", required=True, help="column that says when")
    analyse_parser.add_argument(
        "--measures", nargs="+", required=True, help="columns to analyse"
    )
    analyse_parser.add_argument("--name", help="column that shows an entity to people")
    analyse_parser.add_argument("--group", help="column that is null on roll-ups")
    analyse_parser.add_argument(
        "--denominator", help="column to scale measures by, per million"
    )
    analyse_parser.add_argument(
        "--rates", nargs="+", default=(), help="measures that are never scaled"
    )

    for watch_parser in (
        add_command(
            "watch-exports",
            _watch_exports,
            "load CSV exports as they arrive",
            *exports_arg,
        ),
        add_command(
            "watch-revisions",
            _watch_revisions,
            "merge revisions as they arrive",
            *revisions_arg,
        ),
    ):
        watch_parser.add_argument(
            "--interval",
            help="time between batches, such as '5 minutes'; else stop when caught up",
        )
    return parser
