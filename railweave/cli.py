"""The command line: build a merged feed from a manifest, or run one of the ready-made queries."""

import argparse
import inspect
import posixpath
from collections.abc import Sequence
from datetime import date, datetime

from railweave.config import DEFAULTS, Settings
from railweave.jobs.build import build_from_manifest
from railweave.jobs.publish import list_published_archives
from railweave.plans.index import QUERIES
from railweave.session import create_session
from railweave.sources.manifest import read_manifest

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except FileExistsError as error:
        parser.exit(
            1, f"{error} exists already, and finished output is never replaced\n"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="railweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    build_parser = subparsers.add_parser(
        "build", help="fetch, merge and publish the feeds that a manifest lists"
    )
    build_parser.set_defaults(command=_run_build)
    build_parser.add_argument(
        "manifest",
        help="a table with the columns feed, source_type (U or F) and address",
    )
    build_parser.add_argument(
        "out", help="the folder for the run's sources and its export"
    )
    build_parser.add_argument(
        "--format", default="csv", help="the manifest's Spark format (default: csv)"
    )
    build_parser.add_argument(
        "--column",
        action="append",
        type=_parse_key_value,
        metavar="OWN=NAME",
        help="rename a manifest column",
    )
    build_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="default: now; repeat it to restart a run",
    )
    _add_settings_arguments(build_parser)

    run_parser = subparsers.add_parser(
        "run", help="run a query over a folder of Parquet tables"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument(
        "query",
        choices=QUERIES,
        metavar="query",
        help="one of the names that 'list' shows",
    )
    run_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    run_parser.add_argument(
        "--out", help="the folder for the files that the query writes, if it writes any"
    )
    run_parser.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the day to analyse, for queries about one day",
    )
    run_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the time stamp, for queries that publish",
    )
    run_parser.add_argument(
        "--result",
        help="write the result there as Parquet instead of showing its first rows",
    )
    _add_settings_arguments(run_parser)

    snapshots_parser = subparsers.add_parser(
        "snapshots", help="show the published runs and their archives, oldest first"
    )
    snapshots_parser.set_defaults(command=_list_snapshots)
    snapshots_parser.add_argument(
        "exports", help="the folder that the runs were published in"
    )

    subparsers.add_parser("list", help="show the queries").set_defaults(
        command=_list_queries
    )
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--route-type",
        action="append",
        type=int,
        help="a GTFS route type to keep (default: 2)",
    )
    parser.add_argument(
        "--name-rule",
        action="append",
        type=_parse_key_value,
        metavar="FEED=START",
        help="keep only routes named so in that feed",
    )
    parser.add_argument(
        "--publisher-url",
        default=DEFAULTS.publisher_url,
        help="the URL given to every agency",
    )
    parser.add_argument(
        "--id-separator",
        default=DEFAULTS.id_separator,
        help="text between feed code and id",
    )
    parser.add_argument(
        "--radius",
        type=float,
        default=DEFAULTS.radius_m,
        help="of a stop's catchment, in metres",
    )


def _settings_from_args(arguments: argparse.Namespace) -> Settings:
    return Settings(
        route_types=tuple(arguments.route_type or DEFAULTS.route_types),
        name_rules=dict(arguments.name_rule or DEFAULTS.name_rules),
        publisher_url=arguments.publisher_url,
        id_separator=arguments.id_separator,
        radius_m=arguments.radius,
    )


def _run_build(arguments: argparse.Namespace) -> None:
    settings = _settings_from_args(arguments)
    manifest = read_manifest(
        create_session(),
        arguments.manifest,
        arguments.format,
        dict(arguments.column or ()),
    )
    source_folder = posixpath.dirname(arguments.manifest) or "."
    result = build_from_manifest(
        manifest,
        source_folder,
        arguments.out,
        arguments.run_time or datetime.now(),
        settings,
    )
    result.entries.groupBy("status").count().show()
    result.entries.filter("status <> 'ready'").select(
        "entry_id", "feed", "status"
    ).orderBy("entry_id").show(MAX_DISPLAY_ROWS)
    result.members.select("file_name", "n_rows").orderBy("file_name").show()
    result.faults.groupBy("table_name", "fault").count().orderBy(
        "table_name", "fault"
    ).show(MAX_DISPLAY_ROWS)
    print(f"Published {result.folder}")


def _run(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.query]
    options = {
        name: value
        for name in ("out", "day", "run_time")
        if (value := getattr(arguments, name))
    }
    parameters = inspect.signature(query).parameters.keys()
    if unsupported := options.keys() - parameters:
        raise SystemExit(
            f"{arguments.query} does not take --{min(unsupported).replace('_', '-')}"
        )
    if "settings" in parameters:
        options["settings"] = _settings_from_args(arguments)
    elif _settings_from_args(arguments) != DEFAULTS:
        raise SystemExit(f"{arguments.query} does not take merge settings")
    result = query(create_session(), arguments.data_dir, **options)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def _list_snapshots(arguments: argparse.Namespace) -> None:
    for label, path in list_published_archives(
        create_session(), arguments.exports
    ).items():
        print(label, path, sep="\t")


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
