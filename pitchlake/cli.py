"""Command-line interface for listing and running queries and for updating stored tables."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pitchlake.league.directory import seed_league
from pitchlake.league.landed import load_feeds
from pitchlake.plans.catalogue import discover_queries
from pitchlake.plans.security.queries import TOKEN_KEY_ENV_VAR
from pitchlake.search.endpoints import InvalidSearch
from pitchlake.session import get_session
from pitchlake.sources.database import Database, import_warehouse
from pitchlake.sources.documents import read_documents
from pitchlake.sources.landing import LandingZone
from pitchlake.sources.storage import path_exists
from pitchlake.sources.tables import load_table
from pitchlake.sources.warehouse import Warehouse
from pitchlake.streaming.tracking import FolderStream, TrackingStream
from pitchlake.tracking.ingest import Ingest, retry_rejected
from pitchlake.usage.metrics import MetricsTable

# Secrets come from the environment, since arguments show up in process lists.
PASSWORD_ENV_VAR = "PITCHLAKE_DB_PASSWORD"

_PARSERS: dict[object, Callable[[str], object]] = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


class UsageError(Exception):
    """Raised when a command-line argument is found to be invalid after parsing."""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (UsageError, InvalidSearch) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    repeatable = {"type": _assignment, "action": "append", "default": []}
    add_command("list", _list)

    run = add_command("run", _run)
    run.add_argument("query", help="a name from 'list'")
    run.add_argument(
        "--data", required=True, help="folder of input tables, or a warehouse"
    )
    run.add_argument(
        "--set", **repeatable, metavar="NAME=VALUE", help="a parameter of the query"
    )
    run.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet, not to the screen",
    )

    ingest = add_command("ingest", _ingest)
    ingest.add_argument(
        "--landing", required=True, help="root of the YYYY/MM/DD/CSV folders"
    )
    ingest.add_argument("--warehouse", required=True)
    mode = ingest.add_mutually_exclusive_group()
    mode.add_argument(
        "--follow", metavar="INTERVAL", help="keep running, as in '1 minute'"
    )
    mode.add_argument(
        "--retry-rejected",
        action="store_true",
        help="load the files that lacked a team or park",
    )

    feeds = add_command("feeds", _feeds)
    feeds.add_argument(
        "--landing", required=True, help="root of the feeds' folders of JSON files"
    )
    feeds.add_argument(
        "--site", required=True, help="folder of the scores and the documents"
    )

    metrics = add_command("metrics", _metrics)
    metrics.add_argument(
        "--data", required=True, help="folder with the widget_launches table"
    )
    metrics.add_argument("--site", required=True, help="folder of the metrics table")
    metrics.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the run's time, if not now"
    )

    seed = add_command("seed", _seed)
    seed.add_argument(
        "--directory", required=True, help="JSON file, or a folder of them"
    )
    seed.add_argument("--warehouse", required=True)

    database = add_command("import", _import)
    database.add_argument("--url", required=True, help="JDBC address")
    database.add_argument("--warehouse", required=True)
    database.add_argument(
        "--user", help=f"the password is read from {PASSWORD_ENV_VAR}"
    )
    database.add_argument(
        "--table", **repeatable, metavar="OURS=THEIRS", help="a differing table name"
    )
    database.add_argument(
        "--slices", type=int, default=Database.slices, help="id ranges per table"
    )
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' is not of the form NAME=VALUE")
    return name, value


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30} {query.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a query."""
    query = discover_queries().get(options.query)
    if query is None:
        raise UsageError(f"there is no query '{options.query}'")
    parameters = _parse_parameters(query, dict(options.set))
    result = query(get_session(), options.data, **parameters)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _parse_parameters(query: Callable, raw_args: dict[str, str]) -> dict[str, object]:
    """Convert string arguments to the types annotated in the query's signature."""
    signature = inspect.signature(query)
    types = {
        name: parameter.annotation for name, parameter in signature.parameters.items()
    }
    try:
        values = {
            name: _PARSERS.get(types.get(name), str)(text)
            for name, text in raw_args.items()
        }
        signature.bind_partial(**values)
    except (TypeError, ValueError) as error:
        raise UsageError(f"{query.__name__}: {error}") from error
    if "key" in raw_args or ("key" in types and TOKEN_KEY_ENV_VAR not in os.environ):
        raise UsageError(f"pass the token key in {TOKEN_KEY_ENV_VAR}")
    return values


def _ingest(options: argparse.Namespace) -> None:
    """Load a landing zone's new tracking files into a warehouse."""
    spark = get_session()
    zone = LandingZone(spark, _require_existing_dir(options.landing))
    job = Ingest(zone, Warehouse(spark, options.warehouse))
    if options.follow:
        stream_class = (
            TrackingStream if path_exists(spark, zone.notices_dir) else FolderStream
        )
        stream_class(zone, job.warehouse).follow(options.follow).awaitTermination()
    elif options.retry_rejected:
        retry_rejected(spark, zone.root, options.warehouse)
    else:
        job.load(zone.arrivals())
    job.decisions().groupBy("decision", "reject_reason").count().sort("decision").show()


def _feeds(options: argparse.Namespace) -> None:
    """Update scores, standings and leaders from JSON files in the landing zone."""
    load_feeds(get_session(), _require_existing_dir(options.landing), options.site)


def _metrics(options: argparse.Namespace) -> None:
    """Add one run to the stored usage metrics."""
    spark = get_session()
    launches = load_table(spark, options.data, "widget_launches")
    MetricsTable(spark, options.site).refresh(
        launches, options.as_of or datetime.now(UTC)
    )


def _require_existing_dir(path: str) -> str:
    if not path_exists(get_session(), path):
        raise UsageError(f"there is no folder {path}")
    return path


def _seed(options: argparse.Namespace) -> None:
    """Add a league directory's teams and ballparks to a warehouse."""
    warehouse = Warehouse(get_session(), options.warehouse)
    documents = read_documents(warehouse.spark, options.directory, "ballparks")
    seed_league(
        documents, warehouse.teams.read(), warehouse.ballparks.read(), warehouse
    )


def _import(options: argparse.Namespace) -> None:
    """Copy a relational database's five tables into a warehouse."""
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {name: value for name, value in credentials.items() if value}
    database = Database(options.url, properties, dict(options.table), options.slices)
    import_warehouse(database, Warehouse(get_session(), options.warehouse)).show()
