"""Load, geocode, audit and search restaurant health inspections.

The exit status is 1 if a batch or a run failed, so that a scheduler can raise an alert.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewatch import queries
from platewatch.jobs import (
    geocode,
    initial_load,
    load,
    quality,
    refresh,
    service,
    setup,
)
from platewatch.plans import bulk_search, search
from platewatch.plans.batches import FAILURE, Verdict
from platewatch.schemas import (
    DATED_API_TOKEN_SCHEMA,
    FEED_PAGE_SCHEMA,
    GEOCODER_RESPONSE_SCHEMA,
    INSPECTIONS,
    RECORD_KINDS,
    SEARCH_POINT_SCHEMA,
    VIOLATIONS,
    RecordKind,
)
from platewatch.session import build_session
from platewatch.sources.geocoders import Geocoder, HttpGeocoder, RecordedGeocoder
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming import feeds, requests
from platewatch.streaming.landing import Landing

# Read secrets from the environment to keep them out of the process list.
FEED_TOKEN_ENV_VAR = "PLATEWATCH_FEED_TOKEN"
GEOCODER_KEY_ENV_VAR = "PLATEWATCH_GEOCODER_KEY"

_MAX_DISPLAY_ROWS = 50
# The response header in which open-data portals list the fields of a dataset.
_FIELDS_HEADER = "X-SODA2-Fields"


class _Commands:
    """One method per command, with its docstring as the help text. Loads return their results."""

    def __init__(self, options: argparse.Namespace):
        self.options = options

    def setup(self) -> None:
        """Create the tables and migrate rows from a legacy system."""
        inspections = self._parquet(self.options.inspections, INSPECTIONS.curated)
        violations = self._parquet(self.options.violations, VIOLATIONS.curated)
        setup.set_up(self._warehouse, inspections, violations)

    def initial_load(self) -> list[Verdict]:
        """Build the curated tables from CSV exports."""
        options = self.options
        paths = options.inspections, options.violations, options.geocodes
        exports = initial_load.Exports(
            *paths, line_end="\r\n" if options.crlf else "\n"
        )
        entries_by_table = initial_load.initial_load(
            self._warehouse, exports, options.run_time
        )
        return [entry for entries in entries_by_table.values() for entry in entries]

    def refresh(self) -> list:
        """Load the trailing window of both feeds, then geocode. This is the job to schedule."""
        options, geocoder = self.options, self._geocoder()
        if options.pages:
            pages = self._parquet(options.pages, FEED_PAGE_SCHEMA)
            return refresh.refresh(self._warehouse, pages, geocoder, options.run_time)
        base_config = {
            "app_token": os.environ.get(FEED_TOKEN_ENV_VAR, ""),
            "fields_header": options.fields_header,
        }
        sources = {
            feed: base_config | {"url": url}
            for feed, url in zip(RECORD_KINDS, options.feed_urls)
        }
        return service.run_service(
            self._warehouse, sources, geocoder, options.run_time
        ).collect()

    def load(self) -> list[Verdict]:
        """Merge saved extracts of one feed; an invalid extract is rejected entirely."""
        kind = RECORD_KINDS[self.options.feed]
        extracts = self._parquet(self.options.extracts, kind.extract)
        return load.load_extracts(
            self._warehouse, kind, extracts, self.options.windowed
        )

    def load_leniently(self) -> None:
        """Merge saved inspection extracts and quarantine their invalid rows."""
        extracts = self._parquet(self.options.extracts, INSPECTIONS.extract)
        load.load_with_quarantine(self._warehouse, extracts)

    def compact(self) -> None:
        """Compact the curated tables' small files and print the unused folders."""
        warehouse = self._warehouse
        feed_table_getters = (
            feeds.known_addresses,
            feeds.latest_scores,
            feeds.unmatched_violations,
        )
        streaming_tables = [
            get_table(warehouse)
            for get_table in (*feed_table_getters, requests.answers)
        ]
        for table in (warehouse.inspections, warehouse.violations, *streaming_tables):
            if table.exists():
                table.compact()
                print(*table.unused_folders(), sep="\n")

    def geocode(self) -> None:
        """Geocode the locations that have no coordinates."""
        if self.options.all:
            geocode.regeocode(self._warehouse, self._geocoder())
        else:
            geocode.backfill(self._warehouse, self._geocoder(), self.options.run_no)

    def retag(self) -> None:
        """Replace all coordinates with those from a saved geocode file."""
        geocode.retag(self._warehouse, self.options.path)

    def export_geocodes(self) -> None:
        """Export the known coordinates as CSV."""
        geocode.export(self._warehouse, self.options.folder)

    def ingest(self) -> None:
        """Stream: merge the extracts that arrive in a landing folder."""
        kind = RECORD_KINDS[self.options.feed]
        extracts = self._extracts(self.options.landing, kind)
        feeds.ingest(
            self._warehouse, kind, extracts, self.options.every
        ).awaitTermination()

    def track_scores(self) -> None:
        """Stream: keep each restaurant's latest score up to date."""
        extracts = self._extracts(self.options.landing, INSPECTIONS)
        feeds.track_latest_scores(
            self._warehouse, extracts, self.options.every
        ).awaitTermination()

    def track_addresses(self) -> None:
        """Stream: geocode addresses as they first appear."""
        inputs = self._extracts(self.options.landing, INSPECTIONS), self._geocoder()
        feeds.geocode_addresses(
            self._warehouse, *inputs, self.options.every
        ).awaitTermination()

    def watch_orphans(self) -> None:
        """Stream: list the violations whose inspection has not arrived."""
        violations = self._extracts(self.options.violation_landing, VIOLATIONS)
        inspections = self._extracts(self.options.inspection_landing, INSPECTIONS)
        query = feeds.track_unmatched_violations(
            self._warehouse, violations, inspections, self.options.every
        )
        query.awaitTermination()

    def answer_requests(self) -> None:
        """Stream: respond to each valid score request once."""
        inputs = self._requests_and_tokens()
        requests.answer_requests(
            self._warehouse, *inputs, self.options.every
        ).awaitTermination()

    def count_traffic(self) -> None:
        """Stream: count the accepted and rejected score requests per hour."""
        inputs = self._requests_and_tokens()
        requests.count_traffic(
            self._warehouse, *inputs, self.options.every
        ).awaitTermination()

    def check(self) -> None:
        """Run the data quality checks and write their results."""
        quality.run_checks(self._warehouse).show(truncate=False)

    def reconcile(self) -> None:
        """List the inspections that are missing or stale compared with saved extracts."""
        extracts = self._parquet(self.options.extracts, INSPECTIONS.extract)
        quality.reconcile(self._warehouse, extracts).groupBy("problem").count().show()

    def nearest(self) -> None:
        """Show the restaurants nearest a point with their latest scores."""
        options = self.options
        inspections = self._warehouse.inspections.read()
        restaurants = search.nearest_restaurants(
            inspections, options.latitude, options.longitude, options.k
        )
        restaurants.show(options.k, truncate=False)

    def nearest_batch(self) -> None:
        """Write the nearest restaurants for every point in a table."""
        points = self._parquet(self.options.points, SEARCH_POINT_SCHEMA)
        restaurants = bulk_search.nearest_for_points(
            self._warehouse.inspections.read(), points
        )
        restaurants.write.parquet(self.options.output)

    def query(self) -> None:
        """Run a predefined query over a folder of Parquet inputs."""
        result = queries.get_queries_by_name()[self.options.name](
            self._spark, self.options.data_dir
        )
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(_MAX_DISPLAY_ROWS)

    def list_queries(self) -> None:
        """Describe the predefined queries."""
        for name, query in queries.get_queries_by_name().items():
            description = filter(None, inspect.getdoc(query).splitlines())
            print(name, *description, sep="\n    ")

    @property
    def _spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self.options.warehouse, self.options.buckets)

    def _parquet(self, path: str | None, schema: StructType) -> DataFrame | None:
        return self._spark.read.schema(schema).parquet(path) if path else None

    def _geocoder(self) -> Geocoder:
        if self.options.replies:
            return RecordedGeocoder(
                self._parquet(self.options.replies, GEOCODER_RESPONSE_SCHEMA)
            )
        return HttpGeocoder(self.options.geocoder_url, os.environ[GEOCODER_KEY_ENV_VAR])

    def _extracts(self, landing_dir: str, kind: RecordKind) -> DataFrame:
        return Landing(self._spark, landing_dir, kind.extract).stream()

    def _requests_and_tokens(self) -> tuple[DataFrame, requests.TokenLoader]:
        load_tokens = partial(
            self._spark.read.schema(DATED_API_TOKEN_SCHEMA).parquet, self.options.tokens
        )
        return (
            requests.read_landed_requests(self._spark, self.options.landing),
            load_tokens,
        )


def _add_command(
    commands, method: Callable, *positionals: str
) -> argparse.ArgumentParser:
    """Register a ``_Commands`` method as a subcommand."""
    name = method.__name__.replace("_", "-")
    parser = commands.add_parser(name, help=method.__doc__, description=method.__doc__)
    parser.set_defaults(run=method)
    for positional in positionals:
        parser.add_argument(
            positional, choices=RECORD_KINDS if positional == "feed" else None
        )
    if "warehouse" in positionals:
        parser.add_argument(
            "--buckets", type=int, default=0, help="bucket the tables by their key"
        )
    return parser


def _add_run_time_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now()
    )


def _add_geocoder_arguments(parser: argparse.ArgumentParser) -> None:
    geocoder_group = parser.add_mutually_exclusive_group(required=True)
    geocoder_group.add_argument(
        "--geocoder-url", help=f"a live service; set {GEOCODER_KEY_ENV_VAR}"
    )
    geocoder_group.add_argument(
        "--replies", metavar="PARQUET", help="saved geocoder replies"
    )


def _add_loads(commands) -> None:
    parser = _add_command(commands, _Commands.setup, "warehouse")
    parser.add_argument("--inspections", metavar="PARQUET")
    parser.add_argument("--violations", metavar="PARQUET")

    parser = _add_command(commands, _Commands.initial_load, "warehouse")
    parser.add_argument("--inspections", metavar="FOLDER")
    parser.add_argument("--violations", metavar="FOLDER")
    parser.add_argument("--geocodes", metavar="CSV")
    parser.add_argument(
        "--crlf", action="store_true", help="the files have Windows line ends"
    )
    _add_run_time_argument(parser)

    parser = _add_command(commands, _Commands.refresh, "warehouse")
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--feed-urls", nargs=2, metavar=("INSPECTIONS", "VIOLATIONS")
    )
    source_group.add_argument("--pages", metavar="PARQUET", help="saved feed pages")
    parser.add_argument(
        "--fields-header", default=_FIELDS_HEADER, help="declares a page's fields"
    )
    _add_run_time_argument(parser)
    _add_geocoder_arguments(parser)

    parser = _add_command(commands, _Commands.load, "warehouse", "feed", "extracts")
    parser.add_argument(
        "--windowed", action="store_true", help="only each run's trailing window"
    )

    _add_command(commands, _Commands.load_leniently, "warehouse", "extracts")
    _add_command(commands, _Commands.compact, "warehouse")


def _add_geocoding(commands) -> None:
    parser = _add_command(commands, _Commands.geocode, "warehouse")
    scope_group = parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--all", action="store_true", help="clear all coordinates first"
    )
    scope_group.add_argument(
        "--run-no", type=int, help="log every lookup under this number"
    )
    _add_geocoder_arguments(parser)

    _add_command(commands, _Commands.retag, "warehouse", "path")
    _add_command(commands, _Commands.export_geocodes, "warehouse", "folder")


def _add_streams(commands) -> None:
    def add_stream_command(
        method: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        parser = _add_command(commands, method, "warehouse", *positionals)
        parser.add_argument(
            "--every", help='keep running and look at an interval like "5 minutes"'
        )
        return parser

    add_stream_command(_Commands.ingest, "feed", "landing")
    add_stream_command(_Commands.track_scores, "landing")
    _add_geocoder_arguments(add_stream_command(_Commands.track_addresses, "landing"))
    add_stream_command(
        _Commands.watch_orphans, "violation_landing", "inspection_landing"
    )
    add_stream_command(_Commands.answer_requests, "landing", "tokens")
    add_stream_command(_Commands.count_traffic, "landing", "tokens")


def _add_queries(commands) -> None:
    _add_command(commands, _Commands.check, "warehouse")
    _add_command(commands, _Commands.reconcile, "warehouse", "extracts")

    parser = _add_command(commands, _Commands.nearest, "warehouse")
    parser.add_argument("latitude", type=float)
    parser.add_argument("longitude", type=float)
    parser.add_argument("-k", type=int, default=10, help="the number of restaurants")

    _add_command(commands, _Commands.nearest_batch, "warehouse", "points", "output")

    parser = _add_command(commands, _Commands.query)
    parser.add_argument(
        "name",
        choices=queries.get_queries_by_name(),
        metavar="NAME",
        help="see list-queries",
    )
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output", metavar="FOLDER", help="write Parquet instead of showing rows"
    )

    _add_command(commands, _Commands.list_queries)


def main(argv: list[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="platewatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for add_commands in (_add_loads, _add_geocoding, _add_streams, _add_queries):
        add_commands(commands)
    options = parser.parse_args(argv)
    if (
        getattr(options, "geocoder_url", None)
        and GEOCODER_KEY_ENV_VAR not in os.environ
    ):
        parser.error(f"--geocoder-url needs the key in {GEOCODER_KEY_ENV_VAR}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("platewatch").setLevel(logging.INFO)
    results = options.run(_Commands(options)) or []
    return int(any(result.status == FAILURE for result in results))
