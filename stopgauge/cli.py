"""The command line: one subcommand per job. The exit status is 1 if a job reports a failure."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from stopgauge import queries
from stopgauge.errors import StopgaugeError
from stopgauge.functions.sphere import NOORD_HOLLAND, BoundingBox
from stopgauge.operators.delivery_checks import GRID_CRS
from stopgauge.operators.zones import DEFAULT_HALF_WIDTH
from stopgauge.plans import (
    build,
    end_to_end,
    feeds,
    findings,
    ingest,
    quarantine,
    reconciliation,
    revisions,
)
from stopgauge.plans.model import FACTS, RELATIONS, STOP_SERVICE, ServiceModel
from stopgauge.session import build_session
from stopgauge.sources.csv_folder import read_text_table, readable_errors
from stopgauge.sources.geopackage import DEFAULT_LAYER, read_geopackage_files
from stopgauge.sources.namespace import Namespace
from stopgauge.sources.schemas import SCHEMAS
from stopgauge.sources.tables import ParquetFolder
from stopgauge.streaming.calls import stream_call_validation, stream_departure_facts
from stopgauge.streaming.feeds import stream_feed_service
from stopgauge.streaming.inbox import Inbox
from stopgauge.streaming.revisions import stream_revision_activity, stream_trip_state
from stopgauge.streaming.stops import stream_stop_assignment

log = logging.getLogger(__name__)

NAMESPACES = ("raw", "warehouse", "feeds", "live")

STREAMS = {
    "departure-facts": stream_departure_facts,
    "call-validation": lambda inbox, raw, live: stream_call_validation(
        inbox, raw["trips"], live
    ),
    "stop-assignment": lambda inbox, raw, live: stream_stop_assignment(
        inbox, raw["buurten"], live
    ),
    "feed-service": lambda inbox, _, live: stream_feed_service(inbox, live),
    "trip-state": lambda inbox, _, live: stream_trip_state(inbox, live),
    "revision-activity": lambda inbox, _, live: stream_revision_activity(inbox, live),
}


@dataclass
class Commands:
    """The subcommands. They keep their namespaces in folders of those names under ``--store``."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def raw(self) -> Namespace:
        return self._namespace("raw")

    def _namespace(self, name: str) -> Namespace:
        if self.args.store is None:
            raise StopgaugeError("this command needs --store")
        return Namespace(
            self.spark, self.args.prefix + name, f"{self.args.store}/{name}"
        )

    def _delivered(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.args.path)

    @property
    def _box(self) -> BoundingBox:
        return BoundingBox(*self.args.box) if self.args.box else NOORD_HOLLAND

    def load_folder(self) -> None:
        """Load a folder of timetable CSV files."""
        ingest.load_feed_folder(self.args.path, self.raw)

    def load_zip(self) -> None:
        """Load one zipped timetable of any size, clipped if a box is given."""
        ingest.load_feed_zip(
            self.args.path, self.raw, self._box if self.args.box else None
        )

    def clip(self) -> None:
        """Cut the loaded timetable down to a bounding box."""
        ingest.load_clipped_feed(self.raw, self.raw, self._box)

    def load_boundaries(self) -> None:
        """Load the zones from GeoPackage files."""
        files = read_geopackage_files(self.spark, self.args.path)
        ingest.load_boundaries(files, self.raw, self.args.layer)

    def check_boundaries(self) -> None:
        """Record the coordinate system of GeoPackage files, and fail if one is not the expected one."""
        files = read_geopackage_files(self.spark, self.args.path)
        ingest.check_boundary_crs(files, self.raw, self.args.layer, self.args.crs)

    def load_squares(self) -> None:
        """Load square zones from a CSV file of centres."""
        with readable_errors():
            centres = read_text_table(self.spark, self.args.path)
            ingest.load_square_zones(centres, self.raw, self.args.half_width)

    def build(self) -> None:
        """Build and check the warehouse, and publish what passes."""
        build.build_with_checks(self.raw, self._namespace("warehouse"))

    def find_bad_input(self) -> None:
        """Record every malformed value and unreadable geometry in the loaded tables."""
        findings.record_staging_findings(
            ServiceModel(self.raw), self._namespace("warehouse")
        )

    def build_with_quarantine(self) -> None:
        """Set aside the rows with malformed values or geometry, and build from the rest."""
        quarantine.build_with_quarantine(self.raw, self._namespace("warehouse"))

    def build_unchecked(self) -> None:
        """Build the warehouse, or part of it, without checks."""
        raw = self.raw
        target = self._namespace("warehouse")
        build.build_warehouse(
            raw, target, select=self.args.select, resume=self.args.resume
        )

    def reconcile(self) -> None:
        """Compare the published stop report with the inherited count."""
        raw = self.raw
        target = self._namespace("warehouse")
        reconciliation.reconcile_legacy(raw, target[STOP_SERVICE], target)

    def run_folder(self) -> None:
        """Load a CSV folder and square zones, then build, check and reconcile."""
        raw = self.raw
        target = self._namespace("warehouse")
        end_to_end.run_folder_to_report(self.args.path, self.args.centres, raw, target)

    def run_region(self) -> None:
        """Clip a Parquet timetable and load GeoPackage zones, then build, check and reconcile."""
        feed = ParquetFolder(self.spark, self.args.path, extra_columns=True)
        files = read_geopackage_files(self.spark, self.args.boundaries)
        raw = self.raw
        target = self._namespace("warehouse")
        end_to_end.run_regional_report(feed, files, raw, target, self._box)

    def load_archives(self) -> None:
        """Unpack a Parquet table of delivered zips into raw tables, and record the columns they lack."""
        ingest.check_feed_columns(
            self._delivered("feed_archives"), self._namespace("feeds")
        )

    def accept_archives(self) -> None:
        """Check each delivered zip on its own, and publish those that pass."""
        feeds.accept_feed_versions(
            self._delivered("feed_archives"), self._namespace("feeds")
        )

    def update_feeds(self) -> None:
        """Bring the per-feed facts and the route history up to date with delivered zips."""
        archives = self._delivered("feed_archives")
        target = self._namespace("feeds")
        feeds.CurrentFeeds(target, FACTS).apply(archives)
        feeds.merge_route_history(archives, target)

    def merge_feeds(self) -> None:
        """Load every operator's newest delivered zip as one timetable, and report on the loaded zones."""
        feeds.merge_operator_feeds(
            self._delivered("feed_archives"), self.raw["buurten"], self.raw
        )

    def merge_revisions(self) -> None:
        """Merge a Parquet table of trip revisions into the loaded trips."""
        revisions.merge_trip_revisions(self._delivered("trip_revisions"), self.raw)

    def refresh_facts(self) -> None:
        """Merge trip revisions, update the published facts and rebuild the two reports."""
        raw = self.raw
        target = self._namespace("warehouse")
        revisions.refresh_facts(self._delivered("trip_revisions"), raw, target)
        build.build_warehouse(raw, target, select=STOP_SERVICE)

    def stream(self) -> None:
        """Keep a table current from Parquet files that arrive in a folder."""
        inbox = Inbox(self.args.path, interval=self.args.interval)
        STREAMS[self.args.name](
            inbox, self.raw, self._namespace("live")
        ).awaitTermination()

    def query(self) -> None:
        """Run a query on a folder of raw Parquet tables."""
        self._deliver(available_queries()[self.args.name](self.spark, self.args.path))

    def sql(self) -> None:
        """Run SQL on the published tables and views."""
        for name in NAMESPACES:
            self._namespace(name)
        self._deliver(self.spark.sql(self.args.statement))

    def _deliver(self, result: DataFrame) -> None:
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show()


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function in ``stopgauge.queries`` by name."""
    topics = [
        topic.name for topic in pkgutil.iter_modules(queries.__path__) if topic.ispkg
    ]
    return {
        name: function
        for module in (import_module(f"{queries.__name__}.{topic}") for topic in topics)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """The options of every subcommand. Their help texts are the docstrings of ``Commands``."""
    parser = argparse.ArgumentParser("stopgauge", description=__doc__)
    parser.add_argument("--store", help="folder under which all tables are kept")
    parser.add_argument(
        "--prefix", default="", help="text to put before each namespace's name"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        subparser.set_defaults(run=method)
        for name in positionals:
            subparser.add_argument(name)
        return subparser

    box = {
        "nargs": 4,
        "type": float,
        "metavar": ("MIN_LAT", "MAX_LAT", "MIN_LON", "MAX_LON"),
    }
    command(Commands.load_folder, "path")
    command(Commands.load_zip, "path").add_argument("--box", **box)
    command(Commands.clip).add_argument("--box", **box)
    command(Commands.load_boundaries, "path").add_argument(
        "--layer", default=DEFAULT_LAYER
    )
    maps = command(Commands.check_boundaries, "path")
    maps.add_argument("--layer", default=DEFAULT_LAYER)
    maps.add_argument("--crs", default=GRID_CRS)
    squares = command(Commands.load_squares, "path")
    squares.add_argument(
        "--half-width", type=float, default=DEFAULT_HALF_WIDTH, help="in degrees"
    )
    command(Commands.find_bad_input)
    command(Commands.build)
    command(Commands.build_with_quarantine)
    unchecked = command(Commands.build_unchecked)
    unchecked.add_argument(
        "--select", choices=RELATIONS, help="only this and what depends on it"
    )
    unchecked.add_argument(
        "--resume", action="store_true", help="keep tables that are finished"
    )
    command(Commands.reconcile)
    command(Commands.run_folder, "path", "centres")
    command(Commands.run_region, "path", "boundaries").add_argument("--box", **box)
    command(Commands.load_archives, "path")
    command(Commands.accept_archives, "path")
    command(Commands.update_feeds, "path")
    command(Commands.merge_feeds, "path")
    command(Commands.merge_revisions, "path")
    command(Commands.refresh_facts, "path")
    stream = command(Commands.stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("path")
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when drained"
    )
    query = command(Commands.query)
    query.add_argument("name", choices=sorted(available_queries()))
    query.add_argument("path")
    for reader in (query, command(Commands.sql, "statement")):
        reader.add_argument(
            "--output", help="new folder for the result; without it, show some"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stopgauge").setLevel(logging.INFO)
    try:
        args.run(
            Commands(
                SparkSession.getActiveSession() or build_session(args.master), args
            )
        )
    except StopgaugeError as error:
        log.error("%s", error)
        return 1
    return 0
