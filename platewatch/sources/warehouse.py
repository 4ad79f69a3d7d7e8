"""Warehouse tables stored under a single root directory.

``raw`` holds the latest batches as strings, ``stage`` holds load inputs and diagnostics,
``curated`` holds the user-facing tables, and ``reports`` holds data quality results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewatch import schemas
from platewatch.schemas import INSPECTIONS, VIOLATIONS, RecordKind
from platewatch.sources.bucketed_table import BucketedTable
from platewatch.sources.table import LargeRowTable, Table

VIEW_NAME = "inspection_view"


def register_view(inspections: DataFrame) -> DataFrame:
    """Register and return the temp view ``VIEW_NAME`` over the inspections' ``VIEW_COLUMNS``."""
    inspections.select(*schemas.VIEW_COLUMNS).createOrReplaceTempView(VIEW_NAME)
    return inspections.sparkSession.table(VIEW_NAME)


class Warehouse:
    """Catalog of the tables under ``root``, a directory accessible to all executors.

    ``inspections`` and ``violations`` are the two curated tables. Set ``buckets`` (about one per
    gigabyte) to merge into these and other keyed tables without a shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 0):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self.inspections = self.curated(INSPECTIONS)
        self.violations = self.curated(VIOLATIONS)

    def table(self, name: str, schema: StructType, key: Sequence[str] = ()) -> Table:
        """Return the table named ``LAYER/NAME``. Pass a ``key`` to enable merges."""
        path = f"{self.root}/{name}"
        if key and self.buckets:
            return BucketedTable(self.spark, path, schema, key, self.buckets)
        return Table(self.spark, path, schema, key)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a derived DataFrame as the table ``LAYER/NAME`` and read it back."""
        table = self.table(name, df.schema)
        table.publish(df)
        return table.read()

    def raw(self, kind: RecordKind) -> Table:
        """Return the table that holds the latest batch as strings, even if it failed to load."""
        return self.table(f"raw/{kind.name}", kind.raw)

    def curated(self, kind: RecordKind) -> Table:
        """Return the typed table, with one row per key."""
        return self.table(f"curated/{kind.name}", kind.curated, kind.key)

    def batch_log(self, kind: RecordKind) -> Table:
        """Return the table that records the load status of each batch."""
        return self.table(f"stage/{kind.name}_batches", schemas.BATCH_LOG_SCHEMA)

    def offending_rows(self, kind: RecordKind) -> Table:
        """Return the table of raw rows that caused a batch to fail."""
        return self.table(f"stage/{kind.name}_offending", kind.refused)

    @property
    def quarantine(self) -> Table:
        """Raw inspections quarantined by a lenient load."""
        return self.table("stage/inspections_quarantine", INSPECTIONS.refused)

    @property
    def broken_pages(self) -> Table:
        """Feed pages that caused a refresh run to fail."""
        return self.table("stage/broken_pages", schemas.BROKEN_PAGE_SCHEMA)

    @property
    def saved_geocodes(self) -> Table:
        """Contents of the most recently loaded geocode file."""
        return self.table("stage/initial_geocodes", schemas.SAVED_GEOCODE_SCHEMA)

    @property
    def unlocated_places(self) -> Table:
        """Locations still missing coordinates after the saved geocodes were applied."""
        return self.table("stage/unlocated_places", schemas.PENDING_LOCATION_SCHEMA)

    @property
    def run_log(self) -> Table:
        """Status and counts for each step of each refresh run."""
        return self.table("stage/run_log", schemas.RUN_LOG_SCHEMA)

    @property
    def feed_pages(self) -> Table:
        """Every page fetched from the feed service, with its status and header."""
        return LargeRowTable(
            self.spark, f"{self.root}/raw/feed_pages", schemas.FEED_PAGE_SCHEMA
        )

    @property
    def service_log(self) -> Table:
        """Step-level log of feed service runs, including padding and table sizes."""
        return self.table("stage/service_log", schemas.SERVICE_LOG_SCHEMA)

    @property
    def lookup_log(self) -> Table:
        """Log of every geocoder request in each numbered geocoding run."""
        return self.table("stage/lookup_log", schemas.LOOKUP_LOG_SCHEMA)
