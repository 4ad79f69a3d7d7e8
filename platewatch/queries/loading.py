"""Jobs that build and update the curated tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platewatch.jobs import initial_load, load, refresh, setup
from platewatch.plans import batches, quality
from platewatch.queries import workspace
from platewatch.schemas import INSPECTIONS, RECORD_KINDS, VIOLATIONS, RecordKind
from platewatch.sources.datasets import read, read_tables
from platewatch.sources.warehouse import VIEW_NAME, Warehouse

INITIAL_LOAD_TIME = datetime(2022, 1, 1)


def setup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables and the view, load the stored rows, and describe every column."""
    warehouse = workspace.create_empty_warehouse(spark)
    setup.set_up(warehouse, *read_tables(spark, data_dir, "inspections", "violations"))
    dfs_by_name = {VIEW_NAME: spark.table(VIEW_NAME)}
    for name, kind in RECORD_KINDS.items():
        dfs_by_name[f"raw_{name}"] = warehouse.raw(kind).read()
        dfs_by_name[name] = warehouse.curated(kind).read()
    return quality.describe_columns(dfs_by_name)


def _load_feed(
    spark: SparkSession, data_dir: str, kind: RecordKind, windowed: bool = False
) -> Warehouse:
    warehouse = workspace.create_seeded_warehouse(spark, data_dir)
    load.load_extracts(
        warehouse, kind, workspace.extracts(spark, data_dir, kind), windowed
    )
    return warehouse


def load_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every valid feed extract and return the inspections table.

    An unparseable value or a null or duplicate id rejects the entire extract. Matched rows are
    updated with all reported values, including nulls, but keep coordinates and ``created_ymd``.
    """
    return _load_feed(spark, data_dir, INSPECTIONS).inspections.read()


def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the counts from every valid feed extract and return the violations table.

    Extracts overlap, so a key's count replaces the stored one and is never added to it.
    """
    return _load_feed(spark, data_dir, VIOLATIONS).violations.read()


def late_data_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the trailing window of each extract and return the inspections table.

    Late-arriving records and corrections are applied if they are dated within the window. Other
    rows are ignored and cannot fail their extract.
    """
    return _load_feed(spark, data_dir, INSPECTIONS, windowed=True).inspections.read()


def offending_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that cause an extract to be rejected, with their batch and reason."""
    raw_df = batches.from_extracts(
        INSPECTIONS, workspace.extracts(spark, data_dir, INSPECTIONS)
    )
    return batches.offending_rows(INSPECTIONS, raw_df)


def _stage_feed(spark: SparkSession, data_dir: str, kind: RecordKind) -> DataFrame:
    warehouse = workspace.create_empty_warehouse(spark)
    raw_df = batches.from_extracts(kind, workspace.extracts(spark, data_dir, kind))
    load.stage(warehouse, kind, raw_df)
    return warehouse.raw(kind).read()


def staged_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every extract and return the raw inspections table (latest extract, as strings)."""
    return _stage_feed(spark, data_dir, INSPECTIONS)


def staged_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every extract and return the raw violations table (latest extract, as strings)."""
    return _stage_feed(spark, data_dir, VIOLATIONS)


def _load_feed_with_quarantine(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = workspace.create_seeded_warehouse(spark, data_dir)
    load.load_with_quarantine(warehouse, read(spark, data_dir, "inspection_feed"))
    return warehouse


def load_inspections_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid rows of every extract and return the inspections table.

    Rows with a null id or an unparseable value, and conflicting rows with the same id, are
    quarantined so that one bad value does not block a large extract.
    """
    return _load_feed_with_quarantine(spark, data_dir).inspections.read()


def quarantined_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows quarantined during the load, with their batch and reason."""
    return _load_feed_with_quarantine(spark, data_dir).quarantine.read()


def _run_initial_load(
    spark: SparkSession, data_dir: str, kind: RecordKind, run_time: datetime
) -> DataFrame:
    warehouse = workspace.create_empty_warehouse(spark)
    initial_load.initial_load(
        warehouse, workspace.exports(spark, data_dir, kind), run_time
    )
    return warehouse.curated(kind).read()


def initial_load_inspections(
    spark: SparkSession, data_dir: str, run_time: datetime = INITIAL_LOAD_TIME
) -> DataFrame:
    """Build the inspections table from the history exports and the saved coordinates.

    Files are applied in name order, and an invalid file is rejected entirely. Placeholders in
    the last and prior scores are cleared first.
    """
    return _run_initial_load(spark, data_dir, INSPECTIONS, run_time)


def initial_load_violations(
    spark: SparkSession, data_dir: str, run_time: datetime = INITIAL_LOAD_TIME
) -> DataFrame:
    """Build the violations table by counting violations in the history exports.

    Files overlap, so each key takes its count from the last valid file that contains it.
    """
    return _run_initial_load(spark, data_dir, VIOLATIONS, run_time)


def _run_refresh(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = workspace.create_seeded_warehouse(spark, data_dir)
    geocoder = workspace.recorded_geocoder(spark, data_dir)
    refresh.refresh(warehouse, read(spark, data_dir, "feed_pages"), geocoder)
    return warehouse


def refresh_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspections table after all runs of the scheduled job.

    Each run upserts the trailing window of inspections, then of violations, and then geocodes.
    A failed page or an invalid batch aborts the run at that step; later runs still execute.
    """
    return _run_refresh(spark, data_dir).inspections.read()


def refresh_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations table after all runs of the scheduled job.

    A run upserts its violations only if its inspections loaded successfully.
    """
    return _run_refresh(spark, data_dir).violations.read()


def refresh_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled job's run log, with the status and counts of each step of each run.

    Load steps count the records in their window, unless a page failed. Geocoding counts pending
    and geocoded locations; a location that stays pending is counted again in every run.
    """
    return _run_refresh(spark, data_dir).run_log.read().drop("newly_located_rows")


def rebuild_and_search(
    spark: SparkSession, data_dir: str, load_time: datetime = INITIAL_LOAD_TIME
) -> DataFrame:
    """Rebuild both tables from raw inputs only, then run the search for each search point."""
    return initial_load.rebuild_and_search(
        workspace.create_empty_warehouse(spark),
        workspace.exports(spark, data_dir, INSPECTIONS, VIOLATIONS),
        load_time,
        read(spark, data_dir, "feed_pages"),
        workspace.recorded_geocoder(spark, data_dir),
        read(spark, data_dir, "search_points"),
    )
