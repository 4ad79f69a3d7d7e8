"""Data quality checks and lookups on the curated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.jobs.load import load_extracts
from platewatch.jobs.quality import check_search, reconcile, run_checks
from platewatch.jobs.refresh import refresh, get_run_labels
from platewatch.jobs.setup import register_sql_objects
from platewatch.operators.execution import materialize, union_all
from platewatch.plans import quality
from platewatch.plans.batches import format_batch_name
from platewatch.queries import workspace
from platewatch.queries.searches import LATITUDE, LONGITUDE
from platewatch.schemas import INSPECTIONS, TIMESTAMP_NTZ, VIOLATIONS
from platewatch.sources.datasets import read, read_tables


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, freshness, orphans and missing coordinates, one row per check.

    The underlying rows are written to the warehouse's ``reports`` area.
    """
    return run_checks(workspace.create_seeded_warehouse(spark, data_dir))


def inspections_without_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspections that have no violation record, newest first.

    Ids are trimmed before they are compared.
    """
    tables = read_tables(spark, data_dir, "inspections", "violations")
    return quality.inspections_without_violations(*tables)


def orphan_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations that have no matching inspection.

    Ids are trimmed before they are compared. Rows are sorted by id, descending.
    """
    return quality.orphan_violations(
        *read_tables(spark, data_dir, "violations", "inspections")
    )


def ungeocoded_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities that need manual geocoding."""
    return quality.ungeocoded_facilities(read(spark, data_dir, "inspections"))


def repeat_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations recorded more than once in a single inspection."""
    return quality.repeat_violations(read(spark, data_dir, "violations"))


def violations_for_inspection(
    spark: SparkSession, data_dir: str, inspection_id: str = "30854"
) -> DataFrame:
    """Return the violations for the given inspection."""
    return quality.filter_by_inspection_id(
        read(spark, data_dir, "violations"), inspection_id
    )


def address_search(
    spark: SparkSession, data_dir: str, pattern: str = "410 Quillon Ave%"
) -> DataFrame:
    """Return the inspections whose address matches a case-insensitive LIKE pattern."""
    return quality.filter_by_address(read(spark, data_dir, "inspections"), pattern)


def recently_created_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently inserted inspections."""
    return quality.newest(
        INSPECTIONS, read(spark, data_dir, "inspections"), "created_ymd"
    )


def recently_updated_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently upserted inspections."""
    return quality.newest(
        INSPECTIONS, read(spark, data_dir, "inspections"), "updated_ymd"
    )


def most_recent_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspections with the latest inspection dates."""
    return quality.newest(
        INSPECTIONS, read(spark, data_dir, "inspections"), "inspection_date"
    )


def recently_created_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently inserted violations."""
    return quality.newest(
        VIOLATIONS, read(spark, data_dir, "violations"), "created_ymd"
    )


def check_search_after_runs(
    spark: SparkSession, data_dir: str, k: int = 50
) -> DataFrame:
    """Query the SQL view and search function before and after each refresh run.

    Both are registered once. ``after_run`` is the run timestamp, or null for the initial check.
    """
    warehouse = workspace.create_seeded_warehouse(spark, data_dir)
    pages_df = read(spark, data_dir, "feed_pages")
    geocoder = workspace.recorded_geocoder(spark, data_dir)
    register_sql_objects(warehouse)

    def snapshot_search_results(run_label: str | None) -> DataFrame:
        results_df = check_search(spark, LATITUDE, LONGITUDE, k)
        return materialize(
            results_df.select(
                F.lit(run_label).cast(TIMESTAMP_NTZ).alias("after_run"), "*"
            )
        )

    snapshots = [snapshot_search_results(None)]
    for run_label in get_run_labels(pages_df):
        refresh(warehouse, pages_df.filter(format_batch_name() == run_label), geocoder)
        snapshots.append(snapshot_search_results(run_label))
    return union_all(snapshots)


def reconcile_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspections to backfill because windowed loads left them missing or stale.

    This affects records and corrections that arrive after the window, and valid rows in
    rejected extracts. Each id's latest valid feed row is compared with the loaded table.
    """
    warehouse = workspace.create_seeded_warehouse(spark, data_dir)
    extracts_df = workspace.extracts(spark, data_dir, INSPECTIONS)
    load_extracts(warehouse, INSPECTIONS, extracts_df, windowed=True)
    return reconcile(warehouse, extracts_df)
