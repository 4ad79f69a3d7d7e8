"""Read, cast and audit raw input, and audit its effect on the curated tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.jobs.quality import scan_pages
from platewatch.operators.execution import (
    run_concurrently,
    repartition_if_small,
    union_all,
)
from platewatch.plans import change_audits, raw_audits, records
from platewatch.plans.raw_audits import RawInput
from platewatch.queries import workspace
from platewatch.queries.workspace import FEED_TABLES, HISTORY_TABLES
from platewatch.schemas import (
    INSPECTIONS,
    RECORD_KINDS,
    RAW_VIOLATION_SCHEMA,
    VIOLATIONS,
    RecordKind,
)
from platewatch.session import scratch_folder
from platewatch.sources import csv_files, feed_pages, feed_service
from platewatch.sources.datasets import read, read_tables
from platewatch.sources.transports import ArchiveTransport


def feed_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid feed pages into one raw row per record, and report failed pages.

    Missing fields are null and unknown fields are dropped. No date filter is applied.
    """
    return scan_pages(
        workspace.create_empty_warehouse(spark), read(spark, data_dir, "feed_pages")
    )


def broken_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed pages that must be refetched, with the failure reason for each."""
    return feed_pages.broken_pages(
        feed_pages.parse_pages(read(spark, data_dir, "feed_pages"))
    )


def feed_window_scan(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 31)
) -> DataFrame:
    """Read the trailing window of both feeds from an archive through the feed data source.

    The window runs from 21 days before ``as_of`` to the day after it. The stored extracts
    replace the live service, and only those days are requested.
    """
    archive_dir = scratch_folder(spark, "feed-archive")

    def archive_extracts(kind: RecordKind) -> None:
        feed_service.write_archive(
            workspace.extracts(spark, data_dir, kind), kind, archive_dir
        )

    archive_tasks = (partial(archive_extracts, kind) for kind in RECORD_KINDS.values())
    run_concurrently(spark, partial(feed_service.register, spark), *archive_tasks)
    windowed_df = union_all(
        feed_service.read_window(
            spark, feed, as_of, transport=ArchiveTransport, archive=archive_dir
        )
        for feed in RECORD_KINDS
    )
    return windowed_df.select(
        "feed_name", "feed_day", "extracted_at", *RAW_VIOLATION_SCHEMA.names
    )


def history_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the inspection history to CSV and read it back."""
    csv_dir = workspace.history_as_csv(spark, data_dir, INSPECTIONS)
    return csv_files.read_history(spark, INSPECTIONS, csv_dir)


def violation_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the violation history to CSV and read it back."""
    csv_dir = workspace.history_as_csv(spark, data_dir, VIOLATIONS)
    return csv_files.read_history(spark, VIOLATIONS, csv_dir)


def type_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each inspection record to its target types and count its unparseable values.

    Unparseable values become null. An empty last or prior score also becomes null, but is valid.
    """
    extracts_df = repartition_if_small(read(spark, data_dir, "inspection_feed"))
    raw_df = records.to_raw_schema(INSPECTIONS, extracts_df, "extracted_at")
    return records.cast_and_count_unparseable(raw_df, "extracted_at")


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each violation key per extract, including invalid extracts."""
    raw_df = records.to_raw_schema(
        VIOLATIONS, read(spark, data_dir, "violation_feed"), "extracted_at"
    )
    return records.count_violations(raw_df, "extracted_at")


def find_sentinel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that contain the placeholder instead of a score."""
    return records.find_placeholder_scores(read(spark, data_dir, "inspection_history"))


def clear_sentinel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspection history with placeholders cleared from the last and prior scores."""
    return records.clear_placeholder_scores(read(spark, data_dir, "inspection_history"))


def _read_raw_inputs(spark: SparkSession, data_dir: str) -> list[RawInput]:
    return [
        factory(tables[name], kind, read(spark, data_dir, tables[name]))
        for factory, tables in (
            (RawInput.of_feed, FEED_TABLES),
            (RawInput.of_history, HISTORY_TABLES),
        )
        for name, kind in RECORD_KINDS.items()
    ]


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable values in the feeds and the history that would fail a load."""
    return raw_audits.unreadable_values(_read_raw_inputs(spark, data_dir))


def bad_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate keys in the feeds and the history that would fail a load."""
    return raw_audits.bad_keys(_read_raw_inputs(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each history export."""
    return union_all(
        raw_audits.profile_columns(read(spark, data_dir, table_name)).select(
            F.lit(table_name).alias("source_table"), "*"
        )
        for table_name in HISTORY_TABLES.values()
    )


def feed_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields declared in page headers with those present in the records.

    ``padded_records`` counts the records that are missing a field their own page declares.
    """
    return raw_audits.audit_fields(read(spark, data_dir, "feed_pages"))


def feed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between violation records and the inspection feed of the same extract.

    Raw strings are compared with null-safe equality. Records with no matching inspection in the
    extract are skipped.
    """
    feeds = read_tables(spark, data_dir, "violation_feed", "inspection_feed")
    return raw_audits.feed_disagreements(*feeds)


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of new inspections, to help size the trailing window.

    Each id not yet stored counts once. Its lag is the days from its date to its first extract.
    """
    return change_audits.arrival_lag(
        *read_tables(spark, data_dir, "inspections", "inspection_feed")
    )


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, changed and unchanged rows in each extract.

    Typed values are compared with the id's previous row. An invalid extract has no effect.
    """
    tables = read_tables(spark, data_dir, "inspections", "inspection_feed")
    return change_audits.merge_change_counts(*tables)


def inspection_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 inspections table that preserves values merges overwrite.

    The stored row is version 1, and each valid extract that changes a reported value creates a
    new version. The current version has a null ``valid_to``.
    """
    tables = read_tables(spark, data_dir, "inspections", "inspection_feed")
    versions_df = change_audits.inspection_versions(*tables)
    return workspace.create_empty_warehouse(spark).save(
        "curated/inspection_versions", versions_df
    )


def withdrawn_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations that were deleted at the source but that merges retain.

    These are known keys missing from the latest valid extract that contains their inspection.
    """
    tables = read_tables(spark, data_dir, "violations", "violation_feed")
    return change_audits.withdrawn_violations(*tables)
