"""Feed service ingestion: fetch and save both feeds' pages, refresh tables, and log each run."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions.geo import has_coordinates
from platewatch.jobs.refresh import (
    GEOCODE,
    SKIPPED,
    refresh,
    get_run_labels,
    get_pending_runs,
)
from platewatch.operators.execution import (
    run_concurrently,
    create_small_dataframe,
    union_all,
)
from platewatch.plans.batches import format_batch_name
from platewatch.plans.raw_audits import audit_fields
from platewatch.schemas import RECORD_KINDS, SERVICE_LOG_SCHEMA, TIMESTAMP_NTZ, columns
from platewatch.sources import feed_service
from platewatch.sources.geocoders import Geocoder
from platewatch.sources.warehouse import Warehouse


def run_service(
    warehouse: Warehouse,
    feeds: Mapping[str, dict],
    geocoder: Geocoder,
    *run_times: datetime,
) -> DataFrame:
    """Process the pending runs in ``run_times`` and return the log entries for all requested runs.

    ``feeds`` maps each feed name to its ``feed_service.read_pages`` options. All pages are saved
    to ``Warehouse.feed_pages`` before ``refresh`` reads them. As a result, a failed or truncated
    page fails its load, and a run over an empty window still geocodes.

    Entries are written to ``Warehouse.service_log``. In addition to the run log metrics,
    ``padded_count`` counts the declared fields missing from a load's records, and ``table_rows``
    is the table's row count after the step (for geocoding, the number of geocoded inspections).

    The pages table's metadata records the runs and the table versions that preceded them. The same
    metadata is written to the log, so a job interrupted between the two writes is resumed first,
    from its saved pages.
    """
    spark = warehouse.spark
    pages_table = warehouse.feed_pages
    service_log = warehouse.service_log
    requested_runs = get_run_labels(
        create_small_dataframe(
            spark, zip(run_times), columns(extracted_at=TIMESTAMP_NTZ)
        )
    )
    resumed_runs = (
        _load_saved_pages(warehouse, geocoder)
        if pages_table.note() != service_log.note()
        else []
    )
    if pending_runs := [
        run
        for run in get_pending_runs(warehouse, requested_runs)
        if run not in resumed_runs
    ]:
        versions = {
            name: warehouse.curated(kind).version()
            for name, kind in RECORD_KINDS.items()
        }
        metadata = {
            "fetch": pages_table.version() + 1,
            "runs": pending_runs,
            "versions": versions,
        }
        pages_table.replace_where(
            format_batch_name().isin(pending_runs),
            _fetch_pages(warehouse, feeds, pending_runs),
            metadata,
        )
        _load_saved_pages(warehouse, geocoder)
    return service_log.read().filter(format_batch_name("run_at").isin(requested_runs))


def _fetch_pages(
    warehouse: Warehouse, feeds: Mapping[str, dict], runs: Sequence[str]
) -> DataFrame:
    run_times = list(map(datetime.fromisoformat, runs))
    pages = union_all(
        feed_service.read_pages(warehouse.spark, name, run_times, **feeds[name])
        for name in RECORD_KINDS
    )
    return pages.withColumn(
        "page_id", F.xxhash64("extracted_at", "feed_name", "page_id")
    )


def _load_saved_pages(warehouse: Warehouse, geocoder: Geocoder) -> list[str]:
    """Refresh from the most recently saved pages, log their runs, and return the run labels."""
    metadata = warehouse.feed_pages.note()
    runs = metadata["runs"]
    pages = warehouse.feed_pages.read().filter(format_batch_name().isin(runs))
    refresh(warehouse, pages, geocoder)
    entries_df = create_small_dataframe(
        warehouse.spark,
        _build_service_log_entries(warehouse, pages, metadata),
        SERVICE_LOG_SCHEMA,
    )
    warehouse.service_log.replace_where(
        format_batch_name("run_at").isin(runs), entries_df, metadata
    )
    return runs


def _build_service_log_entries(
    warehouse: Warehouse, pages: DataFrame, metadata: dict
) -> list[tuple]:
    """Build the service log rows. Only a few rows per run are collected to the driver."""
    steps = warehouse.run_log.read().filter(format_batch_name().isin(metadata["runs"]))
    padding = (
        audit_fields(pages).groupBy("extracted_at", "feed_name").sum("padded_records")
    )
    snapshots = {
        name: warehouse.curated(kind).read(metadata["versions"][name])
        for name, kind in RECORD_KINDS.items()
    }

    def count_table_rows(name: str) -> tuple[int, dict[datetime, int]]:
        """Return a table's row count before the runs and the number of rows each run inserted."""
        # Keys compress so well that Spark's file-size estimate would broadcast millions of them.
        existing = snapshots[name].hint("merge")
        inserted = (
            warehouse.curated(RECORD_KINDS[name])
            .read()
            .join(existing, RECORD_KINDS[name].key, "left_anti")
        )
        return snapshots[name].count(), dict(
            inserted.groupBy("created_ymd").count().collect()
        )

    steps, padding, initial_geocoded_count, *table_counts = run_concurrently(
        warehouse.spark,
        steps.collect,
        padding.collect,
        snapshots["inspections"].filter(has_coordinates()).count,
        *(partial(count_table_rows, name) for name in RECORD_KINDS),
    )
    geocoded_by_run = {
        s.extracted_at: s.newly_located_rows for s in steps if s.newly_located_rows
    }
    counts_by_step = {
        **dict(zip(RECORD_KINDS, table_counts)),
        GEOCODE: (initial_geocoded_count, geocoded_by_run),
    }
    padded_counts = {(run, feed): count for run, feed, count in padding}

    def build_entry(
        run_time: datetime,
        step: str,
        status: str,
        row_count: int,
        located_count: int,
        _,
    ) -> tuple:
        initial_count, added_by_run = counts_by_step[step]
        table_rows = initial_count + sum(
            count for added_at, count in added_by_run.items() if added_at <= run_time
        )
        load_attempted = step != GEOCODE and status != SKIPPED
        padded_count = (
            padded_counts.get((run_time, step), 0) if load_attempted else None
        )
        return (
            run_time,
            step,
            status,
            row_count,
            located_count,
            padded_count,
            table_rows,
        )

    return [build_entry(*step) for step in steps]
