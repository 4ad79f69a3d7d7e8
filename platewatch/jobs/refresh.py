"""Scheduled job: load inspections, load violations, then geocode rows with missing coordinates."""

import logging
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions.times import timestamp_ntz_literal
from platewatch.jobs.load import StagedLoad, start_load
from platewatch.operators.execution import (
    materialize,
    run_concurrently,
    create_small_dataframe,
)
from platewatch.plans import batches, catch_up
from platewatch.plans.batches import FAILURE, SUCCESS, format_batch_name
from platewatch.plans.catch_up import GeocodeProgress
from platewatch.schemas import INSPECTIONS, RUN_LOG_SCHEMA, VIOLATIONS, RecordKind
from platewatch.sources.feed_pages import (
    broken_pages,
    split_into_chunks,
    explode_page_records,
    parse_pages,
)
from platewatch.sources.geocoders import Geocoder
from platewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

GEOCODE = "geocode"
SKIPPED = "skipped"
# Key in the inspections table's version metadata that records the latest merged run.
LAST_RUN = "last_run"


class RunLogEntry(NamedTuple):
    """A run log row. ``row_count`` counts records for a load step and places for geocoding."""

    extracted_at: datetime
    step: str
    status: str
    row_count: int | None = None
    located_count: int | None = None
    newly_located_rows: int | None = None


def refresh(
    warehouse: Warehouse,
    pages: DataFrame,
    geocoder: Geocoder,
    run_time: datetime | None = None,
) -> list[RunLogEntry]:
    """Process the pending runs in ``pages``, up to and including ``run_time``.

    Each ``extracted_at`` identifies a run; without ``run_time`` there is no cutoff. A run stops at
    its first failed load, which merges nothing, and later runs continue. A backlog is processed
    in a single pass and produces the same tables and log as one call per run. Each step is logged,
    and the log entries are returned.

    Both tables are written concurrently, but inspections are published first, so readers never
    see violations before their inspections, and an error in the violations load leaves the
    inspections merged. The run log is written last, so an interrupted job's runs are still
    pending on restart.
    """
    if run_time is not None:
        pages = pages.filter(F.col("extracted_at") <= timestamp_ntz_literal(run_time))
    runs = get_pending_runs(warehouse, get_run_labels(pages))
    if not runs:
        return []
    parsed = materialize(
        split_into_chunks(parse_pages(pages.filter(format_batch_name().isin(runs))))
    )
    broken_batches = set(
        broken_pages(parsed)
        .select("feed_name", format_batch_name())
        .distinct()
        .collect()
    )

    def stage_feed(kind: RecordKind, eligible_runs: list[str]) -> StagedLoad:
        """Stage and validate one batch per run for a feed, skipping runs with a broken page."""
        complete_runs = [
            run for run in eligible_runs if (kind.name, run) not in broken_batches
        ]
        feed_pages = parsed.filter(
            (F.col("feed_name") == kind.name) & format_batch_name().isin(complete_runs)
        )
        raw = batches.from_extracts(
            kind, explode_page_records(feed_pages), windowed=True
        )
        return start_load(warehouse, kind, raw, expected=complete_runs)

    inspections = stage_feed(INSPECTIONS, runs)
    accepted_runs = inspections.checked.accepted
    try:
        violations = stage_feed(VIOLATIONS, accepted_runs)
    except Exception:
        # The job fails in the first run to reach this step, so merge only that run's inspections.
        _merge_inspections(inspections, accepted_runs[:1], [], geocoder)
        raise

    geocode_progress, violation_draft, *_ = run_concurrently(
        warehouse.spark,
        lambda: _merge_inspections(
            inspections, accepted_runs, violations.checked.accepted, geocoder
        ),
        violations.draft_merge,
        inspections.report_offenders,
        violations.report_offenders,
        lambda: warehouse.broken_pages.replace_where(
            format_batch_name().isin(runs), broken_pages(parsed)
        ),
    )
    if violation_draft:
        violation_draft.publish()
    run_concurrently(warehouse.spark, inspections.log_verdicts, violations.log_verdicts)

    entries = [
        entry
        for run in runs
        for entry in _build_run_log_entries(
            run, [inspections, violations], geocode_progress
        )
    ]
    entries_df = create_small_dataframe(warehouse.spark, entries, RUN_LOG_SCHEMA)
    warehouse.run_log.replace_where(format_batch_name().isin(runs), entries_df)
    for entry in entries:
        level = logging.WARNING if entry.status == FAILURE else logging.INFO
        log.log(
            level,
            "Run %s, %s: %s (count %s, places located %s, rows located %s)",
            *entry
        )
    return entries


def get_pending_runs(warehouse: Warehouse, runs: list[str]) -> list[str]:
    """Return the ``runs`` after the last logged run, including that run if it failed."""
    if not warehouse.run_log.exists():
        return runs
    final_steps = warehouse.run_log.read().filter(F.col("step") == GEOCODE)
    latest_entry = (
        final_steps.orderBy(F.desc("extracted_at"))
        .select(format_batch_name(), "status")
        .first()
    )
    last_run, status = latest_entry or ("", SUCCESS)
    return [
        run for run in runs if run > last_run or (run == last_run and status != SUCCESS)
    ]


def get_run_labels(rows: DataFrame) -> list[str]:
    """Return the sorted, distinct ``extracted_at`` values, formatted by ``format_batch_name``."""
    run_times = rows.select("extracted_at").distinct()
    return sorted(run for (run,) in run_times.select(format_batch_name()).collect())


def _merge_inspections(
    load: StagedLoad, merge_runs: list[str], geocode_runs: list[str], geocoder: Geocoder
) -> dict[str, GeocodeProgress]:
    """Merge the ``merge_runs`` batches, geocode after each of ``geocode_runs``, and publish once.

    Returns the geocoding counts per run, which are also stored in the table's version metadata.
    If the job fails before logging them, they cannot be recomputed, because the places are no
    longer pending. On restart, the metadata identifies the runs the table already includes.
    """
    table = load.warehouse.inspections
    saved_progress = table.note().get(GEOCODE, {})
    progress = {
        run: GeocodeProgress(*saved_progress[run])
        for run in geocode_runs
        if run in saved_progress
    }
    high_watermark = max(progress, default="")
    to_merge = [run for run in merge_runs if run > high_watermark]
    to_geocode = [run for run in geocode_runs if run > high_watermark]
    if not to_merge:
        return progress

    incoming = load.checked.sound.filter(batches.is_in_batches(to_merge))
    changes = [batches.net_changes(INSPECTIONS, incoming, batches.parse_batch_time())]
    if to_geocode:
        geocoded = catch_up.geocode_runs(table.read(), incoming, to_geocode, geocoder)
        changes.append(geocoded.positions)
        progress |= geocoded.counts
    metadata = {GEOCODE: progress, LAST_RUN: to_merge[-1]}
    table.draft_merge(*changes, keep=batches.PRESERVED_COLUMNS).publish(metadata)
    log.info("The inspections now include the runs up to %s", to_merge[-1])
    return progress


def _build_run_log_entries(
    run: str, loads: list[StagedLoad], places: dict[str, GeocodeProgress]
) -> Iterator[RunLogEntry]:
    """Yield the log entries for one run. Steps after a failed load are marked as skipped."""
    run_time = datetime.fromisoformat(run)
    has_failed = False
    for load in loads:
        result = load.checked.verdict_on(run)
        if has_failed:
            yield RunLogEntry(run_time, load.kind.name, SKIPPED)
        elif result is None:
            yield RunLogEntry(run_time, load.kind.name, FAILURE)
        else:
            yield RunLogEntry(run_time, load.kind.name, result.status, result.row_count)
        has_failed = result is None or result.status == FAILURE
    if has_failed:
        yield RunLogEntry(run_time, GEOCODE, SKIPPED)
    else:
        yield RunLogEntry(run_time, GEOCODE, SUCCESS, *places[run])
