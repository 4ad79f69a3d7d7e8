"""Build the curated tables from bulk exports, and rebuild the whole warehouse from raw inputs."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame

from platewatch.functions.times import timestamp_ntz_literal
from platewatch.jobs.geocode import write_ungeocoded_places, stage_saved_geocodes
from platewatch.jobs.load import start_load
from platewatch.jobs.refresh import refresh
from platewatch.operators.best import max_row_per_key
from platewatch.operators.execution import run_concurrently
from platewatch.operators.joins import partition_by_key
from platewatch.plans import batches, geocoding
from platewatch.plans.batches import CheckedBatches, Verdict
from platewatch.plans.bulk_search import nearest_for_points
from platewatch.schemas import INSPECTIONS, LOCATION_KEY, VIOLATIONS, RecordKind
from platewatch.sources.csv_files import read_history
from platewatch.sources.geocoders import Geocoder
from platewatch.sources.warehouse import Warehouse, register_view


@dataclass(frozen=True)
class Exports:
    """Paths to the CSV exports. A table with no export path is left unchanged."""

    inspections: str | None = None
    violations: str | None = None
    geocodes: str | None = None
    line_end: str = "\n"


def initial_load(
    warehouse: Warehouse, exports: Exports, run_time: datetime
) -> dict[str, list[Verdict]]:
    """Overwrite the curated tables from the exports and return the batch log entries by table.

    Files are applied in name order, and an invalid file is rejected entirely. Inspections get
    their coordinates from the saved geocodes; the remaining locations are listed for geocoding.
    """
    if exports.geocodes is not None:
        stage_saved_geocodes(warehouse, exports.geocodes, exports.line_end)
    folders = [(INSPECTIONS, exports.inspections), (VIOLATIONS, exports.violations)]
    load_tasks = {
        kind.name: partial(
            _load_table, warehouse, kind, folder, exports.line_end, run_time
        )
        for kind, folder in folders
        if folder is not None
    }
    return dict(
        zip(load_tasks, run_concurrently(warehouse.spark, *load_tasks.values()))
    )


def _load_table(
    warehouse: Warehouse,
    kind: RecordKind,
    folder: str,
    line_end: str,
    run_time: datetime,
) -> list[Verdict]:
    history = read_history(warehouse.spark, kind, folder, line_end)
    load = start_load(warehouse, kind, batches.from_history(kind, history))
    loaded_at = timestamp_ntz_literal(run_time)

    def publish() -> None:
        if kind is INSPECTIONS:
            saved_geocodes = warehouse.saved_geocodes.read()
            warehouse.inspections.publish(
                _latest_inspections_with_coordinates(
                    load.checked, saved_geocodes, loaded_at
                )
            )
            write_ungeocoded_places(warehouse)
        else:
            warehouse.violations.publish(
                batches.net_changes(kind, load.checked.sound, loaded_at)
            )

    run_concurrently(warehouse.spark, publish, load.report_offenders)
    load.log_verdicts()
    return load.checked.verdicts


def _latest_inspections_with_coordinates(
    checked: CheckedBatches, saved_geocodes: DataFrame, loaded_at: Column
) -> DataFrame:
    """Return the latest row for each inspection, with coordinates from ``saved_geocodes``.

    Full rows are shuffled once, by id. Only ids and location keys go through the geocode join.
    """
    key = INSPECTIONS.key
    partition_by_id = partial(
        partition_by_key, key=key, row_count=checked.accepted_rows
    )
    latest_inspections = batches.net_changes(
        INSPECTIONS, partition_by_id(checked.sound), loaded_at
    )
    locations = geocoding.retag(
        checked.sound.select("batch", *key, *LOCATION_KEY), saved_geocodes
    )
    coordinates = max_row_per_key(
        partition_by_id(locations.drop(*LOCATION_KEY)), key, ["batch"]
    )
    return latest_inspections.join(coordinates.drop("batch").hint("merge"), key)


def rebuild(
    warehouse: Warehouse,
    exports: Exports,
    load_time: datetime,
    pages: DataFrame,
    geocoder: Geocoder,
) -> None:
    """Populate a new warehouse with the initial load, then replay every run in ``pages``.

    The run log is created once the initial load is complete, so a restart resumes from there.
    """
    if not warehouse.run_log.exists():
        initial_load(warehouse, exports, load_time)
        warehouse.run_log.point_to([])
    refresh(warehouse, pages, geocoder)
    warehouse.inspections.follow(register_view)


def rebuild_and_search(
    warehouse: Warehouse,
    exports: Exports,
    load_time: datetime,
    pages: DataFrame,
    geocoder: Geocoder,
    points: DataFrame,
) -> DataFrame:
    """Run ``rebuild``, then query the rebuilt table for the restaurants nearest each point."""
    rebuild(warehouse, exports, load_time, pages, geocoder)
    return nearest_for_points(warehouse.inspections.read(), points)
