"""Jobs that update the coordinates of stored inspections, leaving other columns unchanged."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.operators.execution import materialize
from platewatch.operators.joins import join_lookup
from platewatch.plans import geocoding
from platewatch.plans.geocoding import LocationCounts
from platewatch.schemas import LOCATION_KEY
from platewatch.sources.csv_files import read_geocodes, write_geocodes
from platewatch.sources.geocoders import Geocoder
from platewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def backfill(
    warehouse: Warehouse, geocoder: Geocoder, run_no: int | None = None
) -> LocationCounts:
    """Geocode the locations that lack coordinates and update all their rows.

    Addresses that failed before are retried; already geocoded ones are skipped. With a
    ``run_no``, lookups are recorded in the warehouse's ``lookup_log`` before the table is updated.
    If that run made the table's latest commit, rerunning it is a no-op.
    """
    table = warehouse.inspections
    if run_no is not None and (commit_metadata := table.note()).get("run_no") == run_no:
        return LocationCounts(*commit_metadata["places"])
    pending = geocoding.pending_places(table.read())
    locations = materialize(
        geocoding.geocode_locations(pending, geocoder, "address_query", "http_status")
    )
    coordinates = geocoding.usable(locations)
    counts = LocationCounts(pending=locations.count(), located=coordinates.count())
    log.info("%d places pending, %d located", *counts)
    if run_no is not None:
        lookups = geocoding.summarize_lookups(locations).withColumn(
            "run_no", F.lit(run_no)
        )
        warehouse.lookup_log.replace_where(F.col("run_no") == run_no, lookups)
    if counts.located:
        table.draft_update(
            touched=lambda df: join_lookup(df, coordinates, LOCATION_KEY, "left_semi"),
            updates=[lambda df: geocoding.apply_positions(df, coordinates)],
        ).publish({"run_no": run_no, "places": counts})
    return counts


def regeocode(warehouse: Warehouse, geocoder: Geocoder) -> DataFrame:
    """Clear all coordinates, geocode every location again and return the coordinate changes.

    This fixes the stale coordinates that an inspection keeps when its address is corrected.
    """
    table = warehouse.inspections
    base_version = table.version()
    snapshot = table.read(base_version)
    locations = geocoding.geocode_locations(
        snapshot.select(*LOCATION_KEY).dropna().distinct(), geocoder
    )
    cleared = geocoding.clear_coordinates(snapshot)
    table.draft(
        geocoding.apply_positions(cleared, geocoding.usable(locations)), base_version
    ).publish()
    return geocoding.compare_coordinates(snapshot, table.read(base_version + 1))


def retag(warehouse: Warehouse, path: str, line_end: str = "\n") -> None:
    """Replace all coordinates from a saved geocode file, and report ungeocoded locations."""
    stage_saved_geocodes(warehouse, path, line_end)
    saved_geocodes = warehouse.saved_geocodes.read()
    warehouse.inspections.rewrite(lambda df: geocoding.retag(df, saved_geocodes))
    write_ungeocoded_places(warehouse)


def export(warehouse: Warehouse, output_dir: str) -> None:
    """Export the known coordinates in the format that ``retag`` and the initial load read."""
    write_geocodes(geocoding.known_positions(warehouse.inspections.read()), output_dir)


def stage_saved_geocodes(warehouse: Warehouse, path: str, line_end: str) -> None:
    """Load a geocode file into the staging area, so that a malformed file fails early."""
    warehouse.saved_geocodes.publish(read_geocodes(warehouse.spark, path, line_end))


def write_ungeocoded_places(warehouse: Warehouse) -> None:
    """Write the locations that still lack coordinates, by zip code."""
    warehouse.unlocated_places.publish(
        geocoding.build_worklist(warehouse.inspections.read())
    )
