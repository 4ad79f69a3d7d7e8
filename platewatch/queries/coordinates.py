"""Queries for geocoding and for exporting, repairing and validating coordinates."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.jobs import geocode
from platewatch.plans import addresses, geocoding
from platewatch.queries import workspace
from platewatch.session import scratch_folder
from platewatch.sources.csv_files import read_geocodes
from platewatch.sources.datasets import read


def geocode_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations that need coordinates, with their geocoder queries, by zip code."""
    return geocoding.build_worklist(read(spark, data_dir, "inspections"))


def geocode_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each pending location and return its coordinates or the failure reason.

    ``outcome`` is located, incomplete_address, no_reply, http_error or no_result.
    """
    pending_locations = geocoding.pending_places(read(spark, data_dir, "inspections"))
    return geocoding.geocode_locations(
        pending_locations, workspace.recorded_geocoder(spark, data_dir)
    )


def geocode_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode every location with missing coordinates and return the updated inspections.

    A result is applied to all rows for its location, including those that already have
    coordinates. No other column changes.
    """
    warehouse = workspace.create_seeded_warehouse(spark, data_dir)
    geocode.backfill(warehouse, workspace.recorded_geocoder(spark, data_dir))
    return warehouse.inspections.read()


def regeocode_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-geocode every location and report how far each inspection's coordinates moved.

    There is no fallback to the old coordinates: they are cleared if geocoding fails.
    """
    warehouse = workspace.create_seeded_warehouse(spark, data_dir)
    return geocode.regeocode(warehouse, workspace.recorded_geocoder(spark, data_dir))


def retag_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspections with all coordinates replaced from the saved geocode file.

    If a location has several saved positions, the smallest is used. Unmatched rows get null
    coordinates.
    """
    warehouse = workspace.create_seeded_warehouse(spark, data_dir)
    geocode.retag(warehouse, workspace.geocodes_as_csv(spark, data_dir))
    return warehouse.inspections.read()


def geocode_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the known coordinates to a geocode file and read it back."""
    export_dir = scratch_folder(spark, "geocode-export")
    geocode.export(workspace.create_seeded_warehouse(spark, data_dir), export_dir)
    return read_geocodes(spark, export_dir)


def geocode_seed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seed coordinates to a geocode file and read it back."""
    return read_geocodes(spark, workspace.geocodes_as_csv(spark, data_dir))


def geocode_from_known_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates from other inspections at the same address.

    The donor is the latest geocoded inspection of any permit with the same address query,
    compared case-insensitively. Reusing its coordinates saves a geocoder call.
    """
    return addresses.impute_coordinates(read(spark, data_dir, "inspections"))


def match_misspelt_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each address without coordinates to a geocoded address.

    Suggestions come from the same city, state and zip code, within an edit distance of two.
    """
    return addresses.suggest_spellings(read(spark, data_dir, "inspections"))


def coordinate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that are stored with conflicting coordinates.

    Each row is a position that differs from the location's most frequent one. These conflicts
    make the exported geocode file ambiguous.
    """
    return addresses.coordinate_conflicts(read(spark, data_dir, "inspections"))


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report geocoding coverage by zip code, city, state and overall."""
    return addresses.compute_geocode_coverage(read(spark, data_dir, "inspections"))
