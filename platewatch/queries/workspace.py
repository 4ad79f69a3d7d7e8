"""Scratch warehouses and files for running jobs over a folder of Parquet inputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewatch.jobs.initial_load import Exports
from platewatch.operators.execution import run_concurrently
from platewatch.schemas import INSPECTIONS, RECORD_KINDS, VIOLATIONS, RecordKind
from platewatch.session import scratch_folder
from platewatch.sources import csv_files
from platewatch.sources.datasets import get_table_path, read
from platewatch.sources.geocoders import RecordedGeocoder
from platewatch.sources.warehouse import Warehouse

FEED_TABLES = {INSPECTIONS.name: "inspection_feed", VIOLATIONS.name: "violation_feed"}
HISTORY_TABLES = {
    INSPECTIONS.name: "inspection_history",
    VIOLATIONS.name: "violation_history",
}


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the session's shared folder."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose curated tables reference the input tables without copying them."""
    warehouse = create_empty_warehouse(spark)
    for kind in RECORD_KINDS.values():
        warehouse.curated(kind).point_to([get_table_path(data_dir, kind.name)])
    return warehouse


def extracts(spark: SparkSession, data_dir: str, kind: RecordKind) -> DataFrame:
    """Read all stored extracts for one feed."""
    return read(spark, data_dir, FEED_TABLES[kind.name])


def recorded_geocoder(spark: SparkSession, data_dir: str) -> RecordedGeocoder:
    """Create a geocoder that replays recorded responses."""
    return RecordedGeocoder(read(spark, data_dir, "geocoder_replies"))


def history_as_csv(spark: SparkSession, data_dir: str, kind: RecordKind) -> str:
    """Export the stored history to CSV and return the output folder."""
    folder = scratch_folder(spark, f"{kind.name}-exports")
    csv_files.write_history(
        read(spark, data_dir, HISTORY_TABLES[kind.name]), kind, folder
    )
    return folder


def geocodes_as_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the saved geocodes to CSV and return the output folder."""
    folder = scratch_folder(spark, "geocodes")
    csv_files.write_geocodes(read(spark, data_dir, "initial_geocodes"), folder)
    return folder


def exports(spark: SparkSession, data_dir: str, *kinds: RecordKind) -> Exports:
    """Write the CSV inputs for an initial load of ``kinds`` and return their paths."""
    writers = {
        kind.name: partial(history_as_csv, spark, data_dir, kind) for kind in kinds
    }
    if INSPECTIONS in kinds:
        writers["geocodes"] = partial(geocodes_as_csv, spark, data_dir)
    return Exports(**dict(zip(writers, run_concurrently(spark, *writers.values()))))
