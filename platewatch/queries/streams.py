"""Run the streaming jobs against a replay of the stored feeds and requests.

The input arrives as JSON files in ``increments`` batches, and the job restarts from its
checkpoint for each batch.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewatch.operators.execution import run_concurrently
from platewatch.queries import workspace
from platewatch.schemas import (
    DATE,
    INSPECTIONS,
    SCORE_REQUEST_SCHEMA,
    VIOLATIONS,
    RecordKind,
)
from platewatch.session import scratch_folder
from platewatch.sources.datasets import read
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming import feeds, requests
from platewatch.streaming.landing import Delivery, Landing, replay

INCREMENTS = 2


def _extracts(
    spark: SparkSession, data_dir: str, kind: RecordKind
) -> tuple[DataFrame, list[Delivery]]:
    landing_zone = Landing(
        spark, scratch_folder(spark, f"{kind.name}-landing"), kind.extract
    )
    extracts_df = workspace.extracts(spark, data_dir, kind)
    return landing_zone.stream(), landing_zone.prepare(
        extracts_df, F.col("extracted_at")
    )


def _run_stream_ingest(
    spark: SparkSession, data_dir: str, kind: RecordKind, increments: int
) -> DataFrame:
    warehouse = workspace.create_seeded_warehouse(spark, data_dir)
    stream, deliveries = _extracts(spark, data_dir, kind)
    replay(deliveries, lambda: feeds.ingest(warehouse, kind, stream), increments)
    return warehouse.curated(kind).read()


def stream_ingest_inspections(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Upsert a stream of extracts into the inspections table and return its rows.

    The result matches ``late_data_replay`` regardless of how the extracts are batched.
    """
    return _run_stream_ingest(spark, data_dir, INSPECTIONS, increments)


def stream_ingest_violations(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Upsert violation counts from a stream of overlapping extracts and return the table."""
    return _run_stream_ingest(spark, data_dir, VIOLATIONS, increments)


def stream_latest_scores(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Maintain each restaurant's latest score as extracts and corrections arrive.

    If a correction moves an inspection to an earlier date or another permit, an older inspection
    can become the latest again. Invalid extracts are skipped.
    """
    warehouse = workspace.create_seeded_warehouse(spark, data_dir)
    stream, deliveries = _extracts(spark, data_dir, INSPECTIONS)
    replay(deliveries, lambda: feeds.track_latest_scores(warehouse, stream), increments)
    return feeds.latest_scores(warehouse).read()


def stream_geocode_locations(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Geocode each address when it first appears in the feed and return all addresses seen."""
    warehouse = workspace.create_empty_warehouse(spark)
    geocoder = workspace.recorded_geocoder(spark, data_dir)
    stream, deliveries = _extracts(spark, data_dir, INSPECTIONS)
    replay(
        deliveries,
        lambda: feeds.geocode_addresses(warehouse, stream, geocoder),
        increments,
    )
    return feeds.known_addresses(warehouse).read()


def stream_orphan_violations(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Find violations whose inspection does not arrive within the trailing window.

    A violation is matched if its inspection is already stored or appears in an extract at most
    21 days before or after its own. Unmatched rows are counted per extract and inspection ID.
    """
    warehouse = workspace.create_seeded_warehouse(spark, data_dir)
    (violation_stream, violation_deliveries), (
        inspection_stream,
        inspection_deliveries,
    ) = run_concurrently(
        spark,
        lambda: _extracts(spark, data_dir, VIOLATIONS),
        lambda: _extracts(spark, data_dir, INSPECTIONS),
    )
    replay(
        violation_deliveries + inspection_deliveries,
        lambda: feeds.track_unmatched_violations(
            warehouse, violation_stream, inspection_stream
        ),
        increments,
    )
    return feeds.unmatched_violations(warehouse).read()


def _replay_requests(
    warehouse: Warehouse,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    increments: int,
) -> None:
    """Replay the request log, grouped by day, through a ``streaming.requests`` job."""
    spark = warehouse.spark
    landing_zone = Landing(
        spark, scratch_folder(spark, "requests-landing"), SCORE_REQUEST_SCHEMA
    )
    received_date = F.col("received_at").cast(DATE)
    deliveries = landing_zone.prepare(
        read(spark, data_dir, "score_requests"), received_date
    )
    stream = requests.read_landed_requests(spark, landing_zone.folder)
    read_tokens = partial(read, spark, data_dir, "api_tokens")
    replay(deliveries, lambda: job(warehouse, stream, read_tokens), increments)


def stream_answer_requests(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Deduplicate a stream of raw score requests and return the responses."""
    warehouse = workspace.create_seeded_warehouse(spark, data_dir)
    _replay_requests(warehouse, data_dir, requests.answer_requests, increments)
    return requests.answers(warehouse).read().drop("last_run")


def stream_request_traffic(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Count accepted and rejected score requests per hour as they arrive."""
    warehouse = workspace.create_empty_warehouse(spark)
    _replay_requests(warehouse, data_dir, requests.count_traffic, increments)
    return requests.hourly_traffic(warehouse).read()
