"""Streaming jobs over landed feed extracts. Micro-batches contain complete extracts, oldest first.

Results do not depend on the number of extracts per micro-batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewatch.functions.geo import has_coordinates
from platewatch.functions.text import address_query, trimmed_inspection_id
from platewatch.functions.times import LOOKBACK_DAYS, timestamp_ntz_literal
from platewatch.jobs.load import load_extracts
from platewatch.operators.best import max_row_per_key
from platewatch.operators.execution import materialize, run_concurrently
from platewatch.operators.joins import split_by_key
from platewatch.plans import batches, geocoding
from platewatch.plans.search import latest_per_permit, update_latest
from platewatch.schemas import (
    INSPECTION_SCHEMA,
    INSPECTIONS,
    LONG,
    POSITION_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    RecordKind,
    columns,
    select_fields,
)
from platewatch.sources.geocoders import Geocoder
from platewatch.sources.table import Table
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming import increments

_SCORE_SCHEMA = select_fields(
    INSPECTION_SCHEMA,
    ["permit_number", "inspection_id", "facility", "inspection_date", "score", "grade"],
)


def ingest(
    warehouse: Warehouse,
    kind: RecordKind,
    extracts_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads the trailing window of each extract into a curated table."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_extracts(warehouse, kind, batch_df, windowed=True)

    return increments.start(
        warehouse, f"ingest_{kind.name}", extracts_df, process_batch, trigger_interval
    )


def latest_scores(warehouse: Warehouse) -> Table:
    """Return the table of each permit's latest inspection, maintained by ``track_latest_scores``."""
    return warehouse.table("curated/latest_scores", _SCORE_SCHEMA)


def track_latest_scores(
    warehouse: Warehouse, extracts_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``latest_scores``, bootstrapping from the warehouse's inspections.

    A correction can move an inspection to an earlier date or another permit, making an older
    inspection the latest again. The job therefore stores six columns of every inspection as state.
    """
    state_table = warehouse.table(
        "stage/inspection_scores", _SCORE_SCHEMA, INSPECTIONS.key
    )
    latest_table = latest_scores(warehouse)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        valid_df = batches.check(
            INSPECTIONS, batches.from_extracts(INSPECTIONS, batch_df)
        ).sound
        deduplicated_df = max_row_per_key(
            valid_df.select("batch", *_SCORE_SCHEMA.names), state_table.key, ["batch"]
        )
        changes_df = materialize(deduplicated_df.drop("batch"))
        state_table.merge(changes_df)
        update = update_latest(latest_table.read(), changes_df, state_table.read())
        latest_table.draft_update(
            update.outdated, [update.unaffected, lambda _: update.rows]
        ).publish()

    if not (state_table.exists() and latest_table.exists()):
        initial_df = (
            state_table if state_table.exists() else warehouse.inspections
        ).read()
        run_concurrently(
            warehouse.spark,
            lambda: state_table.publish(initial_df),
            lambda: latest_table.publish(
                latest_per_permit(initial_df, *_SCORE_SCHEMA.names)
            ),
        )
    return increments.start(
        warehouse, "latest_scores", extracts_df, process_batch, trigger_interval
    )


def known_addresses(warehouse: Warehouse) -> Table:
    """Return the table of all addresses seen in the feed, maintained by ``geocode_addresses``."""
    stats_schema = columns(
        address_query=STRING,
        first_seen=TIMESTAMP_NTZ,
        last_seen=TIMESTAMP_NTZ,
        row_count=LONG,
    )
    schema = columns(stats_schema, select_fields(INSPECTION_SCHEMA, POSITION_COLUMNS))
    return warehouse.table("curated/known_addresses", schema, key=["address_query"])


def geocode_addresses(
    warehouse: Warehouse,
    extracts_df: DataFrame,
    geocoder: Geocoder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain first and last seen times, row counts and coordinates in ``known_addresses``.

    An address is geocoded each time it appears until it has coordinates, and is skipped after that.
    """
    table = known_addresses(warehouse)
    key = table.key
    address_stats_df = (
        extracts_df.select(address_query().alias("address_query"), "extracted_at")
        .groupBy(*key)
        .agg(
            F.min("extracted_at").alias("first_seen"),
            F.max("extracted_at").alias("last_seen"),
            F.count("*").alias("row_count"),
        )
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        addresses_df = materialize(batch_df.dropna(subset=key))
        geocoded_df = split_by_key(
            table.read().filter(has_coordinates()), addresses_df, key
        ).matched
        pending_df = addresses_df.join(geocoded_df, key, "left_anti")
        table.merge(
            addresses_df,
            geocoding.look_up(pending_df, geocoder).select(*key, *POSITION_COLUMNS),
        )

    return increments.start(
        warehouse, "known_addresses", address_stats_df, process_batch, trigger_interval
    )


def unmatched_violations(warehouse: Warehouse) -> Table:
    """Return the table of violations with no inspection yet. See ``track_unmatched_violations``."""
    schema = columns(extracted_at=TIMESTAMP_NTZ, inspection_id=STRING, row_count=LONG)
    return warehouse.table("reports/unmatched_violations", schema)


def track_unmatched_violations(
    warehouse: Warehouse,
    violation_extracts_df: DataFrame,
    inspection_extracts_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``unmatched_violations``: violations whose inspection is neither in the warehouse
    nor in the feed within ``LOOKBACK_DAYS`` before or after the violation's extraction.

    A violation is reported immediately and removed when its inspection arrives. A stream-stream
    outer join would delay it by three weeks, and indefinitely once the feed ends.
    """
    unmatched_table = unmatched_violations(warehouse)
    state_table = warehouse.table(
        "stage/recent_inspection_ids", columns(id=STRING, seen_at=TIMESTAMP_NTZ)
    )
    match_window = F.lit(timedelta(days=LOOKBACK_DAYS))
    key = ["extracted_at", "inspection_id"]
    combined_df = violation_extracts_df.select(
        *key, F.lit(True).alias("is_violation")
    ).union(inspection_extracts_df.select(*key, F.lit(False)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = materialize(
            batch_df.groupBy("is_violation", *key).agg(F.count("*").alias("row_count"))
        )
        violations_df = counts_df.filter("is_violation").drop("is_violation")
        new_ids_df = counts_df.filter("NOT is_violation").select(
            trimmed_inspection_id(), "extracted_at"
        )
        seen_ids_df = state_table.read().union(new_ids_df).distinct()

        min_extracted_at = counts_df.select(F.min("extracted_at")).first()[0]
        if min_extracted_at and not increments.is_batch_committed(
            unmatched_table, batch_id
        ):
            # Older entries are final: nothing in this micro-batch can match them or add to their counts.
            is_open = (
                F.col("extracted_at")
                >= timestamp_ntz_literal(min_extracted_at) - match_window
            )
            grouped_counts = (
                unmatched_table.read()
                .filter(is_open)
                .unionByName(violations_df)
                .groupBy(*key)
            )
            pending_df = grouped_counts.agg(F.sum("row_count").alias("row_count"))
            in_window = F.abs(F.col("seen_at") - F.col("extracted_at")) <= match_window
            candidates_df = pending_df.join(
                seen_ids_df,
                (trimmed_inspection_id() == F.col("id")) & in_window,
                "left_anti",
            )
            unmatched_df = _filter_unmatched_violations(
                materialize(candidates_df), warehouse.inspections.read()
            )
            unmatched_table.draft_update(
                touched=lambda df: df.filter(is_open),
                updates=[lambda df: df.filter(~is_open), lambda _: unmatched_df],
            ).publish(increments.make_batch_metadata(batch_id))

        # Evict state too old to match the latest violation, since no later one can match it either.
        watermark = violations_df.agg(F.max("extracted_at") - match_window).scalar()
        state_table.publish(
            seen_ids_df.filter(F.coalesce(F.col("seen_at") >= watermark, F.lit(True)))
        )

    return increments.start(
        warehouse, "unmatched_violations", combined_df, process_batch, trigger_interval
    )


def _filter_unmatched_violations(
    violations_df: DataFrame, inspections_df: DataFrame
) -> DataFrame:
    """Return the violations with no matching inspection.

    Stored inspection IDs are only scanned; just the few these violations reference are joined.
    """
    join_key = trimmed_inspection_id().alias("id")
    matched_ids_df = split_by_key(
        inspections_df.select(join_key), violations_df.select(join_key), ["id"]
    ).matched
    return violations_df.join(
        matched_ids_df, trimmed_inspection_id() == F.col("id"), "left_anti"
    )
