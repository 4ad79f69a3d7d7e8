"""Test that large feed pages are not buffered in memory in bulk, using synthetic records."""

import json
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from platewatch.jobs import refresh
from platewatch.operators.execution import materialize
from platewatch.schemas import FEED_PAGE_SCHEMA, GEOCODER_RESPONSE_SCHEMA, VIOLATIONS
from platewatch.sources import feed_service
from platewatch.sources.geocoders import RecordedGeocoder
from platewatch.sources.transports import ArchiveTransport
from tests.helpers import frame, collect_rows

RUN_TIME = datetime(2024, 1, 31)


def page(page_id, feed, num_records):
    body = [
        {"inspection_id": f"{page_id}-{n}", "date": "2024-01-30"}
        for n in range(num_records)
    ]
    return page_id, feed, RUN_TIME, 200, None, json.dumps(body)


def test_large_pages_are_written_with_few_rows_per_row_group(spark, warehouse):
    pages_df = frame(
        spark, [page(n, "inspections", 40_000) for n in range(16)], FEED_PAGE_SCHEMA
    )
    warehouse.feed_pages.publish(pages_df.coalesce(1))
    (file,) = warehouse.feed_pages.read().inputFiles()
    metadata = pq.read_metadata(file)
    sizes = [metadata.row_group(n).num_rows for n in range(metadata.num_row_groups)]
    assert sum(sizes) == 16 and max(sizes) <= 6


def test_parquet_statistics_are_disabled_for_body_column(spark, warehouse):
    pages_df = frame(
        spark, [page(n, "inspections", 3) for n in range(4)], FEED_PAGE_SCHEMA
    )
    warehouse.feed_pages.publish(pages_df.coalesce(1))
    (file,) = warehouse.feed_pages.read().inputFiles()
    row_group = pq.read_metadata(file).row_group(0)
    assert not row_group.column(FEED_PAGE_SCHEMA.names.index("body")).is_stats_set
    assert row_group.column(
        FEED_PAGE_SCHEMA.names.index("extracted_at")
    ).statistics.has_min_max


def test_page_size_is_bounded_for_highly_compressible_records(spark, tmp_path):
    record = {"inspection_id": "1", "date": "2024-01-30", "extracted_at": RUN_TIME}
    extracts_df = frame(spark, [record] * 9000, VIOLATIONS.extract)
    archive = tmp_path.as_uri()
    feed_service.write_archive(extracts_df, VIOLATIONS, archive)
    pages_df = feed_service.read_pages(
        spark, "violations", RUN_TIME, transport=ArchiveTransport, archive=archive
    )
    sizes = [len(json.loads(row.body)) for row in pages_df.collect()]
    assert sum(sizes) == 9000 and max(sizes) <= 2000


def test_large_page_is_checkpointed_in_chunks_and_fully_loaded(
    spark, warehouse, monkeypatch
):
    checkpoints = []

    def spy_materialize(df):
        checkpoints.append(materialize(df))
        return checkpoints[-1]

    monkeypatch.setattr(refresh, "materialize", spy_materialize)
    failed_page = (3, "violations", RUN_TIME, 503, None, None)
    large_page = page(1, "inspections", 1001)
    empty_page = page(2, "inspections", 0)
    pages_df = frame(spark, [large_page, empty_page, failed_page], FEED_PAGE_SCHEMA)
    steps = refresh.refresh(
        warehouse,
        pages_df,
        RecordedGeocoder(frame(spark, [], GEOCODER_RESPONSE_SCHEMA)),
    )
    assert checkpoints[0].select(F.max(F.size("records"))).first()[0] <= 250
    outcomes = [(step.status, step.row_count) for step in steps]
    assert outcomes == [("success", 1001), ("failure", None), ("skipped", None)]
    loaded = collect_rows(warehouse.inspections.read(), "inspection_id")
    assert loaded == {(f"1-{n}",): 1 for n in range(1001)}
    assert collect_rows(warehouse.broken_pages.read(), "page_id") == {(3,): 1}
