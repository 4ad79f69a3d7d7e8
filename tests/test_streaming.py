"""Verify that streaming output is independent of micro-batch boundaries and restarts."""

import json
import os
import time
from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from platewatch.jobs.refresh import refresh
from platewatch.queries import streams, workspace
from platewatch.schemas import (
    API_TOKEN_SCHEMA,
    DATED_API_TOKEN_SCHEMA,
    FEED_PAGE_SCHEMA,
    INSPECTIONS,
    SCORE_REQUEST_SCHEMA,
    VIOLATIONS,
)
from platewatch.sources.datasets import read
from platewatch.streaming import feeds, increments, requests
from platewatch.streaming.landing import Landing
from tests.helpers import (
    QUERIES,
    CountingGeocoder,
    Stop,
    assert_matches_sql,
    frame,
    get_executed_plan,
    collect_rows,
    stop_before_publishing,
)

STREAMING_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.__module__ == streams.__name__
]
NOON = datetime(2024, 1, 5, 12)


def deliver(landing, rows):
    rows = (
        frame(landing.spark, rows, landing.schema) if isinstance(rows, list) else rows
    )
    for delivery in landing.prepare(rows, F.lit("all")):
        delivery.arrive()


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_micro_batch_replay_is_idempotent(spark, odd_dir, monkeypatch, name):
    """Crash each stream between its table writes and its checkpoint commit, then restart it."""
    original_start = increments.start

    def crash_and_restart(warehouse, job, stream, handle, every):
        def handle_and_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise Stop("after publishing")

        with pytest.raises(StreamingQueryException, match="after publishing"):
            original_start(
                warehouse, job, stream, handle_and_crash, every
            ).awaitTermination()
        return original_start(warehouse, job, stream, handle, every)

    monkeypatch.setattr(increments, "start", crash_and_restart)
    assert_matches_sql(spark, name, odd_dir, increments=3)


def make_request(request_id, received_at):
    # The token is a fake test value.
    payload = {
        "token": "t",
        "token_type": "app",
        "latitude": 1,
        "longitude": 2,
        "num_scores": 2,
    }
    return request_id, received_at, "get_scores", json.dumps(payload)


def test_processes_late_requests_and_drops_late_duplicates(spark, odd_dir, tmp_path):
    warehouse = workspace.create_seeded_warehouse(spark, odd_dir)
    landing = Landing(spark, str(tmp_path / "landing"), SCORE_REQUEST_SCHEMA)
    load_tokens = partial(frame, spark, [("t", "app")], API_TOKEN_SCHEMA)
    queries = [
        requests.count_traffic(
            warehouse, landing.stream(), load_tokens, every="100 milliseconds"
        ),
        requests.answer_requests(
            warehouse, landing.stream(), load_tokens, every="100 milliseconds"
        ),
    ]
    late_event_time = NOON - timedelta(days=400)
    first_batch = [make_request(1, NOON)] * 2
    second_batch = [
        make_request(1, NOON),
        make_request(2, late_event_time),
        make_request(3, NOON),
    ]
    for batch in (first_batch, second_batch):
        deliver(landing, batch)
        for query in queries:
            query.processAllAvailable()
    for query in queries:
        query.stop()
    traffic = collect_rows(requests.hourly_traffic(warehouse).read())
    assert traffic == Counter([(NOON, 2, 0, 0, 2), (late_event_time, 1, 0, 0, 1)])
    assert collect_rows(requests.answers(warehouse).read(), "request_id") == {
        (1,): 2,
        (2,): 2,
        (3,): 2,
    }


def test_ingests_old_files_and_reports_corrupt_records(spark, warehouse, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"), SCORE_REQUEST_SCHEMA)
    stream = requests.read_landed_requests(spark, landing.folder)
    load_tokens = partial(frame, spark, [("t", "app")], API_TOKEN_SCHEMA)
    deliver(landing, [make_request(1, NOON)])
    requests.count_traffic(warehouse, stream, load_tokens).awaitTermination()

    # Write one valid line and three deliberately corrupt ones, one of which holds a fake token.
    valid_line = json.dumps(
        dict(zip(SCORE_REQUEST_SCHEMA.names, make_request(2, NOON.isoformat())))
    )
    late_file = Path(landing.folder, "arrived", "late.json")
    late_file.write_text(
        "\n".join(
            ['{"payload": "made-up-secret', valid_line, '{"request_id": "x"}', "{}"]
        )
    )
    os.utime(late_file, (time.time() - 30 * 86400,) * 2)
    requests.count_traffic(warehouse, stream, load_tokens).awaitTermination()

    assert requests.hourly_traffic(warehouse).read().collect() == [(NOON, 2, 0, 0, 2)]
    [(file_path, corrupt_count)] = (
        increments.get_corrupt_files_table(warehouse, "traffic").read().collect()
    )
    assert file_path.endswith("late.json") and corrupt_count == 3


def test_running_stream_picks_up_new_scores_and_revoked_tokens(
    spark, odd_dir, warehouse, tmp_path
):
    hour = timedelta(hours=1)
    landing = Landing(spark, str(tmp_path / "landing"), SCORE_REQUEST_SCHEMA)
    tokens = warehouse.table("curated/tokens", DATED_API_TOKEN_SCHEMA)
    tokens.publish(frame(spark, [("t", "app")], DATED_API_TOKEN_SCHEMA))
    query = requests.answer_requests(
        warehouse, landing.stream(), tokens.read, "100 milliseconds"
    )

    def process_requests(*rows):
        deliver(landing, list(rows))
        query.processAllAvailable()

    inspection = {"inspection_id": "1", "score": 70}
    warehouse.inspections.publish(frame(spark, [inspection], INSPECTIONS.curated))
    process_requests(make_request(1, NOON - hour))
    body = json.dumps([inspection | {"score": 80, "date": "1/5/2024"}])
    pages = frame(spark, [(1, "inspections", NOON, 200, None, body)], FEED_PAGE_SCHEMA)
    refresh(warehouse, pages, workspace.recorded_geocoder(spark, odd_dir))
    tokens.publish(
        frame(spark, [("t", "app", None, NOON + hour)], DATED_API_TOKEN_SCHEMA)
    )
    process_requests(
        make_request(2, NOON - hour),
        make_request(3, NOON),
        make_request(4, NOON + hour),
    )
    query.stop()
    responses = collect_rows(
        requests.answers(warehouse).read(), "request_id", "score", "last_run"
    )
    assert responses == Counter([(1, 70, None), (2, 70, None), (3, 80, NOON)])


def test_in_progress_refresh_is_visible_only_to_later_requests(
    spark, odd_dir, warehouse, tmp_path, monkeypatch
):
    inspection = {"inspection_id": "1", "score": 70}
    warehouse.inspections.publish(frame(spark, [inspection], INSPECTIONS.curated))
    body = json.dumps([inspection | {"score": 80, "date": "1/5/2024"}])
    pages = frame(spark, [(1, "inspections", NOON, 200, None, body)], FEED_PAGE_SCHEMA)
    with stop_before_publishing(monkeypatch, "stage/run_log"):
        refresh(warehouse, pages, workspace.recorded_geocoder(spark, odd_dir))

    landing = Landing(spark, str(tmp_path / "landing"), SCORE_REQUEST_SCHEMA)
    deliver(
        landing, [make_request(1, NOON - timedelta(hours=1)), make_request(2, NOON)]
    )
    tokens_df = frame(
        spark, [("t", "app")], API_TOKEN_SCHEMA
    )  # The token is a fake test value.
    requests.answer_requests(
        warehouse, landing.stream(), lambda: tokens_df
    ).awaitTermination()
    responses = collect_rows(
        requests.answers(warehouse).read(), "request_id", "score", "last_run"
    )
    assert responses == Counter([(1, 70, None), (2, 80, NOON)])


def test_micro_batch_handler_uses_adaptive_query_execution(spark, warehouse, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"), SCORE_REQUEST_SCHEMA)
    plans = []
    deliver(landing, [make_request(1, NOON)])

    def capture_plan(batch_df, _batch_id):
        plans.append(get_executed_plan(batch_df.groupBy("kind").count()))

    stream = landing.stream()
    query = increments.start_deduplicated(
        warehouse, "plans", stream, "request_id", capture_plan, None
    )
    query.awaitTermination()
    assert len(plans) == 1 and plans[0].startswith("AdaptiveSparkPlan")


def test_correction_can_promote_older_inspection_to_latest(spark, warehouse, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"), INSPECTIONS.extract)

    def ingest_and_get_latest(day_offset, *records):
        fields = ("inspection_id", "permit_number", "date")
        run_time = NOON + timedelta(day_offset)
        deliver(
            landing,
            [dict(zip(fields, record), extracted_at=run_time) for record in records],
        )
        feeds.track_latest_scores(warehouse, landing.stream()).awaitTermination()
        latest = feeds.latest_scores(warehouse).read().collect()
        return {row.permit_number: row.inspection_id for row in latest}

    inspections = [
        ("1", None, "1/1/2024"),
        ("2", None, "1/2/2024"),
        ("3", "A", "1/3/2024"),
    ]
    assert ingest_and_get_latest(0, *inspections, ("4", "A", "1/4/2024")) == {
        None: "2",
        "A": "4",
    }
    corrections = [("2", None, "12/1/2023"), ("4", "B", "1/4/2024")]
    assert ingest_and_get_latest(1, *corrections) == {None: "1", "A": "3", "B": "4"}
    assert ingest_and_get_latest(2, ("3", "B", None)) == {None: "1", "B": "3"}


def test_geocoded_address_is_not_looked_up_again(spark, odd_dir, warehouse, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"), INSPECTIONS.extract)
    geocoder = CountingGeocoder(workspace.recorded_geocoder(spark, odd_dir))
    for _ in range(2):
        deliver(landing, read(spark, odd_dir, "inspection_feed"))
        feeds.geocode_addresses(
            warehouse, landing.stream(), geocoder
        ).awaitTermination()
    addresses = feeds.known_addresses(warehouse).read().collect()
    expected = {
        row.address_query: 2 if row.latitude is None else 1 for row in addresses
    }
    assert Counter(geocoder.asked) == expected and set(expected.values()) == {1, 2}


@pytest.mark.parametrize(
    "order", [(0, 1), (1, 0)], ids=["violations first", "inspections first"]
)
def test_three_week_inspection_match_window_is_inclusive(
    spark, warehouse, tmp_path, order
):
    window = timedelta(days=21)
    epsilon = timedelta(microseconds=1)
    offsets = {
        "1": window,
        "2": window + epsilon,
        "3": -window,
        "4": -window - epsilon,
        None: timedelta(),
    }
    batches = [
        [{"inspection_id": key, "extracted_at": NOON} for key in offsets],
        [
            {"inspection_id": key and f" {key}", "extracted_at": NOON + offsets[key]}
            for key in offsets
        ],
    ]
    feed_specs = (VIOLATIONS, INSPECTIONS)
    landings = [
        Landing(spark, str(tmp_path / spec.name), spec.extract) for spec in feed_specs
    ]
    for side in order:
        deliver(landings[side], batches[side])
        feeds.track_unmatched_violations(
            warehouse, *(landing.stream() for landing in landings)
        ).awaitTermination()
    unmatched = collect_rows(
        feeds.unmatched_violations(warehouse).read(), "inspection_id"
    )
    assert unmatched == Counter([("2",), ("4",), (None,)])


def test_finalized_unmatched_violations_are_not_rewritten(spark, warehouse, tmp_path):
    feed_specs = (VIOLATIONS, INSPECTIONS)
    landings = [
        Landing(spark, str(tmp_path / spec.name), spec.extract) for spec in feed_specs
    ]
    table = feeds.unmatched_violations(warehouse)
    first_row_files = []
    for days in (0, 10, 40):
        deliver(
            landings[0],
            [{"inspection_id": str(days), "extracted_at": NOON + timedelta(days)}],
        )
        feeds.track_unmatched_violations(
            warehouse, *(landing.stream() for landing in landings)
        ).awaitTermination()
        first_row_files += collect_rows(
            table.read().filter("inspection_id = 0"), "_metadata.file_path"
        )
    assert first_row_files[1] == first_row_files[2] and table.read().count() == 3
