"""Offline tests for the feed data source and HTTP clients. All tokens and keys are fake."""

import io
from collections import Counter
from datetime import date, datetime
from importlib import import_module
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pytest

from platewatch.functions.times import window_days
from platewatch.jobs.refresh import refresh
from platewatch.jobs.service import run_service
from platewatch.plans.geocoding import look_up
from platewatch.schemas import GEOCODER_RESPONSE_SCHEMA, INSPECTIONS, LOCATION_KEY
from platewatch.sources import feed_service, web
from platewatch.sources.geocoders import HttpGeocoder, RecordedGeocoder
from platewatch.sources.transports import (
    STATUS_INCOMPLETE,
    ArchiveTransport,
    FeedError,
    HttpTransport,
    to_arrow_uri,
)
from tests.helpers import frame, collect_rows, stop_before_publishing

AS_OF = date(2024, 1, 31)


@pytest.fixture(scope="module")
def service(spark):
    spark.sparkContext.addPyFile(str(Path(__file__).with_name("fake_transport.py")))
    return {
        "transport": import_module("fake_transport").ThreePagesADay,
        "app_token": "made-up",
    }


def test_read_window_fetches_each_page_once_with_token(spark, service):
    records_df = feed_service.read_window(spark, "inspections", AS_OF, **service)
    expected = [(day, page, "made-up") for day in window_days(AS_OF) for page in "123"]
    assert collect_rows(records_df, "feed_day", "score", "facility") == Counter(
        expected
    )


@pytest.mark.parametrize("status", [200, 503])
def test_failed_page_raises_descriptive_error(spark, service, status):
    options = service | {"failing": "2024-01-10 2", "status": status}
    with pytest.raises(
        Exception, match=f"Page 2 of the violations feed failed.*{status}"
    ):
        feed_service.read_window(spark, "violations", AS_OF, **options).count()


def test_unknown_feed_raises_descriptive_error(spark):
    with pytest.raises(ValueError, match="Unknown feed 'permits'"):
        feed_service.read_window(spark, "permits", AS_OF)


def test_refresh_ingests_pages_from_feed_source(spark, warehouse, service):
    pages = feed_service.read_pages(
        spark, "inspections", datetime(2024, 1, 31, 5, 30), **service
    )
    steps = refresh(
        warehouse, pages, RecordedGeocoder(frame(spark, [], GEOCODER_RESPONSE_SCHEMA))
    )
    expected = [("success", 69, None), ("success", 0, None), ("success", 1, 0)]
    assert [step[2:5] for step in steps] == expected


def test_run_service_saves_pages_logs_steps_and_resumes(
    spark, warehouse, service, monkeypatch
):
    inspection = dict.fromkeys(["inspection_id", *LOCATION_KEY], "x")
    warehouse.inspections.publish(frame(spark, [inspection], INSPECTIONS.curated))
    body = '{"status": "OK", "results": [{"geometry": {"location": {"lat": 1, "lng": 2}}}]}'
    geocoder = RecordedGeocoder(
        frame(spark, [("x+x+x+x", 200, body)], GEOCODER_RESPONSE_SCHEMA)
    )
    feed_options = {
        "inspections": service | {"failing": "2024-03-01 count"},
        "violations": service
        | {"failing": "2024-01-10 2", "status": STATUS_INCOMPLETE},
    }
    run_times = [datetime(2023, 6, 1), datetime(2024, 1, 31), datetime(2024, 3, 1)]
    empty_run, incomplete_run, failed_count_run = run_times
    with stop_before_publishing(monkeypatch, "stage/service_log"):
        run_service(warehouse, feed_options, geocoder, *run_times)
    assert collect_rows(
        run_service(warehouse, feed_options, geocoder, *run_times)
    ) == Counter(
        [
            (empty_run, "inspections", "success", 0, None, 0, 1),
            (empty_run, "violations", "success", 0, None, 0, 0),
            (empty_run, "geocode", "success", 1, 1, None, 1),
            (incomplete_run, "inspections", "success", 69, None, 2 * 69, 70),
            (incomplete_run, "violations", "failure", None, None, 2 * 68, 0),
            (incomplete_run, "geocode", "skipped", None, None, None, 1),
            (failed_count_run, "inspections", "failure", None, None, 0, 70),
            (failed_count_run, "violations", "skipped", None, None, None, 0),
            (failed_count_run, "geocode", "skipped", None, None, None, 1),
        ]
    )
    assert len(collect_rows(warehouse.feed_pages.read(), "page_id")) == 3 + 3 * 69


def test_archive_prunes_partitions_outside_window(spark, tmp_path):
    days = ["1/9/2024", "1/10/2024", "2024-02-01 23:00", "2/2/2024", "never"]
    extracts_df = frame(spark, [{"date": day} for day in days], INSPECTIONS.extract)
    feed_service.write_archive(extracts_df, INSPECTIONS, str(tmp_path))
    for excluded_day in ("2024-01-09", "2024-02-02"):
        [file] = tmp_path.glob(f"inspections/feed_day={excluded_day}/*.parquet")
        file.write_text("damaged on purpose")
    options = {"transport": ArchiveTransport, "archive": str(tmp_path)}
    records_df = feed_service.read_window(spark, "inspections", AS_OF, **options)
    assert collect_rows(records_df, "inspection_date") == Counter(zip(days[1:3]))
    assert to_arrow_uri("s3a://bucket/s3a://") == "s3://bucket/s3a://"


@pytest.fixture
def network(monkeypatch):
    """Mock ``urlopen`` to return or raise the queued ``answers`` in order and record ``requests``."""

    class FakeNetwork:
        answers, requests = [], []

    def fake_urlopen(request, timeout):
        FakeNetwork.requests.append(request)
        body_or_error = FakeNetwork.answers.pop(0)
        if isinstance(body_or_error, Exception):
            raise body_or_error
        response = io.BytesIO(body_or_error.encode())
        response.status, response.headers = 200, {"Fields": '["date"]'}
        return response

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    monkeypatch.setattr(web, "_PAUSES_SECONDS", (0, 0))
    return FakeNetwork


def make_http_error(status):
    return HTTPError("https://feed.invalid", status, "refused", {}, None)


def test_retries_only_transient_failures(network):
    network.answers += [
        URLError("down"),
        make_http_error(503),
        "fine",
        make_http_error(404),
        *[TimeoutError()] * 3,
    ]
    responses = [web.get("https://feed.invalid") for _ in range(3)]
    assert responses == [web.Reply(200, "fine"), web.Reply(404), web.Reply(None)]
    assert not network.answers


def test_http_transport_paginates_single_day(network):
    options = {
        "url": "https://feed.invalid",
        "app_token": "made-up",
        "fields_header": "Fields",
    }
    transport = HttpTransport(options | {"page_size": "10"})
    network.answers += ['[{"records": "21"}]', "[{}]", "[{}]", make_http_error(403)]
    pages = transport.pages(AS_OF)
    assert pages == [range(10), range(10, 20), range(20, 21)]
    assert transport.fetch(AS_OF, pages[2]) == (200, "[{}]", '["date"]')
    assert transport.fetch(AS_OF, pages[1]).status == STATUS_INCOMPLETE
    query_params = parse_qs(urlsplit(network.requests[1].full_url).query)
    assert "2024-01-31" in query_params["$where"][0] and query_params["$offset"] == [
        "20"
    ]
    assert network.requests[1].get_header("X-app-token") == "made-up"
    with pytest.raises(FeedError, match="403"):
        transport.pages(AS_OF)


def test_http_geocoder_url_encodes_address_and_omits_key_from_repr(network):
    geocoder = HttpGeocoder("https://geocoder.invalid", "made-up-key")
    network.answers.append("{}")
    geocoder.ask("1+A&B+St+#2")
    query_params = parse_qs(urlsplit(network.requests[0].full_url).query)
    assert query_params == {"address": ["1 A&B St #2"], "key": ["made-up-key"]}
    assert "made-up-key" not in repr(geocoder)


def test_http_geocoder_runs_on_executors_and_tolerates_failures(spark):
    class StubGeocoder(HttpGeocoder):
        def ask(self, query):
            body = '{"status": "OK", "results": [{"geometry": {"location": {"lat": 1, "lng": 2}}}]}'
            return web.Reply(200, body) if query == "a" else web.Reply(None)

    queries_df = frame(spark, [("a",), ("a",), ("b",), (None,)], "address_query string")
    responses_df = look_up(
        queries_df,
        StubGeocoder("https://geocoder.invalid", "made-up-key", connections=2),
    )
    assert collect_rows(responses_df) == Counter(
        [("a", 200, "located", 1, 2), ("b", None, "no_reply", None, None)]
    )
