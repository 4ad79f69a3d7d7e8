import pytest
from pyspark.sql import functions as F

from platewatch.cli import GEOCODER_KEY_ENV_VAR, main
from platewatch.queries import workspace
from platewatch.sources.datasets import SCHEMAS, get_table_path, read
from platewatch.streaming import feeds, requests
from platewatch.streaming.landing import Landing
from tests.helpers import (
    QUERIES,
    SQL_STATEMENTS,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)


def test_warehouse_commands_end_to_end(spark, odd_dir, warehouse, tmp_path, capsys):
    def run(command, *args, **tables):
        options = [
            f"--{option}={get_table_path(odd_dir, name)}"
            for option, name in tables.items()
        ]
        return main([command, warehouse.root, *args, *options])

    assert run("setup", inspections="inspections", violations="violations") == 0
    refresh_inputs = {"pages": "feed_pages", "replies": "geocoder_replies"}
    assert run("refresh", "--run-time=2024-01-12", **refresh_inputs) == 0
    assert run("refresh", **refresh_inputs) == 1
    expected = QUERIES["refresh_inspections"](spark, odd_dir)
    assert collect_rows(warehouse.inspections.read()) == collect_rows(expected)

    assert run("export-geocodes", str(tmp_path / "geocodes")) == 0
    assert run("retag", str(tmp_path / "geocodes")) == 0
    assert run("geocode", replies="geocoder_replies") == 0
    assert run("compact") == 0
    assert (
        run(
            "nearest-batch",
            get_table_path(odd_dir, "search_points"),
            str(tmp_path / "found"),
        )
        == 0
    )
    assert run("check") == 0
    assert run("nearest", "33.749", "-84.388", "-k", "3") == 0
    stdout = capsys.readouterr().out
    assert "orphan_violations" in stdout and "distance" in stdout


def test_streaming_commands_update_output_tables(spark, odd_dir, tmp_path):
    def land_table(name):
        landing = Landing(spark, str(tmp_path / name), SCHEMAS[name])
        for delivery in landing.prepare(read(spark, odd_dir, name), F.lit("all")):
            delivery.arrive()
        return landing.folder

    def check(query, table, command, *args):
        assert main([command, warehouse.root, *args]) == 0
        expected = (
            connect_duckdb(odd_dir)
            .sql(SQL_STATEMENTS[f"stream_{query}"])
            .to_arrow_table()
        )
        assert_same_rows(table.read().drop("last_run").toArrow(), expected)

    warehouse = workspace.create_seeded_warehouse(spark, odd_dir)
    inspection_dir, violation_dir, request_dir = map(
        land_table, ("inspection_feed", "violation_feed", "score_requests")
    )
    tokens_path = get_table_path(odd_dir, "api_tokens")
    replies_arg = f"--replies={get_table_path(odd_dir, 'geocoder_replies')}"
    orphans = feeds.unmatched_violations(warehouse)
    check(
        "latest_scores", feeds.latest_scores(warehouse), "track-scores", inspection_dir
    )
    check(
        "geocode_locations",
        feeds.known_addresses(warehouse),
        "track-addresses",
        inspection_dir,
        replies_arg,
    )
    check("orphan_violations", orphans, "watch-orphans", violation_dir, inspection_dir)
    check(
        "answer_requests",
        requests.answers(warehouse),
        "answer-requests",
        request_dir,
        tokens_path,
    )
    check(
        "request_traffic",
        requests.hourly_traffic(warehouse),
        "count-traffic",
        request_dir,
        tokens_path,
    )
    check(
        "ingest_inspections",
        warehouse.inspections,
        "ingest",
        "inspections",
        inspection_dir,
    )


def test_every_query_is_listed(capsys):
    assert main(["list-queries"]) == 0
    assert set(QUERIES) < set(capsys.readouterr().out.splitlines())


def test_query_writes_parquet_output(spark, odd_dir, tmp_path):
    output = str(tmp_path / "result")
    assert main(["query", "repeat_violations", odd_dir, "--output", output]) == 0
    expected = QUERIES["repeat_violations"](spark, odd_dir)
    assert collect_rows(spark.read.parquet(output)) == collect_rows(expected)


def test_live_geocoder_requires_api_key(monkeypatch, capsys, tmp_path):
    monkeypatch.delenv(GEOCODER_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        main(["geocode", str(tmp_path), "--geocoder-url", "https://geocoder.invalid"])
    assert GEOCODER_KEY_ENV_VAR in capsys.readouterr().err
