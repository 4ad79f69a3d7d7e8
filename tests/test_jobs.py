"""Test batch job reporting, idempotency and failure recovery."""

from collections import Counter
from datetime import datetime

import pytest

from platewatch.jobs import geocode, initial_load, load, quality, setup
from platewatch.jobs.refresh import refresh
from platewatch.queries import workspace
from platewatch.schemas import INSPECTIONS, VIOLATIONS
from platewatch.sources.csv_files import write_history
from platewatch.sources.datasets import read, read_tables
from platewatch.sources.table import Table
from platewatch.sources.warehouse import VIEW_NAME, Warehouse
from tests.helpers import (
    CountingGeocoder,
    Stop,
    frame,
    collect_rows,
    stop_before_publishing,
)

LOAD_TIME = datetime(2022, 1, 1)


def extracts(spark, *rows):
    """Build an inspection extract DataFrame from (run day, inspection ID, score) tuples."""
    records = [
        {
            "extracted_at": datetime(2024, 1, day),
            "inspection_id": inspection_id,
            "score": score,
        }
        for day, inspection_id, score in rows
    ]
    return frame(spark, records, INSPECTIONS.extract)


def test_load_reports_each_batch_and_is_idempotent(spark, warehouse):
    extracts_df = extracts(
        spark,
        *[(1, "1", "90"), (2, "1", "P"), (2, "2", "80"), (2, None, "70")],
        *[(3, "3", "60"), (3, "3", "60"), (4, "1", "95")],
    )
    for _ in range(2):
        results = load.load_extracts(warehouse, INSPECTIONS, extracts_df)
        expected = [
            ("success", 1, 0),
            ("failure", 3, 2),
            ("failure", 2, 2),
            ("success", 1, 0),
        ]
        assert [result[1:] for result in results] == expected
        assert collect_rows(warehouse.batch_log(INSPECTIONS).read()) == Counter(results)
        assert collect_rows(
            warehouse.offending_rows(INSPECTIONS).read(), "score", "reason"
        ) == Counter(
            [
                ("P", "unreadable_score"),
                ("70", "null_key"),
                *[("60", "repeated_key")] * 2,
            ]
        )
        assert list(collect_rows(warehouse.raw(INSPECTIONS).read(), "score")) == [
            ("95",)
        ]
        stored = collect_rows(
            warehouse.inspections.read(), "score", "created_ymd", "updated_ymd"
        )
        assert stored == Counter([(95, datetime(2024, 1, 1), datetime(2024, 1, 4))])


def test_corrected_batch_clears_its_error_report(spark, warehouse):
    load.load_extracts(warehouse, INSPECTIONS, extracts(spark, (1, "1", "P")))
    assert not warehouse.inspections.exists()
    load.load_extracts(warehouse, INSPECTIONS, extracts(spark, (1, "1", "90")))
    assert warehouse.offending_rows(INSPECTIONS).read().count() == 0
    assert collect_rows(warehouse.batch_log(INSPECTIONS).read(), "status") == Counter(
        [("success",)]
    )


def test_restart_does_not_lose_or_duplicate_quarantined_rows(
    spark, warehouse, monkeypatch
):
    extracts_df = extracts(
        spark, (1, "1", "90"), (1, "1", " 90"), (1, "2", "x"), (1, "2", "x")
    )
    with stop_before_publishing(monkeypatch, "curated/inspections"):
        load.load_with_quarantine(warehouse, extracts_df)
    load.load_with_quarantine(warehouse, extracts_df)
    assert collect_rows(warehouse.quarantine.read(), "score") == Counter({("x",): 2})
    assert collect_rows(warehouse.inspections.read(), "score") == Counter([(90,)])


def contents(warehouse):
    tables = [warehouse.run_log, warehouse.broken_pages]
    for dataset in (INSPECTIONS, VIOLATIONS):
        tables += [warehouse.raw(dataset), warehouse.curated(dataset)]
        tables += [warehouse.batch_log(dataset), warehouse.offending_rows(dataset)]
    return [collect_rows(table.read()) for table in tables]


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return read(spark, odd_dir, "feed_pages"), workspace.recorded_geocoder(
        spark, odd_dir
    )


@pytest.fixture(scope="module")
def refreshed(spark, odd_dir, inputs):
    warehouse = workspace.create_seeded_warehouse(spark, odd_dir)
    refresh(warehouse, *inputs)
    return contents(warehouse)


def test_incremental_bucketed_refresh_matches_backlog_refresh(
    spark, odd_dir, inputs, refreshed
):
    warehouse = Warehouse(
        spark, workspace.create_seeded_warehouse(spark, odd_dir).root, buckets=3
    )
    for (run_time,) in sorted(collect_rows(inputs[0], "extracted_at")):
        steps = refresh(warehouse, *inputs, run_time)
        assert steps[-1].extracted_at == run_time
    assert refresh(warehouse, *inputs) == []
    assert contents(warehouse) == refreshed


@pytest.mark.parametrize(
    "table",
    ["raw/violations", "curated/inspections", "curated/violations", "stage/run_log"],
)
def test_refresh_recovers_after_crash(
    spark, odd_dir, inputs, refreshed, monkeypatch, table
):
    warehouse = workspace.create_seeded_warehouse(spark, odd_dir)
    with stop_before_publishing(monkeypatch, table):
        refresh(warehouse, *inputs, datetime(2024, 1, 30))
    refresh(warehouse, *inputs)
    assert contents(warehouse) == refreshed


def test_violations_are_not_published_before_inspections(
    spark, odd_dir, inputs, monkeypatch
):
    warehouse = workspace.create_seeded_warehouse(spark, odd_dir)
    paths_before = warehouse.violations.paths()
    with stop_before_publishing(monkeypatch, "curated/inspections"):
        refresh(warehouse, *inputs)
    assert warehouse.violations.paths() == paths_before


@pytest.mark.parametrize("folder", ["raw/violations", "curated/violations"])
def test_inspections_stay_merged_when_violations_write_fails(
    spark, odd_dir, inputs, refreshed, monkeypatch, folder
):
    warehouse = workspace.create_seeded_warehouse(spark, odd_dir)
    original_new_folder = Table.new_folder
    count_before = warehouse.inspections.read().count()

    def fail_on_violations(table):
        if table.path.endswith(folder):
            raise Stop(folder)
        return original_new_folder(table)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "new_folder", fail_on_violations)
        refresh(warehouse, *inputs)
    assert warehouse.inspections.read().count() > count_before
    refresh(warehouse, *inputs)
    assert contents(warehouse) == refreshed


def test_sql_objects_reflect_published_data(spark, warehouse):
    def query_scores():
        relations = (VIEW_NAME, "nearest_restaurants(0, 0, 5)")
        return [
            list(collect_rows(spark.sql(f"SELECT score FROM {relation}")))
            for relation in relations
        ]

    setup.set_up(warehouse)
    assert query_scores() == [[], []]
    reopened_warehouse = Warehouse(spark, warehouse.root)
    load.load_extracts(reopened_warehouse, INSPECTIONS, extracts(spark, (1, "1", "90")))
    assert query_scores() == [[(90,)], [(90,)]]
    setup.register_sql_objects(workspace.create_empty_warehouse(spark))
    warehouse.inspections.compact()
    assert query_scores() == [[], []]


def test_backfill_logs_lookups_once_per_run_number(spark, odd_dir, inputs, monkeypatch):
    warehouse = workspace.create_seeded_warehouse(spark, odd_dir)
    geocoder = CountingGeocoder(inputs[1])
    with stop_before_publishing(monkeypatch, "curated/inspections"):
        geocode.backfill(warehouse, inputs[1], run_no=1)
    counts = [geocode.backfill(warehouse, geocoder, run_no) for run_no in (1, 1, 2)]
    log = warehouse.lookup_log.read().collect()
    assert Counter(row.address_query for row in log) == Counter(geocoder.asked)
    assert set(Counter(geocoder.asked).values()) == {1, 2}
    assert (
        sum(row.located_places for row in log) == counts[0].located == counts[1].located
    )


def test_refresh_geocodes_each_address_once(spark, odd_dir, inputs):
    geocoder = CountingGeocoder(inputs[1])
    refresh(workspace.create_seeded_warehouse(spark, odd_dir), inputs[0], geocoder)
    assert set(Counter(geocoder.asked).values()) == {1}


def test_backfill_is_idempotent(spark, odd_dir, inputs):
    warehouse = workspace.create_seeded_warehouse(spark, odd_dir)
    geocoder = CountingGeocoder(inputs[1])
    first_run = geocode.backfill(warehouse, geocoder)
    assert first_run.located > 0 and set(Counter(geocoder.asked).values()) == {1}
    backfilled_rows = collect_rows(warehouse.inspections.read())
    assert geocode.backfill(warehouse, geocoder) == (
        first_run.pending - first_run.located,
        0,
    )
    assert collect_rows(warehouse.inspections.read()) == backfilled_rows


def test_initial_load_reports_failures_and_is_idempotent(spark, odd_dir, warehouse):
    exports = workspace.exports(spark, odd_dir, INSPECTIONS, VIOLATIONS)
    results = initial_load.initial_load(warehouse, exports, LOAD_TIME)
    rejected = [
        result.batch for result in results["violations"] if result.status == "failure"
    ]
    assert rejected == ["q 1%=.csv", "q 5%=.csv"]
    assert warehouse.unlocated_places.read().count() > 0
    snapshot = contents(warehouse)
    initial_load.initial_load(warehouse, exports, LOAD_TIME)
    assert contents(warehouse) == snapshot


def test_unnamed_export_is_loaded_first(spark, warehouse, tmp_path):
    rows = [("", "1", "70"), ("", "2", "80"), ("a", "2", "90")]
    records = [
        dict(zip(("source_file", "inspection_id", "score"), row)) for row in rows
    ]
    exports = initial_load.Exports(inspections=str(tmp_path / "exports"))
    write_history(
        frame(spark, records, INSPECTIONS.history), INSPECTIONS, exports.inspections
    )
    results = initial_load.initial_load(warehouse, exports, LOAD_TIME)
    assert results == {"inspections": [("", "success", 2, 0), ("a", "success", 1, 0)]}
    assert collect_rows(warehouse.inspections.read(), "score") == Counter(
        [(70,), (90,)]
    )


def test_rebuild_recovers_after_crash(spark, odd_dir, warehouse, inputs, monkeypatch):
    rebuild_args = (
        workspace.exports(spark, odd_dir, INSPECTIONS, VIOLATIONS),
        LOAD_TIME,
        *inputs,
    )
    reference_warehouse = workspace.create_empty_warehouse(spark)
    initial_load.rebuild(reference_warehouse, *rebuild_args)
    for table in ("curated/violations", "stage/broken_pages"):
        with stop_before_publishing(monkeypatch, table):
            initial_load.rebuild(warehouse, *rebuild_args)
    initial_load.rebuild(warehouse, *rebuild_args)
    assert contents(warehouse) == contents(reference_warehouse)
    assert spark.table(VIEW_NAME).count() == warehouse.inspections.read().count()


def test_setup_does_not_lose_or_duplicate_rows(spark, odd_dir, warehouse):
    inspections, violations = read_tables(spark, odd_dir, "inspections", "violations")
    setup.set_up(warehouse, inspections.filter("score > 80"), violations)
    setup.set_up(warehouse, inspections, violations.limit(3))
    setup.set_up(warehouse)
    assert collect_rows(warehouse.inspections.read()) == collect_rows(inspections)
    assert collect_rows(warehouse.violations.read()) == collect_rows(violations)


def test_setup_validates_both_primary_keys_before_writing(spark, odd_dir, warehouse):
    inspections, violations = read_tables(spark, odd_dir, "inspections", "violations")
    with pytest.raises(setup.PrimaryKeyViolationError, match="violations"):
        setup.set_up(warehouse, inspections, violations.union(violations.limit(1)))
    assert not warehouse.inspections.exists()


def test_quality_checks_write_reports_without_modifying_curated_tables(spark, odd_dir):
    warehouse = workspace.create_seeded_warehouse(spark, odd_dir)
    paths_before = warehouse.inspections.paths(), warehouse.violations.paths()
    counts = dict(
        quality.run_checks(warehouse).select("check_name", "row_count").collect()
    )
    assert (warehouse.inspections.paths(), warehouse.violations.paths()) == paths_before
    for name in (
        "orphan_violations",
        "inspections_without_violations",
        "ungeocoded_facilities",
    ):
        report_df = warehouse.table(f"reports/{name}", INSPECTIONS.curated).read()
        assert report_df.count() == counts[name] > 0
