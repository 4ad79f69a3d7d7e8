"""Test row ordering, query parameters and physical plan properties that matter at scale."""

from datetime import date

import pytest

from platewatch.plans import search
from platewatch.plans.search_function import register_nearest_function
from platewatch.sources.datasets import read
from tests.helpers import (
    LARGE_DATA_CONF,
    QUERIES,
    SQL_STATEMENTS,
    connect_duckdb,
    get_executed_plan,
    settings,
)

POINT = 33.76, -84.39


@pytest.mark.parametrize("name", [name for name in QUERIES if "recent" in name])
def test_freshness_queries_are_ordered_without_full_sort(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    assert (
        list(map(tuple, result_df.collect()))
        == connect_duckdb(odd_dir).sql(SQL_STATEMENTS[name]).fetchall()
    )
    assert "TakeOrderedAndProject" in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "name, key, descending",
    [
        ("geocode_worklist", lambda row: (row.zipcode is None, row.zipcode), False),
        (
            "inspections_without_violations",
            lambda row: row.inspection_date or date.max,
            True,
        ),
        ("orphan_violations", lambda row: row.inspection_id, True),
        ("nearest_restaurants", lambda row: row["rank"], False),
    ],
)
def test_row_order(spark, odd_dir, name, key, descending):
    keys = [key(row) for row in QUERIES[name](spark, odd_dir).collect()]
    assert len(set(keys)) > 1 and keys == sorted(keys, reverse=descending)


def test_single_point_search_shuffles_once_and_prunes_columns(spark, odd_dir):
    plan = get_executed_plan(QUERIES["nearest_restaurants"](spark, odd_dir))
    assert (
        plan.count("Exchange") == 1
        and "partial_max" in plan
        and "TakeOrderedAndProject" in plan
    )
    assert "Python" not in plan and "purpose" not in plan


@pytest.mark.parametrize(
    "name", ["orphan_violations", "inspections_without_violations"]
)
def test_building_orphan_check_triggers_no_spark_job(spark, odd_dir, name):
    sc = spark.sparkContext
    sc.setJobGroup(name, "building")
    plan = get_executed_plan(QUERIES[name](spark, odd_dir))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert "LeftAnti" in plan and not sc.statusTracker().getJobIdsForGroup(name)


def test_id_filter_is_pushed_down_to_scan(spark, odd_dir):
    plan = get_executed_plan(QUERIES["violations_for_inspection"](spark, odd_dir))
    assert "EqualTo(inspection_id,30854)" in plan


@pytest.mark.parametrize("k", [0, 3, 40, 5000, None])
def test_sql_function_matches_dataframe_search_for_any_k(spark, odd_dir, k):
    inspections = read(spark, odd_dir, "inspections")
    all_rows = search.nearest_restaurants(inspections, *POINT, 1000).collect()
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}
    ):
        register_nearest_function(inspections, "near")
        sql_df = spark.sql("SELECT * FROM near(?, ?, ?)", [*POINT, k])
        assert "SinglePartition" not in get_executed_plan(sql_df)
        assert sql_df.collect() == [row[1:] for row in all_rows[:k]]
        assert (
            search.nearest_restaurants(inspections, *POINT, k).collect() == all_rows[:k]
        )


def test_negative_k_raises_error(spark, odd_dir):
    empty_df = read(spark, odd_dir, "inspections").limit(0)
    with pytest.raises(ValueError, match="negative"):
        search.nearest_restaurants(empty_df, *POINT, -1)
    register_nearest_function(empty_df, "near")
    with pytest.raises(Exception, match="negative"):
        spark.sql("SELECT * FROM near(0, 0, -1)").collect()
