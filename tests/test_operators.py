"""Test the generic operators on skewed input against plain Python reference results."""

import random
from collections import Counter
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from platewatch.operators.components import connected_components
from platewatch.operators.execution import fits_broadcast, materialize
from platewatch.operators.joins import join_lookup, join_salted
from platewatch.operators.ordering import (
    find_consecutive_runs,
    with_lag_columns,
    number_rows,
)
from platewatch.operators.spelling import fuzzy_join
from platewatch.operators.upsert import prepare_upsert
from tests.helpers import (
    LARGE_DATA_CONF,
    frame,
    get_executed_plan,
    collect_rows,
    settings,
)

MANY_PARTITIONS_CONF = LARGE_DATA_CONF | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 7, if(id % 3 = 1, null, id % 50)) AS key"
    )
    lookup_df = spark.range(60).selectExpr("int(id % 30) AS key", "id AS value")
    assert collect_rows(join_salted(df, lookup_df, ["key"], how)) == collect_rows(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(60_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    with settings(spark, MANY_PARTITIONS_CONF):
        joined_df = join_salted(df, spark.range(60_000).toDF("key"), ["key"])
        partition_sizes = collect_rows(joined_df.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < 60_000 / 4


def test_join_skips_salting_without_hot_keys(spark):
    df = spark.range(60_000).toDF("key")
    assert "_salt" not in get_executed_plan(join_salted(df, df, ["key"]))


def test_broadcast_requires_measured_size_within_threshold(spark):
    df = spark.range(5)
    wide_df = materialize(df.select("id", F.repeat(F.lit("x"), 1000).alias("text")))
    with settings(spark, {"spark.platewatch.broadcastBytes": "2000"}):
        assert fits_broadcast(wide_df.select("id"))
        assert not fits_broadcast(wide_df.select(F.struct("text").alias("nested")))
        assert "Broadcast" not in get_executed_plan(join_lookup(df, wide_df, ["id"]))


@pytest.mark.parametrize(
    "overrides", [{}, LARGE_DATA_CONF], ids=["few changes", "many changes"]
)
def test_upsert(spark, overrides):
    existing = [(1, "a", None, 1), (2, "b", 0, 2), (4, "d", 0, 4)]
    expected = [
        (1, None, None, 1),
        (2, "b", 0, None),
        (3, "c", 5, None),
        (4, "d", 0, 4),
    ]
    target_df = frame(spark, existing, "k int, v string, born int, x int")
    v_updates_df = frame(
        spark, [(1, None, 5), (3, "c", 5)], "k int, v string, born int"
    )
    x_updates_df = frame(spark, [(2, None)], "k int, x int")
    with settings(spark, overrides):
        upsert = prepare_upsert(["k"], [v_updates_df, x_updates_df], keep=["born"])
        merged_df = upsert.changed(target_df).unionByName(upsert.unchanged(target_df))
        assert (
            collect_rows(merged_df)
            == collect_rows(upsert.merged(target_df))
            == Counter(expected)
        )


def test_rows_are_numbered_across_partitions(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        numbered_df, total = number_rows(spark.range(500), [F.desc("id")], "place")
    assert total == 500 and numbered_df.rdd.getNumPartitions() > 1
    assert dict(numbered_df.collect()) == {
        row_id: 499 - row_id for row_id in range(500)
    }


def test_lag_crosses_blocks_but_not_groups(spark):
    df = spark.range(90).selectExpr("id", "if(id < 60, 0, id div 4) AS team")
    with settings(spark, MANY_PARTITIONS_CONF):
        actual = with_lag_columns(
            df, "team", ["id"], F.col("id"), {"one": 1, "two": 2}
        ).collect()
    team_by_id = {row.id: row.team for row in actual}
    assert len(actual) == 90
    for row in actual:
        expected = [
            row.id - n if team_by_id.get(row.id - n) == row.team else None
            for n in (1, 2)
        ]
        assert [row.one, row.two] == expected


@pytest.mark.parametrize("shortest", [1, 3])
def test_consecutive_runs_are_merged_across_blocks(spark, shortest):
    rng = random.Random(3)
    positions_by_team = {
        team: [n for n in range(200) if rng.random() < density]
        for team, density in enumerate((1, 0.9, 0.5))
    }
    expected = Counter()
    for team, positions in positions_by_team.items():
        for _, run in groupby(enumerate(positions), lambda pair: pair[1] - pair[0]):
            run_positions = [position for _, position in run]
            if len(run_positions) >= shortest:
                expected[
                    team, run_positions[0], run_positions[-1], len(run_positions)
                ] += 1
    df = frame(
        spark,
        [(t, n) for t, positions in positions_by_team.items() for n in positions],
        "team int, n long",
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        assert (
            collect_rows(find_consecutive_runs(df, ["team"], "n", F.col("n"), shortest))
            == expected
        )


@pytest.mark.parametrize(
    "task_rows", ["0", "100000"], ids=["contraction only", "one task"]
)
def test_connected_components_of_chain_star_and_pair(spark, task_rows):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(100, 180)]
        + [(201, 200)] * 2
    )
    with settings(spark, {"spark.platewatch.rowsPerTask": task_rows}):
        labels_df = connected_components(
            frame(spark, [*edges, (7, None)], "a long, b long")
        )
        groups = (
            labels_df.groupBy("component")
            .agg(F.sort_array(F.collect_list("node")))
            .collect()
        )
    assert sorted(row[1] for row in groups) == [
        list(range(61)),
        list(range(100, 180)),
        [200, 201],
    ]


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current = [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous[column] + (left_char != right_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("most", [1, 2])
@pytest.mark.parametrize("crowd", [256, 1], ids=["cut once", "cut again and again"])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, crowd, most):
    rng = random.Random(5)
    texts = {
        "".join(chars) for size in range(6) for chars in product("a🍜", repeat=size)
    }
    for size in (7, 11, 12, 19, 40):
        original = rng.choices("abé ", k=size)
        for _ in range(40):
            chars = list(original)
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(chars) + 1)
                inserted = rng.choices("x食", k=rng.randrange(2))
                chars[position : position + rng.randrange(2)] = inserted
            texts.add("".join(chars))
    pairs = ((a, b) for a, b in product(texts, repeat=2) if abs(len(a) - len(b)) <= 2)
    expected = {
        (a, b, edits) for a, b in pairs if (edits := edit_distance(a, b)) <= most
    }

    query_df = frame(spark, [(1, text) for text in texts], "area int, a string")
    lookup_df = frame(
        spark, [(area, text) for text in texts for area in (1, 2)], "area int, b string"
    )
    matches_df = fuzzy_join(query_df, lookup_df, ["area"], "a", "b", crowd, most)
    assert (
        set(collect_rows(matches_df.select("a", "b", "edits").distinct())) == expected
    )


def test_fuzzy_join_prunes_candidate_addresses_on_same_street(spark, monkeypatch):
    house_numbers_df = spark.range(10_000, 100_000, 9)
    addresses_df = house_numbers_df.selectExpr(
        "1 AS area", "id || ' Long Oak Avenue' AS b"
    )
    query_df = frame(spark, [(1, "54321 Long Oak Avenue")], "area int, a string")
    monkeypatch.setattr(F, "levenshtein", lambda *_: F.lit(0))
    num_candidates = (
        fuzzy_join(query_df, addresses_df, ["area"], "a", "b").distinct().count()
    )
    assert 0 < num_candidates < addresses_df.count() / 10
