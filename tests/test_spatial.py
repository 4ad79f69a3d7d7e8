"""Compare spatial operators with brute force, using enough sites to span many leaves and blocks."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platewatch.operators import nearest
from platewatch.operators.nearest import find_nearest_sites
from platewatch.operators.radius import cluster_within_radius, summarize_within_radius
from platewatch.operators.site_block import SiteBlock
from platewatch.operators.site_index import ValidityPeriod, SiteIndex, build_site_index
from platewatch.operators.snapped_nearest import approx_nearest_sites
from platewatch.schemas import LONG, columns
from platewatch.session import ROWS_PER_TASK_CONF
from tests.helpers import (
    LARGE_DATA_CONF,
    frame,
    get_executed_plan,
    collect_rows,
    settings,
)

UNLOCATED_DISTANCE = 10**9
SITE_SCHEMA = (
    "name long, latitude double, longitude double, score int, since int, until int"
)
SEARCH_SCHEMA = "id long, latitude double, longitude double, wanted int, at int"


def _generate_position(rng):
    """Return a skewed random position: a third are identical and many more are metres apart."""
    choices = [
        *[(33.7, -84.4)] * 3,
        (33.7 + rng.gauss(0, 0.0001), -84.4 + rng.gauss(0, 0.0001)),
        (33.7 + rng.gauss(0, 0.03), -84.4 + rng.gauss(0, 0.03)),
        (rng.gauss(0, 0.02), rng.gauss(0, 0.02)),
        (-16 + rng.gauss(0, 0.02), rng.gauss(0, 0.02) % 360 - 180),
        (90 - abs(rng.gauss(0, 0.03)), rng.uniform(-180, 180)),
        (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return rng.choice(choices)


def _make_rows():
    rng = random.Random(11)
    sites = []
    for name in range(2500):
        latitude, longitude = _generate_position(rng)
        valid_from = rng.randrange(100)
        score = rng.choice([None, *range(60, 100)])
        valid_to = rng.choice([None, valid_from + 1, valid_from + 20])
        sites.append(
            (
                name,
                latitude,
                None if name % 20 == 0 else longitude,
                score,
                valid_from,
                valid_to,
            )
        )
    k_values = [1, 2, 5, 10, 10, 40, 200] * 6 + [2400, None]
    searches = [
        (n, *_generate_position(rng), k_values[n % len(k_values)], n % 110 - 5)
        for n in range(220)
    ]
    return sites, searches


SITES, SEARCHES = _make_rows()
NORTH, EAST = np.radians(np.array([site[1:3] for site in SITES], dtype=float)).T


def compute_distance_hundredths(latitude, longitude):
    lat_rad, lon_rad = np.radians([latitude, longitude])
    h = np.sin((NORTH - lat_rad) / 2) ** 2
    h += np.cos(NORTH) * np.cos(lat_rad) * np.sin((EAST - lon_rad) / 2) ** 2
    miles = 2 * 6378168 * np.arcsin(np.sqrt(h)) * 0.0006213712
    return np.nan_to_num(np.floor(miles * 100 + 0.5), nan=UNLOCATED_DISTANCE).astype(
        int
    )


def brute_force_nearest(is_eligible):
    neighbors = {}
    for search_id, latitude, longitude, k, as_of in SEARCHES:
        distances = compute_distance_hundredths(latitude, longitude)
        ranked = sorted(
            (distances[site[0]], site[0]) for site in SITES if is_eligible(site, as_of)
        )
        neighbors.update(
            {(search_id, rank): neighbor for rank, neighbor in enumerate(ranked[:k], 1)}
        )
    return neighbors


def collect_search_results(result_df):
    hundredths = F.coalesce(
        (F.col("distance") * 100).cast("long"), F.lit(UNLOCATED_DISTANCE)
    )
    rows = result_df.select("id", "rank", hundredths, "name").collect()
    neighbors = {tuple(row[:2]): tuple(row[2:]) for row in rows}
    assert len(neighbors) == len(rows)
    return neighbors


@pytest.fixture(params=["broadcast", "large blocks", "two levels of small blocks"])
def layout(request, spark):
    rows_per_task = {"large blocks": "1600", "two levels of small blocks": "80"}.get(
        request.param
    )
    overrides = {
        "spark.platewatch.broadcastBytes": "50000",
        "spark.platewatch.rowsPerTask": rows_per_task,
    }
    with settings(spark, overrides if rows_per_task else {}):
        yield request.param


def test_nearest_matches_brute_force(spark, layout):
    index = build_site_index(frame(spark, SITES, SITE_SCHEMA), "name", shown=["name"])
    assert len(index.levels) == {"broadcast": 0, "large blocks": 1}.get(layout, 2)
    result_df = find_nearest_sites(
        index, frame(spark, SEARCHES, SEARCH_SCHEMA).drop("at"), "id"
    )
    assert collect_search_results(result_df) == brute_force_nearest(
        lambda site, as_of: True
    )


def test_point_in_time_nearest_matches_brute_force(spark, layout):
    index = build_site_index(
        frame(spark, SITES, SITE_SCHEMA),
        "name",
        ValidityPeriod(F.col("since"), F.col("until")),
    )
    result_df = find_nearest_sites(index, frame(spark, SEARCHES, SEARCH_SCHEMA), "id")
    assert collect_search_results(result_df) == brute_force_nearest(
        lambda site, as_of: site[4] <= as_of < (site[5] or 999)
    )


def test_duplicate_searches_run_once_and_fan_out_in_bounded_batches(spark, monkeypatch):
    index = build_site_index(frame(spark, SITES, SITE_SCHEMA), "name")
    searches_df = frame(
        spark, [(n, 33.7, -84.4, 100 + n % 2, 0) for n in range(2000)], SEARCH_SCHEMA
    )
    origins = index.origins(
        searches_df.withColumn("_reach", F.lit(UNLOCATED_DISTANCE))
    ).toArrow()
    block = SiteBlock(index.shared.value, "name")
    search_counts = []

    def spy_nearest(searches):
        search_counts.append(len(searches))
        return SiteBlock.nearest(block, searches)

    monkeypatch.setattr(block, "nearest", spy_nearest)
    batches = list(
        nearest._search_deduplicated(block, *origins.combine_chunks().to_batches())
    )
    match_counts = np.bincount(np.concatenate([matches.search for matches in batches]))
    assert (
        search_counts == [2] and match_counts.tolist() == origins["wanted"].to_pylist()
    )
    assert max(len(matches.search) for matches in batches) <= 21_000


def test_approx_nearest_meets_error_bound_and_is_independent_of_partitioning(spark):
    def run_approx_nearest(overrides):
        with settings(spark, overrides):
            index = build_site_index(
                frame(spark, SITES, SITE_SCHEMA).dropna(subset="longitude"), "name"
            )
            searches_df = frame(spark, SEARCHES, SEARCH_SCHEMA).drop("at")
            return collect_search_results(
                approx_nearest_sites(index, searches_df, "id", error_miles=0.05)
            )

    approx = run_approx_nearest({})
    exact = brute_force_nearest(lambda site, as_of: site[2] is not None)
    assert approx.keys() == exact.keys() and approx != exact
    assert all(approx[key][0] <= exact[key][0] + 5 for key in exact)
    assert len(
        {(search_id, name) for (search_id, _), (_, name) in approx.items()}
    ) == len(approx)
    partitioned_conf = LARGE_DATA_CONF | {
        ROWS_PER_TASK_CONF: "2000",
        "spark.sql.shuffle.partitions": "3",
    }
    assert run_approx_nearest(partitioned_conf) == approx


def test_block_search_prunes_site_columns_to_keys_and_coordinates(spark, monkeypatch):
    plans, original_search = [], SiteIndex.search

    def spy_search(index, *args, **kwargs):
        matches_df = original_search(index, *args, **kwargs)
        plans.append(get_executed_plan(matches_df))
        return matches_df

    monkeypatch.setattr(SiteIndex, "search", spy_search)
    with settings(spark, LARGE_DATA_CONF | {ROWS_PER_TASK_CONF: "2000"}):
        index = build_site_index(frame(spark, SITES, SITE_SCHEMA), "name")
        result_df = find_nearest_sites(
            index, frame(spark, SEARCHES[:3], SEARCH_SCHEMA).drop("at"), "id"
        )
    assert [row.score == SITES[row.name][3] for row in result_df.collect()] == [
        True
    ] * 8
    plan_nodes = [
        node for plan in plans for node in plan.splitlines() if "Scan" not in node
    ]
    assert plan_nodes and not [node for node in plan_nodes if "score" in node]


def test_searches_resolved_in_initial_block_skip_other_blocks_and_reranking(
    spark, monkeypatch
):
    probe_counts = []
    rerank_counts = []
    original_search = SiteIndex.search
    original_rank = nearest._KnnJoin._rank

    def spy_search(index, probes_df, *args, **kwargs):
        probe_counts.append(probes_df.count())
        return original_search(index, probes_df, *args, **kwargs)

    def spy_rank(join, matches_df):
        rerank_counts.append(matches_df.count())
        return original_rank(join, matches_df)

    monkeypatch.setattr(SiteIndex, "search", spy_search)
    monkeypatch.setattr(nearest._KnnJoin, "_rank", spy_rank)
    rng = random.Random(3)
    sites = [(n, rng.uniform(-40, 40), rng.uniform(-40, 40)) for n in range(2000)]
    with settings(spark, {ROWS_PER_TASK_CONF: "1200"}):
        index = build_site_index(
            frame(spark, sites, SITE_SCHEMA), "name", shown=["name"]
        )
        result_df = find_nearest_sites(
            index, frame(spark, [(*site, 1, 0) for site in sites], SEARCH_SCHEMA), "id"
        )
    assert collect_search_results(result_df) == {(n, 1): (0, n) for n in range(2000)}
    # A search located at a block's first site starts in the previous block. Six searches do so.
    assert probe_counts == [2000, 6] and rerank_counts == [12]


def test_out_of_range_site_latitude_wraps_over_pole(spark):
    sites = [(n, 80.0, n / 10) for n in range(40)] + [(40, 100.0, -177.95)]
    with settings(spark, {ROWS_PER_TASK_CONF: "20"}):
        index = build_site_index(
            frame(spark, sites, SITE_SCHEMA), "name", shown=["name"]
        )
        result_df = find_nearest_sites(
            index, frame(spark, [(0, 80.0, 2.05, 1, 0)], SEARCH_SCHEMA), "id"
        )
    assert collect_search_results(result_df) == {(0, 1): (0, 40)}


def test_summarize_within_radius_matches_brute_force(spark, layout):
    sites_df = frame(spark, SITES, SITE_SCHEMA).dropna(subset="longitude")
    result_df = summarize_within_radius(
        sites_df, "score", frame(spark, SEARCHES, SEARCH_SCHEMA), "id", 1.5
    )
    expected = Counter()
    for search_id, latitude, longitude, *_ in SEARCHES:
        neighbors = np.flatnonzero(
            compute_distance_hundredths(latitude, longitude) <= 150
        )
        scores = [SITES[name][3] for name in neighbors if SITES[name][3] is not None]
        stats = (
            (sum(scores) / len(scores), min(scores), max(scores))
            if scores
            else (None,) * 3
        )
        expected[search_id, len(neighbors), *stats] += 1
    assert collect_rows(result_df) == expected


def test_sites_are_not_broadcast_above_rows_per_task_limit(spark):
    sites_df = frame(spark, SITES, SITE_SCHEMA)
    with settings(spark, {ROWS_PER_TASK_CONF: str(len(SITES))}):
        assert build_site_index(sites_df, "name").shared is not None
    with settings(spark, {ROWS_PER_TASK_CONF: str(len(SITES) - 1)}):
        index = build_site_index(sites_df, "name")
    assert index.shared is None and index.sites.count() == len(SITES)


def test_block_probes_respect_arrow_batch_size(spark):
    def count_rows(block, batch):
        yield pa.record_batch(
            {"visits": [batch.num_rows], "sites": [block.rows.num_rows]}
        )

    batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    with settings(spark, LARGE_DATA_CONF | {ROWS_PER_TASK_CONF: "2000"} | batch_conf):
        index = build_site_index(frame(spark, SITES, SITE_SCHEMA), "name")
        probes_df = index.origins(frame(spark, SEARCHES, SEARCH_SCHEMA))
        batch_stats = index.search(
            probes_df, count_rows, columns(visits=LONG, sites=LONG), F.lit(1)
        ).collect()
    batch_sizes = [row.visits for row in batch_stats]
    assert sum(batch_sizes) == len(SEARCHES) and max(batch_sizes) <= 70
    assert {row.sites for row in batch_stats} == {index.block_size}


def test_cluster_within_radius_matches_connected_components(spark, layout):
    clustered_df = cluster_within_radius(
        frame(spark, SITES, SITE_SCHEMA).dropna(subset="longitude"), 0.25
    )
    clusters = (
        clustered_df.groupBy("chain")
        .agg(F.sort_array(F.collect_list("name")))
        .collect()
    )
    unvisited = {site[0] for site in SITES if site[2] is not None}
    expected = []
    while unvisited:
        members = [unvisited.pop()]
        for name in members:
            neighbors = unvisited.intersection(
                np.flatnonzero(compute_distance_hundredths(*SITES[name][1:3]) <= 25)
            )
            members += neighbors
            unvisited -= neighbors
        expected.append(sorted(members))
    assert sorted(row[1] for row in clusters) == sorted(expected)
