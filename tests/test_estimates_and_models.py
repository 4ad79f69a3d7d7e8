"""Test approximate queries against their error bounds and models against held-out data."""

from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from platewatch.models import checklists, low_scores, profiles
from platewatch.plans.violation_items import estimate_item_reach
from platewatch.queries import reports, searches
from platewatch.queries.common_sql import ID_JOIN_CONDITION, latest, miles_between
from platewatch.queries.reports import TRAINING_CUTOFF
from platewatch.queries.searches_sql import NEAREST_BATCH
from platewatch.sources.datasets import read, read_tables
from tests.helpers import connect_duckdb, collect_rows, get_sample_dir

SCALES = ["sf0.01", "sf0.1"]


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_sample_dir("sf0.01")


def test_approx_nearest_restaurants_are_within_distance_tolerance(spark, data_dir):
    connection = connect_duckdb(data_dir)
    connection.register(
        "found", searches.approx_nearest_batch(spark, data_dir).toArrow()
    )
    rows = connection.sql(f"""
        WITH {latest()}, exact AS (
          FROM ({NEAREST_BATCH})
          SEMI JOIN (FROM search_points WHERE num_scores > 0) USING (point_id)
          WHERE distance IS NOT NULL
        )
        SELECT point_id, found.distance, found.permit_number, exact.distance,
          {miles_between("p", "r")}, found.score IS NOT DISTINCT FROM r.score
        FROM found FULL JOIN exact USING (point_id, rank) JOIN search_points p USING (point_id)
        LEFT JOIN latest r ON r.permit_number IS NOT DISTINCT FROM found.permit_number
        ORDER BY point_id, rank
    """).fetchall()
    for _, distance, _, optimal, true_distance, score_matches in rows:
        assert score_matches and distance == true_distance <= optimal * Decimal(
            "1.1"
        ) + Decimal("0.05")
    sort_keys = [
        (point, distance, permit is None, permit)
        for point, distance, permit, *_ in rows
    ]
    assert rows and sort_keys == sorted(set(sort_keys))


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = connect_duckdb(data_dir).sql("""
        SELECT state, city, measure, list(value ORDER BY value) FROM (
          SELECT state, city, 'score' AS measure, score::DOUBLE AS value FROM inspections
          UNION ALL
          SELECT state, city, 'minutes',
            epoch(inspector_date_time_out - inspector_date_time_in) / 60 AS minutes
          FROM inspections WHERE minutes >= 0
        ) WHERE value IS NOT NULL GROUP BY ALL
    """)
    values = {row[:3]: row[3] for row in groups.fetchall()}
    actual = reports.approx_score_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.value_count for row in actual} == {
        k: len(v) for k, v in values.items()
    }
    for row in actual:
        assert row.p10 <= row.p50 <= row.p90
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            ranks = 1 + np.flatnonzero(
                np.isclose(values[row[:3]], estimate, rtol=1e-12, atol=0)
            )
            assert (
                np.abs(ranks - quantile * row.value_count).min()
                <= 0.01 * row.value_count + 1
            )


def test_item_reach_is_exact_at_low_cardinality(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT inspection_item, count(*),
          count(DISTINCT permit_number), count(DISTINCT inspection_id)
        FROM violation_history WHERE inspection_item IS NOT NULL GROUP BY 1
    """)
    estimated = reports.approx_restaurants_per_item(spark, data_dir)
    assert collect_rows(estimated) == Counter(exact.fetchall())


def test_item_reach_is_within_tolerance_and_ignores_duplicates_and_order(spark):
    df = spark.range(300_000).selectExpr(
        "'x' AS inspection_item",
        "string(id % 50000) AS permit_number",
        "string(id) AS inspection_id",
    )
    baseline = estimate_item_reach(df).first()
    assert baseline[2:] == pytest.approx((50_000, 300_000), rel=0.05)
    assert (
        estimate_item_reach(df.union(df.sample(0.3, 1)).repartition(3)).first()[2:]
        == baseline[2:]
    )


def compute_auc(is_low, prediction):
    ranks = pd.Series(prediction).rank()[is_low]
    num_low = is_low.sum()
    return (ranks.sum() - num_low * (num_low + 1) / 2) / (
        num_low * (len(is_low) - num_low)
    )


@pytest.mark.parametrize("scale", SCALES)
def test_low_score_model_outperforms_last_score_baseline(spark, scale):
    predictions = reports.predict_low_score(spark, get_sample_dir(scale)).toPandas()
    inspections = connect_duckdb(get_sample_dir(scale)).sql("FROM inspections").df()
    inspections = inspections.dropna(subset=["score", "inspection_date"])
    is_train = inspections.inspection_date < str(TRAINING_CUTOFF)
    held_out = inspections[~is_train].merge(predictions, how="outer", validate="1:1")
    assert (held_out.is_low == (held_out.score < 80)).all()
    baseline_auc = compute_auc(
        held_out.is_low, -held_out.last_inspection_score.fillna(100)
    )
    assert compute_auc(held_out.is_low, held_out.probability) > baseline_auc + 0.02
    base_rate = (inspections[is_train].score < 80).mean()
    assert held_out.probability.mean() == pytest.approx(base_rate, abs=0.03)


def test_low_score_model_has_no_target_leakage(spark, odd_dir):
    def predict_probabilities(df):
        rows = low_scores.predict_low_scores(df, TRAINING_CUTOFF, 80).collect()
        return {row.inspection_id: row.probability for row in rows}

    inspections = read(spark, odd_dir, "inspections")
    altered_scores = F.expr(
        f"if(inspection_date < '{TRAINING_CUTOFF}', score, 160 - score)"
    )
    altered_df = inspections.withColumns(
        {"score": altered_scores, "follow_up_needed": F.lit(True)}
    )
    original = predict_probabilities(inspections)
    assert len(set(original.values())) > 1 and all(
        0 <= p <= 1 for p in original.values()
    )
    assert predict_probabilities(altered_df) == pytest.approx(original, abs=1e-6)


def load_checklists_and_citations(spark, data_dir):
    citations = connect_duckdb(data_dir).sql(f"""
        SELECT DISTINCT inspection_date < '{TRAINING_CUTOFF}', permit_number, inspection_item
        FROM inspections i JOIN violations v ON {ID_JOIN_CONDITION}
        WHERE permit_number IS NOT NULL AND inspection_date IS NOT NULL
    """).fetchall()
    train = {(permit, item) for is_train, permit, item in citations if is_train}
    held_out = {(permit, item) for is_train, permit, item in citations if not is_train}
    actual = reports.likely_violation_items(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == {
        (p, n): 1 for p, _ in train for n in range(1, 6)
    }
    predicted = {(row.permit_number, row.inspection_item) for row in actual}
    assert len(predicted) == len(actual) and {item for _, item in predicted} <= {
        item for _, item in train
    }
    return predicted, train, held_out


@pytest.mark.parametrize("scale", SCALES)
def test_checklists_outperform_most_common_items_baseline(spark, scale):
    predicted, train, held_out = load_checklists_and_citations(
        spark, get_sample_dir(scale)
    )
    counts = Counter(item for _, item in train)
    top_items = sorted(counts, key=lambda item: (-counts[item], item))[:5]
    baseline = {(permit, item) for permit, _ in train for item in top_items}
    assert len(predicted & held_out) > 1.05 * len(baseline & held_out)


def test_checklists_ignore_held_out_inspections(spark, odd_dir):
    predicted, _, _ = load_checklists_and_citations(spark, odd_dir)
    inspections, violations = read_tables(spark, odd_dir, "inspections", "violations")
    train_df = inspections.where(F.col("inspection_date") < TRAINING_CUTOFF)
    result_df = checklists.predict_violation_items(
        train_df, violations, TRAINING_CUTOFF, 5
    )
    assert set(collect_rows(result_df, "permit_number", "inspection_item")) == predicted


@pytest.mark.parametrize("scale", SCALES)
def test_profile_clusters_are_compact(spark, scale):
    actual = reports.violation_profile_clusters(spark, get_sample_dir(scale)).toPandas()
    citations = (
        connect_duckdb(get_sample_dir(scale))
        .sql(f"FROM inspections i JOIN violations v ON {ID_JOIN_CONDITION}")
        .df()
    )
    counts = pd.crosstab(citations.permit_number, citations.inspection_item)
    assert sorted(actual.permit_number) == sorted(counts.index)
    actual = actual.set_index("permit_number").loc[counts.index]
    assert (actual.violation_rows == counts.sum(axis=1)).all()
    assert set(actual.cluster) == set(range(5))

    features = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels = actual.cluster.to_numpy()
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.9 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    labels_by_profile = defaultdict(set)
    for profile, label in zip(features, labels):
        labels_by_profile[profile.tobytes()].add(label)
    assert max(map(len, labels_by_profile.values())) == 1


def test_single_profile_produces_single_cluster(spark, odd_dir):
    inspections, violations = read_tables(spark, odd_dir, "inspections", "violations")
    result_df = profiles.cluster_profiles(
        inspections, violations.where("inspection_item = '2-B'"), 5
    )
    assert len(collect_rows(result_df, "cluster")) == 1


def test_all_clusters_are_used_when_most_profiles_are_identical(spark):
    df = spark.range(5000).selectExpr(
        "string(id) AS inspection_id",
        "string(id) AS permit_number",
        "if(id < 20, string(id), 'usual') AS inspection_item",
    )
    result_df = profiles.cluster_profiles(df.drop("inspection_item"), df, 5)
    assert len(collect_rows(result_df, "cluster")) == 5
