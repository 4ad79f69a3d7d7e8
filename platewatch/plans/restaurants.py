"""Inspection history per restaurant. Inspections may be heavily skewed towards one permit."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.text import trimmed_inspection_id, lower_trim
from platewatch.operators.best import max_row_per_key, min_row_per_key
from platewatch.operators.components import connected_components
from platewatch.operators.execution import materialize
from platewatch.operators.joins import join_lookup
from platewatch.operators.ordering import (
    find_consecutive_runs,
    with_lag_columns,
    number_rows,
)
from platewatch.plans.search import recency_order
from platewatch.plans.violation_items import cited_items, occurrences
from platewatch.schemas import ADDRESS_COLUMNS, INT

_VISIT_KEY = ["permit_number", "inspection_date"]


def build_report_card(inspections: DataFrame, violations: DataFrame) -> DataFrame:
    """Return each permit's latest score and violation counts, with its all-time statistics."""
    violation_totals = violations.groupBy(trimmed_inspection_id().alias("_id")).agg(
        *occurrences()
    )
    visits = inspections.join(
        violation_totals, trimmed_inspection_id() == F.col("_id"), "left"
    ).fillna(0, ["occurrences", "risk_occurrences"])
    latest = F.struct(
        F.col("facility").alias("restaurant"),
        F.col("inspection_date").alias("latest_date"),
        F.col("score").alias("latest_score"),
        F.col("occurrences").alias("latest_violations"),
        F.col("risk_occurrences").alias("latest_risk_violations"),
    )
    report_cards = visits.groupBy("permit_number").agg(
        F.max_by(latest, F.struct(*recency_order())).alias("latest"),
        F.sum("occurrences").alias("total_violations"),
        F.count("*").alias("inspection_count"),
        F.avg("score").alias("mean_score"),
    )
    return report_cards.select("permit_number", "latest.*", *report_cards.columns[2:])


def overdue(inspections: DataFrame, as_of: date, limit_days: int) -> DataFrame:
    """Return restaurants whose latest visit as of ``as_of`` is more than ``limit_days`` old."""
    visits = (
        inspections.dropna(subset=_VISIT_KEY)
        .filter(F.col("inspection_date") <= as_of)
        .select(
            "permit_number",
            "facility",
            *ADDRESS_COLUMNS,
            "inspection_date",
            "score",
            "inspection_id",
        )
    )
    latest = max_row_per_key(visits, ["permit_number"], recency_order()).drop(
        "inspection_id"
    )
    with_days_since = latest.withColumn(
        "days_since", F.datediff(F.lit(as_of), "inspection_date")
    )
    return with_days_since.filter(F.col("days_since") > limit_days)


def follow_up_compliance(inspections: DataFrame, as_of: date) -> DataFrame:
    """Return the next visit and compliance status for each inspection requiring a follow-up."""
    visits = inspections.dropna(subset=_VISIT_KEY)
    # Deduplicate to one row per permit and day, so the date range bounds each window partition.
    results = visits.select(*_VISIT_KEY, "inspection_id", "score")
    daily_visits = min_row_per_key(results, _VISIT_KEY, ["inspection_id"])
    permit_window = Window.partitionBy("permit_number").orderBy("inspection_date")
    next_visit = F.lead(F.struct("inspection_id", "inspection_date", "score")).over(
        permit_window
    )
    required_follow_ups = visits.filter("follow_up_needed").select(
        *_VISIT_KEY, "inspection_id", "score", "follow_up_date"
    )

    due_date = F.col("follow_up_date")
    next_date = F.col("next.inspection_date")
    status = (
        F.when(due_date.isNull(), "no_due_date")
        .when(next_date <= due_date, "on_time")
        .when(next_date > due_date, "late")
        .when(due_date < as_of, "overdue")
        .otherwise("open")
    )
    next_visits = daily_visits.select(*_VISIT_KEY, next_visit.alias("next"))
    return join_lookup(required_follow_ups, next_visits, _VISIT_KEY, "left").select(
        "inspection_id",
        "permit_number",
        due_date,
        F.col("next.inspection_id").alias("next_id"),
        next_date.alias("next_date"),
        (F.col("next.score") - F.col("score")).alias("score_change"),
        status.alias("status"),
    )


def reported_history_audit(inspections: DataFrame) -> DataFrame:
    """Find mismatches between the source's last and prior results and the stored visits."""
    lag_offsets = {"last": 1, "prior": 2}
    order = ["inspection_date", "inspector_date_time_in", "inspection_id"]
    reported_columns = [
        f"{slot}_inspection_{field}"
        for slot in lag_offsets
        for field in ("date", "score")
    ]
    visits = inspections.dropna(subset=_VISIT_KEY).select(
        "permit_number", *order, "score", *reported_columns
    )
    stored_result = F.struct("inspection_id", "inspection_date", "score")
    comparisons = (
        F.struct(
            F.lit(slot).alias("slot"),
            "permit_number",
            F.col(f"{slot}_inspection_date").alias("reported_date"),
            F.col(f"{slot}_inspection_score").alias("reported_score"),
            F.col(f"{slot}.inspection_id").alias("earlier_id"),
            F.col(f"{slot}.inspection_date").alias("stored_date"),
            F.col(f"{slot}.score").alias("stored_score"),
        )
        for slot in lag_offsets
    )
    is_match = F.expr(
        "reported_date <=> stored_date AND reported_score <=> stored_score"
    )
    return (
        with_lag_columns(visits, "permit_number", order, stored_result, lag_offsets)
        .select("inspection_id", F.inline(F.array(*comparisons)))
        .filter(F.col("earlier_id").isNotNull() & ~is_match)
    )


def find_violation_streaks(inspections: DataFrame, violations: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive inspections of a permit that cite the same item."""
    order = [*_VISIT_KEY, "inspection_id"]
    visits = number_rows(inspections.select(*order).dropna(), order, "place").rows
    citations = visits.join(
        cited_items(violations), trimmed_inspection_id() == F.col("_id")
    )
    visit = F.struct("inspection_id", "inspection_date")
    streak_key = ["permit_number", "inspection_item"]
    return find_consecutive_runs(
        citations, streak_key, "place", visit, shortest=2
    ).select(
        *streak_key,
        F.col("first.inspection_id").alias("first_id"),
        F.col("first.inspection_date").alias("first_date"),
        F.col("last.inspection_date").alias("last_date"),
        F.col("length").cast(INT).alias("streak_length"),
    )


def link_permits(inspections: DataFrame) -> DataFrame:
    """Group the permits that share a name, address and zip code, directly or transitively."""
    match_key = ["facility", "address", "zipcode"]
    raw_records = inspections.dropna(subset=["permit_number"]).select(
        "permit_number", *match_key
    )
    normalised = materialize(
        raw_records.distinct().withColumns(
            {name: F.nullif(lower_trim(name), F.lit("")) for name in match_key}
        )
    )
    # Link each permit to the lowest permit with the same match key to avoid all-pairs edges.
    shared_keys = (
        normalised.dropna()
        .groupBy(*match_key)
        .agg(F.min("permit_number").alias("b"), F.max("permit_number").alias("last"))
        .filter(F.col("b") != F.col("last"))
    )
    edges = join_lookup(normalised, shared_keys, match_key).select(
        F.col("permit_number").alias("a"), "b"
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "permit_number")
    )
    component_stats = components.groupBy("component").agg(
        F.min("permit_number").alias("first"), F.count("*").alias("size")
    )
    permits = normalised.select("permit_number").distinct()
    return permits.join(
        join_lookup(components, component_stats, ["component"]), "permit_number", "left"
    ).select(
        "permit_number",
        F.coalesce("first", "permit_number").alias("restaurant_key"),
        F.coalesce("size", F.lit(1)).alias("permit_count"),
    )
