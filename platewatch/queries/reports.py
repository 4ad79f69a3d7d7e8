"""Reports and models for inspection planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewatch.models import checklists, low_scores, profiles
from platewatch.plans import areas, restaurants, violation_items
from platewatch.sources.datasets import read, read_tables

AS_OF = date(2024, 1, 1)
TRAINING_CUTOFF = date(2023, 7, 1)


def _read_curated_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "inspections", "violations")


def restaurant_report_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each restaurant's latest result, violations and overall inspection history."""
    return restaurants.build_report_card(*_read_curated_tables(spark, data_dir))


def overdue_restaurants(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, max_age_days: int = 365
) -> DataFrame:
    """Return the restaurants that are overdue, based on the age of their latest inspection.

    Inspections that are undated or later than ``as_of`` are ignored.
    """
    return restaurants.overdue(
        read(spark, data_dir, "inspections"), as_of, max_age_days
    )


def follow_up_compliance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report whether each required follow-up was on time, and how the score changed.

    The follow-up is the permit's first inspection on a later day. ``status`` is on_time or late
    if there was one, overdue or open at ``as_of`` if not, and no_due_date if no due date was set.
    """
    return restaurants.follow_up_compliance(read(spark, data_dir, "inspections"), as_of)


def reported_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported last and prior results that differ from the stored inspections.

    A date or score mismatch suggests a missing inspection or a missed correction.
    """
    return restaurants.reported_history_audit(read(spark, data_dir, "inspections"))


def recurring_violation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the violations that recur across a restaurant's consecutive inspections.

    Each row is a streak of two or more consecutive inspections of a permit citing the same item.
    """
    return restaurants.find_violation_streaks(*_read_curated_tables(spark, data_dir))


def link_reissued_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the permits that belong to one restaurant across reissues, moves and name changes.

    Permits are linked if they ever had the same name, address and zip code (trimmed and
    case-insensitive). ``restaurant_key`` is the minimum permit in each connected component.
    """
    return restaurants.link_permits(read(spark, data_dir, "inspections"))


def monthly_area_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inspection volume and scores by city and month.

    ``trailing_mean_score`` covers the month and the two calendar months before it.
    """
    return areas.monthly_scores(read(spark, data_dir, "inspections"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of scores and inspection durations per city."""
    return areas.score_quantiles(read(spark, data_dir, "inspections"))


def top_violation_items(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the most frequent violation items in each city."""
    return violation_items.top_items_per_city(
        *_read_curated_tables(spark, data_dir), top_n
    )


def violation_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of violation items that co-occur in an inspection.

    A ``lift`` above 1 means that two items co-occur more often than expected by chance.
    """
    return violation_items.item_pairs(read(spark, data_dir, "violations"))


def approx_restaurants_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct restaurant and inspection counts per item over the full history."""
    return violation_items.estimate_item_reach(
        read(spark, data_dir, "violation_history")
    )


def predict_low_score(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: date = TRAINING_CUTOFF,
    score_threshold: int = 80,
) -> DataFrame:
    """Predict the probability of a low score, to help prioritize inspections.

    The model is trained on inspections before ``training_cutoff`` and predicts all later ones.
    """
    return low_scores.predict_low_scores(
        read(spark, data_dir, "inspections"), training_cutoff, score_threshold
    )


def likely_violation_items(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: date = TRAINING_CUTOFF,
    top_n: int = 5,
) -> DataFrame:
    """Build a checklist of the items each restaurant is most likely to be cited for next.

    Only inspections before ``training_cutoff`` affect the result.
    """
    return checklists.predict_violation_items(
        *_read_curated_tables(spark, data_dir), training_cutoff, top_n
    )


def violation_profile_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster restaurants by the types of violations they tend to have."""
    return profiles.cluster_profiles(
        *_read_curated_tables(spark, data_dir), num_clusters
    )
