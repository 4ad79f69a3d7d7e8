"""Predict the items that each restaurant is most likely to be cited for next.

Each restaurant is assumed to have its own item distribution, drawn around the overall one (a
Dirichlet-multinomial model). An item's posterior weight is its citation count at the restaurant
plus its overall share times the prior strength, which is estimated from how often restaurants
are cited repeatedly for the same item.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.text import trimmed_inspection_id
from platewatch.operators.execution import materialize, run_concurrently
from platewatch.operators.joins import join_lookup
from platewatch.plans.violation_items import cited_items
from platewatch.schemas import DOUBLE

# Used when there is no restaurant-specific signal, so that only the overall distribution counts.
_MAX_PRIOR_STRENGTH = 1e9


def predict_violation_items(
    inspections: DataFrame, violations: DataFrame, cutoff_date: date, top_k: int
) -> DataFrame:
    """Return the ``top_k`` items by ``rank`` for each permit cited before ``cutoff_date``."""
    past_inspections = inspections.filter(
        F.col("inspection_date") < cutoff_date
    ).dropna(subset="permit_number")
    citations = past_inspections.join(
        cited_items(violations), trimmed_inspection_id() == F.col("_id")
    )
    permit_counts = materialize(
        citations.groupBy("permit_number", "inspection_item").agg(
            F.count("*").cast(DOUBLE).alias("own")
        )
    )
    overall_counts = materialize(
        permit_counts.groupBy("inspection_item").agg(F.sum("own").alias("overall"))
    )
    top_rows, prior_weight = run_concurrently(
        inspections.sparkSession,
        lambda: overall_counts.orderBy(F.desc("overall"), "inspection_item").take(
            top_k
        ),
        lambda: _estimate_prior_weight(permit_counts, overall_counts),
    )

    # An item never cited at a restaurant can only reach its top k by being in the overall top k.
    top_items = F.lit([row.inspection_item for row in top_rows]).cast("array<string>")
    default_candidates = (
        permit_counts.select("permit_number")
        .distinct()
        .select("*", F.explode(top_items), F.lit(0.0))
    )
    candidates = (
        permit_counts.union(default_candidates)
        .groupBy("permit_number", "inspection_item")
        .agg(F.sum("own").alias("own"))
    )
    posterior_weight = F.col("own") + F.col("overall") * prior_weight
    rank_window = Window.partitionBy("permit_number").orderBy(
        posterior_weight.desc(), "inspection_item"
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return (
        join_lookup(candidates, overall_counts, ["inspection_item"], costly_rows=True)
        .select("permit_number", rank, "inspection_item")
        .filter(F.col("rank") <= top_k)
    )


def _estimate_prior_weight(
    permit_counts: DataFrame, overall_counts: DataFrame
) -> float:
    """Estimate the prior strength divided by the total citation count, by the method of moments.

    Compares the probability that two citations from one restaurant are for the same item with
    that for any two citations. Restaurants are weighted equally so a large one cannot dominate.
    """
    item_count = F.col("own")
    permit_total = F.sum("own")
    agreement = F.try_divide(
        F.sum(item_count * (item_count - 1)), permit_total * (permit_total - 1)
    ).alias("agreement")
    mean_agreement = (
        permit_counts.groupBy("permit_number")
        .agg(agreement)
        .agg(F.avg("agreement"))
        .first()[0]
    )
    total, sum_squares = overall_counts.agg(
        F.sum("overall"), F.sum(F.pow("overall", 2))
    ).first()
    if mean_agreement is None or mean_agreement <= sum_squares / total**2:
        return _MAX_PRIOR_STRENGTH
    prior_strength = (1 - mean_agreement) / (mean_agreement - sum_squares / total**2)
    return max(round(prior_strength, 3), 0.001) / total
