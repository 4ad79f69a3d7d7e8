"""Frequency, geographic distribution and co-occurrence of violation items.

Violations are reduced to one row per inspection and item before any join, so the fan-out per
inspection is bounded by the number of distinct items.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.text import trimmed_inspection_id
from platewatch.operators.execution import materialize
from platewatch.operators.joins import join_lookup
from platewatch.schemas import DOUBLE

# A sketch keeps the 2**14 smallest hashes: exact up to that many values, then about 0.8% error.
_SKETCH_BITS = 14
_ITEMS_PER_SLICE = 256


def occurrences() -> list[Column]:
    """Return aggregate expressions for total and foodborne-illness-risk violation counts."""
    count = F.coalesce("num_item_violations", F.lit(0))
    risk_count = F.when(F.col("foodborne_illness_risk"), count).otherwise(0)
    return [
        F.sum(count).alias("occurrences"),
        F.sum(risk_count).alias("risk_occurrences"),
    ]


def cited_items(violations: DataFrame) -> DataFrame:
    """Return the distinct items cited per inspection. ``_id`` is the trimmed inspection ID."""
    return violations.select(
        trimmed_inspection_id().alias("_id"), "inspection_item"
    ).distinct()


def top_items_per_city(
    inspections: DataFrame, violations: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` items with the most occurrences in each city."""
    city_key = ["state", "city"]
    item_counts = violations.groupBy(
        trimmed_inspection_id().alias("_id"), "inspection_item"
    ).agg(*occurrences())
    totals = (
        inspections.join(item_counts, trimmed_inspection_id() == F.col("_id"))
        .groupBy(*city_key, "inspection_item")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("risk_occurrences").alias("risk_occurrences"),
            F.count_distinct("permit_number").alias("restaurant_count"),
        )
    )
    city_window = Window.partitionBy(*city_key).orderBy(
        F.desc("occurrences"), "inspection_item"
    )
    rank = F.row_number().over(city_window).alias("rank")
    return totals.select(*city_key, rank, *totals.columns[2:]).filter(
        F.col("rank") <= top_n
    )


def item_pairs(violations: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and ``lift`` of item pairs cited in the same inspection.

    Identical item sets are aggregated first, and pair counts are combined map-side, so no task
    shuffles more pairs than the result has. Large item sets are split into slices that are
    exploded by different tasks.
    """
    items = F.col("items")
    baskets = violations.groupBy(trimmed_inspection_id()).agg(
        F.sort_array(F.collect_set("inspection_item")).alias("items")
    )
    slice_starts = F.explode(
        F.sequence(F.lit(1), F.size(items), F.lit(_ITEMS_PER_SLICE))
    )
    slices = materialize(
        baskets.withColumn("start", slice_starts).groupBy(items, "start").count()
    )
    slice_items = F.slice(items, F.col("start"), _ITEMS_PER_SLICE)
    exploded = slices.select("*", F.posexplode(slice_items).alias("offset", "item_a"))
    later_items = F.slice(items, F.col("start") + F.col("offset") + 1, F.size(items))
    pairs = (
        exploded.select("item_a", F.explode(later_items).alias("item_b"), "count")
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("pair_count"))
    )
    item_counts = materialize(exploded.groupBy("item_a").agg(F.sum("count")))
    for side in "ab":
        side_counts = item_counts.toDF(f"item_{side}", f"count_{side}")
        pairs = join_lookup(pairs, side_counts, [f"item_{side}"], costly_rows=True)
    basket_count = slices.filter(F.col("start") == 1).agg(F.sum("count")).scalar()
    count_product = F.col("count_a").cast(DOUBLE) * F.col("count_b")
    lift = F.col("pair_count").cast(DOUBLE) * basket_count / count_product
    return pairs.select(
        "item_a", "item_b", "pair_count", "count_a", "count_b", lift.alias("lift")
    )


def estimate_item_reach(raw_violations: DataFrame) -> DataFrame:
    """Return each item's row count and approximate distinct restaurant and inspection counts.

    A theta sketch depends only on the set of values, so neither overlapping exports nor the
    order of rows can change an estimate.
    """

    def estimate_distinct_count(name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, _SKETCH_BITS))

    return (
        raw_violations.dropna(subset=["inspection_item"])
        .groupBy("inspection_item")
        .agg(
            F.count("*").alias("row_count"),
            estimate_distinct_count("permit_number").alias("restaurant_estimate"),
            estimate_distinct_count("inspection_id").alias("inspection_estimate"),
        )
    )
