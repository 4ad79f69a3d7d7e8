"""Bulk spatial searches over a table of points, and comparisons of neighbouring restaurants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.geo import has_coordinates, has_valid_coordinates
from platewatch.operators.best import max_row_per_key
from platewatch.operators.execution import materialize
from platewatch.operators.joins import join_lookup
from platewatch.operators.nearest import find_nearest_sites
from platewatch.operators.radius import cluster_within_radius, summarize_within_radius
from platewatch.operators.site_index import ValidityPeriod, build_site_index
from platewatch.operators.snapped_nearest import approx_nearest_sites
from platewatch.plans.search import latest_per_permit, get_restaurants
from platewatch.schemas import INT, POSITION_COLUMNS

_SCORE_COLUMNS = ["permit_number", "score"]


def _searches(points: DataFrame, *extra_columns: Column) -> DataFrame:
    """Build queries from points with valid coordinates and a positive or null (no) result limit."""
    limit = F.col("num_scores")
    valid = points.filter(has_valid_coordinates() & (limit.isNull() | (limit > 0)))
    return valid.select(
        "point_id", *extra_columns, *POSITION_COLUMNS, limit.alias("wanted")
    )


def _located_scores(inspections: DataFrame) -> DataFrame:
    return latest_per_permit(inspections, *_SCORE_COLUMNS, *POSITION_COLUMNS).filter(
        has_coordinates()
    )


def nearest_for_points(inspections: DataFrame, points: DataFrame) -> DataFrame:
    """Find each point's ``num_scores`` nearest restaurants, ranked as in a single-point search."""
    index = build_site_index(get_restaurants(inspections), "permit_number")
    return find_nearest_sites(index, _searches(points), "point_id")


def approx_nearest_for_points(
    inspections: DataFrame, points: DataFrame, error_miles: float
) -> DataFrame:
    """Approximate the nearest geocoded restaurants, within ``error_miles`` of the exact result."""
    index = build_site_index(_located_scores(inspections), "permit_number")
    top_k_queries = _searches(points).filter(F.col("wanted").isNotNull())
    return approx_nearest_sites(index, top_k_queries, "point_id", error_miles).drop(
        *POSITION_COLUMNS
    )


def nearest_as_of_date(inspections: DataFrame, points: DataFrame) -> DataFrame:
    """Find each point's nearest restaurants as of its ``asked_on`` date.

    A permit's last inspection of a day is valid from that day until its next inspection date.
    """
    output_columns = ["permit_number", "restaurant", "inspection_date", "score"]
    dated = inspections.dropna(subset="inspection_date").withColumnRenamed(
        "facility", "restaurant"
    )
    latest_per_day = max_row_per_key(
        dated.select(*output_columns, *POSITION_COLUMNS, "inspection_id"),
        ["permit_number", "inspection_date"],
        ["inspection_id"],
    )
    # With one row per permit and day, window partition size is bounded by the number of days.
    valid_from = F.unix_date("inspection_date")
    valid_to = F.lead(valid_from).over(
        Window.partitionBy("permit_number").orderBy("inspection_date")
    )
    index = build_site_index(
        latest_per_day,
        "permit_number",
        ValidityPeriod(valid_from, valid_to),
        shown=output_columns,
    )
    queries = _searches(points, F.unix_date("asked_on").alias("at")).dropna(subset="at")
    return find_nearest_sites(index, queries, "point_id")


def scores_within_radius(
    inspections: DataFrame, points: DataFrame, radius_miles: float
) -> DataFrame:
    """Count the restaurants within the radius of each valid point and summarize their latest scores."""
    summary = summarize_within_radius(
        _located_scores(inspections),
        "score",
        points.filter(has_valid_coordinates()),
        "point_id",
        radius_miles,
    )
    return summary.toDF(
        "point_id", "restaurant_count", "mean_score", "min_score", "max_score"
    )


def neighbour_score_gap(inspections: DataFrame, num_neighbours: int) -> DataFrame:
    """Compare each restaurant's latest score with the mean of its ``num_neighbours`` nearest."""
    scores = materialize(_located_scores(inspections).dropna())
    queries = scores.select(
        F.col("permit_number").alias("own_permit"),
        F.col("score").alias("own_score"),
        *POSITION_COLUMNS,
        F.lit(num_neighbours + 1).alias("wanted"),
    )
    index = build_site_index(scores, "permit_number", shown=_SCORE_COLUMNS)
    nearest = find_nearest_sites(index, queries, "own_permit")
    # When many restaurants share coordinates, a restaurant may not appear in its own results.
    is_other = F.col("permit_number") != F.col("own_permit")
    neighbour_rank = F.count_if(is_other).over(
        Window.partitionBy("own_permit").orderBy("rank")
    )
    is_neighbour = F.col("counts")
    return (
        nearest.withColumn("counts", is_other & (neighbour_rank <= num_neighbours))
        .groupBy("own_permit", "own_score")
        .agg(
            F.count_if(is_neighbour).cast(INT).alias("neighbour_count"),
            F.avg(F.when(is_neighbour, F.col("score"))).alias("neighbour_mean"),
            F.max(F.when(is_neighbour, F.col("distance"))).alias("farthest_miles"),
        )
        .withColumnsRenamed({"own_permit": "permit_number", "own_score": "score"})
        .withColumn("score_gap", F.col("score") - F.col("neighbour_mean"))
    )


def low_score_hot_spots(
    inspections: DataFrame, score_threshold: int, radius_miles: float
) -> DataFrame:
    """Cluster low-scoring restaurants that are connected by hops of at most ``radius_miles``."""
    low_scores = (
        _located_scores(inspections).dropna().filter(F.col("score") < score_threshold)
    )
    clustered = cluster_within_radius(low_scores, radius_miles)
    cluster_stats = clustered.groupBy("chain").agg(
        F.min("permit_number").alias("hot_spot"),
        F.count("*").alias("member_count"),
        F.avg("score").alias("mean_score"),
    )
    members = clustered.select("permit_number", "score", "chain")
    return join_lookup(
        members, cluster_stats.filter(F.col("member_count") > 1), ["chain"]
    ).drop("chain")
