"""Find nearby restaurants and their latest scores for one point, many points or raw requests."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.plans import bulk_search, requests, search
from platewatch.plans.search_function import register_nearest_function
from platewatch.schemas import VIEW_COLUMNS
from platewatch.sources.datasets import read, read_tables
from platewatch.sources.warehouse import register_view

# Default coordinates for single-point searches.
LATITUDE, LONGITUDE = 33.749, -84.388


def inspection_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a SQL view of all inspections with a subset of their columns."""
    return register_view(read(spark, data_dir, "inspections"))


def latest_per_permit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inspection for each restaurant.

    A null date sorts as the latest, and ties go to the lexicographically greatest ID. All
    inspections with a null permit are grouped as one restaurant.
    """
    column_names = ["permit_number", "inspection_id", *VIEW_COLUMNS[1:]]
    return search.latest_per_permit(read(spark, data_dir, "inspections"), *column_names)


def nearest_restaurants(
    spark: SparkSession,
    data_dir: str,
    latitude: float = LATITUDE,
    longitude: float = LONGITUDE,
    k: int | None = 10,
) -> DataFrame:
    """Return the ``k`` nearest restaurants to a point, each with its latest score.

    Results are ranked by distance in miles, rounded to two decimals, then by permit. Restaurants
    whose latest inspection has no coordinates sort last. ``k=None`` returns all restaurants.
    """
    return search.nearest_restaurants(
        read(spark, data_dir, "inspections"), latitude, longitude, k
    )


def fetch_scores(
    spark: SparkSession,
    data_dir: str,
    latitude: float = LATITUDE,
    longitude: float = LONGITUDE,
    k: int | None = 10,
) -> DataFrame:
    """Return the nearest restaurants formatted for display: name, short date and score."""
    return search.format_scores(
        nearest_restaurants(spark, data_dir, latitude, longitude, k)
    )


def nearest_table_function(
    spark: SparkSession,
    data_dir: str,
    k_values: tuple[int | None, ...] = (0, 5, 10, 50, None),
) -> DataFrame:
    """Call the SQL search table function for each of ``k_values`` and union the results."""
    register_nearest_function(read(spark, data_dir, "inspections"))
    queries = (
        f"SELECT CAST({k} AS INT) AS num_results, *"
        f" FROM nearest_restaurants({LATITUDE}, {LONGITUDE}, {k})"
        for k in ("NULL" if value is None else int(value) for value in k_values)
    )
    return spark.sql(" UNION ALL ".join(queries))


def _read_inspections_and_points(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "inspections", "search_points")


def nearest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest restaurants for each search point.

    Each point gets up to ``num_scores`` results, or all restaurants if it is null, ranked as in
    ``nearest_restaurants``. Points with invalid coordinates or ``num_scores <= 0`` yield no rows.
    """
    return bulk_search.nearest_for_points(
        *_read_inspections_and_points(spark, data_dir)
    )


def approx_nearest_batch(
    spark: SparkSession, data_dir: str, error_miles: float = 0.05
) -> DataFrame:
    """Return approximate nearest restaurants for each search point, with bounded distance error.

    Points within about 30 metres of each other share one search, which saves work in dense areas.
    Only restaurants with coordinates and points with a positive ``num_scores`` are included.
    """
    return bulk_search.approx_nearest_for_points(
        *_read_inspections_and_points(spark, data_dir), error_miles
    )


def nearest_as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest restaurants for each search point as of its ``asked_on`` date.

    Scores and coordinates come from each restaurant's latest inspection on or before that date.
    Inspections and points with a null date are excluded.
    """
    return bulk_search.nearest_as_of_date(
        *_read_inspections_and_points(spark, data_dir)
    )


def scores_within_radius(
    spark: SparkSession, data_dir: str, radius_miles: float = 0.5
) -> DataFrame:
    """Aggregate the latest scores within ``radius_miles`` of each search point."""
    return bulk_search.scores_within_radius(
        *_read_inspections_and_points(spark, data_dir), radius_miles
    )


def neighbour_score_gap(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compare each restaurant's latest score with the mean of its ``k`` nearest neighbours.

    Only restaurants with a permit, coordinates and a score are included.
    """
    return bulk_search.neighbour_score_gap(read(spark, data_dir, "inspections"), k)


def low_score_hot_spots(
    spark: SparkSession,
    data_dir: str,
    score_threshold: int = 80,
    radius_miles: float = 0.25,
) -> DataFrame:
    """Find spatial clusters of restaurants whose latest score is below ``score_threshold``.

    Clusters are the connected components formed by linking such restaurants at most
    ``radius_miles`` apart. A hot spot has at least two members and is identified by its minimum
    permit number.
    """
    return bulk_search.low_score_hot_spots(
        read(spark, data_dir, "inspections"), score_threshold, radius_miles
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each raw request, with parsed values for accepted ones.

    ``verdict`` is the first match among not_object, missing_token, unknown_kind, wrong_keys,
    unknown_token and accepted. Invalid values become null without changing the verdict.
    """
    return requests.validate(
        *read_tables(spark, data_dir, "score_requests", "api_tokens")
    )


def answer_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest restaurants' scores for each well-formed, authorised request.

    Requests are deduplicated. A request with invalid values yields no rows.
    """
    tables = read_tables(spark, data_dir, "score_requests", "api_tokens", "inspections")
    return requests.validate_and_answer(*tables)
