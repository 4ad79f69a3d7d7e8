"""Find the restaurants nearest to a single point, each with its latest score."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.geo import miles_apart
from platewatch.functions.times import format_short_date
from platewatch.operators.best import max_row_per_key, nulls_last_order
from platewatch.operators.execution import broadcast_if_small, materialize, union_all
from platewatch.operators.joins import join_lookup
from platewatch.operators.ordering import number_rows
from platewatch.schemas import ADDRESS_COLUMNS, INT, POSITION_COLUMNS, VIEW_COLUMNS
from platewatch.session import rows_per_task

RESTAURANT_COLUMNS = [
    "restaurant",
    *ADDRESS_COLUMNS,
    "inspection_date",
    "score",
    *POSITION_COLUMNS,
]


def recency_order() -> list[Column | str]:
    """Return the sort keys for a restaurant's inspections. A null date counts as the latest."""
    return [*nulls_last_order("inspection_date"), "inspection_id"]


def latest_per_permit(inspections: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each permit's latest inspection. Null permits form one group."""
    required_columns = dict.fromkeys(
        ["permit_number", "inspection_id", "inspection_date", *columns]
    )
    latest = max_row_per_key(
        inspections.select(*required_columns), ["permit_number"], recency_order()
    )
    return latest.select(*columns)


class LatestUpdate(NamedTuple):
    """New latest ``rows`` for the affected ``permits``. Permits with no visits left have no row."""

    permits: DataFrame
    rows: DataFrame

    def outdated(self, latest: DataFrame) -> DataFrame:
        """Return the rows of ``latest`` that this update replaces."""
        return latest.join(self.permits, _permit() == F.col("_permit"), "left_semi")

    def unaffected(self, latest: DataFrame) -> DataFrame:
        """Return the rows of ``latest`` that this update does not replace."""
        return latest.join(self.permits, _permit() == F.col("_permit"), "left_anti")


def _permit() -> Column:
    """Wrap the permit number in a struct for use as a null-safe join key."""
    return F.struct("permit_number")


def update_latest(
    latest: DataFrame, changes: DataFrame, inspections: DataFrame
) -> LatestUpdate:
    """Compute an incremental update to ``latest_per_permit`` from ``changes``.

    ``changes`` must already be merged into ``inspections``. Only affected permits are recomputed.
    A permit's new latest row is usually its previous one or among the changes. Its full history
    is read only if a correction changed the previous row's date or permit.
    """
    columns = latest.columns
    join_key = ["inspection_id"]
    permit_key = _permit().alias("_permit")
    visit_key = F.struct("permit_number", "inspection_date")
    corrections = broadcast_if_small(
        changes.select(*join_key, visit_key.alias("_corrected"))
    )
    corrected = materialize(latest.join(corrections, join_key))
    affected_permits = (
        corrected.select(permit_key).union(changes.select(permit_key)).distinct()
    )
    update = LatestUpdate(broadcast_if_small(materialize(affected_permits)), changes)

    candidates = [
        update.outdated(latest).join(corrections, join_key, "left_anti"),
        changes,
    ]
    permits_to_rescan = corrected.filter(F.col("_corrected") != visit_key).select(
        permit_key
    )
    if not permits_to_rescan.isEmpty():
        visits = inspections.select("*", permit_key)
        candidates.append(
            join_lookup(visits, permits_to_rescan, ["_permit"], "left_semi")
        )
    all_candidates = union_all(df.select(*columns) for df in candidates)
    return update._replace(rows=latest_per_permit(all_candidates, *columns))


def get_restaurants(inspections: DataFrame) -> DataFrame:
    """Return one row per restaurant with its search result columns and ``permit_number``."""
    return latest_per_permit(inspections, *VIEW_COLUMNS).withColumnRenamed(
        "facility", "restaurant"
    )


def nearest_restaurants(
    inspections: DataFrame, latitude: float, longitude: float, k: int | None
) -> DataFrame:
    """Return the ``k`` nearest restaurants in ``rank`` order, or all of them if ``k`` is None.

    They are ranked by rounded miles and then by permit. Those without coordinates come last.
    """
    if k is not None and k < 0:
        raise ValueError(f"The number of results must not be negative, but is {k}")
    distance = miles_apart(
        F.lit(latitude), F.lit(longitude), *map(F.col, POSITION_COLUMNS)
    )
    with_distance = get_restaurants(inspections).withColumn("distance", distance)
    order = [F.asc_nulls_last("distance"), F.asc_nulls_last("permit_number")]
    if k is not None and k <= rows_per_task(inspections.sparkSession):
        top_k = with_distance.orderBy(*order).limit(k)
        ranked = top_k.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = number_rows(with_distance, order, "rank").rows.withColumn(
            "rank", F.col("rank") + 1
        )
        ranked = ranked if k is None else ranked.filter(F.col("rank") <= k)
    return ranked.select(F.col("rank").cast(INT), *RESTAURANT_COLUMNS, "distance")


def format_scores(results: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Format search results for display: rank, name, short date and score."""
    formatted_date = format_short_date(F.col("inspection_date")).alias(
        "inspection_date"
    )
    return results.select(
        *passthrough_columns, "rank", "restaurant", formatted_date, "score"
    )
