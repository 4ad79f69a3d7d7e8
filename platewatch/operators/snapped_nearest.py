"""Approximate nearest-neighbour search, in which nearby queries share one exact search.

Each query is snapped to the nearest point of a fixed grid. The sites found for that point are then
re-ranked by their true distance from the query. Snapping by m miles changes any distance by at most
m, so the result at each rank is at most 2 * m farther than the exact one. The grid depends only on
the error tolerance, so results are independent of table size and configuration.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.geo import EARTH_RADIUS_MILES, miles_apart
from platewatch.operators.execution import materialize
from platewatch.operators.joins import join_lookup
from platewatch.operators.nearest import find_nearest_sites
from platewatch.operators.site_index import SiteIndex
from platewatch.schemas import POSITION_COLUMNS

# Maximum error added by rounding distances to hundredths of a mile.
_ROUNDING_TOLERANCE_MILES = 0.02
# Maximum results collected into one array. Queries for more are rare and fall back to exact search.
_MAX_SHARED_RESULTS = 1000


def approx_nearest_sites(
    index: SiteIndex, queries: DataFrame, id_col: str, error_miles: float
) -> DataFrame:
    """Approximate ``find_nearest_sites`` to within ``error_miles`` of the distance at each rank.

    ``queries`` has only ``id_col``, the coordinates and ``wanted``. The index must include the
    coordinates in its output columns, and every indexed site must have coordinates.
    """
    if error_miles <= _ROUNDING_TOLERANCE_MILES:
        raise ValueError(
            f"The error must be over the {_ROUNDING_TOLERANCE_MILES} miles that rounding adds"
        )
    # Snapping moves a query by at most half a cell diagonal, and the error is twice that offset.
    cell_size = math.degrees(
        (error_miles - _ROUNDING_TOLERANCE_MILES) / math.sqrt(2) / EARTH_RADIUS_MILES
    )
    cell = F.struct(
        *(
            F.floor(F.col(name) / cell_size + 0.5).alias(name)
            for name in POSITION_COLUMNS
        ),
        "wanted",
    )
    within_limit = (F.col("wanted") <= _MAX_SHARED_RESULTS).eqNullSafe(True)
    snapped = queries.filter(within_limit).withColumn("_cell", cell)

    centre_cols = (
        (F.col("_cell")[name] * cell_size).alias(name) for name in POSITION_COLUMNS
    )
    cells = materialize(snapped.select("_cell").distinct())
    centres = cells.select("_cell", *centre_cols, "_cell.wanted")
    matches_by_cell = find_nearest_sites(index, centres, "_cell").groupBy("_cell")
    candidates = matches_by_cell.agg(
        F.collect_list(F.struct(*index.columns.names)).alias("_sites")
    )

    def add_sort_key(site: Column) -> Column:
        distance = miles_apart(
            *map(F.col, POSITION_COLUMNS), site["latitude"], site["longitude"]
        )
        key = site[index.key]
        return F.struct(
            distance.alias("distance"), key.isNull(), key, site.alias("site")
        )

    ranked = F.posexplode(F.sort_array(F.transform("_sites", add_sort_key))).alias(
        "_place", "_entry"
    )
    exploded = join_lookup(snapped, candidates, ["_cell"]).select(id_col, ranked)
    rank = (F.col("_place") + 1).alias("rank")
    results = exploded.select(id_col, rank, "_entry.site.*", "_entry.distance")
    exact_queries = queries.filter(~within_limit)
    return (
        results
        if exact_queries.isEmpty()
        else results.union(find_nearest_sites(index, exact_queries, id_col))
    )
