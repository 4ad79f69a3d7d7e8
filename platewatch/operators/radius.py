"""Radius aggregations and single-linkage clustering of sites."""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from platewatch.functions.geo import miles_to_chord, unit_vector, floor_to_hundredths
from platewatch.operators.components import connected_components
from platewatch.operators.execution import array_literal, materialize, union_all
from platewatch.operators.joins import join_lookup
from platewatch.operators.nearest import find_nearest_sites
from platewatch.operators.site_block import SiteBlock
from platewatch.operators.site_index import (
    CHORD_TOLERANCE,
    ValidityPeriod,
    greatest_distance,
    build_site_index,
    least_distance,
    expand_boxes,
)
from platewatch.schemas import DOUBLE, LONG, POSITION_COLUMNS, columns, select_fields

# A cube ID packs three grid coordinates, 21 bits each.
_CUBE_WEIGHTS = (2**42, 2**21, 1)


def summarize_within_radius(
    sites: DataFrame,
    value_col: str,
    points: DataFrame,
    point_id_col: str,
    radius_miles: float,
) -> DataFrame:
    """Aggregate the sites within ``radius_miles`` of each point.

    The result has ``site_count`` and the ``mean``, ``min`` and ``max`` of ``value_col``. Bounding
    boxes fully inside the radius contribute precomputed aggregates. Only boxes that cross the
    boundary are expanded, so a point is never joined to every site in a dense area.
    """
    aggregations = {
        "_sites": F.count("*"),
        "_values": F.count(value_col),
        "_sum": F.sum(value_col),
        "_min": F.min(value_col),
        "_max": F.max(value_col),
    }
    index = build_site_index(
        sites, value_col, summaries=aggregations, shown=[value_col]
    )
    radius = floor_to_hundredths(radius_miles)
    schema = columns(
        select_fields(points.schema, [point_id_col]),
        **dict.fromkeys(aggregations, DOUBLE),
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_block(
        block: SiteBlock, queries: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        if queries.num_rows:
            stats = block.summarize(queries, value_col, radius)
            arrays = [pa.array(stat, mask=np.isnan(stat)) for stat in stats]
            yield pa.record_batch([queries[point_id_col], *arrays], schema=arrow_schema)

    frontier = index.origins(points.select(point_id_col, *POSITION_COLUMNS))
    partial_aggregates = [points.select(point_id_col, F.lit(0).alias("_sites"))]
    for level in index.levels:
        boxes = materialize(
            expand_boxes(frontier, level).where(least_distance() <= radius)
        )
        is_contained = greatest_distance() <= radius
        partial_aggregates.append(
            boxes.where(is_contained).select(point_id_col, *aggregations)
        )
        frontier = boxes.where(~is_contained).select(*frontier.columns)
    partial_aggregates.append(
        index.search(frontier, summarize_block, schema, cost=F.lit(1))
    )
    value_type = sites.schema[value_col].dataType
    return (
        union_all(partial_aggregates)
        .groupBy(point_id_col)
        .agg(
            F.sum("_sites").cast(LONG).alias("site_count"),
            F.try_divide(F.sum("_sum"), F.sum("_values")).alias("mean"),
            F.min("_min").cast(value_type).alias("min"),
            F.max("_max").cast(value_type).alias("max"),
        )
    )


def cluster_within_radius(sites: DataFrame, radius_miles: float) -> DataFrame:
    """Add ``chain``, a cluster ID for geolocated sites transitively linked within ``radius_miles``.

    Space is divided into grid cubes small enough that all sites in a cube are linked. Two cubes
    are linked if a position in one has its nearest neighbour in the other within the radius. The
    nearest-neighbour join finds these links without cross joining the sites of dense cubes.
    """
    if radius_miles < 0.01:
        raise ValueError("The linking distance must be at least 0.01 miles")
    max_chord = (
        miles_to_chord((floor_to_hundredths(radius_miles) + 0.5) / 100)
        - CHORD_TOLERANCE
    )
    cube_size = max_chord / math.sqrt(3)
    vector = unit_vector(F.col("latitude"), F.col("longitude"))
    cube_id = sum(
        F.floor(axis / cube_size) * weight
        for axis, weight in zip(vector, _CUBE_WEIGHTS)
    )
    binned_sites = materialize(sites.withColumn("_cube", cube_id))
    positions = binned_sites.select("_cube", *POSITION_COLUMNS).distinct()

    cube_period = ValidityPeriod(F.col("_cube"), F.col("_cube") + 1, disjoint=True)
    index = build_site_index(positions, "_cube", cube_period, shown=["_cube"])
    queries = materialize(
        join_lookup(positions, _neighbour_cube_pairs(binned_sites), ["_cube"]).select(
            F.monotonically_increasing_id().alias("_search"),
            F.col("_cube").alias("a"),
            "at",
            *POSITION_COLUMNS,
            F.lit(1).alias("wanted"),
        )
    )
    edges = find_nearest_sites(index, queries, "_search", radius_miles).select(
        "a", F.col("_cube").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "_cube")
    labelled = join_lookup(binned_sites, components, ["_cube"], "left")
    return labelled.select(
        *sites.columns, F.coalesce("component", "_cube").alias("chain")
    )


def _neighbour_cube_pairs(binned_sites: DataFrame) -> DataFrame:
    """Return each unordered pair ``(_cube, at)`` of non-empty cubes close enough to be linked."""
    offsets = [
        sum(delta * weight for delta, weight in zip(deltas, _CUBE_WEIGHTS))
        for deltas in product(range(-2, 3), repeat=3)
        if deltas > (0, 0, 0)
    ]
    cubes = binned_sites.select("_cube").distinct()
    neighbours = cubes.withColumn(
        "_offset", F.explode(array_literal(offsets, "array<long>"))
    )
    neighbours = neighbours.select(
        "_cube", (F.col("_cube") + F.col("_offset")).alias("at")
    )
    return neighbours.join(cubes.select(F.col("_cube").alias("at")), "at", "left_semi")
