"""A distributed spatial index that limits each query to nearby sites.

Sites are sorted along a Z-order curve and split into equal-sized blocks, so a dense town or a
single skewed address spans many blocks rather than one large one. Each block has a bounding box,
and the boxes are grouped into a tree. Each tree level is a DataFrame, and a query descends one
level with an equi-join on the parent ID. At the leaves, a task streams a block's queries against
its sites, one Arrow batch at a time.

If the table's measured size is small, it is broadcast as a single block instead. Every Python
worker then indexes its own copy, so the table must not exceed the per-task row limit.

Internal columns are prefixed with an underscore:

* ``_x``, ``_y``, ``_z``: a position on the unit sphere; ``_low_x`` to ``_high_z`` bound a box.
* ``_layer``, ``_code``: the position in Z-order. Each layer has its own curve.
* ``_least_code``, ``_greatest_code``: the range of Z-order codes in a box.
* ``_since``, ``_until``: a site's validity period; ``_earliest`` and ``_latest`` bound those in
  a box.
* ``_at``: the as-of time of a query.
* ``_box``: a site's block ID, the next box to expand for a query, or a box's parent ID.
* ``_site``: a site's row number in Z-order.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewatch.functions.geo import (
    chord_to_hundredths,
    z_order_code,
    z_order_range,
    unit_vector_to_lat_lon,
    unit_vector,
)
from platewatch.operators.execution import (
    fits_broadcast,
    materialize,
    repartition_if_small,
    union_all,
    with_column_once,
)
from platewatch.operators.joins import join_lookup, join_salted
from platewatch.operators.ordering import number_rows
from platewatch.operators.site_block import AXES, SiteBlock
from platewatch.schemas import LONG
from platewatch.session import rows_per_task, ship_package

# Floating-point tolerance for chord lengths; about six micrometres on the ground.
CHORD_TOLERANCE = 1e-12

_BOXES_PER_PARENT = 64
_BLOCKS_PER_TASK = 4
_MAX_SENTINEL = 2**62
# Sites without coordinates use this value on every axis, so they are farther than any real site.
_INVALID_POSITION_SENTINEL = 4.0

BlockSearchFn = Callable[[SiteBlock, pa.RecordBatch], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class ValidityPeriod:
    """Restricts a site to queries whose numeric ``at`` satisfies ``since <= at < until``.

    A null ``until`` is open-ended. Set ``disjoint`` if periods are either identical or
    non-overlapping, to cluster the sites by period.
    """

    since: Column
    until: Column
    disjoint: bool = False


@dataclass(frozen=True)
class SiteIndex:
    """Spatial index from ``build_site_index``. Queries return the ``columns`` of the ``sites``.

    Either ``shared`` is a broadcast of all sites, or ``levels`` holds the tree, top level first.
    """

    sites: DataFrame
    key: str
    columns: StructType
    layered: bool
    shared: Broadcast | None = None
    levels: tuple[DataFrame, ...] = ()
    block_size: int = 0

    def origins(self, queries: DataFrame) -> DataFrame:
        """Replace ``latitude``, ``longitude`` and the optional ``at`` with internal columns."""
        query_time = (F.col("at") if "at" in queries.columns else F.lit(0)).cast(LONG)
        internal_cols = {
            **_geometry_columns(),
            "_at": query_time,
            "_layer": query_time if self.layered else F.lit(0).cast(LONG),
        }
        prepared = (
            repartition_if_small(queries)
            .withColumns(internal_cols)
            .drop("latitude", "longitude", "at")
        )
        if self.shared:
            # Sort in Z-order so that queries in the same Arrow batch share most of their candidates.
            return prepared.sortWithinPartitions("_layer", "_code")
        return materialize(prepared.withColumn("_box", F.lit(0)))

    def with_site_columns(self, matches: DataFrame) -> DataFrame:
        """Join the remaining site ``columns`` onto rows that have ``_site`` and the site key.

        ``matches`` is evaluated twice, so it should be cheap to compute.
        """
        if not self._details:
            return matches
        details = self.sites.select("_site", *self.columns.names)
        return join_salted(matches.drop(self.key), details, ["_site"])

    @property
    def _details(self) -> list[str]:
        return [name for name in self.columns.names if name != self.key]

    def search(
        self,
        visits: DataFrame,
        search_fn: BlockSearchFn,
        schema: StructType,
        cost: Column,
    ) -> DataFrame:
        """Apply ``search_fn`` to each query in ``visits`` and the block given by its ``_box``.

        ``cost`` is the maximum number of output rows per visit. A hot block is replicated across
        as many tasks as its load requires. Unless the index is broadcast, blocks omit all site
        ``columns`` except the key.
        """
        ship_package(visits.sparkSession)
        if self.shared:
            return self._search_shared(visits, search_fn, schema)
        return self._search_blocks(visits, search_fn, schema, cost)

    def _search_shared(
        self, visits: DataFrame, search_fn: BlockSearchFn, schema: StructType
    ) -> DataFrame:
        broadcast_sites, key = self.shared, self.key

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if broadcast_sites.value.num_rows:
                block = SiteBlock(broadcast_sites.value, key)
                for batch in batches:
                    yield from search_fn(block, batch)

        return visits.mapInArrow(search_partition, schema)

    def _search_blocks(
        self,
        visits: DataFrame,
        search_fn: BlockSearchFn,
        schema: StructType,
        cost: Column,
    ) -> DataFrame:
        """Co-partition blocks with their visits and search each block.

        A task reads a block's sites (even ``_part``) before its visits (odd ``_part``).
        """
        key = self.key
        sites = self.sites.drop(*self._details)
        site_cols = sites.drop("_box").columns
        visit_cols = visits.drop("_box").columns

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part_id, part_batches in groupby(
                _split_batches_by_partition(batches), lambda b: b["_part"][0]
            ):
                if part_id.as_py() % 2 == 0:
                    block = SiteBlock(
                        pa.Table.from_batches(part_batches).select(site_cols), key
                    )
                else:
                    for batch in part_batches:
                        yield from search_fn(block, batch.select(visit_cols))

        max_output_rows = F.sum(F.least(cost, F.lit(self.block_size)))
        num_tasks = F.ceil(max_output_rows / rows_per_task(visits.sparkSession)).alias(
            "_tasks"
        )
        tasks_per_block = materialize(visits.groupBy("_box").agg(num_tasks))
        salted_visits = join_lookup(visits, tasks_per_block, ["_box"]).withColumn(
            "_task", F.pmod(F.xxhash64(*visits.columns), "_tasks")
        )
        replicated_sites = join_lookup(sites, tasks_per_block, ["_box"]).withColumn(
            "_task", F.explode(F.sequence(F.lit(0), F.col("_tasks") - 1))
        )
        part_id = F.shiftleft(F.col("_box").cast(LONG), 32) + 2 * F.col("_task")
        parts = [
            replicated_sites.withColumn("_part", part_id),
            salted_visits.withColumn("_part", part_id + 1),
        ]
        copartitioned = (
            union_all(parts).drop("_box", "_task").repartition(F.shiftright("_part", 1))
        )
        return copartitioned.sortWithinPartitions(
            "_part", "_layer", "_code"
        ).mapInArrow(search_partition, schema)


def _split_batches_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains a single ``_part`` value."""
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["_part"].to_numpy(), prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def build_site_index(
    sites: DataFrame,
    key: str,
    period: ValidityPeriod | None = None,
    summaries: dict[str, Column] | None = None,
    shown: list[str] | None = None,
) -> SiteIndex:
    """Build a spatial index on ``latitude`` and ``longitude``, either of which may be null.

    ``key`` breaks ties between equidistant sites. Queries return the ``shown`` columns (all by
    default), which must include the key. Each box also stores the ``summaries`` aggregates of
    its sites.
    """
    spark = sites.sparkSession
    period = period or ValidityPeriod(F.lit(0), F.lit(None))
    output_schema = sites.select(*(shown or sites.columns)).schema
    since = period.since.cast(LONG)
    internal_cols = {
        **_geometry_columns(),
        "_since": since,
        "_until": F.coalesce(period.until.cast(LONG), F.lit(_MAX_SENTINEL)),
        "_layer": since if period.disjoint else F.lit(0).cast(LONG),
    }
    prepared = materialize(
        sites.withColumns(internal_cols).select(*output_schema.names, *internal_cols)
    )
    if prepared.count() <= rows_per_task(spark) and fits_broadcast(prepared):
        broadcast_sites = spark.sparkContext.broadcast(prepared.toArrow())
        return SiteIndex(
            prepared, key, output_schema, period.disjoint, shared=broadcast_sites
        )

    block_size = max(rows_per_task(spark) // _BLOCKS_PER_TASK, 2)
    numbered, num_sites = number_rows(
        prepared, ["_layer", "_code", F.asc_nulls_last(key)], "_site"
    )
    blocks = numbered.withColumn("_box", F.expr(f"_site div {block_size}"))
    levels = _build_index_levels(
        blocks,
        key,
        summaries or {},
        num_sites // block_size,
        min(_BOXES_PER_PARENT, 3 * block_size),
    )
    return SiteIndex(
        blocks,
        key,
        output_schema,
        period.disjoint,
        levels=levels,
        block_size=block_size,
    )


def _geometry_columns() -> dict[str, Column]:
    """Return the internal columns derived from ``latitude`` and ``longitude``."""
    position = F.col("latitude"), F.col("longitude")
    is_missing = position[0].isNull() | position[1].isNull()
    vector = (
        F.when(is_missing, _INVALID_POSITION_SENTINEL).otherwise(axis)
        for axis in unit_vector(*position)
    )
    # Normalize first, so a latitude beyond a pole is encoded at the position used for distances.
    code = z_order_code(*unit_vector_to_lat_lon(*unit_vector(*position)))
    return {**dict(zip(AXES, vector)), "_code": F.coalesce(code, F.lit(_MAX_SENTINEL))}


def _build_index_levels(
    blocks: DataFrame,
    key: str,
    summaries: dict[str, Column],
    last_block: int,
    fan_out: int,
) -> tuple[DataFrame, ...]:
    """Build the tree levels. A box covers the Z-order range from its ``_start`` to the next box's."""
    spans = [1]
    while last_block // spans[0] >= fan_out:
        spans.insert(0, spans[0] * fan_out)
    boxes = materialize(
        blocks.withColumn("_span", F.explode(F.lit(spans)))
        .groupBy("_span", F.expr("_box div _span").alias("_child"))
        .agg(
            F.min(key).alias("_first_key"),
            F.min(F.struct("_layer", "_code")).alias("_start"),
            F.min("_code").alias("_least_code"),
            F.max("_code").alias("_greatest_code"),
            F.min("_since").alias("_earliest"),
            F.max("_until").alias("_latest"),
            *(F.min(axis).alias(f"_low{axis}") for axis in AXES),
            *(F.max(axis).alias(f"_high{axis}") for axis in AXES),
            *(agg_expr.alias(name) for name, agg_expr in summaries.items()),
        )
    )
    range_ends = boxes.selectExpr("_span", "_child - 1 AS _child", "_start AS _end")
    nodes = boxes.join(range_ends, ["_span", "_child"], "left")
    nodes = materialize(nodes.withColumn("_box", F.expr(f"_child div {fan_out}")))
    return tuple(nodes.where(F.col("_span") == span).drop("_span") for span in spans)


def expand_boxes(frontier: DataFrame, level: DataFrame) -> DataFrame:
    """Join each query to the children of its ``_box`` in ``level``; each becomes the new ``_box``."""
    children = join_lookup(frontier, level, ["_box"], costly_rows=True)
    return children.drop("_box").withColumnRenamed("_child", "_box")


def expand_boxes_within(
    frontier: DataFrame, level: DataFrame, radius: Column
) -> DataFrame:
    """Like ``expand_boxes``, but prune boxes that cannot contain a site within ``radius``.

    The Z-order curve is discontinuous, so a bounding box may enclose whole towns that belong to
    other boxes. Checking its code range filters out those false positives.
    """
    code_range = z_order_range(*unit_vector_to_lat_lon(*map(F.col, AXES)), radius)
    boxes = expand_boxes(with_column_once(frontier, "_codes", code_range), level)
    overlaps = F.expr(
        "_least_code <= _codes.greatest AND _codes.least <= _greatest_code"
    )
    in_range = (F.col("_codes").isNull() | overlaps) & (least_distance() <= radius)
    return boxes.where(in_range).drop("_codes")


def contains_origin() -> Column:
    """Return true for the one box per level whose Z-order range contains the query point."""
    curve_position = F.struct("_layer", "_code")
    after_start = (F.col("_box") == 0) | (F.col("_start") < curve_position)
    return after_start & (F.col("_end").isNull() | (curve_position <= F.col("_end")))


def _chord_length(delta_sql: str) -> Column:
    """Return a chord's length, given a SQL template for its delta along axis ``{0}``."""
    return F.expr(
        "sqrt(" + " + ".join(f"pow({delta_sql.format(axis)}, 2)" for axis in AXES) + ")"
    )


def least_distance() -> Column:
    """Return a lower bound on the query's distance to sites in the box, in hundredths of a mile."""
    return chord_to_hundredths(
        _chord_length("greatest(_low{0} - {0}, {0} - _high{0}, 0D)") - CHORD_TOLERANCE
    )


def greatest_distance() -> Column:
    """Return an upper bound on the query's distance to sites in the box, in hundredths of a mile."""
    return chord_to_hundredths(
        _chord_length("greatest({0} - _low{0}, _high{0} - {0})") + CHORD_TOLERANCE
    )
