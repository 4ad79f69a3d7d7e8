"""K-nearest-neighbour join between queries and sites, with a separate k for each query.

1. Each query searches its home block, which contains its position on the space-filling curve.
   The distance to the k-th site found there is an upper bound on the *search radius*.
2. The query then traverses the index and searches the other blocks within that radius. There
   are usually at most two.
3. If there are many, as for a query far from any town, it searches only the nearest few to
   tighten the radius, then repeats with a wider beam until no candidate blocks remain.

The result is exact, and no query is paired with sites or bounding boxes outside its radius. These
passes carry only each site's key and ID. The other site columns are joined to the final result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from platewatch.functions.geo import (
    MAX_DISTANCE_HUNDREDTHS,
    hundredths_to_miles,
    floor_to_hundredths,
)
from platewatch.operators.execution import materialize, union_all
from platewatch.operators.joins import join_lookup, split_by_key
from platewatch.operators.ordering import rank_within_group
from platewatch.operators.site_block import AXES, Matches, SiteBlock
from platewatch.operators.site_index import (
    SiteIndex,
    contains_origin,
    least_distance,
    expand_boxes,
    expand_boxes_within,
)
from platewatch.schemas import INT, LONG, columns
from platewatch.session import rows_per_task

_UNLIMITED_SITES = 2**40
# Large enough to include sites without coordinates, which are indexed off the unit sphere.
_UNLIMITED_RADIUS = 4 * MAX_DISTANCE_HUNDREDTHS
# Initial beam width (boxes expanded per query and level) and its growth factor in each pass.
_EXPANSION_FACTOR = 8
_ROWS_PER_BATCH = 20_000
# Queries with equal values in these columns get the same results from a block.
_SEARCH_COLUMNS = [*AXES, "_layer", "_code", "_at", "_reach", "wanted"]


def find_nearest_sites(
    index: SiteIndex,
    queries: DataFrame,
    query_id_col: str,
    within_miles: float = math.inf,
) -> DataFrame:
    """Return each query's nearest sites, ranked by rounded distance then key, both nulls last.

    Each query needs a unique ID in ``query_id_col``, ``latitude``, ``longitude``, a positive k in
    ``wanted`` (null for all sites), and ``at`` if the index has validity periods. The result has
    the query's other columns, a 1-based ``rank``, the site's columns and ``distance`` in miles.
    """
    passthrough_cols = queries.drop("latitude", "longitude", "wanted", "at").columns
    radius = floor_to_hundredths(min(within_miles, _UNLIMITED_RADIUS / 100))
    limits = {
        "wanted": F.coalesce("wanted", F.lit(_UNLIMITED_SITES)),
        "_reach": F.lit(radius).cast(LONG),
    }
    origins = index.origins(queries.withColumns(limits))
    knn_join = _KnnJoin(index, query_id_col, passthrough_cols)
    matches = (
        knn_join.visit(origins) if index.shared else knn_join.across_blocks(origins)
    )
    hundredths = F.col("_hundredths")
    distance = hundredths_to_miles(
        F.when(hundredths <= MAX_DISTANCE_HUNDREDTHS, hundredths)
    ).alias("distance")
    return matches.select(
        *passthrough_cols, F.col("rank").cast(INT), *index.columns.names, distance
    )


@dataclass(frozen=True)
class _KnnJoin:
    """The steps of a kNN join. A *probe* pairs a query with a block ID, ``_box``."""

    index: SiteIndex
    search_id: str
    carried: list[str]

    def visit(self, probes: DataFrame) -> DataFrame:
        """Return the top k sites within the search radius for each probe, ranked per block."""
        index = self.index
        query_cols = [*self.carried, "wanted"]
        site_cols = index.columns.names if index.shared else [index.key, "_site"]
        fields = [
            *probes.select(*query_cols).schema,
            *index.sites.select(*site_cols).schema,
        ]
        schema = columns(
            **{f.name: f.dataType for f in fields}, rank=LONG, _hundredths=LONG
        )
        arrow_schema = to_arrow_schema(schema)

        def search_block(
            block: SiteBlock, queries: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            for matches in _search_deduplicated(block, queries):
                arrays = [
                    *queries.select(query_cols).take(matches.search).columns,
                    *block.rows.select(site_cols).take(matches.site).columns,
                    matches.rank,
                    matches.hundredths,
                ]
                yield from pa.table(arrays, schema=arrow_schema).to_batches()

        return self.index.search(probes, search_block, schema, cost=F.col("wanted"))

    def across_blocks(self, queries: DataFrame) -> DataFrame:
        """Search each query's home block, then other blocks until none remain within its radius."""
        query_key = [self.search_id]
        probe_key = [self.search_id, "_box"]
        visited = materialize(self._home_blocks(queries))
        home_matches = ranked = materialize(self.visit(visited))
        queries = visited.withColumns({"_home": F.col("_box"), "_box": F.lit(0)})

        beam_width, other_matches = _EXPANSION_FACTOR, []
        while True:
            probes, unfinished = self._nearest_blocks(
                self._with_reach(queries, ranked), beam_width
            )
            if other_matches:
                probes = materialize(probes.join(visited, probe_key, "left_anti"))
            other_matches.append(materialize(self.visit(probes)))
            if unfinished.isEmpty():
                return self.index.with_site_columns(
                    self._combine(home_matches, union_all(other_matches))
                )
            visited = visited.select(*probe_key).unionByName(probes.select(*probe_key))
            queries = materialize(queries.join(unfinished, query_key, "left_semi"))
            candidates = union_all([home_matches, *other_matches])
            query_ids = queries.select(*query_key)
            ranked = self._rank(
                join_lookup(candidates, query_ids, query_key, "left_semi")
            )
            beam_width *= _EXPANSION_FACTOR

    def _combine(self, home_matches: DataFrame, other_matches: DataFrame) -> DataFrame:
        """Merge the matches, re-ranking only the few queries that have ``other_matches``."""
        to_rerank, unchanged = split_by_key(
            home_matches, other_matches, [self.search_id]
        )
        return unchanged.unionByName(
            materialize(self._rank(to_rerank.unionByName(other_matches)))
        )

    def _home_blocks(self, queries: DataFrame) -> DataFrame:
        """Pair each query with the block containing its position on the space-filling curve."""
        query_cols = queries.columns
        for level in self.index.levels:
            queries = (
                expand_boxes(queries, level)
                .where(contains_origin())
                .select(*query_cols)
            )
        return queries

    def _with_reach(self, queries: DataFrame, ranked: DataFrame) -> DataFrame:
        """Add the k-th match's sort key, ``_last``, and tighten ``_reach`` where it exists."""
        sort_key = _distance_sort_key(
            F.col("_hundredths"), F.col(self.index.key)
        ).alias("_last")
        kth_matches = ranked.where(F.col("rank") == F.col("wanted")).select(
            self.search_id, sort_key
        )
        bounded = queries.join(kth_matches, self.search_id, "left")
        return bounded.withColumn("_reach", F.least("_reach", "_last.distance"))

    def _nearest_blocks(
        self, queries: DataFrame, beam_width: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return probes for the nearest non-home blocks, and IDs of queries with more to search."""
        lower_bound = _distance_sort_key(least_distance(), F.col("_first_key"))
        is_candidate = (
            (F.col("_last").isNull() | (F.col("_promise") < F.col("_last")))
            & (F.col("_earliest") <= F.col("_at"))
            & (F.col("_at") < F.col("_latest"))
        )
        box_rank = F.row_number().over(
            Window.partitionBy(self.search_id).orderBy("_promise", "_box")
        )
        max_boxes = F.floor((F.col("wanted") / self.index.block_size + 1) * beam_width)
        frontier, unfinished = queries, []
        for level in self.index.levels:
            boxes = expand_boxes_within(frontier, level, F.col("_reach"))
            if level is self.index.levels[-1]:
                boxes = boxes.where(F.col("_box") != F.col("_home"))
            boxes = boxes.withColumn("_promise", lower_bound).where(is_candidate)
            boxes = boxes.select(
                *queries.columns, (box_rank - max_boxes).alias("_excess")
            )
            # The first box over the limit is kept only to mark its query as unfinished.
            boxes = materialize(boxes.where(F.col("_excess") <= 1))
            frontier = boxes.where(F.col("_excess") < 1).drop("_excess")
            unfinished.append(boxes.where(F.col("_excess") == 1).select(self.search_id))
        return frontier.drop("_last", "_home"), union_all(unfinished)

    def _rank(self, candidates: DataFrame) -> DataFrame:
        """Return each query's top k sites across blocks, using a distributed sort for large k."""
        order_by = ["_hundredths", F.asc_nulls_last(self.index.key)]
        is_large_k = F.col("wanted") > rows_per_task(candidates.sparkSession)
        row_number = F.row_number().over(
            Window.partitionBy(self.search_id).orderBy(*order_by)
        )
        ranked = candidates.where(~is_large_k).withColumn("rank", row_number)
        if not candidates.where(is_large_k).isEmpty():
            large_k_ranked = rank_within_group(
                candidates.where(is_large_k), self.search_id, order_by, "rank"
            )
            ranked = ranked.unionByName(large_k_ranked)
        return ranked.where(F.col("rank") <= F.col("wanted"))


def _distance_sort_key(distance: Column, key: Column) -> Column:
    """Build a struct that sorts in result order: by distance, then by key with nulls last."""
    return F.struct(
        distance.alias("distance"), key.isNull().alias("no_key"), key.alias("key")
    )


def _search_deduplicated(
    block: SiteBlock, queries: pa.RecordBatch
) -> Iterator[Matches]:
    """Run ``block.nearest`` on distinct queries and fan the matches out in bounded batches."""
    row_ids = pa.array(np.arange(queries.num_rows))
    numbered = pa.table(queries.select(_SEARCH_COLUMNS)).append_column("_row", row_ids)
    distinct_queries = numbered.group_by(_SEARCH_COLUMNS, use_threads=False).aggregate(
        [("_row", "list")]
    )
    row_ids_by_query = distinct_queries["_row_list"].combine_chunks()
    row_counts = row_ids_by_query.value_lengths().to_numpy()
    for matches in _rebatch_matches(block.nearest(distinct_queries)):
        batch_ids = np.cumsum(row_counts[matches.search]) // _ROWS_PER_BATCH
        split_indices = np.flatnonzero(np.diff(batch_ids)) + 1
        for query_indices, *match_arrays in np.split(
            np.stack(matches), split_indices, axis=1
        ):
            replicated = np.repeat(match_arrays, row_counts[query_indices], axis=1)
            yield Matches(
                row_ids_by_query.take(query_indices).flatten().to_numpy(), *replicated
            )


def _rebatch_matches(batches: Iterator[Matches]) -> Iterator[Matches]:
    """Concatenate small batches and split large ones, targeting ``_ROWS_PER_BATCH`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(np.stack(batch))
        buffered_rows += len(batch.search)
        if buffered_rows >= _ROWS_PER_BATCH:
            for chunk in np.array_split(
                np.hstack(buffer), buffered_rows // _ROWS_PER_BATCH, axis=1
            ):
                yield Matches(*chunk)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield Matches(*np.hstack(buffer))
