"""Vectorized search over one size-bounded block of sites and the queries routed to it.

Nearby queries are processed in small groups, as a matrix with one row per query and one column
per site. Bounding boxes over consecutive sites prune candidates to keep that matrix narrow.

Distances are integer hundredths of a mile. The block's rows are sorted by the tie-breaking key,
so the single integer ``distance * block size + row``, a site's *sort key*, gives the result
order.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from platewatch.functions.geo import EARTH_RADIUS_MILES

AXES = ("_x", "_y", "_z")

_FAN_OUT = 64
_SEARCHES_PER_GROUP = 64
# Maximum number of cells in a matrix, which bounds a task's memory usage.
_MAX_CELLS = 2**20
_MAX_SORT_KEY = np.iinfo(np.int64).max
# The reducer and identity value for each of the five summary statistics.
_SUMMARY_REDUCERS = [
    (np.add, 0.0),
    (np.add, 0.0),
    (np.add, 0.0),
    (np.fmin, np.nan),
    (np.fmax, np.nan),
]


class Matches(NamedTuple):
    """Results as parallel arrays. ``search`` and ``site`` are row indices; ``rank`` is 1-based."""

    search: np.ndarray
    site: np.ndarray
    rank: np.ndarray
    hundredths: np.ndarray


class SiteBlock:
    """In-memory spatial index over sites that have the internal columns from ``site_index``."""

    def __init__(self, sites: pa.Table, key: str):
        self.rows = sites.sort_by(key).combine_chunks()
        z_order = _z_order_argsort(self.rows)
        position = _stack_columns(self.rows, *AXES)[:, z_order]
        since, until = _stack_columns(self.rows, "_since", "_until")[:, z_order]
        self.sites = _Boxes(position, position, z_order, since, until, inner=None)
        self.top = self.sites.enclosed()
        while self.top.count > _FAN_OUT:
            self.top = self.top.enclosed()

    def nearest(self, queries: pa.Table) -> Iterator[Matches]:
        """Yield up to ``wanted`` nearest sites within each query's ``_reach``."""
        block_size = self.sites.count
        origin = _stack_columns(queries, *AXES)
        query_time, radius, k = _stack_columns(queries, "_at", "_reach", "wanted")
        k = np.minimum(k, block_size)
        for group in _group_nearby_searches(queries, k):
            top_k = _TopKState(
                origin=origin[:, group, None],
                at=query_time[group, None],
                wanted=k[group],
                best=np.full((len(group), k[group].max()), _MAX_SORT_KEY),
                bound=(radius[group] + 1) * block_size - 1,
                block_size=block_size,
            )
            top_k.explore(np.arange(len(group)), self.top, np.arange(self.top.count))
            query_idx, rank_idx = np.nonzero(top_k.best <= top_k.bound[:, None])
            hundredths, site_idx = np.divmod(
                top_k.best[query_idx, rank_idx], block_size
            )
            yield Matches(group[query_idx], site_idx, rank_idx + 1, hundredths)

    def summarize(
        self, points: pa.RecordBatch, value_col: str, radius: int
    ) -> np.ndarray:
        """Aggregate the sites within ``radius`` of each point.

        Returns one column per point and five rows: the site count, then the count, sum, minimum
        and maximum of ``value_col``. The minimum and maximum are NaN if there are no values.
        """
        values = _stack_columns(self.rows, value_col)[0, self.sites.first_row].astype(
            float
        )
        ones = np.ones_like(values)
        site_stats = np.stack(
            [ones, ones - np.isnan(values), np.nan_to_num(values), values, values]
        )
        summaries = self.top.summaries(site_stats)
        origin = _stack_columns(points, *AXES)
        totals = np.empty((len(_SUMMARY_REDUCERS), points.num_rows))
        for group in _group_nearby_searches(points, np.ones(points.num_rows, int)):
            top_boxes = np.arange(self.top.count)
            partials = self.top.within(
                origin[:, group, None], radius, top_boxes, summaries
            )
            totals[:, group] = _combine(np.stack(list(partials), axis=-1), counts=True)
        return totals


@dataclass(frozen=True)
class _Boxes:
    """One tree level of bounding boxes, each covering ``_FAN_OUT`` consecutive ``inner`` boxes.

    At the leaf level, each box is a single site. ``low`` and ``high`` have one row per axis.
    """

    low: np.ndarray
    high: np.ndarray
    first_row: np.ndarray
    since: np.ndarray
    until: np.ndarray
    inner: "_Boxes | None"

    @property
    def count(self) -> int:
        return len(self.first_row)

    def enclosed(self) -> "_Boxes":
        """Build the parent level."""
        return _Boxes(
            low=_reduce_per_box(np.minimum, self.low),
            high=_reduce_per_box(np.maximum, self.high),
            first_row=_reduce_per_box(np.minimum, self.first_row),
            since=_reduce_per_box(np.minimum, self.since),
            until=_reduce_per_box(np.maximum, self.until),
            inner=self,
        )

    def contents(self, boxes: np.ndarray, num_queries: int) -> Iterator[np.ndarray]:
        """Yield the children of ``boxes`` in chunks that fit a matrix with ``num_queries`` rows."""
        children = (boxes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
        yield from _iter_chunks(
            children[children < self.inner.count], _MAX_CELLS // num_queries
        )

    def least_distance(self, origin: np.ndarray, boxes: np.ndarray) -> np.ndarray:
        """Return the distance matrix from each origin to the nearest point of each box."""
        axes = zip(origin, self.low, self.high)
        if self.inner is None:
            return _hundredths(site[boxes] - coord for coord, site, _ in axes)
        return _hundredths(
            np.clip(coord, low[boxes], high[boxes]) - coord for coord, low, high in axes
        )

    def greatest_distance(self, origin: np.ndarray, boxes: np.ndarray) -> np.ndarray:
        """Return the distance matrix from each origin to the farthest corner of each box."""
        axes = zip(origin, self.low, self.high)
        return _hundredths(
            np.maximum(coord - low[boxes], high[boxes] - coord)
            for coord, low, high in axes
        )

    def summaries(self, site_stats: np.ndarray) -> list[np.ndarray]:
        """Return per-box summary statistics for each level, from this one down to the leaves."""
        if self.inner is None:
            return [site_stats]
        child_stats = self.inner.summaries(site_stats)
        stats = [
            _reduce_per_box(reducer, stat)
            for (reducer, _), stat in zip(_SUMMARY_REDUCERS, child_stats[0])
        ]
        return [np.stack(stats), *child_stats]

    def within(
        self,
        origin: np.ndarray,
        radius: int,
        boxes: np.ndarray,
        summaries: list[np.ndarray],
    ) -> Iterator[np.ndarray]:
        """Yield partial aggregates of the sites in ``boxes`` within ``radius`` of each origin.

        A box is expanded only if it straddles the boundary of a query's search circle.
        """
        in_range = self.least_distance(origin, boxes) <= radius
        on_boundary = np.zeros(len(boxes), bool)
        if self.inner:
            on_boundary = (
                in_range & (self.greatest_distance(origin, boxes) > radius)
            ).any(axis=0)
            for children in self.contents(boxes[on_boundary], len(in_range)):
                yield from self.inner.within(origin, radius, children, summaries[1:])
        contained = in_range.any(axis=0) & ~on_boundary
        yield _combine(
            summaries[0][:, None, boxes[contained]], counts=in_range[:, contained]
        )


@dataclass
class _TopKState:
    """Branch-and-bound state for a group of top-k queries.

    ``best`` holds the ordered sort keys of the best sites so far. ``bound`` is the largest sort
    key that can still qualify for the result.
    """

    origin: np.ndarray
    at: np.ndarray
    wanted: np.ndarray
    best: np.ndarray
    bound: np.ndarray
    block_size: int

    def explore(self, query_idx: np.ndarray, level: _Boxes, boxes: np.ndarray) -> None:
        """Expand ``boxes`` best-first, in growing batches, until none can improve the results."""
        lower_bounds = self._promise(query_idx, level, boxes)
        if level.inner is None:
            self._admit(query_idx, lower_bounds)
            return
        batch_size = 1 + self.best.shape[1] * level.count // self.block_size
        while (active := lower_bounds.min(axis=1) <= self.bound[query_idx]).any():
            query_idx = query_idx[active]
            lower_bounds = lower_bounds[active]
            kth = min(batch_size, len(boxes)) - 1
            cutoff = np.minimum(
                np.partition(lower_bounds, kth)[:, kth], self.bound[query_idx]
            )
            to_expand = (lower_bounds <= cutoff[:, None]).any(axis=0)
            lower_bounds[:, to_expand] = _MAX_SORT_KEY
            for children in level.contents(boxes[to_expand], len(query_idx)):
                self.explore(query_idx, level.inner, children)
            batch_size *= 4

    def _promise(
        self, query_idx: np.ndarray, level: _Boxes, boxes: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the sort keys in each box, which is exact at the leaf level."""
        distance = level.least_distance(self.origin[:, query_idx], boxes)
        query_time = self.at[query_idx]
        is_valid = (level.since[boxes] <= query_time) & (
            query_time < level.until[boxes]
        )
        return np.where(
            is_valid, distance * self.block_size + level.first_row[boxes], _MAX_SORT_KEY
        )

    def _admit(self, query_idx: np.ndarray, sort_keys: np.ndarray) -> None:
        max_k = self.best.shape[1]
        candidates = np.hstack([self.best[query_idx], sort_keys])
        self.best[query_idx] = np.sort(np.partition(candidates, max_k)[:, :max_k])
        kth_best = self.best[query_idx, self.wanted[query_idx] - 1]
        self.bound[query_idx] = np.minimum(self.bound[query_idx], kth_best)


def _group_nearby_searches(
    queries: pa.RecordBatch, k: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield arrays of row indices, grouping nearby queries with a similar ``k``."""
    z_order = _z_order_argsort(queries)
    buckets = np.emath.logn(_FAN_OUT, k[z_order]).astype(int)
    for bucket in np.unique(buckets):
        query_idx = z_order[buckets == bucket]
        yield from _iter_chunks(
            query_idx, min(_MAX_CELLS // k[query_idx].max(), _SEARCHES_PER_GROUP)
        )


def _hundredths(deltas: Iterable[np.ndarray]) -> np.ndarray:
    """NumPy equivalent of ``geo.chord_to_hundredths``, given each chord's three axis deltas."""
    half_chord = np.sqrt(sum(delta * delta for delta in deltas)) / 2
    angle = np.arcsin(np.minimum(half_chord, 1)) + (half_chord > 1.5)
    return (angle * (200 * EARTH_RADIUS_MILES) + 0.5).astype(np.int64)


def _combine(summaries: np.ndarray, counts: np.ndarray | bool) -> np.ndarray:
    """Reduce summaries along their last axis, skipping those where the ``counts`` mask is false."""
    stats = [
        reducer.reduce(np.where(counts, stat, identity), axis=-1, initial=identity)
        for (reducer, identity), stat in zip(_SUMMARY_REDUCERS, summaries)
    ]
    return np.stack(stats)


def _reduce_per_box(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
    return reducer.reduceat(values, np.arange(0, values.shape[-1], _FAN_OUT), axis=-1)


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    size = max(size, 1)
    return (values[start : start + size] for start in range(0, len(values), size))


def _z_order_argsort(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.lexsort(_stack_columns(table, "_code", "_layer"))


def _stack_columns(table: pa.Table | pa.RecordBatch, *columns: str) -> np.ndarray:
    return np.stack([table[name].to_numpy(zero_copy_only=False) for name in columns])
