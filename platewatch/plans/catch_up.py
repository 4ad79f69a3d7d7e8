"""Compute the geocoding steps of one or more refresh runs in a single pass.

Between two steps, a merge may change an inspection's location key while preserving its
coordinates. Each inspection's history is therefore split into *intervals*: ranges of steps
during which it has a single location key.

* An inspection that starts without coordinates keeps its key pending until the first step at
  which it has a key that can be geocoded. That step *resolves* the key.
* A resolved key's coordinates apply to every inspection that has the key during that step.
* An inspection's final coordinates are the last ones applied to it.

The result is equivalent to geocoding after each run, but the table is rewritten once and each
address is looked up once, regardless of the size of the backlog.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.geo import has_coordinates
from platewatch.functions.text import address_query
from platewatch.operators.best import max_row_per_key
from platewatch.operators.execution import materialize, union_all
from platewatch.operators.joins import join_lookup, split_by_key
from platewatch.plans import geocoding
from platewatch.schemas import LOCATION_KEY, POSITION_COLUMNS
from platewatch.sources.geocoders import Geocoder

_ID_KEY = ["inspection_id"]
_INSPECTION_LOCATION_KEY = [*_ID_KEY, *LOCATION_KEY]


class GeocodeProgress(NamedTuple):
    """Counts of pending locations, geocoded locations and newly geocoded inspections for a step."""

    pending: int = 0
    located: int = 0
    newly_located_rows: int = 0


class GeocodeResult(NamedTuple):
    """Geocoding ``counts`` per run and ``positions`` per inspection."""

    counts: dict[str, GeocodeProgress]
    positions: DataFrame


def geocode_runs(
    existing: DataFrame, incoming: DataFrame, runs: list[str], geocoder: Geocoder
) -> GeocodeResult:
    """Geocode after each of the sorted ``runs``, as the batches in ``incoming`` are merged."""
    initial = existing.select(
        *_INSPECTION_LOCATION_KEY,
        F.lit(0).alias("first_step"),
        has_coordinates().alias("was_located"),
    )
    intervals = materialize(_build_location_intervals(initial, incoming, runs))

    def build_unchanged_intervals(df: DataFrame) -> DataFrame:
        """Span all steps for inspections in no batch. These are the majority, so filter ``df`` first."""
        return df.join(intervals, _ID_KEY, "left_anti").withColumn(
            "last_step", F.lit(len(runs) - 1)
        )

    is_ungeocoded = ~F.col("was_located")
    ungeocoded = intervals.filter(is_ungeocoded).unionByName(
        build_unchanged_intervals(initial.filter(is_ungeocoded))
    )
    pending = materialize(_geocode_pending_locations(ungeocoded, geocoder))

    counts = dict.fromkeys(runs, GeocodeProgress())
    geocoded_row_count = F.sum(F.when(has_coordinates(), F.col("count")).otherwise(0))
    counts_by_step = pending.groupBy("step").agg(
        F.count("*"), F.count("latitude"), geocoded_row_count
    )
    for step, *step_counts in counts_by_step.collect():
        counts[runs[step]] = GeocodeProgress(*step_counts)

    resolved = pending.filter(has_coordinates()).drop("count")
    matched = materialize(
        join_lookup(union_all([initial, intervals]), resolved, LOCATION_KEY)
    )
    in_interval = matched.filter(
        F.col("step").between(F.col("first_step"), F.col("last_step"))
    )
    unchanged = build_unchanged_intervals(matched.filter(F.col("last_step").isNull()))
    updates = in_interval.unionByName(unchanged).select(
        *_ID_KEY, "step", *POSITION_COLUMNS
    )
    return GeocodeResult(
        counts, max_row_per_key(updates, _ID_KEY, ["step"]).drop("step")
    )


def _build_location_intervals(
    initial: DataFrame, incoming: DataFrame, runs: list[str]
) -> DataFrame:
    """Return the location keys of ``incoming`` inspections, with ``first_step`` and ``last_step``.

    An inspection has at most one row per batch, so the backlog size bounds its window partition.
    """
    prior_run_count = F.size(F.filter(F.lit(runs), lambda run: run < F.col("batch")))
    updates = incoming.select(
        *_INSPECTION_LOCATION_KEY, prior_run_count.alias("first_step"), "batch"
    )
    history_window = Window.partitionBy(*_ID_KEY).orderBy(F.asc_nulls_first("batch"))
    intervals = union_all(
        [split_by_key(initial, incoming, _ID_KEY).matched, updates]
    ).select(
        *_INSPECTION_LOCATION_KEY,
        "first_step",
        (F.lead("first_step", 1, len(runs)).over(history_window) - 1).alias(
            "last_step"
        ),
        F.coalesce(F.first("was_located").over(history_window), F.lit(False)).alias(
            "was_located"
        ),
    )
    return intervals.filter(F.col("first_step") <= F.col("last_step"))


def _geocode_pending_locations(ungeocoded: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Return the ungeocoded row ``count`` and any coordinates per ``step`` and pending location key."""
    # A key with a null permit never matches in a join, so skip the geocoder call.
    query = F.when(F.col("permit_number").isNotNull(), address_query())
    queries = materialize(ungeocoded.withColumn("address_query", query))
    results = join_lookup(
        queries, geocoding.look_up(queries, geocoder), ["address_query"], "left"
    )
    first_step = F.col("first_step")
    last_step = F.col("last_step")
    resolved_step = F.min(F.when(has_coordinates(), first_step)).over(
        Window.partitionBy(*_ID_KEY)
    )
    return (
        results.withColumn("last_step", F.least(last_step, resolved_step))
        .filter(first_step <= last_step)
        .withColumn("step", F.explode(F.sequence(first_step, last_step)))
        .groupBy("step", *LOCATION_KEY, *POSITION_COLUMNS)
        .count()
    )
