"""Find locations without coordinates, geocode them, and apply the results."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions.geo import has_coordinates, miles_apart
from platewatch.functions.json_text import (
    parse_json_coordinate,
    mark_numbers,
    parse_json_strict,
)
from platewatch.functions.text import address_query
from platewatch.operators.best import min_row_per_key, nulls_last_order
from platewatch.operators.execution import materialize, with_column_once
from platewatch.operators.joins import join_lookup
from platewatch.schemas import (
    DEGREES,
    LOCATION_KEY,
    POSITION_COLUMNS,
    SAVED_GEOCODE_SCHEMA,
)
from platewatch.sources.geocoders import Geocoder

LOCATED = "located"

_RESPONSE_SCHEMA = "struct<status:string,results:array<string>>"
_RESULT_SCHEMA = "geometry struct<location:struct<lat:string,lng:string>>"


class LocationCounts(NamedTuple):
    """The number of locations without coordinates, and how many of them were geocoded."""

    pending: int
    located: int


def pending_places(inspections: DataFrame) -> DataFrame:
    """Return the distinct location keys of inspections without coordinates."""
    return inspections.filter(~has_coordinates()).select(*LOCATION_KEY).distinct()


def build_worklist(inspections: DataFrame) -> DataFrame:
    """Return the pending locations with their ``address_query``, sorted by zip code."""
    locations = pending_places(inspections).orderBy(
        F.asc_nulls_last("zipcode"), *LOCATION_KEY
    )
    return locations.withColumn("address_query", address_query())


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each raw response into a status, ``outcome`` and the coordinates of its last result."""
    body = parse_json_strict(mark_numbers(F.col("body")), _RESPONSE_SCHEMA)
    status = F.col("http_status")
    last_result = F.when(
        (status == 200) & (F.col("reply.status") == "OK"),
        F.try_element_at("reply.results", F.lit(-1)),
    )
    parsed = with_column_once(responses, "reply", body)
    results = with_column_once(
        parsed, "result", F.from_json(last_result, _RESULT_SCHEMA)
    ).withColumns(
        {
            name: parse_json_coordinate(F.col(f"result.geometry.location.{field}"))
            for name, field in zip(POSITION_COLUMNS, ("lat", "lng"))
        }
    )
    outcome = (
        F.when(status.isNull(), "no_reply")
        .when(status != 200, "http_error")
        .when(has_coordinates(), LOCATED)
        .otherwise("no_result")
    )
    coordinates = (
        F.when(has_coordinates(), F.col(name)).alias(name) for name in POSITION_COLUMNS
    )
    return results.select(
        "address_query", "http_status", outcome.alias("outcome"), *coordinates
    )


def look_up(df: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Geocode each distinct ``address_query`` and parse the results with ``parse_responses``.

    Materialize the result before reusing it, or the geocoder will be called again.
    """
    return parse_responses(
        geocoder.lookup(df.select("address_query").dropna().distinct())
    )


def geocode_locations(
    locations: DataFrame, geocoder: Geocoder, *extra_columns: str
) -> DataFrame:
    """Add ``outcome`` and coordinates to each location. Each distinct address is looked up once.

    ``extra_columns`` may include ``address_query`` and ``http_status``.
    """
    queries = materialize(locations.withColumn("address_query", address_query()))
    results = join_lookup(
        queries, look_up(queries, geocoder), ["address_query"], "left"
    )
    default_outcome = F.when(
        F.col("address_query").isNull(), "incomplete_address"
    ).otherwise("no_reply")
    return results.select(
        *locations.columns,
        *extra_columns,
        F.coalesce("outcome", default_outcome).alias("outcome"),
        *POSITION_COLUMNS,
    )


def summarize_lookups(results: DataFrame) -> DataFrame:
    """Count pending and geocoded locations per address queried by ``geocode_locations``."""
    queried = results.dropna(subset="address_query")
    return queried.groupBy("address_query", "http_status", *POSITION_COLUMNS).agg(
        F.count("*").alias("pending_places"),
        F.count_if(has_coordinates() & F.col("permit_number").isNotNull()).alias(
            "located_places"
        ),
    )


def usable(results: DataFrame) -> DataFrame:
    """Return the coordinates found by ``geocode_locations``, dropping keys with nulls, which never join."""
    return results.select(*LOCATION_KEY, *POSITION_COLUMNS).dropna()


def apply_positions(inspections: DataFrame, positions: DataFrame) -> DataFrame:
    """Update inspection coordinates by location key. ``positions`` must be unique on that key."""
    updates = positions.select(*LOCATION_KEY, F.struct(*POSITION_COLUMNS).alias("_new"))
    update_exprs = {
        name: F.expr(f"if(_new IS NULL, {name}, _new.{name})")
        for name in POSITION_COLUMNS
    }
    joined = join_lookup(inspections, updates, LOCATION_KEY, "left")
    return joined.withColumns(update_exprs).select(*inspections.columns)


def clear_coordinates(inspections: DataFrame) -> DataFrame:
    """Set both coordinate columns to null."""
    return inspections.withColumns(
        dict.fromkeys(POSITION_COLUMNS, F.lit(None).cast(DEGREES))
    )


def retag(inspections: DataFrame, saved_geocodes: DataFrame) -> DataFrame:
    """Replace all coordinates with saved ones, using the smallest pair for duplicate keys."""
    order = [*nulls_last_order("latitude"), *nulls_last_order("longitude")]
    candidates = saved_geocodes.select(*LOCATION_KEY, *POSITION_COLUMNS).dropna(
        subset=LOCATION_KEY
    )
    positions = min_row_per_key(candidates, LOCATION_KEY, order)
    return apply_positions(clear_coordinates(inspections), positions)


def known_positions(inspections: DataFrame) -> DataFrame:
    """Return the distinct geocoded locations in the saved geocode schema, sorted by permit."""
    locations = (
        inspections.filter(has_coordinates())
        .select(*SAVED_GEOCODE_SCHEMA.names)
        .distinct()
    )
    return locations.orderBy(*map(F.asc_nulls_last, SAVED_GEOCODE_SCHEMA.names))


def compare_coordinates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each inspection's coordinates across two table versions, adding ``moved_miles``."""
    old_columns = [f"old_{name}" for name in POSITION_COLUMNS]
    old = before.select("inspection_id", *POSITION_COLUMNS).toDF(
        "inspection_id", *old_columns
    )
    joined = old.join(after.select("inspection_id", *POSITION_COLUMNS), "inspection_id")
    return joined.withColumn(
        "moved_miles", miles_apart(*map(F.col, old_columns + POSITION_COLUMNS))
    )
