"""DuckDB SQL reference implementations of the ``coordinates`` queries."""

from platewatch.queries import common_sql as sql
from platewatch.queries.common_sql import (
    ADDRESS_QUERY,
    IS_LOCATED,
    LOCATION_KEY_SQL,
    POSITIONS_CTE,
    format_each,
)
from platewatch.queries.loading_sql import SAVED_POSITIONS_CTE

GEOCODE_WORKLIST = f"""
SELECT {LOCATION_KEY_SQL}, {ADDRESS_QUERY} AS address_query
FROM inspections GROUP BY {LOCATION_KEY_SQL} HAVING NOT bool_and({IS_LOCATED})"""

GEOCODE_ENRICH = f"""
WITH {POSITIONS_CTE}
SELECT {LOCATION_KEY_SQL}, CASE
    WHEN address_query IS NULL THEN 'incomplete_address'
    WHEN http_status IS NULL THEN 'no_reply'
    WHEN http_status <> 200 THEN 'http_error'
    WHEN lat IS NULL THEN 'no_result'
    ELSE 'located' END AS outcome,
  lat AS latitude, lng AS longitude
FROM ({GEOCODE_WORKLIST})
LEFT JOIN geocoder_replies USING (address_query) LEFT JOIN positions USING (address_query)"""

_GEOCODED_CTES = f"""{POSITIONS_CTE}, answered AS (
  SELECT i.* EXCLUDE (query), lat, lng
  FROM (SELECT *, if(permit_number IS NULL, NULL, {ADDRESS_QUERY}) AS query FROM inspections) i
  LEFT JOIN positions ON address_query = query
)"""

GEOCODE_BACKFILL = f"""
WITH {_GEOCODED_CTES}
SELECT * EXCLUDE (lat, lng, fixed)
  REPLACE (if(fixed, lat, latitude) AS latitude, if(fixed, lng, longitude) AS longitude)
FROM (
  SELECT *, lat IS NOT NULL AND NOT bool_and({IS_LOCATED}) OVER (PARTITION BY {LOCATION_KEY_SQL}) AS fixed
  FROM answered
)"""

REGEOCODE_ALL = f"""
WITH {_GEOCODED_CTES}
SELECT inspection_id, a.latitude AS old_latitude, a.longitude AS old_longitude, lat AS latitude,
  lng AS longitude, {sql.miles("a.latitude", "a.longitude", "lat", "lng")} AS moved_miles
FROM answered a"""

RETAG_COORDINATES = f"""
WITH {SAVED_POSITIONS_CTE}
SELECT i.* REPLACE (saved.latitude AS latitude, saved.longitude AS longitude)
FROM inspections i LEFT JOIN saved USING ({LOCATION_KEY_SQL})"""

GEOCODE_EXPORT = f"""
SELECT permit_number, facility, address, city, state, zipcode, latitude, longitude
FROM inspections WHERE {IS_LOCATED} GROUP BY ALL"""

GEOCODE_SEED_SCAN = "SELECT * FROM initial_geocodes"

GEOCODE_FROM_KNOWN_ADDRESSES = f"""
WITH keyed AS (SELECT *, lower({ADDRESS_QUERY}) AS query FROM inspections)
SELECT u.inspection_id, d.inspection_id AS donor_id, d.latitude, d.longitude
FROM (FROM keyed WHERE NOT {IS_LOCATED}) u LEFT JOIN (FROM keyed WHERE {IS_LOCATED}) d USING (query)
QUALIFY row_number() OVER (
  PARTITION BY u.inspection_id ORDER BY d.inspection_date DESC NULLS LAST, d.inspection_id DESC
) = 1"""

# DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
MATCH_MISSPELT_ADDRESSES = f"""
WITH complete AS (
  SELECT *, lower(trim(address, ' ')) AS spelling FROM inspections
  WHERE {format_each("{} IS NOT NULL", ("address", "city", "state", "zipcode"), " AND ")}
), wanted AS (
  SELECT DISTINCT address, city, state, zipcode, spelling FROM complete WHERE NOT {IS_LOCATED}
), pairs AS (
  SELECT w.*, k.address AS suggested_address, k.inspection_id, k.latitude, k.longitude,
    array_to_string(list_distinct(string_split(w.spelling || k.spelling, '')), '') AS letters,
    array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes,
    levenshtein(translate(w.spelling, letters, bytes), translate(k.spelling, letters, bytes))::INT
      AS edits
  FROM wanted w JOIN (FROM complete WHERE {IS_LOCATED}) k USING (city, state, zipcode)
)
SELECT address, city, state, zipcode, suggested_address, edits, latitude, longitude
FROM wanted LEFT JOIN (FROM pairs WHERE edits <= 2) USING (address, city, state, zipcode)
QUALIFY row_number() OVER (
  PARTITION BY address, city, state, zipcode ORDER BY edits, inspection_id DESC
) = 1"""

COORDINATE_CONFLICTS = f"""
WITH counts AS (
  SELECT {LOCATION_KEY_SQL}, latitude, longitude, count(*) AS row_count FROM inspections
  WHERE {IS_LOCATED} AND list_count([{LOCATION_KEY_SQL}]) = 5 GROUP BY ALL
)
SELECT *, {sql.miles("latitude", "longitude", "usual_latitude", "usual_longitude")} AS miles_apart
FROM (
  SELECT *, {format_each("first({0}) OVER place AS usual_{0}", ("latitude", "longitude"))} FROM counts
  WINDOW place AS (PARTITION BY {LOCATION_KEY_SQL} ORDER BY row_count DESC, latitude, longitude)
  QUALIFY row_number() OVER place > 1
)"""

_ROLLUP_LEVELS = {
    "zipcode": "state, city, zipcode",
    "city": "state, city, NULL",
    "state": "state, NULL, NULL",
    "all": "NULL, NULL, NULL",
}
GEOCODE_COVERAGE = "\nUNION ALL ".join(
    f"""SELECT '{level}' AS level, {group_columns}, count(*) AS inspection_count,
      count(*) FILTER ({IS_LOCATED}) AS located_count, avg({IS_LOCATED}::INT) AS located_share,
      count(DISTINCT [{LOCATION_KEY_SQL}]) FILTER (NOT {IS_LOCATED}) AS pending_places
    FROM inspections GROUP BY ALL""" for level, group_columns in _ROLLUP_LEVELS.items()
)
