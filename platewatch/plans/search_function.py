"""Expose the nearest-restaurants search as a SQL table function."""

from pyspark.sql import DataFrame

from platewatch.functions.geo import EARTH_RADIUS_METERS, MILES_PER_METER
from platewatch.plans.search import RESTAURANT_COLUMNS, get_restaurants

FUNCTION_NAME = "nearest_restaurants"

_DISTANCE_CTES = """
half_chords AS (
  SELECT *, sqrt(abs(
    pow(sin((radians(latitude) - radians(from_lat)) / 2), 2)
    + pow(sin((radians(longitude) - radians(from_lon)) / 2), 2)
      * cos(radians(from_lat)) * cos(radians(latitude))
  )) AS half_chord
  FROM {view}
), measured AS (
  SELECT permit_number, {columns}, CAST(
    asin(if(half_chord > 1, 1, half_chord)) * {diameter}D * {miles_per_meter}D AS DECIMAL(10,2)
  ) AS distance
  FROM half_chords
)"""

# For k up to windowGroupLimitThreshold, Spark turns this window into a top-k without a full sort.
_SMALL_K_SQL = """
SELECT * EXCEPT (place) FROM (
  SELECT *, row_number() OVER (ORDER BY distance NULLS LAST, permit_number NULLS LAST) AS place
  FROM measured
) WHERE place <= wanted"""

# For large k, ranking is partitioned by distance. A ``ring`` groups restaurants at the same rounded
# distance, and a ``band`` groups rings into 100-mile ranges. Restaurants without coordinates get a
# sentinel distance beyond the antipode, in band 125. There are at most 1.3 million distinct rings,
# which bounds the broadcast of ``vacancies`` (the number of rows still needed at each ring).
# Rings entirely within the top k need no ranking. Only the boundary ring is ranked, in 256 hash
# buckets, then 16, then one, so no task gets more than 16 times the rows still needed.
_LARGE_K_SQL = """
WITH rings AS (
  SELECT coalesce(distance, 12500) AS ring, count(*) AS size FROM measured GROUP BY 1
), bands AS (
  SELECT ring div 100 AS band, sum(size) AS size FROM rings GROUP BY 1
), vacancies AS (
  SELECT ring, size, wanted + size - sum(size) OVER (PARTITION BY band ORDER BY ring) AS vacant
  FROM (
    SELECT ring div 100 AS band, ring, size FROM rings
    UNION ALL SELECT explode(sequence(band + 1, 126)), -1, size FROM bands
  )
), reached AS (
  SELECT /*+ BROADCAST(vacancies) */ *
  FROM measured JOIN vacancies ON coalesce(distance, 12500) = ring AND vacant > 0
)
SELECT * EXCEPT (ring, size, vacant) FROM (
  SELECT * FROM reached WHERE size <= vacant UNION ALL {last_ring}
)"""

_PRUNED_CANDIDATES_SQL = """
SELECT * EXCEPT (place) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ring, pmod(hash(permit_number), {shares}) ORDER BY permit_number NULLS LAST
  ) AS place
  FROM ({rows})
) WHERE place <= vacant"""

# LIMIT does not accept a function parameter, so there is one branch per range of k. Spark prunes
# the branches that a call does not need.
_CREATE_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {{name}}(from_lat DOUBLE, from_lon DOUBLE, wanted INT)
RETURNS TABLE (
  restaurant STRING, address STRING, city STRING, state STRING, zipcode STRING,
  inspection_date DATE, score INT, latitude DECIMAL(12,7), longitude DECIMAL(12,7),
  distance DECIMAL(10,2)
)
RETURN WITH {_DISTANCE_CTES}
SELECT {{columns}}, distance FROM (
  SELECT * FROM measured WHERE wanted IS NULL
  UNION ALL SELECT * FROM ({_SMALL_K_SQL}) WHERE wanted <= {{threshold}}
  UNION ALL SELECT * FROM ({_LARGE_K_SQL}) WHERE wanted > {{threshold}}
  UNION ALL SELECT {{nulls}} WHERE if(wanted < 0, raise_error('k must not be negative'), false)
) ORDER BY distance NULLS LAST, permit_number NULLS LAST"""


def register_candidates(inspections: DataFrame, name: str = FUNCTION_NAME) -> None:
    """Create or replace the candidates view, so later calls to ``name`` search ``inspections``."""
    get_restaurants(inspections).createOrReplaceTempView(f"{name}_candidates")


def register_nearest_function(
    inspections: DataFrame, name: str = FUNCTION_NAME
) -> None:
    """Register the SQL table function ``name(latitude, longitude, k)`` over ``inspections``.

    A null k returns every restaurant, and a negative k raises an error.
    """
    spark = inspections.sparkSession
    boundary_ring_sql = "SELECT * FROM reached WHERE size > vacant"
    for num_buckets in (256, 16, 1):
        boundary_ring_sql = _PRUNED_CANDIDATES_SQL.format(
            rows=boundary_ring_sql, shares=num_buckets
        )
    register_candidates(inspections, name)
    definition = _CREATE_FUNCTION_SQL.format(
        name=name,
        view=f"{name}_candidates",
        last_ring=boundary_ring_sql,
        columns=", ".join(RESTAURANT_COLUMNS),
        nulls=", ".join(
            "NULL" for _ in ["permit_number", *RESTAURANT_COLUMNS, "distance"]
        ),
        diameter=2 * EARTH_RADIUS_METERS,
        miles_per_meter=MILES_PER_METER,
        threshold=spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"),
    )
    spark.sql(definition)
