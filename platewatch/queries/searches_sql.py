"""Brute-force DuckDB SQL equivalents of the queries in ``searches``."""

from platewatch.queries import common_sql as sql
from platewatch.queries.common_sql import (
    IS_LOCATED,
    VALID_POINT,
    format_each,
    latest,
    miles_between,
)
from platewatch.schemas import VIEW_COLUMNS

_RESULT_COLUMNS_SQL = f"restaurant, {format_each('{}', VIEW_COLUMNS[2:])}, distance"
_SCORE_COLUMNS_SQL = (
    "rank, restaurant, strftime(inspection_date, '%m/%d/%y') AS inspection_date, score"
)

INSPECTION_VIEW = f"SELECT {format_each('{}', VIEW_COLUMNS)} FROM inspections"

LATEST_PER_PERMIT = f"""
WITH {latest()} SELECT permit_number, inspection_id, {format_each("{}", VIEW_COLUMNS[1:])} FROM latest"""


def _rank_from_default_point(k_values: str) -> str:
    coordinates_sql = "33.749 AS latitude, -84.388 AS longitude"
    points_sql = (
        f"(SELECT k, {coordinates_sql}, k AS num_scores FROM unnest({k_values}) t (k))"
    )
    return f"WITH {latest()}, {sql.ranked(points_sql, 'k')}"


NEAREST_RESTAURANTS = (
    f"{_rank_from_default_point('[10]')} SELECT rank, {_RESULT_COLUMNS_SQL} FROM ranked"
)

FETCH_SCORES = (
    f"{_rank_from_default_point('[10]')} SELECT {_SCORE_COLUMNS_SQL} FROM ranked"
)

NEAREST_TABLE_FUNCTION = f"""
{_rank_from_default_point("[0, 5, 10, 50, NULL]")} SELECT k AS num_results, {_RESULT_COLUMNS_SQL} FROM ranked"""

NEAREST_BATCH = f"""
WITH {latest()}, {sql.ranked("search_points", "point_id")} {sql.NEAREST_FOR_POINTS}"""

NEAREST_AS_OF_DATE = f"""
WITH points AS (FROM search_points WHERE {VALID_POINT} AND coalesce(num_scores, 1) > 0),
standing AS (
  SELECT asked_on, permit_number, facility, inspection_date, score, latitude, longitude
  FROM (SELECT DISTINCT asked_on FROM points) JOIN inspections ON inspection_date <= asked_on
  QUALIFY row_number() OVER (
    PARTITION BY asked_on, permit_number ORDER BY inspection_date DESC, inspection_id DESC
  ) = 1
)
SELECT point_id, row_number() OVER (
    PARTITION BY point_id ORDER BY distance NULLS LAST, permit_number NULLS LAST
  )::INT AS rank, permit_number, facility AS restaurant, inspection_date, score, distance
FROM (
  SELECT point_id, num_scores, r.*, {miles_between("p", "r")} AS distance
  FROM points p JOIN standing r USING (asked_on)
)
QUALIFY num_scores IS NULL OR rank <= num_scores"""

SCORES_WITHIN_RADIUS = f"""
WITH {latest()}
SELECT point_id, count(r.inspection_id) AS restaurant_count, avg(score) AS mean_score,
  min(score) AS min_score, max(score) AS max_score
FROM (FROM search_points WHERE {VALID_POINT}) p
LEFT JOIN latest r ON {miles_between("p", "r")} <= 0.5 GROUP BY point_id"""

NEIGHBOUR_SCORE_GAP = f"""
WITH {latest()}, kept AS (
  FROM latest WHERE {IS_LOCATED} AND score IS NOT NULL AND permit_number IS NOT NULL
), neighbours AS (
  SELECT a.permit_number, b.score AS other_score, {miles_between("a", "b")} AS distance
  FROM kept a JOIN kept b ON a.permit_number <> b.permit_number
  QUALIFY row_number() OVER (PARTITION BY a.permit_number ORDER BY distance, b.permit_number) <= 10
)
SELECT permit_number, score, count(other_score)::INT AS neighbour_count,
  avg(other_score) AS neighbour_mean, max(distance) AS farthest_miles,
  score - avg(other_score) AS score_gap
FROM kept LEFT JOIN neighbours USING (permit_number) GROUP BY permit_number, score"""

LOW_SCORE_HOT_SPOTS = f"""
WITH RECURSIVE {latest()}, kept AS (FROM latest WHERE {IS_LOCATED} AND score < 80),
links AS MATERIALIZED (
  SELECT p.permit_number AS a, q.permit_number AS b FROM kept p, kept q
  WHERE a <> b AND {miles_between("p", "q")} <= 0.25
), {sql.CONNECTED_COMPONENTS_CTES}
SELECT permit_number, score, component AS hot_spot, count(*) OVER spot AS member_count,
  avg(score) OVER spot AS mean_score
FROM kept JOIN lowest ON node = permit_number WINDOW spot AS (PARTITION BY component)"""

VALIDATE_REQUESTS = f"""
WITH {sql.REQUEST_VALIDATION_CTES} SELECT request_id, verdict, latitude, longitude, num_scores FROM verdicts"""

_VALID_REQUESTS_SQL = (
    "(FROM verdicts WHERE num_scores IS NOT NULL OR num_scores_text IS NULL)"
)

ANSWER_SCORE_REQUESTS = f"""
WITH {sql.REQUEST_VALIDATION_CTES}, {latest()}, {sql.ranked(_VALID_REQUESTS_SQL, "request_id")}
SELECT request_id, {_SCORE_COLUMNS_SQL} FROM ranked"""
