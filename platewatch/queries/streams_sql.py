"""DuckDB SQL queries that reproduce the final results of the jobs in ``streams``."""

from platewatch.queries import common_sql as sql
from platewatch.queries.loading_sql import LATE_DATA_REPLAY
from platewatch.queries.searches_sql import ANSWER_SCORE_REQUESTS
from platewatch.schemas import INSPECTIONS, VIOLATIONS

STREAM_INGEST_INSPECTIONS = LATE_DATA_REPLAY

STREAM_INGEST_VIOLATIONS = f"""
WITH {sql.valid_violations_ctes(sql.windowed(sql.VIOLATION_FEED))}, {sql.merged(VIOLATIONS)}
FROM merged"""

STREAM_LATEST_SCORES = f"""
WITH {sql.valid_inspections_ctes(sql.INSPECTION_FEED)}, {sql.merged(INSPECTIONS)}, {sql.latest("merged")}
SELECT permit_number, inspection_id, facility, inspection_date, score, grade FROM latest"""

STREAM_GEOCODE_LOCATIONS = f"""
WITH {sql.POSITIONS_CTE}
SELECT address_query, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen,
  count(*) AS row_count, lat AS latitude, lng AS longitude
FROM (SELECT {sql.ADDRESS_QUERY} AS address_query, extracted_at FROM inspection_feed)
LEFT JOIN positions USING (address_query) WHERE address_query IS NOT NULL GROUP BY ALL"""

STREAM_ORPHAN_VIOLATIONS = f"""
SELECT extracted_at, inspection_id, count(*) AS row_count
FROM violation_feed v
WHERE NOT EXISTS (FROM inspections i WHERE {sql.ID_JOIN_CONDITION})
  AND NOT EXISTS (
    FROM inspection_feed i WHERE {sql.ID_JOIN_CONDITION} AND i.extracted_at
      BETWEEN v.extracted_at - INTERVAL 504 HOUR AND v.extracted_at + INTERVAL 504 HOUR
  )
GROUP BY ALL"""

STREAM_ANSWER_REQUESTS = ANSWER_SCORE_REQUESTS

STREAM_REQUEST_TRAFFIC = f"""
WITH {sql.REQUEST_VALIDATION_CTES}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS request_count,
  count(*) FILTER (verdict NOT IN ('accepted', 'unknown_token')) AS malformed_count,
  count(*) FILTER (verdict = 'unknown_token') AS unknown_token_count,
  count(*) FILTER (verdict = 'accepted') AS accepted_count
FROM verdicts GROUP BY 1"""
