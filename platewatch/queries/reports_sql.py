"""DuckDB SQL equivalents of the exact queries in ``reports``.

Approximate queries and models are tested against invariants instead.
"""

from platewatch.queries import common_sql as sql
from platewatch.queries.common_sql import ID_JOIN_CONDITION, format_each, latest

_VISITS_CTE = """visits AS (
  FROM inspections WHERE permit_number IS NOT NULL AND inspection_date IS NOT NULL
)"""


def _occurrences(condition: str = "true") -> str:
    return f"coalesce(sum(num_item_violations) FILTER ({condition}), 0)::BIGINT"


RESTAURANT_REPORT_CARD = f"""
WITH counted AS (
  SELECT i.*, {_occurrences()} AS total, {_occurrences("foodborne_illness_risk")} AS risky
  FROM inspections i LEFT JOIN violations v ON {ID_JOIN_CONDITION} GROUP BY ALL
), {latest("counted")}
SELECT l.permit_number, l.restaurant, l.inspection_date AS latest_date, l.score AS latest_score,
  l.total AS latest_violations, l.risky AS latest_risk_violations,
  sum(c.total)::BIGINT AS total_violations, count(*) AS inspection_count, avg(c.score) AS mean_score
FROM latest l JOIN counted c ON l.permit_number IS NOT DISTINCT FROM c.permit_number GROUP BY ALL"""

OVERDUE_RESTAURANTS = f"""
WITH {_VISITS_CTE}, {latest("(FROM visits WHERE inspection_date <= DATE '2024-01-01')")}
SELECT permit_number, facility, address, city, state, zipcode, inspection_date, score,
  (DATE '2024-01-01' - inspection_date)::INT AS days_since
FROM latest WHERE days_since > 365"""

FOLLOW_UP_COMPLIANCE = f"""
WITH {_VISITS_CTE}
SELECT a.inspection_id, a.permit_number, a.follow_up_date, b.inspection_id AS next_id,
  b.inspection_date AS next_date, b.score - a.score AS score_change, CASE
    WHEN a.follow_up_date IS NULL THEN 'no_due_date'
    WHEN next_id IS NOT NULL THEN if(next_date <= a.follow_up_date, 'on_time', 'late')
    ELSE if(a.follow_up_date < DATE '2024-01-01', 'overdue', 'open') END AS status
FROM (FROM visits WHERE follow_up_needed) a
LEFT JOIN visits b ON a.permit_number = b.permit_number AND b.inspection_date > a.inspection_date
QUALIFY row_number() OVER (PARTITION BY a.inspection_id ORDER BY next_date, next_id) = 1"""

_HISTORY_SLOTS_SQL = " UNION ALL ".join(
    f"""(SELECT inspection_id, '{slot}' AS slot, permit_number,
      {slot}_inspection_date AS reported_date, {slot}_inspection_score AS reported_score,
      lag(inspection_id, {offset}) OVER record AS earlier_id,
      lag(inspection_date, {offset}) OVER record AS stored_date,
      lag(score, {offset}) OVER record AS stored_score
    FROM visits WINDOW record AS (
      PARTITION BY permit_number
      ORDER BY inspection_date, inspector_date_time_in NULLS FIRST, inspection_id
    ))""" for slot, offset in (("last", 1), ("prior", 2))
)
REPORTED_HISTORY_AUDIT = f"""
WITH {_VISITS_CTE} SELECT * FROM ({_HISTORY_SLOTS_SQL})
WHERE earlier_id IS NOT NULL
  AND (reported_date IS DISTINCT FROM stored_date OR reported_score IS DISTINCT FROM stored_score)
"""

RECURRING_VIOLATION_STREAKS = f"""
WITH {_VISITS_CTE}, numbered AS (
  SELECT *,
    row_number() OVER (PARTITION BY permit_number ORDER BY inspection_date, inspection_id) AS n
  FROM visits
), cited AS (
  SELECT DISTINCT permit_number, inspection_item, i.inspection_id, inspection_date, n
  FROM numbered i JOIN violations v ON {ID_JOIN_CONDITION}
)
SELECT permit_number, inspection_item, arg_min(inspection_id, n) AS first_id,
  min(inspection_date) AS first_date, max(inspection_date) AS last_date,
  count(*)::INT AS streak_length
FROM (
  SELECT *, n - row_number() OVER (PARTITION BY permit_number, inspection_item ORDER BY n) AS streak
  FROM cited
)
GROUP BY permit_number, inspection_item, streak HAVING count(*) > 1"""

_MATCH_KEY_SQL = format_each(
    "nullif(lower(trim({0}, ' ')), '') AS {0}", ("facility", "address", "zipcode")
)

LINK_REISSUED_PERMITS = f"""
WITH RECURSIVE holders AS (
  SELECT DISTINCT permit_number, {_MATCH_KEY_SQL} FROM inspections WHERE permit_number IS NOT NULL
), links AS MATERIALIZED (
  SELECT DISTINCT p.permit_number AS a, coalesce(q.permit_number, p.permit_number) AS b
  FROM holders p LEFT JOIN holders q USING (facility, address, zipcode)
), {sql.CONNECTED_COMPONENTS_CTES}
SELECT node AS permit_number, component AS restaurant_key,
  count(*) OVER (PARTITION BY component) AS permit_count
FROM lowest"""

MONTHLY_AREA_SCORES = """
WITH dated AS (
  SELECT *, date_trunc('month', inspection_date)::DATE AS month_start FROM inspections
  WHERE inspection_date IS NOT NULL
)
SELECT state, city, month_start, count(*) AS inspection_count,
  count(DISTINCT permit_number) AS restaurant_count,
  count(*) FILTER (follow_up_needed) AS follow_up_count, avg(score) AS mean_score, (
    SELECT avg(score) FROM dated b
    WHERE a.state IS NOT DISTINCT FROM b.state AND a.city IS NOT DISTINCT FROM b.city
      AND b.month_start BETWEEN a.month_start - INTERVAL 2 MONTH AND a.month_start
  ) AS trailing_mean_score
FROM dated a GROUP BY state, city, month_start"""

TOP_VIOLATION_ITEMS = f"""
SELECT state, city, row_number() OVER (
    PARTITION BY state, city ORDER BY occurrences DESC, inspection_item
  )::INT AS rank, inspection_item, occurrences, risk_occurrences, restaurant_count
FROM (
  SELECT state, city, inspection_item, {_occurrences()} AS occurrences,
    {_occurrences("foodborne_illness_risk")} AS risk_occurrences,
    count(DISTINCT permit_number) AS restaurant_count
  FROM inspections i JOIN violations v ON {ID_JOIN_CONDITION} GROUP BY ALL
) QUALIFY rank <= 5"""

VIOLATION_ITEM_PAIRS = """
WITH cited AS (
  SELECT *, count(*) OVER (PARTITION BY item) AS inspections
  FROM (SELECT DISTINCT trim(inspection_id, ' ') AS id, inspection_item AS item FROM violations)
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_count, a.inspections AS count_a,
  b.inspections AS count_b,
  pair_count * (SELECT count(DISTINCT id) FROM cited) / (count_a * count_b) AS lift
FROM cited a JOIN cited b ON a.id = b.id AND a.item < b.item GROUP BY 1, 2, 4, 5"""
