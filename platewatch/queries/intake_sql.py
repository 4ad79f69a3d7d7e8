"""DuckDB SQL equivalents of the ``intake`` queries."""

from platewatch.queries import common_sql as sql
from platewatch.queries.common_sql import (
    INSPECTION_FEED,
    VIOLATION_KEY_SQL,
    REPORTED_COLUMNS_SQL,
    VIOLATION_FEED,
    format_each,
)
from platewatch.schemas import INSPECTIONS, REPORTED_COLUMNS, VIOLATIONS

FEED_PAGE_SCAN = f"WITH {sql.PAGE_RECORDS_CTES} FROM records"

BROKEN_FEED_PAGES = f"""
WITH {sql.PAGES_CTE}
SELECT page_id, feed_name, extracted_at, http_status,
  if(http_status = 200, 'invalid_body', 'http_error') AS problem
FROM pages WHERE broken"""

FEED_WINDOW_SCAN = f"""
SELECT feed_name, {sql.as_date("inspection_date")} AS feed_day, batch AS extracted_at,
  {format_each("{}", VIOLATIONS.raw.names)}
FROM (
  SELECT 'violations' AS feed_name, * FROM {VIOLATION_FEED}
  UNION ALL BY NAME SELECT 'inspections' AS feed_name, * FROM {INSPECTION_FEED}
) WHERE feed_day BETWEEN DATE '2024-01-10' AND DATE '2024-02-01'"""

HISTORY_FILE_SCAN = "SELECT * FROM inspection_history"

VIOLATION_FILE_SCAN = "SELECT * FROM violation_history"

TYPE_INSPECTIONS = f"""
WITH {sql.valid_inspections_ctes(INSPECTION_FEED)}
SELECT batch AS extracted_at, inspection_id, {REPORTED_COLUMNS_SQL}, unreadable_count FROM sound_typed"""

VIOLATION_COUNTS = f"""
WITH {sql.valid_violations_ctes(VIOLATION_FEED)}
SELECT batch AS extracted_at, {VIOLATION_KEY_SQL}, num_item_violations FROM sound_typed"""

FIND_SENTINEL_SCORES = """
SELECT * FROM inspection_history
WHERE 'P' IN (score, last_inspection_score, prior_inspection_score)"""

CLEAR_SENTINEL_SCORES = (
    f"SELECT * FROM {sql.without_placeholders('inspection_history')}"
)

_FEED_LINEAGE_SQL = "batch AS extracted_at, NULL::VARCHAR AS source_file"
_FILE_LINEAGE_SQL = "NULL::TIMESTAMP AS extracted_at, source_file"
_RAW_INPUTS = [
    ("inspection_feed", INSPECTIONS, INSPECTION_FEED, _FEED_LINEAGE_SQL),
    ("violation_feed", VIOLATIONS, VIOLATION_FEED, _FEED_LINEAGE_SQL),
    (
        "inspection_history",
        INSPECTIONS,
        sql.without_placeholders("inspection_history"),
        _FILE_LINEAGE_SQL,
    ),
    ("violation_history", VIOLATIONS, "violation_history", _FILE_LINEAGE_SQL),
]

UNREADABLE_VALUES = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS source_table, {lineage_sql}, inspection_id, '{column}' AS column_name,
      {column} AS raw_value, count(*) AS row_count
    FROM {source_sql} raw WHERE {sql.unreadable(kind, column)} GROUP BY ALL"""
    for table, kind, source_sql, lineage_sql in _RAW_INPUTS
    for column in kind.typed
)

BAD_KEYS = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS source_table, {lineage_sql}, inspection_id,
      if({format_each("{} IS NULL", kind.required, " OR ")}, 'null_key', 'repeated_key') AS problem,
      count(*) AS row_count
    FROM {source_sql} GROUP BY 1, 2, 3, 4, 5
    HAVING problem = 'null_key' OR ({kind.one_per_id} AND row_count > 1)"""
    for table, kind, source_sql, lineage_sql in _RAW_INPUTS
)

RAW_COLUMN_PROFILE = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS source_table, source_file, '{column}' AS column_name,
      count(*) AS row_count, count(*) - count({column}) AS null_count,
      count(*) FILTER ({column} = '') AS empty_count,
      count(*) FILTER ({column} LIKE ' %' OR {column} LIKE '% ') AS padded_count,
      count(DISTINCT {column}) AS distinct_count, max(length({column}))::INT AS max_length
    FROM {table} GROUP BY source_file"""
    for table, kind in (
        ("inspection_history", INSPECTIONS),
        ("violation_history", VIOLATIONS),
    )
    for column in kind.raw.names
)

FEED_FIELD_AUDIT = f"""
WITH {sql.PAGES_CTE}, declared AS (
  SELECT DISTINCT page_id, feed_name, extracted_at, json_array_length(parsed) AS records,
    unnest(string_split(regexp_replace(field_list, '[][\"]', '', 'g'), ',')) AS field_name
  FROM pages WHERE NOT broken
), present AS (
  SELECT page_id, feed_name, extracted_at, key AS field_name, count(*) AS carriers
  FROM cells WHERE key IS NOT NULL GROUP BY ALL
)
SELECT feed_name, extracted_at, field_name, count(records) AS declaring_pages,
  coalesce(sum(carriers), 0)::BIGINT AS present_records,
  coalesce(sum(records - coalesce(carriers, 0)), 0)::BIGINT AS padded_records
FROM declared FULL JOIN present USING (page_id, feed_name, extracted_at, field_name)
GROUP BY 1, 2, 3"""

FEED_DISAGREEMENTS = "\nUNION ALL ".join(
    f"""SELECT extracted_at, inspection_id, '{field}' AS field_name, "{field}" AS violation_value,
      count(*) AS row_count
    FROM violation_feed v SEMI JOIN inspection_feed USING (extracted_at, inspection_id)
    WHERE NOT EXISTS (
      FROM inspection_feed i WHERE i.extracted_at = v.extracted_at
        AND i.inspection_id = v.inspection_id AND i."{field}" IS NOT DISTINCT FROM v."{field}"
    ) GROUP BY ALL"""
    for field in INSPECTIONS.fields[1:]
)

FEED_ARRIVAL_LAG = f"""
WITH firsts AS (
  SELECT extracted_at::DATE - day AS lag_days
  FROM (SELECT *, {sql.as_date('"date"')} AS day FROM inspection_feed)
  ANTI JOIN inspections USING (inspection_id)
  WHERE inspection_id IS NOT NULL AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY inspection_id ORDER BY extracted_at, day) = 1
)
SELECT lag_days::INT AS lag_days, count(*) AS inspection_count,
  f.lag_days BETWEEN -1 AND 21 AS in_window,
  (SELECT avg((g.lag_days <= f.lag_days)::INT) FROM firsts g) AS cumulative_share
FROM firsts f GROUP BY f.lag_days"""

_HAS_CHANGED = format_each(
    "{0} IS DISTINCT FROM lag({0}) OVER life", REPORTED_COLUMNS, " OR "
)
_VERSION_WINDOW = "life AS (PARTITION BY inspection_id ORDER BY batch NULLS FIRST)"
_VERSIONS_CTES = f"""{sql.valid_inspections_ctes(INSPECTION_FEED)}, readings AS (
  SELECT *, row_number() OVER life = 1 AS is_first, {_HAS_CHANGED} AS differs
  FROM (FROM inspections UNION ALL BY NAME FROM sound) WINDOW {_VERSION_WINDOW}
)"""

MERGE_CHANGE_COUNTS = f"""
WITH {_VERSIONS_CTES}
SELECT batch AS extracted_at, if(count(inspection_id) = 0, 'failure', 'success') AS status,
  row_count, count(*) FILTER (is_first) AS inserted,
  count(*) FILTER (NOT is_first AND differs) AS changed,
  count(*) FILTER (NOT is_first AND NOT differs) AS unchanged
FROM (SELECT batch, count(*) AS row_count FROM sound_typed GROUP BY batch)
LEFT JOIN readings USING (batch) GROUP BY batch, row_count"""

INSPECTION_VERSIONS = f"""
WITH {_VERSIONS_CTES}
SELECT inspection_id, (row_number() OVER life)::INT AS version,
  coalesce(batch, created_ymd) AS valid_from, lead(batch) OVER life AS valid_to, {REPORTED_COLUMNS_SQL}
FROM readings WHERE is_first OR differs WINDOW {_VERSION_WINDOW}"""

WITHDRAWN_VIOLATIONS = f"""
WITH {sql.valid_violations_ctes(VIOLATION_FEED)}, known AS (
  FROM (FROM sound UNION ALL BY NAME FROM violations)
  QUALIFY row_number() OVER (PARTITION BY {VIOLATION_KEY_SQL} ORDER BY batch DESC NULLS LAST) = 1
)
SELECT {VIOLATION_KEY_SQL}, num_item_violations, checked_at
FROM known JOIN (SELECT inspection_id, max(batch) AS checked_at FROM sound GROUP BY 1)
  USING (inspection_id)
ANTI JOIN (SELECT {VIOLATION_KEY_SQL}, batch AS checked_at FROM sound) USING ({VIOLATION_KEY_SQL}, checked_at)"""
