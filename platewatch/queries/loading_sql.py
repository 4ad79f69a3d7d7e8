"""DuckDB SQL equivalents of the ``loading`` queries. The refresh is computed run by run."""

from platewatch.queries import common_sql as sql
from platewatch.queries.common_sql import (
    VIOLATION_KEY_SQL,
    IS_LOCATED,
    LOCATION_KEY_SQL,
    REPORTED_COLUMNS_SQL,
    format_each,
)
from platewatch.schemas import (
    INSPECTION_SCHEMA,
    INSPECTIONS,
    LOCATION_KEY,
    REPORTED_COLUMNS,
    VIEW_COLUMNS,
    VIOLATIONS,
    select_fields,
)

_INSPECTION_COLUMNS_SQL = format_each("{}", INSPECTION_SCHEMA.names)
_LOAD_TIMES_SQL = format_each(
    "TIMESTAMP '2022-01-01' AS {}_ymd", ("created", "updated")
)

_OBJECTS = {
    "raw_inspections": (INSPECTIONS.raw, "inspection_history WHERE false"),
    "raw_violations": (VIOLATIONS.raw, "violation_history WHERE false"),
    "inspections": (INSPECTIONS.curated, "inspections"),
    "violations": (VIOLATIONS.curated, "violations"),
    "inspection_view": (select_fields(INSPECTION_SCHEMA, VIEW_COLUMNS), "inspections"),
}
SETUP_TABLES = "\nUNION ALL ".join(
    f"SELECT '{name}' AS object_name, '{field.name}' AS column_name, {position} AS \"position\","
    f" '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,"
    f" count({field.name}) AS filled_count FROM {source_sql}"
    for name, (schema, source_sql) in _OBJECTS.items()
    for position, field in enumerate(schema, 1)
)

LOAD_INSPECTIONS = f"""
WITH {sql.valid_inspections_ctes(sql.INSPECTION_FEED)}, {sql.merged(INSPECTIONS)} FROM merged"""

LOAD_VIOLATIONS = f"""
WITH {sql.valid_violations_ctes(sql.VIOLATION_FEED)}, {sql.merged(VIOLATIONS)} FROM merged"""

LATE_DATA_REPLAY = f"""
WITH {sql.valid_inspections_ctes(sql.windowed(sql.INSPECTION_FEED))}, {sql.merged(INSPECTIONS)}
FROM merged"""

STAGED_INSPECTIONS = f"""
SELECT * EXCLUDE (batch), NULL::VARCHAR AS lat_long FROM {sql.INSPECTION_FEED}
QUALIFY batch = max(batch) OVER ()"""

STAGED_VIOLATIONS = f"""
SELECT * EXCLUDE (batch) FROM {sql.VIOLATION_FEED} QUALIFY batch = max(batch) OVER ()"""

_UNREADABLE_CASES = "\n".join(
    f"WHEN {sql.unreadable(INSPECTIONS, column)} THEN 'unreadable_{column}'"
    for column in INSPECTIONS.typed
)

OFFENDING_INSPECTIONS = f"""
SELECT * EXCLUDE (batch), NULL::VARCHAR AS lat_long, raw.batch::VARCHAR AS batch, CASE
    WHEN inspection_id IS NULL THEN 'null_key'
    {_UNREADABLE_CASES}
    WHEN count(*) OVER (PARTITION BY raw.batch, inspection_id) > 1 THEN 'repeated_key'
  END AS reason
FROM {sql.INSPECTION_FEED} raw QUALIFY reason IS NOT NULL"""

ROW_VALIDATION_CTES = f"""numbered AS MATERIALIZED (
  SELECT *, row_number() OVER () AS row_no FROM {sql.INSPECTION_FEED}
), {sql.valid_inspections_ctes(sql.without_placeholders("numbered"))},
agreed AS (
  FROM (
    SELECT DISTINCT batch, inspection_id, {REPORTED_COLUMNS_SQL} FROM sound_typed
    WHERE inspection_id IS NOT NULL AND unreadable_count = 0
  ) QUALIFY count(*) OVER (PARTITION BY batch, inspection_id) = 1
)"""

LOAD_INSPECTIONS_WITH_QUARANTINE = f"""
WITH {ROW_VALIDATION_CTES}, {sql.merged(INSPECTIONS, "agreed")} FROM merged"""

QUARANTINED_INSPECTIONS = f"""
WITH {ROW_VALIDATION_CTES}
SELECT numbered.* EXCLUDE (batch, row_no), NULL::VARCHAR AS lat_long, t.batch::VARCHAR AS batch,
  CASE
    WHEN t.inspection_id IS NULL THEN 'null_key'
    WHEN t.unreadable_count > 0 THEN 'unreadable_value'
    WHEN agreed.batch IS NULL THEN 'conflicting_rows'
  END AS reason
FROM numbered JOIN sound_typed t USING (row_no)
LEFT JOIN agreed ON agreed.batch = t.batch AND agreed.inspection_id = t.inspection_id
WHERE reason IS NOT NULL"""

_HISTORY = sql.without_placeholders(
    "(SELECT *, source_file AS batch FROM inspection_history)"
)

SAVED_POSITIONS_CTE = f"""saved AS (
  SELECT {LOCATION_KEY_SQL}, latitude, longitude FROM initial_geocodes
  QUALIFY row_number() OVER (
    PARTITION BY {LOCATION_KEY_SQL} ORDER BY latitude NULLS LAST, longitude NULLS LAST
  ) = 1
)"""

_INITIAL_LOAD_CTES = f"""{sql.valid_inspections_ctes(_HISTORY, "files")}, {SAVED_POSITIONS_CTE},
initial AS (
  SELECT {_INSPECTION_COLUMNS_SQL}
  FROM (
    SELECT *, {_LOAD_TIMES_SQL} FROM files QUALIFY batch = max(batch) OVER (PARTITION BY inspection_id)
  ) LEFT JOIN saved USING ({LOCATION_KEY_SQL})
)"""

INITIAL_LOAD_INSPECTIONS = f"WITH {_INITIAL_LOAD_CTES} FROM initial"

INITIAL_LOAD_VIOLATIONS = f"""
WITH {sql.valid_violations_ctes("(SELECT *, source_file AS batch FROM violation_history)")}
SELECT {VIOLATION_KEY_SQL}, num_item_violations, {_LOAD_TIMES_SQL} FROM sound
QUALIFY batch = max(batch) OVER (PARTITION BY {VIOLATION_KEY_SQL})"""

_RUNS_CTES = f"""recent AS MATERIALIZED {sql.windowed("(SELECT *, extracted_at AS batch FROM records)")},
{sql.valid_inspections_ctes("(FROM recent WHERE feed_name = 'inspections')", "visits")},
{sql.valid_violations_ctes("(FROM recent WHERE feed_name = 'violations')", "counts")},
loads AS (
  SELECT batch, feed, if(cut_off, NULL, records) AS size, NOT cut_off AND if(
    feed = 'inspections', batch NOT IN (FROM visits_faulty), batch NOT IN (FROM counts_faulty)
  ) AS ok
  FROM (
    SELECT batch, feed,
      EXISTS (FROM pages WHERE broken AND extracted_at = t.batch AND feed_name = feed) AS cut_off,
      (SELECT count(*) FROM recent WHERE extracted_at = t.batch AND feed_name = feed) AS records
    FROM run_times t,
      (VALUES ('inspections'), ('violations')) f (feed)
  )
), runs AS MATERIALIZED (
  SELECT batch, row_number() OVER (ORDER BY batch) AS run, i.ok AS inspections_ok,
    i.ok AND v.ok AS both_ok, i.size AS inspection_rows, v.size AS violation_rows
  FROM loads i JOIN loads v USING (batch) WHERE i.feed = 'inspections' AND v.feed = 'violations'
)"""


def _build_runs_ctes(
    records_ctes: str = sql.PAGE_RECORDS_CTES, run_times_table: str = "feed_pages"
) -> str:
    run_times_cte = (
        f"run_times AS (SELECT DISTINCT extracted_at AS batch FROM {run_times_table})"
    )
    return f"{records_ctes}, {run_times_cte}, {_RUNS_CTES}"


def snapshot_ctes(initial_table: str, *source_args: str) -> str:
    """Build CTEs for the inspections after each run (``states``) and the last (``refreshed``)."""
    return f"""{_build_runs_ctes(*source_args)}, {sql.POSITIONS_CTE},
    arrivals AS MATERIALIZED (FROM visits JOIN runs USING (batch) WHERE inspections_ok),
    states AS (
      SELECT 0::BIGINT AS run, stored.inspection_id IS NOT NULL AS present, false AS pending,
        false AS fixed, {_INSPECTION_COLUMNS_SQL}
      FROM {initial_table} stored
      FULL JOIN (SELECT DISTINCT inspection_id FROM arrivals) USING (inspection_id)
      UNION ALL
      SELECT run, present, pending, fixed, {_INSPECTION_COLUMNS_SQL}
      FROM (
        SELECT * REPLACE (
          if(fixed, lat, latitude) AS latitude, if(fixed, lng, longitude) AS longitude
        )
        FROM (
          SELECT *, present AND lat IS NOT NULL AND permit_number IS NOT NULL
            AND bool_or(pending) OVER (PARTITION BY {LOCATION_KEY_SQL}) AS fixed
          FROM (
            SELECT runs.run, old.present OR new.run IS NOT NULL AS present, old.inspection_id,
              {format_each("if(new.run IS NULL, old.{0}, new.{0}) AS {0}", REPORTED_COLUMNS)}, latitude, longitude,
              if(old.present, old.created_ymd, new.batch) AS created_ymd,
              coalesce(new.batch, old.updated_ymd) AS updated_ymd,
              runs.both_ok AND (old.present OR new.run IS NOT NULL) AND NOT {IS_LOCATED} AS pending
            FROM states old JOIN runs ON runs.run = old.run + 1
            LEFT JOIN arrivals new ON new.run = runs.run AND new.inspection_id = old.inspection_id
          ) LEFT JOIN positions ON address_query = {sql.ADDRESS_QUERY}
        )
      )
    ), refreshed AS (
      SELECT {_INSPECTION_COLUMNS_SQL} FROM states WHERE run = (SELECT count(*) FROM runs)
    )"""


REFRESH_INSPECTIONS = f"WITH RECURSIVE {snapshot_ctes('inspections')} FROM refreshed"

REFRESH_VIOLATIONS = f"""
WITH {_build_runs_ctes()}, loaded AS (FROM counts SEMI JOIN (FROM runs WHERE both_ok) USING (batch)),
{sql.merged(VIOLATIONS, "loaded")} FROM merged"""

_LOCATION_COUNT_SQL = f"count(DISTINCT [{format_each('{}', LOCATION_KEY)}]) FROM states s WHERE s.run = runs.run"

RUN_STEPS_SQL = f"""
SELECT batch AS extracted_at, 'inspections' AS step,
  if(inspections_ok, 'success', 'failure') AS status, inspection_rows AS row_count,
  NULL::BIGINT AS located_count
FROM runs
UNION ALL
SELECT batch, 'violations', if(both_ok, 'success', if(inspections_ok, 'failure', 'skipped')),
  if(inspections_ok, violation_rows, NULL), NULL
FROM runs
UNION ALL
SELECT batch, 'geocode', if(both_ok, 'success', 'skipped'),
  if(both_ok, (SELECT {_LOCATION_COUNT_SQL} AND pending), NULL), if(both_ok, (SELECT {_LOCATION_COUNT_SQL} AND fixed), NULL)
FROM runs"""

REFRESH_RUN_SUMMARY = f"WITH RECURSIVE {snapshot_ctes('inspections')} {RUN_STEPS_SQL}"

REBUILD_AND_SEARCH = f"""
WITH RECURSIVE {_INITIAL_LOAD_CTES}, {snapshot_ctes("initial")}, {sql.latest("refreshed")},
{sql.ranked("search_points", "point_id")} {sql.NEAREST_FOR_POINTS}"""
