"""DuckDB SQL equivalents of the ``quality`` queries."""

from platewatch.queries.common_sql import (
    VIOLATION_KEY_SQL,
    IS_LOCATED,
    ID_JOIN_CONDITION,
    format_each,
    miles,
)
from platewatch.queries.loading_sql import (
    ROW_VALIDATION_CTES,
    LATE_DATA_REPLAY,
    snapshot_ctes,
)
from platewatch.schemas import REPORTED_COLUMNS, VIEW_COLUMNS

_FACILITY_COLUMNS_SQL = "facility, address, city, state, zipcode, latitude, longitude"

INSPECTIONS_WITHOUT_VIOLATIONS = (
    f"SELECT * FROM inspections i ANTI JOIN violations v ON {ID_JOIN_CONDITION}"
)

ORPHAN_VIOLATIONS = (
    f"SELECT * FROM violations v ANTI JOIN inspections i ON {ID_JOIN_CONDITION}"
)

UNGEOCODED_FACILITIES = f"SELECT {_FACILITY_COLUMNS_SQL} FROM inspections WHERE NOT {IS_LOCATED} GROUP BY ALL"

REPEAT_VIOLATIONS = "SELECT * FROM violations WHERE num_item_violations > 1"

VIOLATIONS_FOR_INSPECTION = "SELECT * FROM violations WHERE inspection_id = '30854'"

ADDRESS_SEARCH = (
    "SELECT * FROM inspections WHERE starts_with(lower(address), '410 quillon ave')"
)


def _select_latest_rows(table: str, order_by: str, key: str = "inspection_id") -> str:
    return (
        f"SELECT * FROM {table} ORDER BY {order_by} DESC NULLS FIRST, {key} LIMIT 5000"
    )


RECENTLY_CREATED_INSPECTIONS = _select_latest_rows("inspections", "created_ymd")
RECENTLY_UPDATED_INSPECTIONS = _select_latest_rows("inspections", "updated_ymd")
MOST_RECENT_INSPECTIONS = _select_latest_rows("inspections", "inspection_date")
RECENTLY_CREATED_VIOLATIONS = _select_latest_rows(
    "violations", "created_ymd", VIOLATION_KEY_SQL
)

_CHECKS = {
    "inspections": ("*", "inspections"),
    "violations": ("*", "violations"),
    "inspections_without_violations": ("*", f"({INSPECTIONS_WITHOUT_VIOLATIONS})"),
    "orphan_violations": ("*", f"({ORPHAN_VIOLATIONS})"),
    "repeat_violations": ("*", f"({REPEAT_VIOLATIONS})"),
    "unlocated_inspections": ("*", f"inspections WHERE NOT {IS_LOCATED}"),
    "ungeocoded_facilities": (
        f"DISTINCT ({_FACILITY_COLUMNS_SQL})",
        f"inspections WHERE NOT {IS_LOCATED}",
    ),
}
QUALITY_REPORT = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count({count_expr}) AS row_count,
      max(created_ymd) AS newest_created, max(updated_ymd) AS newest_updated FROM {source_sql}"""
    for name, (count_expr, source_sql) in _CHECKS.items()
)

CHECK_SEARCH_AFTER_RUNS = f"""
WITH RECURSIVE {snapshot_ctes("inspections")}, shown AS (
  SELECT *, count(*) OVER same AS view_rows,
    count(*) FILTER {IS_LOCATED} OVER same AS view_located_rows,
    {miles("33.749", "(-84.388)", "latitude", "longitude")} AS distance
  FROM states WHERE present WINDOW same AS (PARTITION BY run)
  QUALIFY row_number() OVER (
    PARTITION BY run, permit_number ORDER BY inspection_date DESC NULLS FIRST, inspection_id DESC
  ) = 1
)
SELECT batch AS after_run, view_rows, view_located_rows, facility AS restaurant,
  {format_each("{}", VIEW_COLUMNS[2:])}, distance
FROM shown LEFT JOIN runs USING (run)
QUALIFY row_number() OVER (
  PARTITION BY run ORDER BY distance NULLS LAST, permit_number NULLS LAST
) <= 50"""

_CHANGED_COLUMNS_SQL = format_each(
    "if(feed.{0} IS DISTINCT FROM loaded.{0}, '{0}', NULL)", sorted(REPORTED_COLUMNS)
)

RECONCILE_WITH_FEED = f"""
SELECT inspection_id, if(loaded.inspection_id IS NULL, 'missing', 'stale') AS problem,
  batch AS last_seen, feed.inspection_date AS feed_date,
  coalesce(feed.inspection_date - batch::DATE BETWEEN -21 AND 1, false) AS in_window,
  if(problem = 'stale', concat_ws(',', {_CHANGED_COLUMNS_SQL}), NULL) AS differing_columns
FROM (WITH {ROW_VALIDATION_CTES} FROM agreed QUALIFY batch = max(batch) OVER (PARTITION BY inspection_id)) feed
LEFT JOIN ({LATE_DATA_REPLAY}) loaded USING (inspection_id)
WHERE differing_columns IS DISTINCT FROM ''"""
