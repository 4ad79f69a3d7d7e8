"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Constants ending in ``_CTE`` or ``_CTES``, and functions that return ``name AS (...)``, provide
common table expressions.
"""

from platewatch.schemas import (
    INSPECTIONS,
    LOCATION_KEY,
    REPORTED_COLUMNS,
    VIOLATION_KEY,
    VIOLATIONS,
    RecordKind,
    curated_name,
)


def format_each(template: str, names, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in names)


LOCATION_KEY_SQL = format_each("{}", LOCATION_KEY)
REPORTED_COLUMNS_SQL = format_each("{}", REPORTED_COLUMNS)
VIOLATION_KEY_SQL = format_each("{}", VIOLATION_KEY)
IS_LOCATED = "(latitude IS NOT NULL AND longitude IS NOT NULL)"
ID_JOIN_CONDITION = "trim(i.inspection_id, ' ') = trim(v.inspection_id, ' ')"
VALID_POINT = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def miles(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    haversine = (
        f"pow(sin(radians({lat2}::DOUBLE - {lat1}::DOUBLE) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2}::DOUBLE - {lon1}::DOUBLE) / 2), 2)"
    )
    distance = f"2 * 6378168 * asin(sqrt(least(abs({haversine}), 1))) * 0.0006213712"
    return f"CASE WHEN {haversine} IS NOT NULL THEN round({distance}, 2)::DECIMAL(10,2) END"


def miles_between(a: str, b: str) -> str:
    return miles(f"{a}.latitude", f"{a}.longitude", f"{b}.latitude", f"{b}.longitude")


def latest(table: str = "inspections") -> str:
    return f"""latest AS (
      SELECT *, facility AS restaurant FROM {table}
      QUALIFY row_number() OVER (
        PARTITION BY permit_number ORDER BY inspection_date DESC NULLS FIRST, inspection_id DESC
      ) = 1
    )"""


def ranked(points: str, point_id: str) -> str:
    """Build a CTE that cross joins valid points with ``latest`` and keeps the top k per point."""
    return f"""ranked AS (
      SELECT *, row_number() OVER (
        PARTITION BY {point_id} ORDER BY distance NULLS LAST, permit_number NULLS LAST
      )::INT AS rank
      FROM (
        SELECT p.{point_id}, p.num_scores, r.*, {miles_between("p", "r")} AS distance
        FROM (FROM {points} WHERE {VALID_POINT} AND coalesce(num_scores, 1) > 0) p, latest r
      )
      QUALIFY num_scores IS NULL OR rank <= num_scores
    )"""


NEAREST_FOR_POINTS = """
SELECT point_id, rank, permit_number, restaurant, address, city, state, zipcode, inspection_date,
  score, latitude, longitude, distance
FROM ranked"""


def _trim_ascii_whitespace(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def as_int(text: str) -> str:
    return f"TRY_CAST(regexp_extract({_trim_ascii_whitespace(text)}, '^[+-]?[0-9]+$') AS INT)"


def as_boolean(text: str) -> str:
    normalised = f"nullif(lower({_trim_ascii_whitespace(text)}), '')"
    return f"""CASE
      WHEN {normalised} IN ('1', 'on') OR starts_with('true', {normalised}) OR starts_with('yes', {normalised})
      THEN true
      WHEN {normalised} IN ('0', 'of', 'off') OR starts_with('false', {normalised}) OR starts_with('no', {normalised})
      THEN false END"""


def as_timestamp(text: str) -> str:
    pattern = (
        r"^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})"
        r"(?:[T ](\d\d?):(\d\d)(?::(\d\d(?:\.\d{1,6})?))?(?: ([AP])M|Z|[+-]\d\d:\d\d)?)?$"
    )
    return f"""list_transform(
      [regexp_extract({_trim_ascii_whitespace(text)}, '{pattern}', ['day', 'h', 'm', 's', 'half'])],
      lambda p: CASE
        WHEN NOT contains(p.day, '0000') AND p.m < '60' AND p.s < '60'
          AND if(p.half = '', ('0' || p.h)::INT < 24, ('0' || p.h)::INT BETWEEN 1 AND 12)
        THEN try_strptime(p.day, ['%Y-%m-%d', '%m/%d/%Y'])
          + to_hours(('0' || p.h)::INT % if(p.half = '', 24, 12) + if(p.half = 'P', 12, 0))
          + to_minutes(('0' || p.m)::INT)
          + to_microseconds((('0' || p.s)::DECIMAL(18,6) * 1000000)::BIGINT)
      END)[1]"""


def as_date(text: str) -> str:
    return f"{as_timestamp(text)}::DATE"


def typed(kind: RecordKind, name: str) -> str:
    parsers = {
        "int": as_int,
        "date": as_date,
        "timestamp_ntz": as_timestamp,
        "boolean": as_boolean,
    }
    return parsers[kind.curated[name].dataType.simpleString()](f"raw.{name}")


def unreadable(kind: RecordKind, name: str) -> str:
    raw_value = f"nullif(raw.{name}, '')" if name.endswith("_score") else f"raw.{name}"
    return f"({raw_value} IS NOT NULL AND {typed(kind, name)} IS NULL)"


def rename_feed_columns(kind: RecordKind, feed: str) -> str:
    """Build a subquery that selects a feed table with curated column names and its ``batch``."""
    select_list = ", ".join(
        f'"{field}" AS {curated_name(field)}' for field in kind.fields
    )
    return f"(SELECT {select_list}, extracted_at AS batch FROM {feed})"


INSPECTION_FEED = rename_feed_columns(INSPECTIONS, "inspection_feed")
VIOLATION_FEED = rename_feed_columns(VIOLATIONS, "violation_feed")


def without_placeholders(raw: str) -> str:
    replacements = format_each(
        "nullif({0}_inspection_score, 'P') AS {0}_inspection_score", ("last", "prior")
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {raw})"


def windowed(raw: str) -> str:
    return f"(FROM {raw} WHERE {as_date('inspection_date')} - batch::DATE BETWEEN -21 AND 1)"


def valid_inspections_ctes(raw: str, name: str = "sound") -> str:
    """Build the CTEs ``NAME_typed`` (all parsed rows) and ``NAME`` (valid batches only)."""
    typed_columns = ", ".join(
        f"{typed(INSPECTIONS, column)} AS {column}" for column in INSPECTIONS.typed
    )
    parse_error_count = " + ".join(
        f"{unreadable(INSPECTIONS, column)}::INT" for column in INSPECTIONS.typed
    )
    return f"""{name}_typed AS MATERIALIZED (
      SELECT * REPLACE ({typed_columns}), {parse_error_count} AS unreadable_count FROM {raw} raw
    ), {name}_faulty AS (
      SELECT batch FROM {name}_typed GROUP BY batch
      HAVING sum(unreadable_count) > 0 OR count(DISTINCT inspection_id) < count(*)
    ), {name} AS MATERIALIZED (FROM {name}_typed ANTI JOIN {name}_faulty USING (batch))"""


def valid_violations_ctes(raw: str, name: str = "sound") -> str:
    """Build the CTEs ``NAME_typed`` (all violation counts) and ``NAME`` (valid batches only)."""
    return f"""{name}_typed AS MATERIALIZED (
      SELECT batch, inspection_id, inspection_item,
        coalesce(inspection_type, '-') AS inspection_type,
        {typed(VIOLATIONS, "foodborne_illness_risk")} AS foodborne_illness_risk,
        count(*)::INT AS num_item_violations
      FROM {raw} raw GROUP BY 1, 2, 3, 4, 5
    ), {name}_faulty AS (
      SELECT DISTINCT batch FROM {name}_typed WHERE {format_each("{} IS NULL", VIOLATION_KEY, " OR ")}
    ), {name} AS MATERIALIZED (FROM {name}_typed ANTI JOIN {name}_faulty USING (batch))"""


def merged(kind: RecordKind, valid_batches: str = "sound") -> str:
    """Build a CTE for the stored ``kind`` table after upserting ``valid_batches``."""
    merge_key = format_each("{}", kind.key)

    def build_column_expr(name: str) -> str:
        if name == "created_ymd":
            return "if(old.inspection_id IS NULL, new.first_batch, old.created_ymd) AS created_ymd"
        if name == "updated_ymd":
            return "new.batch AS updated_ymd"
        return f"old.{name}" if name in ("latitude", "longitude") else f"new.{name}"

    return f"""merged AS (
      FROM {kind.name} ANTI JOIN {valid_batches} USING ({merge_key})
      UNION ALL
      SELECT {", ".join(map(build_column_expr, kind.curated.names))}
      FROM (
        SELECT *, min(batch) OVER same AS first_batch FROM {valid_batches}
        WINDOW same AS (PARTITION BY {merge_key}) QUALIFY batch = max(batch) OVER same
      ) new LEFT JOIN {kind.name} old USING ({merge_key})
    )"""


def _strip_whitespace(name: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({name}, '^{whitespace}|{whitespace}$', '', 'g')"


ADDRESS_QUERY = " || '+' || ".join(
    [
        f"replace({_strip_whitespace(name)}, ' ', '+')"
        for name in ("address", "city", "state")
    ]
    + [_strip_whitespace("zipcode")]
)

_COORDINATE_TEMPLATE = """CASE WHEN json_type(place, '$.{0}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  THEN TRY_CAST(place ->> '$.{0}' AS DECIMAL(12,7)) END AS {0}"""

POSITIONS_CTE = f"""positions AS MATERIALIZED (
  FROM (
    SELECT address_query, {format_each(_COORDINATE_TEMPLATE, ("lat", "lng"))}
    FROM (
      SELECT address_query, reply -> '$.results[#-1].geometry.location' AS place
      FROM (SELECT *, TRY_CAST(body AS JSON) AS reply FROM geocoder_replies)
      WHERE http_status = 200 AND (reply ->> '$.status') = 'OK'
    )
  ) WHERE lat IS NOT NULL AND lng IS NOT NULL
)"""

# ``cells`` has a row for each key of each record, or one with a null key for an empty record.
PAGES_CTE = """pages AS MATERIALIZED (
  SELECT *, NOT coalesce(
    http_status = 200 AND json_type(parsed) = 'ARRAY'
    AND list_has_all(['OBJECT'], json_type(parsed, '$[*]')), false
  ) AS broken
  FROM (SELECT * EXCLUDE (body), TRY_CAST(body AS JSON) AS parsed FROM feed_pages)
  WHERE feed_name IN ('inspections', 'violations')
), objects AS MATERIALIZED (
  SELECT page_id, feed_name, extracted_at, unnest(parsed -> '$[*]') AS record,
    generate_subscripts(parsed -> '$[*]', 1)::INT AS record_no
  FROM pages WHERE NOT broken
), cells AS MATERIALIZED (
  SELECT page_id, record_no, feed_name, extracted_at, cell.key, cell.value ->> '$' AS text
  FROM objects LEFT JOIN LATERAL json_each(record) cell ON true
  QUALIFY row_number() OVER (PARTITION BY page_id, record_no, cell.key ORDER BY cell.id DESC) = 1
)"""


def _cell(field: str) -> str:
    feed_filter = "" if field in INSPECTIONS.fields else " AND feed_name = 'violations'"
    return f"max(text) FILTER (key = '{field}'{feed_filter}) AS {curated_name(field)}"


PAGE_RECORDS_CTES = f"""{PAGES_CTE}, records AS MATERIALIZED (
  SELECT page_id, record_no, feed_name, extracted_at, {", ".join(map(_cell, VIOLATIONS.fields))}
  FROM cells GROUP BY 1, 2, 3, 4
)"""

_NUMBER_PATTERN = r"'^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$'"
_INTEGER_PATTERN = r"'^-?(0|[1-9]\d*)$'"

REQUEST_VALIDATION_CTES = f"""requests AS (
  SELECT DISTINCT request_id, received_at, kind,
    CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS object
  FROM score_requests
), entries AS (
  SELECT requests.*, entry.key, entry.type, entry.value ->> '$' AS text
  FROM requests LEFT JOIN LATERAL json_each(object) entry ON true
  QUALIFY row_number() OVER (PARTITION BY request_id, entry.key ORDER BY entry.id DESC) = 1
), payloads AS (
  SELECT request_id, received_at, kind, object, list(key ORDER BY key) AS keys,
    {format_each("max(text) FILTER (key = '{0}' AND type = 'VARCHAR') AS {0}", ("token", "token_type"))},
    {format_each("max(text) FILTER (key = '{0}') AS {0}_text", ("latitude", "longitude", "num_scores"))}
  FROM entries GROUP BY 1, 2, 3, 4
), verdicts AS (
  SELECT request_id, received_at, num_scores_text, CASE
      WHEN object IS NULL THEN 'not_object'
      WHEN coalesce(token, '') = '' OR coalesce(token_type, '') = '' THEN 'missing_token'
      WHEN kind IS DISTINCT FROM 'get_scores' THEN 'unknown_kind'
      WHEN keys <> ['latitude', 'longitude', 'num_scores', 'token', 'token_type'] THEN 'wrong_keys'
      WHEN known THEN 'accepted' ELSE 'unknown_token' END AS verdict,
    if(verdict = 'accepted', TRY_CAST(regexp_extract(latitude_text, {_NUMBER_PATTERN}) AS DOUBLE), NULL)
      AS latitude,
    if(verdict = 'accepted', TRY_CAST(regexp_extract(longitude_text, {_NUMBER_PATTERN}) AS DOUBLE), NULL)
      AS longitude,
    if(verdict = 'accepted', TRY_CAST(regexp_extract(num_scores_text, {_INTEGER_PATTERN}) AS INT), NULL)
      AS num_scores
  FROM payloads
  LEFT JOIN (SELECT DISTINCT *, true AS known FROM api_tokens) USING (token, token_type)
)"""

# ``lowest`` maps each node to its component's minimum node. ``links (a, b)`` must be symmetric.
CONNECTED_COMPONENTS_CTES = """reach (node, other) AS (
  SELECT a, a FROM links UNION SELECT links.b, other FROM reach JOIN links ON links.a = node
  WHERE other < links.b
), lowest AS (SELECT node, min(other) AS component FROM reach GROUP BY node)"""
