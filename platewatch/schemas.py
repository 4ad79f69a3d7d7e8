"""Explicit schemas and keys. No reader in this package uses schema inference."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
DEGREES = DecimalType(12, 7)
MILES = DecimalType(10, 2)


def columns(*schemas: StructType, **column_types: DataType) -> StructType:
    """Concatenate ``schemas`` and append a nullable column for each keyword argument."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in column_types.items()]
    )


def string_schema(names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return columns(**dict.fromkeys(names, STRING))


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


ADDRESS_COLUMNS = ["address", "city", "state", "zipcode"]
# Identifies a location. Coordinates are looked up and updated per location.
LOCATION_KEY = ["permit_number", *ADDRESS_COLUMNS]
POSITION_COLUMNS = ["latitude", "longitude"]
AUDIT_COLUMNS = ["created_ymd", "updated_ymd"]
VIOLATION_KEY = [
    "inspection_id",
    "inspection_item",
    "inspection_type",
    "foodborne_illness_risk",
]

INSPECTION_SCHEMA = columns(
    inspection_id=STRING,
    inspection_date=DATE,
    permit_number=STRING,
    facility=STRING,
    address=STRING,
    city=STRING,
    state=STRING,
    zipcode=STRING,
    latitude=DEGREES,
    longitude=DEGREES,
    score=INT,
    grade=STRING,
    purpose=STRING,
    risk_type=STRING,
    last_inspection_score=INT,
    last_inspection_grade=STRING,
    last_inspection_date=DATE,
    prior_inspection_score=INT,
    prior_inspection_grade=STRING,
    prior_inspection_date=DATE,
    follow_up_needed=BOOLEAN,
    follow_up_date=DATE,
    inspector_date_time_in=TIMESTAMP_NTZ,
    inspector_date_time_out=TIMESTAMP_NTZ,
    created_ymd=TIMESTAMP_NTZ,
    updated_ymd=TIMESTAMP_NTZ,
)

VIOLATION_SCHEMA = columns(
    inspection_id=STRING,
    inspection_item=STRING,
    inspection_type=STRING,
    foodborne_illness_risk=BOOLEAN,
    num_item_violations=INT,
    created_ymd=TIMESTAMP_NTZ,
    updated_ymd=TIMESTAMP_NTZ,
)

# Non-key inspection columns supplied by the source. A merge overwrites these.
REPORTED_COLUMNS = [
    name
    for name in INSPECTION_SCHEMA.names
    if name not in ("inspection_id", *POSITION_COLUMNS, *AUDIT_COLUMNS)
]

VIEW_COLUMNS = [
    "permit_number",
    "facility",
    *ADDRESS_COLUMNS,
    "inspection_date",
    "score",
    *POSITION_COLUMNS,
]

# Field names of the two feeds, in bulk export column order.
INSPECTION_FIELDS = """
    inspection_id facility address city state zipcode date permit_number score grade purpose
    risk_type last_score last_grade last_date prior_score prior_grade prior_date follow_up_needed
    follow_up_date date_time_in date_time_out
""".split()
VIOLATION_FIELDS = """
    inspection_id item type facility address city state zipcode date permit_number score grade
    purpose risk_type last_score last_grade last_date prior_score prior_grade prior_date
    follow_up_needed follow_up_date foodborne_illness_risk date_time_in date_time_out
""".split()


def curated_name(field: str) -> str:
    """Map a feed field name to its column name in the curated table."""
    prefix, _, suffix = field.partition("_")
    if field in ("date", "item", "type"):
        return f"inspection_{field}"
    if prefix in ("last", "prior"):
        return f"{prefix}_inspection_{suffix}"
    if field.startswith("date_time_"):
        return f"inspector_{field}"
    return field


RAW_INSPECTION_SCHEMA = string_schema(
    [*map(curated_name, INSPECTION_FIELDS), "lat_long"]
)
RAW_VIOLATION_SCHEMA = string_schema(map(curated_name, VIOLATION_FIELDS))

FEED_PAGE_SCHEMA = columns(
    page_id=LONG,
    feed_name=STRING,
    extracted_at=TIMESTAMP_NTZ,
    http_status=INT,
    field_list=STRING,
    body=STRING,
)
SAVED_GEOCODE_SCHEMA = select_fields(
    INSPECTION_SCHEMA,
    ["permit_number", "facility", *ADDRESS_COLUMNS, *POSITION_COLUMNS],
)
GEOCODER_RESPONSE_SCHEMA = columns(address_query=STRING, http_status=INT, body=STRING)
SCORE_REQUEST_SCHEMA = columns(
    request_id=LONG, received_at=TIMESTAMP_NTZ, kind=STRING, payload=STRING
)
API_TOKEN_SCHEMA = columns(token=STRING, token_type=STRING)
# A token is valid over the half-open interval [valid_from, valid_until). Null means unbounded.
DATED_API_TOKEN_SCHEMA = columns(
    API_TOKEN_SCHEMA, valid_from=TIMESTAMP_NTZ, valid_until=TIMESTAMP_NTZ
)
SEARCH_POINT_SCHEMA = columns(
    point_id=LONG, latitude=DOUBLE, longitude=DOUBLE, num_scores=INT, asked_on=DATE
)

# Schemas for job logs and diagnostics.
BATCH_LOG_SCHEMA = columns(
    batch=STRING, status=STRING, row_count=LONG, offending_count=LONG
)
_STEP_SCHEMA = columns(step=STRING, status=STRING, row_count=LONG, located_count=LONG)
RUN_LOG_SCHEMA = columns(
    columns(extracted_at=TIMESTAMP_NTZ), _STEP_SCHEMA, newly_located_rows=LONG
)
SERVICE_LOG_SCHEMA = columns(
    columns(run_at=TIMESTAMP_NTZ), _STEP_SCHEMA, padded_count=LONG, table_rows=LONG
)
LOOKUP_LOG_SCHEMA = columns(
    columns(run_no=INT, address_query=STRING, http_status=INT),
    select_fields(INSPECTION_SCHEMA, POSITION_COLUMNS),
    pending_places=LONG,
    located_places=LONG,
)
BROKEN_PAGE_SCHEMA = columns(
    select_fields(
        FEED_PAGE_SCHEMA, ["page_id", "feed_name", "extracted_at", "http_status"]
    ),
    problem=STRING,
)
PENDING_LOCATION_SCHEMA = string_schema([*LOCATION_KEY, "address_query"])


@dataclass(frozen=True)
class RecordKind:
    """Schemas, key and validation rules for loading inspections or violations.

    ``typed`` columns must be parseable and ``required`` columns must have a value. If
    ``one_per_id`` is set, IDs must be unique within a batch; otherwise, duplicate rows are
    counted as separate occurrences.
    """

    name: str
    fields: list[str]
    raw: StructType
    curated: StructType
    key: list[str]
    typed: list[str]
    required: list[str]
    one_per_id: bool

    @property
    def extract(self) -> StructType:
        """Schema for feed records with their extraction timestamp."""
        return columns(string_schema(self.fields), extracted_at=TIMESTAMP_NTZ)

    @property
    def history(self) -> StructType:
        """Schema for raw rows with the name of their source export."""
        return columns(self.raw, source_file=STRING)

    @property
    def refused(self) -> StructType:
        """Schema for rejected raw rows with their batch and rejection reason."""
        return columns(self.raw, batch=STRING, reason=STRING)


INSPECTIONS = RecordKind(
    name="inspections",
    fields=INSPECTION_FIELDS,
    raw=RAW_INSPECTION_SCHEMA,
    curated=INSPECTION_SCHEMA,
    key=["inspection_id"],
    typed=[
        name for name in REPORTED_COLUMNS if INSPECTION_SCHEMA[name].dataType != STRING
    ],
    required=["inspection_id"],
    one_per_id=True,
)
VIOLATIONS = RecordKind(
    name="violations",
    fields=VIOLATION_FIELDS,
    raw=RAW_VIOLATION_SCHEMA,
    curated=VIOLATION_SCHEMA,
    key=VIOLATION_KEY,
    typed=["foodborne_illness_risk"],
    required=["inspection_id", "inspection_item", "foodborne_illness_risk"],
    one_per_id=False,
)
RECORD_KINDS = {kind.name: kind for kind in (INSPECTIONS, VIOLATIONS)}
