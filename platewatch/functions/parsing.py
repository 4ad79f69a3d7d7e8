"""Parse raw text into typed values. Text in an unsupported format yields null.

Spark's own casts are both too lenient ('2021' is a date) and too strict ('on' is not a boolean),
so each parser validates the format first. Leading and trailing ASCII whitespace is ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from platewatch.schemas import DATE, BOOLEAN, INT, TIMESTAMP_NTZ

_YEAR_PATTERN = r"(?!0000)(\d{4})"
_DATE_PATTERN = rf"(?:{_YEAR_PATTERN}-(\d\d)-(\d\d)|(\d\d?)/(\d\d?)/{_YEAR_PATTERN})"
_MINUTES_SECONDS_PATTERN = r":[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_TIME_OF_DAY_PATTERN = rf"(?:[01]?\d|2[0-3]){_MINUTES_SECONDS_PATTERN}"
_TIME_24H_PATTERN = rf"({_TIME_OF_DAY_PATTERN})(?:Z|[+-]\d\d:\d\d)?"
_TIME_12H_PATTERN = rf"((?:0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN}) [AP]M"
# The last alternative matches any other text, which leaves all groups empty and fails the cast.
_TIMESTAMP_PATTERN = rf"(?s)\A(?:\s*{_DATE_PATTERN}(?:[T ](?:{_TIME_24H_PATTERN}|{_TIME_12H_PATTERN}))?\s*|.*)\z"
_ISO_DATE_REPLACEMENT = "$1$6-$2$4-$3$5"
# Fast path for the feed's usual format. Spark casts it directly, several times faster.
_PLAIN_ISO_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d(?:[T ]{_TIME_OF_DAY_PATTERN})?\z"

# Accepted boolean strings.
TRUE_VALUES = ["1", "on", "t", "tr", "tru", "true", "y", "ye", "yes"]
FALSE_VALUES = ["0", "of", "off", "f", "fa", "fal", "fals", "false", "n", "no"]


def parse_int(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 32-bit integer."""
    return F.when(text.rlike(r"\A\s*[+-]?\d+\s*\z"), text.try_cast(INT))


def parse_date(text: Column) -> Column:
    """Parse the date from any format that ``parse_timestamp`` accepts."""
    iso_date = F.regexp_replace(text, _TIMESTAMP_PATTERN, _ISO_DATE_REPLACEMENT)
    return (
        F.when(text.rlike(_PLAIN_ISO_PATTERN), text).otherwise(iso_date).try_cast(DATE)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` or ``M/D/YYYY`` with an optional 12- or 24-hour time.

    UTC offsets are ignored.
    """
    unadjusted = F.regexp_replace(
        text, _TIMESTAMP_PATTERN, f"{_ISO_DATE_REPLACEMENT} $7$8"
    ).try_cast(TIMESTAMP_NTZ)
    half_day_offset = text.contains(" PM").cast(INT) - text.rlike("[T ]12:").cast(INT)
    hour_offset = F.when(text.contains("M"), half_day_offset * 12).otherwise(0)
    adjusted = unadjusted + F.make_dt_interval(hours=hour_offset)
    return F.when(
        text.rlike(_PLAIN_ISO_PATTERN), text.try_cast(TIMESTAMP_NTZ)
    ).otherwise(adjusted)


def parse_boolean(text: Column) -> Column:
    """Parse one of ``TRUE_VALUES`` or ``FALSE_VALUES`` as a boolean, ignoring case."""

    def matches_any(values: list[str]) -> Column:
        return text.rlike(rf"(?i)\A\s*(?:{'|'.join(values)})\s*\z")

    return F.when(matches_any(FALSE_VALUES), False).when(matches_any(TRUE_VALUES), True)


_PARSERS = {
    INT: parse_int,
    DATE: parse_date,
    TIMESTAMP_NTZ: parse_timestamp,
    BOOLEAN: parse_boolean,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Apply the parser for a curated column's data type."""
    return _PARSERS[data_type](text)
