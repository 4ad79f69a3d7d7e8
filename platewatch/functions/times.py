"""The trailing window of a run, and time helpers that ignore the session's time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.schemas import DATE, TIMESTAMP_NTZ

# Each run re-reads this many days before and after its run date to pick up late-arriving records.
LOOKBACK_DAYS = 21
LOOKAHEAD_DAYS = 1


def window_days(as_of: date) -> list[date]:
    """Return every date in the trailing window, oldest first."""
    return [
        as_of + timedelta(offset)
        for offset in range(-LOOKBACK_DAYS, LOOKAHEAD_DAYS + 1)
    ]


def in_window(date_col: Column, run_time: Column) -> Column:
    """True where ``date_col`` is in the trailing window of a run; null for a null date."""
    return F.datediff(date_col, run_time.cast(DATE)).between(
        -LOOKBACK_DAYS, LOOKAHEAD_DAYS
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; ``lit`` alone would give it a time zone."""
    return F.lit(timestamp.isoformat()).cast(TIMESTAMP_NTZ)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour; ``date_trunc`` would apply daylight saving time."""
    return F.concat(
        F.substring_index(timestamp.cast("string"), ":", 1), F.lit(":00")
    ).cast(TIMESTAMP_NTZ)


def format_short_date(date_col: Column) -> Column:
    """Format a date as ``MM/DD/YY``."""
    return F.date_format(date_col, "MM/dd/yy")
