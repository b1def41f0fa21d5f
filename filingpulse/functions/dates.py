"""Parse dates and times from dirty text, independently of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Period = tuple[int, int]

# Fallback (year, month) partitions for filings whose date is missing or too short.
MISSING_DATE_PERIOD = (2026, 1)
SHORT_DATE_PERIOD = (2026, 7)

MICROS_PER_SECOND = 1_000_000

_EPOCH = date(1970, 1, 1)
_DATE_LENGTH = len("yyyy-MM-dd")
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = (
    f"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:Z|[+-]{_HOUR_MINUTE_PATTERN})"
)


def has_period(filed_date: str = "filed_date") -> Column:
    """Return false only for a full-length date not starting with two dash-separated numbers."""
    return F.expr(rf"""
        {filed_date} IS NULL OR length({filed_date}) < {_DATE_LENGTH}
        OR left({filed_date}, {_DATE_LENGTH}) RLIKE r'\A[0-9]+-[0-9]+(-|\z)'""")


def filing_period(
    filed_date: str,
    missing_period: Period = MISSING_DATE_PERIOD,
    short_period: Period = SHORT_DATE_PERIOD,
) -> tuple[Column, Column]:
    """Extract the partition year and month from the date's first two fields, without validation."""

    def date_part(index: int) -> Column:
        prefix = (
            f"substring_index(left({filed_date}, {_DATE_LENGTH}), '-', {index + 1})"
        )
        return F.expr(f"""
            CASE WHEN {filed_date} IS NULL THEN {missing_period[index]}
                WHEN length({filed_date}) < {_DATE_LENGTH} THEN {short_period[index]}
                ELSE try_cast(substring_index({prefix}, '-', -1) AS BIGINT) END""")

    return date_part(0), date_part(1)


def parse_date_prefix(text: str) -> Column:
    """Parse a column's leading ``yyyy-MM-dd`` date, returning null if missing or invalid."""
    return F.expr(rf"try_cast(regexp_extract({text}, r'\A{_DATE_PATTERN}', 0) AS DATE)")


def parse_epoch_seconds(text: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` plus a zone offset to Unix seconds, or null if invalid."""

    def seconds_sql(*positions: int) -> str:
        parts = (
            f"try_cast(substr({text}, {position}, 2) AS INT)" for position in positions
        )
        return " + ".join(
            f"{part} * {unit}" for part, unit in zip(parts, (3600, 60, 1))
        )

    epoch_day = f"unix_date(try_cast(left({text}, {_DATE_LENGTH}) AS DATE))"
    time_of_day = seconds_sql(12, 15, 18)
    offset = seconds_sql(21, 24)
    return F.expr(rf"""
        CASE WHEN {text} RLIKE r'\A{_TIMESTAMP_PATTERN}\z' THEN {epoch_day} * 86400L + {time_of_day}
            - CASE substr({text}, 20, 1) WHEN '+' THEN {offset} WHEN '-' THEN -({offset}) ELSE 0 END
        END""")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a TIMESTAMP_NTZ."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def epoch_micros(timestamp: str, epoch: date = _EPOCH) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the start of ``epoch``."""
    seconds = f"CAST({timestamp} - TIMESTAMP_NTZ '{epoch}' AS DECIMAL(18, 6))"
    return F.expr(f"CAST({seconds} * {MICROS_PER_SECOND} AS BIGINT)")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix seconds to a TIMESTAMP_NTZ in UTC."""
    return start_of_day(_EPOCH) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return from_epoch_seconds(timestamp.cast("decimal(18,6)"))


def duration_micros(duration: timedelta) -> int:
    """Convert a positive duration to microseconds."""
    if duration <= timedelta(0):
        raise ValueError(f"Expected a positive span of time, got {duration}.")
    return duration // timedelta(microseconds=1)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(
    timestamp: str, bucket_width: timedelta, epoch: date = _EPOCH
) -> Column:
    """Return the index of a timestamp's fixed-width bucket; bucket 0 starts at ``epoch``."""
    return floor_divide(epoch_micros(timestamp, epoch), duration_micros(bucket_width))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as ``yyyy-MM-ddTHH:mm:ss``."""
    return F.replace(
        F.substring(timestamp.cast("string"), 1, 19), F.lit(" "), F.lit("T")
    )


def format_year_month(date_or_timestamp: Column) -> Column:
    """Format a date or TIMESTAMP_NTZ as ``yyyy-MM``."""
    return F.substring(date_or_timestamp.cast("date").cast("string"), 1, 7)
