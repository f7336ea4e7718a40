"""Reading and writing ISO-8601 time text. Nothing here depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, when

# How far a record's event time may lie behind the newest one before the record counts as late.
OUT_OF_ORDER_TOLERANCE_MICROS = 5_000_000

# Date, T or a space, time, an optional fraction of 3 or 6 digits, and an optional Z or offset.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{3}(\d{3})?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"

# An instant before all that valid time text can name.
MIN_TIMESTAMP_SQL = "timestamp_ltz '0000-01-01 00:00:00Z'"


def is_valid_timestamp(text: str) -> Column:
    """Whether the text has the accepted form and names a real date and time."""
    return expr(f"{_wall_clock_timestamp_sql(text)} IS NOT NULL")


def parse_utc_timestamp(text: str) -> Column:
    """The instant that valid text names, truncated to milliseconds; else null. No zone means UTC."""
    return expr(
        f"timestamp_millis(unix_millis({_wall_clock_timestamp_sql(text)}) - {_offset_minutes_sql(text)} * 60000)"
    )


def parse_offset_minutes(text: str) -> Column:
    """The signed offset of valid text, 0 for Z or none; else null."""
    return when(is_valid_timestamp(text), expr(_offset_minutes_sql(text)))


def format_topic_timestamp(text: str) -> Column:
    """Time text as the topics carry it: the written clock time to the millisecond, labelled Z.

    An offset is dropped, not converted. Invalid text stays as it is.
    """
    return expr(
        f"if({_wall_clock_timestamp_sql(text)} IS NULL, {text}, {_wall_clock_string_sql(text)})"
    )


def format_timestamp_millis(instant: str) -> Column:
    """An instant like ``2024-01-31T10:00:00.123Z``, truncated."""
    return expr(
        f"concat({_format_seconds_sql(instant)}, left({_format_fraction_sql(instant)}, 4), 'Z')"
    )


def format_timestamp_micros(instant: str) -> Column:
    """An instant like ``2024-01-31T10:00:00.123000+00:00``; a whole second has no fraction."""
    return expr(
        f"concat({_format_seconds_sql(instant)}, replace({_format_fraction_sql(instant)}, '.000000'), '+00:00')"
    )


def to_utc_timestamp_ntz(instant: str) -> Column:
    """An instant as the zone-less time that a UTC clock shows."""
    return expr(
        f"timestampadd(MICROSECOND, unix_micros({instant}), timestamp_ntz '1970-01-01')"
    )


def to_utc_date(instant: str) -> Column:
    """The UTC calendar day of an instant."""
    return date_from_unix_date(time_bucket_index(instant, 86_400).cast("int"))


def time_bucket_index(instant: str, seconds: int) -> Column:
    """How many whole periods of the given length lie between 1970 and an instant."""
    return expr(f"floor(unix_seconds({instant}) / {seconds})")


def micros_between(start: str, end: str) -> Column:
    """The signed microseconds from ``start`` to ``end``."""
    return expr(f"unix_micros({end}) - unix_micros({start})")


def millis_between(start: str, end: str) -> Column:
    """The whole milliseconds from ``start`` to ``end``, truncated toward zero."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) div 1000")


def _wall_clock_string_sql(text: str) -> str:
    millis = f"if(substring({text}, 20, 1) = '.', substring({text}, 20, 4), '.000')"
    return f"concat(left({text}, 10), 'T', substring({text}, 12, 8), {millis}, 'Z')"


def _wall_clock_timestamp_sql(text: str) -> str:
    return f"if({text} RLIKE r'{TIMESTAMP_PATTERN}', try_cast({_wall_clock_string_sql(text)} AS timestamp_ltz), NULL)"


def _offset_minutes_sql(text: str) -> str:
    minutes = f"(try_cast(substring({text}, -5, 2) AS int) * 60 + try_cast(substring({text}, -2) AS int))"
    return f"CASE substring({text}, -6, 1) WHEN '+' THEN {minutes} WHEN '-' THEN -{minutes} ELSE 0 END"


def _format_seconds_sql(instant: str) -> str:
    utc_clock = (
        f"timestampadd(SECOND, unix_seconds({instant}), timestamp_ntz '1970-01-01')"
    )
    return f"replace(string({utc_clock}), ' ', 'T')"


def _format_fraction_sql(instant: str) -> str:
    return f"concat('.', lpad(string(pmod(unix_micros({instant}), 1000000)), 6, '0'))"
