"""Parsing and conversion of dates, times and durations in the source systems' formats.

Timestamps are ``TIMESTAMP_NTZ`` values in UTC, so results do not depend on the session time zone.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    struct,
    substring,
    substring_index,
    timestamp_add,
    trunc,
    try_make_timestamp_ntz,
    try_to_date,
    unix_micros,
    when,
)

from tallyworks.functions.text import is_full_match

NAMED_MONTH_FORMAT = "d-MMM-yy"
MONTH_FIRST_FORMAT = "M/d/yyyy"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_HOUR_PATTERN = "(?:[01][0-9]|2[0-3])"
_MINUTE_SECOND_PATTERN = "[0-5][0-9]"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Regex for each supported date format field. Month names are English and case-insensitive, and yy means 20yy.
_DATE_FIELD_PATTERNS = {
    "d": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "MM": "[0-9]{2}",
    "MMM": "[A-Za-z]{3}",
    "yy": "[0-9]{2}",
    "yyyy": _YEAR_PATTERN,
}


def parse_date_strict(text: Column, date_format: str) -> Column:
    """Parse a valid date that exactly matches a format such as ``d-MMM-yy``, with no surrounding whitespace."""
    tokens = [
        match[0] for match in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]", date_format)
    ]
    if unsupported := [
        token
        for token in tokens
        if token not in _DATE_FIELD_PATTERNS and token not in " ,./-"
    ]:
        raise ValueError(
            f"Unsupported part of the date format {date_format!r}: {unsupported[0]}"
        )
    pattern = "".join(_DATE_FIELD_PATTERNS.get(token, f"[{token}]") for token in tokens)
    return when(is_full_match(text, pattern), try_to_date(text, date_format))


def parse_date_with_formats(text: Column, date_formats: Sequence[str]) -> Column:
    """Return a struct of the first ``format`` that parses ``text`` and the parsed ``date``, or null if all fail."""
    dates = {
        date_format: parse_date_strict(text, date_format)
        for date_format in date_formats
    }
    candidates = (
        when(
            date.isNotNull(),
            struct(lit(date_format).alias("format"), date.alias("date")),
        )
        for date_format, date in dates.items()
    )
    return coalesce(*candidates)


def named_month_date(text: Column) -> Column:
    """Parse a date such as ``7-Jan-24``."""
    return parse_date_strict(text, NAMED_MONTH_FORMAT)


def month_first_date(text: Column) -> Column:
    """Parse a month-first date such as ``1/7/2024`` (7 January)."""
    return parse_date_strict(text, MONTH_FIRST_FORMAT)


def partial_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM`` or ``yyyy``, defaulting a missing month or day to 1."""
    return when(
        is_full_match(text, f"{_YEAR_PATTERN}(?:-[0-9]{{2}}){{0,2}}"),
        text.try_cast("date"),
    )


def day_first_timestamp(text: Column) -> Column:
    """Parse a ``dd/MM/yyyy HH:mm`` timestamp."""
    day, month, year, hour, minute = (
        substring(text, start, width).try_cast("int")
        for start, width in [(1, 2), (4, 2), (7, 4), (12, 2), (15, 2)]
    )
    matches_format = is_full_match(
        text,
        f"[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN} {_HOUR_PATTERN}:{_MINUTE_SECOND_PATTERN}",
    )
    return when(
        matches_format, try_make_timestamp_ntz(year, month, day, hour, minute, lit(0))
    )


def utc_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ssZ`` timestamp, with a literal ``T`` and ``Z``."""
    matches_format = is_full_match(
        text,
        f"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_PATTERN}:{_MINUTE_SECOND_PATTERN}:{_MINUTE_SECOND_PATTERN}Z",
    )
    return when(matches_format, substring(text, 1, 19).try_cast("timestamp_ntz"))


def clock_seconds(text: Column) -> Column:
    """Parse an ``H:mm:ss`` time of day (hours 0 to 23) into seconds since midnight."""
    return when(
        is_full_match(
            text,
            f"(?:[0-9]|{_HOUR_PATTERN}):{_MINUTE_SECOND_PATTERN}:{_MINUTE_SECOND_PATTERN}",
        ),
        _parse_seconds(text),
    )


def span_seconds(text: Column) -> Column:
    """Parse an ``H:mm:ss`` duration (up to three hour digits) into seconds."""
    return when(
        is_full_match(
            text, f"[0-9]{{1,3}}:{_MINUTE_SECOND_PATTERN}:{_MINUTE_SECOND_PATTERN}"
        ),
        _parse_seconds(text),
    )


def _parse_seconds(text: Column) -> Column:
    parts = (
        substring_index(text, ":", 1),
        substring(text, -5, 2),
        substring(text, -2, 2),
    )
    hours, minutes, seconds = (part.try_cast("bigint") for part in parts)
    return hours * 3600 + minutes * 60 + seconds


def combine_date_and_time(date: Column, text: Column) -> Column:
    """Combine ``date`` and the time of day in ``text`` into a timestamp."""
    return timestamp_add("SECOND", clock_seconds(text), date.cast("timestamp_ntz"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds between NTZ timestamps. ``timestampdiff`` would apply the session time zone's DST."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to whole seconds since the Unix epoch."""
    return seconds_between(expr(_EPOCH), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ``; the inverse of :func:`epoch_seconds`."""
    return timestamp_add("SECOND", seconds, expr(_EPOCH))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))
