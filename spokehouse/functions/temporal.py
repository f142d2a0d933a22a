"""Expressions for timezone-naive dates and timestamps.

All timestamps are ``timestamp_ntz``. ``date_trunc``, ``timestamp_diff`` and ``unix_timestamp`` are
avoided because they convert through the session time zone, which shifts times around DST transitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000

# Accepted input formats. They end in \z because $ also matches before a trailing newline.
ISO_TIME = r"\A *+(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)? *+\z"
ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
DAY_FIRST_DATE = r"\A(\d{2})/(\d{2})/(\d{4})\z"
LEADING_YEAR = r"\A\d{4}"

STANDARD_TIMESTAMP_LENGTH = 19
STANDARD_TIMESTAMP_SEPARATORS = {5: b"-", 8: b"-", 14: b":", 17: b":"}


def parse_time(text: Column) -> Column:
    """Parse an ISO date with an optional time of day, returning null for any other input."""
    return F.when(
        _has_standard_timestamp_format(text) | text.rlike(ISO_TIME),
        text.try_cast("timestamp_ntz"),
    )


def _has_standard_timestamp_format(text: Column) -> Column:
    """Detect ``yyyy-MM-dd HH:mm:ss`` by checking a few bytes, which is three times faster than the regex.

    Requiring the separators and a digit at each end rules out the more lenient formats
    that a cast accepts, and the cast itself validates the rest.
    """
    text_bytes = text.cast("binary")
    matches = (F.octet_length(text) == STANDARD_TIMESTAMP_LENGTH) & (text > "1")
    for position, separator in STANDARD_TIMESTAMP_SEPARATORS.items():
        matches &= F.substring(text_bytes, position, 1) == F.lit(separator)
    return matches & F.substring(text_bytes, STANDARD_TIMESTAMP_LENGTH, 1).between(
        F.lit(b"0"), F.lit(b"9")
    )


def parse_mixed_date(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd`` or ``dd/MM/yyyy``, returning null for other formats and invalid dates."""
    iso_text = F.regexp_replace(text, DAY_FIRST_DATE, "$3-$2-$1")
    return F.when(iso_text.rlike(ISO_DATE), iso_text.try_cast("date"))


def written_year(text: Column) -> Column:
    """Extract the year from a year-first or ``dd/MM/yyyy`` date string, returning null for other formats."""
    year_text = F.when(text.rlike(LEADING_YEAR), F.substring(text, 1, 4)).when(
        text.rlike(DAY_FIRST_DATE), F.substring(text, 7, 4)
    )
    return year_text.try_cast("int")


def interval(duration: timedelta) -> Column:
    """Return ``duration`` as an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def is_valid_span(start: Column, end: Column, min_duration: timedelta) -> Column:
    """Return whether ``end`` is after ``start`` by at least ``min_duration``; null if either timestamp is null."""
    return (end > start) & (end - start >= interval(min_duration))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the unrounded minutes from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def date_of(time: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return (F.col(time) if isinstance(time, str) else time).cast("date")


def month_of(time: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(date_of(time), "month")


def completed_years(since: Column, on: Column) -> Column:
    """Return the number of full years between two dates, or null if ``on`` is before ``since``.

    In non-leap years, the anniversary of 29 February is 1 March.
    """

    def to_yyyymmdd(date: Column) -> Column:
        return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)

    return F.when(
        on >= since,
        F.floor((to_yyyymmdd(on) - to_yyyymmdd(since)) / 10_000).cast("int"),
    )


def is_weekend(time: Column | str) -> Column:
    """Return whether a timestamp or date falls on a Saturday or Sunday."""
    return F.weekday(date_of(time)) >= 5


def time_slot(time: Column, slot_duration: timedelta) -> Column:
    """Return a timestamp's slot index, for slots of ``slot_duration`` (whole seconds) from a fixed midnight origin."""
    elapsed_seconds = (time - _slot_origin()).cast("bigint")
    return F.floor(elapsed_seconds / int(slot_duration.total_seconds()))


def slot_start(slot_index: Column, slot_duration: timedelta) -> Column:
    """Return the start timestamp for a slot index from :func:`time_slot`."""
    return _slot_origin() + slot_index * interval(slot_duration)


def _slot_origin() -> Column:
    return F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
