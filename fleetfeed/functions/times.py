"""Strict date and timestamp parsing, and date remapping rules.

A date or timestamp string is *valid* if it matches the expected format exactly and exists in the
calendar. Invalid values become null instead of rolling over. Timestamps are UTC regardless of the
session time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetfeed.feeds import Feed

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
COMPACT_PATTERN = r"(?!0000)\d{8}(?:[01]\d|2[0-3])[0-5]\d[0-5]\d"

DATE_LENGTH = len("yyyy-MM-dd")
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a string known to match `TIME_PATTERN` as UTC; null if the date does not exist."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date; null if invalid."""
    return F.when(is_full_match(text, DATE_PATTERN), text.try_cast("date"))


def parse_millisecond_timestamp(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss.SSS timestamp; null if invalid."""
    return F.when(
        is_full_match(text, TIME_PATTERN + r"\.\d{3}"), parse_utc_timestamp(text)
    )


def parse_compact_timestamp(text: Column) -> Column:
    """Parse a yyyyMMddHHmmss timestamp; null if invalid."""
    formatted = F.regexp_replace(
        text, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return F.when(is_full_match(text, COMPACT_PATTERN), parse_utc_timestamp(formatted))


def format_compact_timestamp(day: Column, time_of_day: Column) -> Column:
    """Format a date and an HHmmss string as yyyyMMddHHmmss; null for years outside 1-9999."""
    digits = F.replace(day.cast("string"), F.lit("-"))
    return F.when(F.year(day).between(1, 9999), F.concat(digits, time_of_day))


def file_day(file_name: Column, feed: Feed) -> Column:
    """Extract the date from a feed's daily file name; null for any other name."""
    date_format = feed.file_date_format
    date_pattern = re.sub("[yMd]", "[0-9]", date_format)
    pattern = f"{re.escape(feed.file_prefix)}(?!0000){date_pattern}{re.escape(feed.file_suffix)}"
    year, month, day = (
        F.substring(
            file_name,
            len(feed.file_prefix) + date_format.index(part) + 1,
            date_format.count(part),
        )
        for part in "yMd"
    )
    if date_format.count("y") == 2:
        year = F.concat(F.lit("20"), year)
    return F.when(
        is_full_match(file_name, pattern),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def epoch_period_index(timestamp: Column, period_seconds: int | Column) -> Column:
    """Return the number of whole periods between the Unix epoch and `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def slot_of_day(timestamp: Column, slot_seconds: int) -> Column:
    """Return the zero-based index of the time-of-day slot containing `timestamp`."""
    return (F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / slot_seconds).cast(
        "int"
    )


def date_of(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def timestamp_from_day_offset(day: Column, seconds: Column) -> Column:
    """Return the timestamp `seconds` after the start of `day`."""
    return F.timestamp_seconds(
        F.unix_date(day).cast("long") * SECONDS_PER_DAY + seconds
    )


def strip_date_prefix(text: Column) -> Column:
    """Remove the leading date from a string."""
    return F.substr(text, F.lit(DATE_LENGTH + 1))


def replace_date_prefix(text: Column, day: Column) -> Column:
    """Replace the leading date of a string with `day`."""
    return F.concat(day.cast("string"), strip_date_prefix(text))


def remap_timestamp_date(
    text: Column, template_day: Column, new_date: Column, prev_date: Column
) -> Column:
    """Apply the two-date rule: map `template_day` to `new_date` and other dates to `prev_date`."""
    on_template_day = text.startswith(template_day.cast("string"))
    return replace_date_prefix(
        text, F.when(on_template_day, new_date).otherwise(prev_date)
    )
