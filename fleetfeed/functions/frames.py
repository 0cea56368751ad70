"""Column expressions for framed log lines: `header*segment*...*segment*trailer`.

Trailing separators on a line or segment are insignificant and are stripped before splitting. The
trailer is an end marker or a possibly truncated frame, so it is never treated as a segment.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetfeed.functions import times

HEADER_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSS")

# Matches a `*`-delimited segment whose second field (the device ID) is missing or empty.
_SEGMENT_WITHOUT_ID = r"\*[^*,]*+(?:,(?:,[^*]*+)?)?\*"


def _strip_trailing_separator(text: Column, separator: str) -> Column:
    """Strip trailing separators. `rtrim` scans the whole string, so it runs only when needed."""
    return F.when(text.endswith(separator), F.rtrim(text, F.lit(separator))).otherwise(
        text
    )


def header(line: Column) -> Column:
    """Return the text before the first `*`."""
    return F.substring_index(line, "*", 1)


def header_time(line: Column) -> Column:
    """Parse the leading timestamp of a line or header; null if invalid."""
    return times.parse_millisecond_timestamp(F.substring(line, 1, HEADER_TIME_LENGTH))


def address(header_text: Column) -> Column:
    """Extract the text between the first `/` and the next `:`; null if either is missing."""
    return F.get(F.regexp_extract_all(header_text, F.lit(r"\A[^/]*+/([^:]*+):"), 1), 0)


def segment_count(line: Column) -> Column:
    """Count the segments between the header and trailer."""
    return F.greatest(
        F.size(F.split(_strip_trailing_separator(line, "*"), r"\*")) - 2, F.lit(0)
    )


def segments(line: Column) -> Column:
    """Return the segments between the header and trailer as an array."""
    return F.slice(F.split(line, r"\*"), 2, segment_count(line))


def trailer(line: Column) -> Column:
    """Return the last `*`-delimited element; null for a header-only line."""
    trimmed = _strip_trailing_separator(line, "*")
    return F.when(trimmed.contains("*"), F.substring_index(trimmed, "*", -1))


def has_segment_without_id(line: Column) -> Column:
    """Check whether any segment's device ID (second field) is missing or empty."""
    return _strip_trailing_separator(line, "*").rlike(_SEGMENT_WITHOUT_ID)


def fields(segment: Column) -> Column:
    """Split a segment into its comma-separated fields."""
    return F.split(_strip_trailing_separator(segment, ","), ",")


def device_id(segment: Column) -> Column:
    """Extract a segment's device ID (second field). Assumes the field is present."""
    return F.substring_index(F.substring_index(segment, ",", 2), ",", -1)


def rebuild_segment(segment_fields: Column, new_id: Column) -> Column:
    """Build `*code,new_id,payload#`, dropping the checksum (the last field after the ID)."""
    payload = F.slice(
        segment_fields, 3, F.greatest(F.size(segment_fields) - 3, F.lit(0))
    )
    body = F.concat_ws(",", F.get(segment_fields, 0), new_id, payload)
    return F.concat(F.lit("*"), body, F.lit("#"))


def clear_segment_ids(rebuilt_segments: Column) -> Column:
    """Blank out the device IDs in concatenated `rebuild_segment` output."""
    return F.regexp_replace(rebuilt_segments, r"(\*[^,]*,)[^,*]*(?=[,#])", "$1")


def with_shifted_stamp(segment: Column, days: Column) -> Column:
    """Shift a segment's timestamp (third field) by `days`; null if invalid before or after."""
    prefix = F.substring_index(segment, ",", 2)
    start = F.length(prefix) + 2
    timestamp = F.substring_index(F.substr(segment, start), ",", 1)
    new_date = F.date_add(times.date_of(times.parse_compact_timestamp(timestamp)), days)
    return F.overlay(
        segment,
        times.format_compact_timestamp(new_date, F.right(timestamp, F.lit(6))),
        start,
    )
