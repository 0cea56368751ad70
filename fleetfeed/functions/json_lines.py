"""Column expressions for parsing and serializing JSON feed lines.

The *standard layout* is `{"key":"value",...}` with a feed's fields in order, string values only,
no extra whitespace and minimal escaping. A standard line is *plain* if its only escapes are quotes
in free-text fields. Nearly all input lines are plain and take a fast path that locates values by
their surrounding keys, so a job only processes the fields it reads or updates. Other lines fall
back to `from_json`.
"""

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetfeed.feeds import Feed
from fleetfeed.functions import times

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Characters that must be escaped in JSON, for use inside a regex character class.
_ESCAPED = r'"\\\x00-\x1f'

# Captures the text up to the next unquoted number (group 1) and the number itself (group 2).
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'

_CLOSING = '"}'


def record_type(feed: Feed) -> str:
    """Return the feed's struct schema. All fields are strings so values round-trip unchanged."""
    return "struct<" + ", ".join(f"`{field}`: string" for field in feed.fields) + ">"


def is_plain(line: Column, feed: Feed) -> Column:
    """Check whether the line is plain and its `time` matches the expected format."""
    unescaped = f"[^{_ESCAPED}]*"
    value_patterns = (
        dict.fromkeys(feed.fields, unescaped)
        | dict.fromkeys(feed.free_text, rf'{unescaped}(?:\\"{unescaped})*+')
        | {"time": times.TIME_PATTERN}
    )
    members = ",".join(
        f'"{field}":"{pattern}"' for field, pattern in value_patterns.items()
    )
    return times.is_full_match(line, rf"\{{{members}\}}")


def parse_single_object(line: Column, object_type: str) -> Column:
    """Parse the line as a struct or map; null unless it is exactly one JSON object.

    `from_json` ignores anything after the first JSON value, so the line is wrapped in an array
    between two sentinels. Extra content then either causes a syntax error or displaces a sentinel.
    The sentinel is a hash of the line, so the line itself cannot contain it.
    """
    line_hash = F.hex(F.xxhash64(line))

    def unwrap(envelope: Column) -> Column:
        before, record, after = (F.get(envelope["items"], index) for index in range(3))
        sentinels_match = (before["time"] == line_hash) & (after["time"] == line_hash)
        return F.when(envelope["malformed"].isNull() & sentinels_match, record)

    sentinel = F.concat(F.lit('{"time":"'), line_hash, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['), F.concat_ws(",", sentinel, line, sentinel), F.lit("]}")
    )
    schema = f"items array<{object_type}>, malformed string"
    parsed = F.transform(F.array(F.from_json(wrapped, schema, _STRICT_JSON)), unwrap)

    # Skip parsing truncated lines, since parse errors are expensive.
    return F.when(line.endswith("}") | line.rlike(r"\}\s++\z"), F.get(parsed, 0))


def parse_fields(line: Column, feed: Feed) -> Column:
    """Parse any line into a struct of the feed's fields. The struct itself is never null.

    The suffix that some terminals append to `time` is stripped. `time` is null if the remaining
    value does not match the expected format, or if any field is missing.
    """

    def merge_fields(parsed: Column, verbatim: Column) -> Column:
        values = {
            field: F.when(verbatim[field].rlike(r"\A[\d-]"), verbatim[field]).otherwise(
                parsed[field]
            )
            for field in feed.fields
        }
        is_complete = F.concat(*(parsed[field] for field in feed.fields)).isNotNull()
        time = F.substring_index(parsed["time"], " ", 2)
        values["time"] = F.when(
            is_complete & times.is_full_match(time, times.TIME_PATTERN), time
        )
        return F.struct(*(value.alias(field) for field, value in values.items()))

    # `from_json` normalizes an unquoted 5.10 to 5.1, so quote the numbers and parse again.
    quoted = F.from_json(
        F.regexp_replace(line, _NEXT_NUMBER, '$1"$2"'), record_type(feed)
    )
    verbatim = F.when(line.rlike(r'"\s*+:\s*+[\d-]'), quoted)
    parsed = parse_single_object(line, record_type(feed))
    return F.get(F.zip_with(F.array(parsed), F.array(verbatim), merge_fields), 0)


def _field_prefix(feed: Feed, field: str) -> str:
    """Return the delimiter before a field's value. It is unique because values escape quotes."""
    return ("{" if field == feed.fields[0] else '",') + f'"{field}":"'


def _slice_fields(record: Column, feed: Feed, first: str, last: str) -> Column:
    """Slice a standard line from the value of `first` through that of `last`, keeping escapes."""
    n_earlier_fields = feed.fields.index(first)
    later_fields = feed.fields[feed.fields.index(last) + 1 :]

    def strip_prefix(text: Column) -> Column:
        return F.substring_index(text, _field_prefix(feed, first), -1)

    def strip_suffix(text: Column) -> Column:
        if later_fields:
            return F.substring_index(text, _field_prefix(feed, later_fields[0]), 1)
        return F.left(text, F.length(text) - len(_CLOSING))

    # Scan from whichever end of the line is closer to the requested fields.
    if n_earlier_fields <= len(later_fields):
        return strip_prefix(strip_suffix(record))
    return strip_suffix(strip_prefix(record))


def extract_plain_field(line: Column, feed: Feed, field: str) -> Column:
    """Extract a field's value from a plain line."""
    text = _slice_fields(line, feed, field, field)
    return (
        F.replace(text, F.lit('\\"'), F.lit('"')) if field in feed.free_text else text
    )


def _escape_json(text: Column) -> Column:
    escaped = F.regexp_extract(F.to_json(F.array(text)), r'(?s)\A\["(.*)"\]\z', 1)
    return F.when(text.rlike(f"[{_ESCAPED}]"), escaped).otherwise(text)


def _build_line(feed: Feed, fragments: Mapping[str, Column]) -> Column:
    """Build a line from fragments, each keyed by the name of its first field."""
    parts = []
    for field, text in fragments.items():
        parts += [F.lit(_field_prefix(feed, field)), text]
    return F.concat(*parts, F.lit(_CLOSING))


def replace_field_values(
    record: Column, feed: Feed, updates: Mapping[str, Column]
) -> Column:
    """Replace field values in a standard line, copying the other fields verbatim."""
    fragments = {}
    for is_updated, group in groupby(feed.fields, lambda field: field in updates):
        fields = list(group)
        if is_updated:
            fragments |= {
                f: updates[f] if f == "time" else _escape_json(updates[f])
                for f in fields
            }
        else:
            fragments[fields[0]] = _slice_fields(record, feed, fields[0], fields[-1])
    return _build_line(feed, fragments)


def unescape_line(record: Column, feed: Feed) -> Column:
    """Unescape a standard line for legacy consumers. The result may not be valid JSON.

    Decoded values are read from the columns named after the feed's fields.
    """
    decoded = _build_line(feed, {field: F.col(field) for field in feed.fields})
    return F.when(record.contains("\\"), decoded).otherwise(record)
