"""Parse raw lines (`line_id`, `src_file`, `raw_line`) into records, segments and reports.

A JSON line is valid (`is_good`), and called a *record*, if it is a single object with a valid time
in which all the feed's fields are present and non-null. A framed line is valid if it starts with a
valid time and all its segments have a device id. A *report* is a record or a segment of a valid
line. A *fix* is a record with a valid position.

Nothing here shuffles, and everything also works on streaming DataFrames. The expressions are
large, so each is built once and cached.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfeed.feeds import FRAMED, Feed
from fleetfeed.functions import frames, json_lines, positions, times
from fleetfeed.operators.rows import project_once

LINE_COLUMNS = ("line_id", "src_file", "raw_line", "file_day")

Projection = list[Column | str]


@cache
def _file_day(feed: Feed) -> Column:
    return times.file_day(F.col("src_file"), feed)


@cache
def _json_projections(feed: Feed) -> list[Projection]:
    """Build the projections that extract a line's fields. `parsed` is null for a plain line."""
    line = F.col("raw_line")

    def extract_field(parsed: Column, field: str) -> Column:
        plain_value = json_lines.extract_plain_field(line, feed, field)
        return (
            F.when(parsed.isNull(), plain_value).otherwise(parsed[field]).alias(field)
        )

    fallback_parse = F.when(
        ~json_lines.is_plain(line, feed), json_lines.parse_fields(line, feed)
    )
    draft = F.col("draft")
    parsed = F.col("parsed")
    time = F.col("time")
    return [
        ["*", fallback_parse.alias("draft")],
        ["*", project_once({"parsed": draft, "time": extract_field(draft, "time")})],
        [
            *LINE_COLUMNS,
            time.try_cast("date").isNotNull().alias("is_good"),
            times.parse_utc_timestamp(time).alias("event_time"),
            F.coalesce(F.to_json(parsed), line).alias("record"),
            *(
                time if field == "time" else extract_field(parsed, field)
                for field in feed.fields
            ),
        ],
    ]


@cache
def _framed_projections() -> list[Projection]:
    line = F.col("raw_line")
    time_if_valid = F.when(
        ~frames.has_segment_without_id(line), frames.header_time(line)
    )
    return [
        ["*", project_once({"event_time": time_if_valid})],
        [
            *LINE_COLUMNS,
            F.col("event_time").isNotNull().alias("is_good"),
            "event_time",
            frames.header(line).alias("header"),
        ],
    ]


def with_file_day(df: DataFrame, feed: Feed) -> DataFrame:
    """Add `file_day`, derived from `src_file`, so that filtering on it does not recompute it."""
    return df.select("*", project_once({"file_day": _file_day(feed)}))


def classify_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return every line with `file_day`, `is_good` and, for valid lines, `event_time`.

    Framed lines also get their `header`. Valid JSON lines get `record`, the normalized line, and
    one string column per field; fields that are unused downstream are never extracted.
    """
    if "file_day" not in lines.columns:
        lines = lines.withColumn("file_day", _file_day(feed))
    for projection in (
        _json_projections(feed) if feed.is_json else _framed_projections()
    ):
        lines = lines.select(projection)
    return lines


def filter_good_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid lines, with the columns of `classify_lines`."""
    return classify_lines(lines, feed).filter("is_good")


def bad_lines(lines: DataFrame, feed: Feed, *, undated_too: bool = False) -> DataFrame:
    """Return the invalid lines, with the columns of `with_rejection_reason`.

    With `undated_too`, also include valid lines from files without a date in their name.
    """
    is_rejected = "NOT is_good OR file_day IS NULL" if undated_too else "NOT is_good"
    return with_rejection_reason(classify_lines(lines, feed).filter(is_rejected), feed)


def with_rejection_reason(rejected_df: DataFrame, feed: Feed) -> DataFrame:
    """Label rejected lines with the first applicable `reason` and the offending `field`."""
    if feed.is_json:
        parsed = json_lines.parse_single_object(
            F.col("raw_line"), json_lines.record_type(feed)
        )
        non_null_json = F.to_json(parsed, {"ignoreNullFields": "true"})
        rejected_df = rejected_df.withColumn("filled_members", non_null_json)
    return rejected_df.select(_rejection_projection(feed))


@cache
def _rejection_projection(feed: Feed) -> Projection:
    line = F.col("raw_line")
    reason = F.when(F.col("is_good"), "undated_file").when(F.trim(line) == "", "blank")
    if feed.is_json:

        def first_field_not_in(json_col: Column) -> Column:
            return F.get(
                F.array_except(F.lit(list(feed.fields)), F.json_object_keys(json_col)),
                0,
            )

        missing_field = first_field_not_in(line)
        null_field = first_field_not_in(F.col("filled_members"))
        field = F.when(null_field.isNotNull(), F.coalesce(missing_field, null_field))
        reason = (
            reason.when(F.isnull("filled_members"), "not_object")
            .when(missing_field.isNotNull(), "missing_field")
            .when(null_field.isNotNull(), "null_field")
            .otherwise("bad_time")
        )
    else:
        field = F.lit(None).cast("string")
        has_bad_header = frames.header_time(line).isNull()
        reason = reason.when(has_bad_header, "bad_header").otherwise("no_device_id")
    return [
        F.lit(feed.name).alias("feed"),
        "line_id",
        "src_file",
        reason.alias("reason"),
        field.alias("field"),
        "raw_line",
    ]


def is_fix() -> Column:
    """Return a predicate that is true for records with a valid position."""
    return positions.is_valid_position(F.col("lon"), F.col("lat"))


def parse_fixes(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse lines and return the records that have a valid position."""
    records = filter_good_lines(lines, feed)
    position_cols = {name: F.col(name) for name in ("lon", "lat")}
    other_cols = (name for name in records.columns if name not in position_cols)
    return records.select(*other_cols, project_once(position_cols)).filter(is_fix())


@cache
def _segment_columns() -> tuple[Column, dict[str, Column]]:
    segment = F.col("segment")
    return F.when(F.col("is_good"), frames.segments(F.col("raw_line"))), {
        "segment_no": F.col("segment_no") + 1,
        "device_id": frames.device_id(segment),
        "fields": frames.fields(segment),
    }


def explode_segments(lines: DataFrame, *, keep_all_lines: bool = False) -> DataFrame:
    """Explode valid framed lines into one row per segment.

    Adds `segment_no`, `segment`, `device_id` and `fields`. With `keep_all_lines`, a line that
    yields no segments is kept as one row in which these are null.
    """
    segments, segment_cols = _segment_columns()
    explode = F.posexplode_outer if keep_all_lines else F.posexplode
    exploded = classify_lines(lines, FRAMED).select(
        "*", explode(segments).alias("segment_no", "segment")
    )
    return exploded.withColumns(segment_cols)


def explode_reports(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per report in the feed's own schema, plus one per line without reports."""
    return (
        classify_lines(lines, feed)
        if feed.is_json
        else explode_segments(lines, keep_all_lines=True)
    )


def reports(lines: DataFrame, feed: Feed, *, keep_all_lines: bool = False) -> DataFrame:
    """Return one row per report, in a schema common to all feeds.

    `equipment` holds the sender's identity fields other than `vehicle`. With `keep_all_lines`, a
    line without reports is kept as one row with a null vehicle, so that lines and reports can be
    counted in one pass; `starts_line` is true once per line.
    """
    if keep_all_lines:
        df = explode_reports(lines, feed)
    else:
        df = filter_good_lines(lines, feed) if feed.is_json else explode_segments(lines)
    starts_line = "true" if feed.is_json else "coalesce(segment_no, 1) = 1"
    return df.selectExpr(
        f"'{feed.name}' AS feed",
        "line_id",
        "src_file",
        "file_day",
        "event_time",
        f"if(is_good, {feed.vehicle}, NULL) AS vehicle",
        f"CAST(if(is_good, array({', '.join(feed.identity[1:])}), NULL) AS array<string>) "
        "AS equipment",
        "is_good",
        f"{starts_line} AS starts_line",
    )
