"""Line-by-line Python reference implementation of the feed rules, to verify the Spark code."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

from fleetfeed.feeds import FRAMED, Feed
from tests.support.archives import compact_json, read_table
from tests.support.compare import group_rows


def parse_strict_datetime(text: str | None, pattern: str) -> datetime | None:
    """Parse `text` as a datetime, or return None unless it matches `pattern` exactly."""
    try:
        parsed = datetime.strptime(text or "", pattern)
    except ValueError:
        return None
    return (
        parsed
        if parsed.strftime(pattern.replace("%Y", f"{parsed.year:04}")) == text
        else None
    )


def parse_strict_date(text: str | None) -> date | None:
    parsed = parse_strict_datetime(text, "%Y-%m-%d")
    return parsed and parsed.date()


def file_day(file_name: str, feed: Feed) -> date | None:
    pattern = {"dd-MM-yy": "%d-%m-%y", "yyyy-MM-dd": "%Y-%m-%d"}[feed.file_date_format]
    parsed = parse_strict_datetime(
        file_name, feed.file_prefix + pattern + feed.file_suffix
    )
    return parsed and parsed.date()


def parse_decimal(text: str) -> Decimal | None:
    return Decimal(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def is_fix(values: Mapping[str, str]) -> bool:
    lon = parse_decimal(values["lon"])
    lat = parse_decimal(values["lat"])
    return (
        None not in (lon, lat)
        and abs(lon) <= 180
        and abs(lat) <= 90
        and bool(lon or lat)
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_record(line: str, feed: Feed) -> dict[str, str] | None:
    """Parse a JSON line into its field values, or return None if it is invalid."""
    try:
        record = json.loads(
            line, parse_int=str, parse_float=str, parse_constant=_reject_json_constant
        )
    except ValueError:
        return None
    if not isinstance(record, dict) or any(
        record.get(field) is None for field in feed.fields
    ):
        return None
    as_text = {
        key: val if type(val) is str else compact_json(val)
        for key, val in record.items()
    }
    values = {field: as_text[field] for field in feed.fields}
    values["time"] = " ".join(values["time"].split(" ")[:2])
    return (
        values if parse_strict_datetime(values["time"], "%Y-%m-%d %H:%M:%S") else None
    )


def parse_frame(line: str) -> list[list[str]] | None:
    """Parse a framed line into the fields of each segment, or return None if it is invalid."""
    segments = [
        segment.rstrip(",").split(",") for segment in line.rstrip("*").split("*")[1:-1]
    ]
    has_time = len(line) >= 23 and parse_strict_datetime(
        line[:23] + "000", "%Y-%m-%d %H:%M:%S.%f"
    )
    return segments if has_time and all(len(f) > 1 and f[1] for f in segments) else None


@cache
def good_lines(archive: Path, feed: Feed) -> list[dict]:
    """Return the valid lines, each with its `file_day` and its `values` or `segments`."""
    lines = []
    for row in read_table(archive, f"{feed.name}_lines"):
        parsed = (
            parse_record(row["raw_line"], feed)
            if feed.is_json
            else parse_frame(row["raw_line"])
        )
        if parsed is not None:
            parsed_key = "values" if feed.is_json else "segments"
            lines.append(
                row | {"file_day": file_day(row["src_file"], feed), parsed_key: parsed}
            )
    return lines


@cache
def reports(archive: Path, feed: Feed) -> list[dict]:
    """Return the feed's reports, each with its line's columns plus `vehicle` and `time`."""
    if feed.is_json:
        return [
            line
            | {"vehicle": line["values"][feed.vehicle], "time": line["values"]["time"]}
            for line in good_lines(archive, feed)
        ]
    return [
        line
        | {"vehicle": f[1], "time": line["raw_line"][:23], "segment_no": i, "fields": f}
        for line in good_lines(archive, FRAMED)
        for i, f in enumerate(line["segments"], 1)
    ]


def count_by_file(rows: list[dict]) -> Counter:
    return Counter(row["src_file"] for row in rows)


def dated_files(archive: Path, feed: Feed) -> dict[str, date]:
    file_names = {row["src_file"] for row in read_table(archive, f"{feed.name}_lines")}
    return {name: day for name in file_names if (day := file_day(name, feed))}


@cache
def templates(archive: Path, feed: Feed) -> dict[str, date]:
    rows = read_table(archive, "template_files")
    template_names = {row["src_file"] for row in rows if row["feed"] == feed.name}
    return {
        name: day
        for name, day in dated_files(archive, feed).items()
        if name in template_names
    }


@cache
def fleets(archive: Path, feed: Feed, by: str = "src_file") -> dict[object, set[str]]:
    vehicles_by_key = defaultdict(set)
    for report in reports(archive, feed):
        vehicles_by_key[report[by]].add(report["vehicle"])
    return vehicles_by_key


def read_listed_dates(archive: Path, *feeds: str) -> dict[tuple[str, date], list[dict]]:
    """Return the valid `run_dates` rows in `run_id` order, grouped by feed and date."""
    rows = sorted(read_table(archive, "run_dates"), key=lambda row: row["run_id"])
    parsed = (row | {"day": parse_strict_date(row["new_date"])} for row in rows)
    return group_rows(
        (row for row in parsed if row["day"] and row["feed"] in feeds), "feed", "day"
    )


def replace_ids(
    line: str, id_map: Mapping[str, str], width: int | None
) -> tuple[list[str], str]:
    """Replace ids using leftmost-longest matching; return the matched ids and the new line."""
    longest_first = sorted(id_map, key=len, reverse=True)
    matched_ids, new_line, offset = [], line[:23], 23
    while offset < len(line):
        old_id = next(
            (old_id for old_id in longest_first if line.startswith(old_id, offset)),
            None,
        )
        if old_id:
            matched_ids.append(old_id)
        new_line += id_map[old_id][:width] if old_id else line[offset]
        offset += len(old_id) if old_id else 1
    return matched_ids, new_line


def as_mapping(pairs) -> dict:
    """Convert pairs to a dictionary, asserting that no key has conflicting values."""
    distinct_pairs = set(pairs)
    mapping = dict(distinct_pairs)
    assert len(mapping) == len(distinct_pairs), "an id has two images"
    return mapping


def assert_derangement(mapping: Mapping, ids: set) -> None:
    """Assert that `mapping` permutes `ids`, with no fixed points unless there is only one id."""
    assert set(mapping) == set(mapping.values()) == ids
    assert len(ids) == 1 or all(old_id != new_id for old_id, new_id in mapping.items())
