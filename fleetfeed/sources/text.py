"""Read raw feed files as numbered lines.

A `line_id` packs the file number into the high bits and the line number into the low
`LINE_NO_BITS` bits.
"""

import re
import zlib
from collections.abc import Iterable, Mapping
from contextlib import suppress
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfeed.feeds import Feed
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.operators.rows import local_table
from fleetfeed.session import materialize

LINE_NO_BITS = 40

# Daily files are numbered below _DAY_NUMBERS, and numbered extracts use an equally sized range
# above it. All other files get negative numbers.
_DAY_NUMBERS = 1 << 22
_OTHER_NUMBERS = 1 << 23

_DIRECTIVES = {"yyyy": "%Y", "yy": "%y", "MM": "%m", "dd": "%d"}


def parse_file_number(name: str, feed: Feed) -> int | None:
    """Return the unique number of a daily file or an extract such as `351.log`, otherwise None."""
    if extract_match := re.fullmatch(r"(0|[1-9][0-9]*)\.log", name):
        return (
            _DAY_NUMBERS + int(extract_match[1])
            if int(extract_match[1]) < _DAY_NUMBERS
            else None
        )
    date_pattern = re.sub("[yMd]", "[0-9]", feed.file_date_format)
    if date_match := re.fullmatch(
        f"{re.escape(feed.file_prefix)}({date_pattern})(.*)", name
    ):
        date_format = re.sub(
            "y+|MM|dd", lambda match: _DIRECTIVES[match[0]], feed.file_date_format
        )
        with suppress(ValueError):
            if date_match[2] == feed.file_suffix:
                return datetime.strptime(date_match[1], date_format).toordinal()
    return None


def assign_file_numbers(
    names: Iterable[str], feed: Feed, existing: Mapping[str, int]
) -> dict[str, int]:
    """Assign a unique number to each file name, preserving the `existing` assignments.

    If `parse_file_number` gives no free number, probe linearly starting from the name's hash.
    """
    file_numbers = dict(existing)
    used_numbers = set(existing.values())
    for name in sorted(set(names) - set(existing)):
        number = parse_file_number(name, feed)
        probe = zlib.crc32(name.encode())
        while number is None or number in used_numbers:
            number = -1 - probe % _OTHER_NUMBERS
            probe = probe + 1
        file_numbers[name] = number
        used_numbers.add(number)
    return file_numbers


def read_text_lines(
    spark: SparkSession, root: str, feed: Feed, file_numbers: Mapping[str, int]
) -> DataFrame:
    """Read files in `<root>/<feed>/` into rows of `line_id`, `src_file` and `raw_line`.

    `file_numbers` maps the names of the files to read to their numbers. Each is a plain or
    compressed text file, or a directory of such part files, ordered by part number. Invalid UTF-8
    bytes become replacement characters.
    """
    paths = (f"{root}/{feed.name}/{name}" for name in file_numbers)
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    relative_path = F.substring_index("_metadata.file_path", f"/{feed.name}/", -1)
    encoded_name = F.replace(
        F.substring_index(relative_path, "/", 1), F.lit("+"), F.lit("%2B")
    )
    files = local_table(spark, file_numbers.items(), "name string, number bigint")
    lines = with_line_numbers(
        spark.read.text(escaped_paths), F.url_decode(encoded_name), files
    )
    return lines.selectExpr(
        f"shiftleft(number, {LINE_NO_BITS}) + line_no AS line_id",
        "name AS src_file",
        "raw_line",
    )


def scan_order_key() -> Column:
    """Return a sort key for the rows of a text scan, valid however Spark splits the files.

    Shorter file names sort first, so that part 99999 precedes part 100000.
    """
    file_name = F.col("_metadata.file_name")
    split = F.struct(
        F.length(file_name).alias("n"), file_name, "_metadata.file_block_start"
    )
    return F.struct(
        split.alias("split"), F.monotonically_increasing_id().alias("place")
    )


def with_line_numbers(
    text_df: DataFrame, file_name: Column, files: DataFrame
) -> DataFrame:
    """Return each `raw_line` with its 1-based `line_no`, joined to `files` on the file name.

    The lines are never sorted. The scan is materialized because jobs make several passes over
    their input and need the same line numbers on every pass.
    """
    line = F.make_valid_utf8("value").alias("raw_line")
    lines = materialize(
        text_df.select(file_name.alias("name"), scan_order_key().alias("at"), line)
    )
    lines = lines.select("name", "at.*", "raw_line")
    running_count = F.sum("n_lines").over(Window.partitionBy("name").orderBy("split"))
    offsets = (
        lines.groupBy("name", "split")
        .agg(F.count("*").alias("n_lines"), F.max("place").alias("last_place"))
        .select("name", "split", (running_count - F.col("last_place")).alias("shift"))
        .join(files, "name")
    )
    joined = LookupTable.of(offsets).attach(lines, ["name", "split"], spread_by="place")
    return joined.selectExpr(
        "* EXCEPT (split, place, shift)", "place + shift AS line_no"
    )
