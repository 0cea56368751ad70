"""Quarantine and report invalid input records."""

import logging
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetfeed.errors import BadLinesError
from fleetfeed.feeds import Feed
from fleetfeed.operators import parsing
from fleetfeed.operators.census import FeedProfile
from fleetfeed.operators.rows import union_all
from fleetfeed.sinks.tables import StoredTable

BadLinePolicy = Literal["quarantine", "fail"]

log = logging.getLogger(__name__)


def quarantine_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of bad lines quarantined by jobs writing to `output`."""
    return StoredTable(spark, f"{output}/quarantine", ["feed", "src_file"])


def quarantine_bad_lines(lines_by_feed: Mapping[Feed, DataFrame], output: str) -> None:
    """Quarantine bad lines, replacing existing entries for the same source files."""
    bad_lines = union_all(
        parsing.bad_lines(df, feed) for feed, df in lines_by_feed.items()
    )
    files = union_all(
        df.select(F.lit(feed.name).alias("feed"), "src_file")
        for feed, df in lines_by_feed.items()
    )
    quarantine_table(bad_lines.sparkSession, output).reload(bad_lines, files)


def handle_bad_lines(
    censuses: Sequence[FeedProfile], output: str, on_bad: BadLinePolicy
) -> None:
    """Quarantine the bad lines found during profiling, or fail on the first, per `on_bad`."""
    bad_lines = union_all(profile.bad_lines for profile in censuses)
    if on_bad == "quarantine":
        files = union_all(profile.files for profile in censuses)
        quarantine_table(bad_lines.sparkSession, output).reload(bad_lines, files)
    elif on_bad != "fail":
        raise ValueError(f"on_bad must be 'quarantine' or 'fail', not {on_bad!r}")
    elif line := bad_lines.orderBy("feed", "line_id").first():
        raise BadLinesError(
            f"{line.src_file}, line id {line.line_id} is bad ({line.reason}): {line.raw_line!r}"
        )


def report_rejected_rows(validated_df: DataFrame, output: str, list_name: str) -> None:
    """Save control list rows with a non-null `problem`, skipping the write if unchanged."""
    table = StoredTable(validated_df.sparkSession, f"{output}/rejected_{list_name}")
    rejected_df = validated_df.filter("problem IS NOT NULL")
    if table.exists:
        existing_df = table.read()
        if (
            existing_df.exceptAll(rejected_df)
            .union(rejected_df.exceptAll(existing_df))
            .isEmpty()
        ):
            return
    observation = Observation()
    table.replace(rejected_df.observe(observation, F.count("*").alias("n_rows")))
    if n_rows := observation.get["n_rows"]:
        log.warning(
            "%d rows of %s are not valid; see %s", n_rows, list_name, table.folder
        )
