"""Report volume per time slot of a daily file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfeed.feeds import FRAMED
from fleetfeed.functions import frames, times

QUARTER_HOUR_SECONDS = 900

# A slot is low-volume if its median count across days exceeds its own count times this factor.
SHORTFALL_FACTOR = 5


def is_on_file_day() -> Column:
    """Check whether a `parsing.reports` row is a report whose event date matches `file_day`."""
    return F.col("vehicle").isNotNull() & (
        times.date_of(F.col("event_time")) == F.col("file_day")
    )


def count_reports_per_slot(reports: DataFrame, slot_seconds: int) -> DataFrame:
    """Count reports per dated file and time slot of `slot_seconds`, including empty slots."""
    slot = F.when(
        is_on_file_day(), times.slot_of_day(F.col("event_time"), slot_seconds)
    ).otherwise(-1)
    file_key = ["feed", "src_file", "file_day"]
    last_slot = times.SECONDS_PER_DAY // slot_seconds - 1
    return (
        reports.groupBy(*file_key, slot.alias("slot"))
        .count()
        .groupBy(*file_key)
        .agg(F.expr("map_from_entries(collect_list(struct(slot, count))) AS counts"))
        .selectExpr("*", f"explode(sequence(0, {last_slot})) AS slot")
        .selectExpr(*file_key, "slot", "coalesce(counts[slot], 0) AS n_reports")
    )


def find_low_volume_slots(slot_counts: DataFrame, shortfall_factor: int) -> DataFrame:
    """Filter the output of `count_reports_per_slot` to low-volume slots.

    Adds `usual_reports`, the slot's median count, and `outage`, a group id shared by consecutive
    low-volume slots within a day.
    """
    day_window = "PARTITION BY feed, file_day ORDER BY slot"
    return (
        slot_counts.selectExpr(
            "*", "median(n_reports) OVER (PARTITION BY feed, slot) AS usual_reports"
        )
        .filter(F.col("n_reports") * shortfall_factor < F.col("usual_reports"))
        .selectExpr("*", f"slot - row_number() OVER ({day_window}) AS outage")
    )


def slot_range_aggs() -> list[Column]:
    """Return `start_time` and `end_time` aggregates for 15-minute slots grouped by `file_day`."""
    day = F.col("file_day")
    return [
        times.timestamp_from_day_offset(
            day, F.min("slot") * QUARTER_HOUR_SECONDS
        ).alias("start_time"),
        times.timestamp_from_day_offset(
            day, (F.max("slot") + 1) * QUARTER_HOUR_SECONDS
        ).alias("end_time"),
    ]


def line_count_aggs() -> list[Column]:
    """Return `n_lines` and `n_reports` aggregates for rows with a `feed` and a valid `line`."""
    reports_per_line = F.when(
        F.col("feed") == FRAMED.name, frames.segment_count(F.col("line"))
    ).otherwise(1)
    return [F.count("*").alias("n_lines"), F.sum(reports_per_line).alias("n_reports")]
