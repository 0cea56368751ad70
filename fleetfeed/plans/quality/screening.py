"""Checks for data quality issues that synthetic days would inherit from a recorded day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.functions import times
from fleetfeed.operators import volumes
from fleetfeed.operators.volumes import QUARTER_HOUR_SECONDS, SHORTFALL_FACTOR
from fleetfeed.sources.archive import Archive


def template_day_screening(
    spark: SparkSession,
    source: str,
    *,
    least_volume: float = 0.6,
    most_bad_share: float = 0.02
) -> DataFrame:
    """Evaluate each recorded day's volume, hourly coverage and fraction of invalid lines.

    A day is `fit` for use as a template if its report count is at least `least_volume` times the
    feed's daily median and its fraction of invalid lines is at most `most_bad_share`. Reports
    whose event date differs from the file date are excluded.
    """
    on_file_day = volumes.is_on_file_day()
    hour = times.slot_of_day(F.col("event_time"), times.SECONDS_PER_HOUR)
    daily_stats = (
        Archive(spark, source)
        .dated_reports(keep_all_lines=True)
        .withColumns(
            {
                "vehicle": F.when(on_file_day, F.col("vehicle")),
                "hour": F.when(on_file_day, hour),
            }
        )
        .groupBy("feed", "file_day")
        .agg(
            F.count("vehicle").alias("n_reports"),
            F.count_distinct("vehicle").alias("n_vehicles"),
            F.expr("coalesce(bit_count(bit_or(shiftleft(1, hour))), 0) AS n_hours"),
            F.expr("count_if(NOT is_good) / count_if(starts_line) AS bad_share"),
        )
    )
    volume_ratio = F.expr(
        "try_divide(n_reports, median(n_reports) OVER (PARTITION BY feed))"
    )
    is_eligible = (F.col("volume_ratio") >= least_volume) & (
        F.col("bad_share") <= most_bad_share
    )
    return daily_stats.withColumn("volume_ratio", volume_ratio).withColumn(
        "fit", is_eligible.eqNullSafe(True)
    )


def feed_outages(
    spark: SparkSession, source: str, *, shortfall: int = SHORTFALL_FACTOR
) -> DataFrame:
    """Detect periods of abnormally low report volume in each recorded day.

    A 15-minute slot is low-volume if its median count across days is more than `shortfall` times
    its actual count. Consecutive low-volume slots are merged into one outage.

    Returns a row per outage, with its report count and the median-based `usual_reports`.
    """
    reports = Archive(spark, source).dated_reports(keep_all_lines=True)
    return (
        volumes.find_low_volume_slots(
            volumes.count_reports_per_slot(reports, QUARTER_HOUR_SECONDS), shortfall
        )
        .groupBy("feed", "src_file", "file_day", "outage")
        .agg(
            *volumes.slot_range_aggs(),
            F.sum("n_reports").alias("n_reports"),
            F.sum("usual_reports").alias("usual_reports"),
        )
        .select(
            "feed", "start_time", "end_time", "src_file", "n_reports", "usual_reports"
        )
    )
