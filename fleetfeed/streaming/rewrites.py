"""Streaming jobs that rewrite incoming lines to feed a test system.

Permuting ids would require the full set up front, so new ids come from the `id_maps` lookup
table, which is read at job startup.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import FRAMED, TAXI
from fleetfeed.functions import frames, json_lines, times
from fleetfeed.operators import id_lists, parsing
from fleetfeed.operators.rewrite import identity_replacements
from fleetfeed.plans.synthesis.days import DEFAULT_NEW_DATE
from fleetfeed.streaming.runner import AVAILABLE_NOW, Pace, StreamJob


def stream_taxi_rewrite(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    shift_days: int = 184,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Remap the ids of incoming taxi records and shift their timestamps by `shift_days`.

    Results are appended to `<output>/taxi_rewrites`, partitioned by date. Invalid lines and lines
    from undated files go to `<output>/taxi_quarantine`.
    """
    job = StreamJob(spark, source, output, pace)
    lines = parsing.with_file_day(job.lines(TAXI), TAXI)
    records = parsing.filter_good_lines(lines, TAXI).filter("file_day IS NOT NULL")
    snapshot = parsing.filter_good_lines(job.archive.dated_lines(TAXI), TAXI)
    target_date = F.date_add("file_day", shift_days)
    new_time = times.remap_timestamp_date(
        F.col("time"), F.col("file_day"), target_date, F.date_sub(target_date, 1)
    )
    replacements = identity_replacements(TAXI, {"id": F.col("new_id")}) | {
        "time": F.col("new_time")
    }
    rewritten = (
        id_lists.with_mapped_id(
            records, TAXI, job.archive.read_list("id_maps"), snapshot
        )
        .withColumn("new_time", new_time)
        .select(
            "line_id",
            target_date.alias("target_date"),
            "new_id",
            "new_time",
            json_lines.replace_field_values(F.col("record"), TAXI, replacements).alias(
                "out_line"
            ),
            F.lit(True).alias("synthetic"),
        )
    )
    job.append(rewritten, "taxi_rewrites", ["synthetic", "target_date"])
    job.append(parsing.bad_lines(lines, TAXI, undated_too=True), "taxi_quarantine")
    job.run()
    return job.appended(rewritten, "taxi_rewrites")


def stream_framed_rebuild(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    new_date: date = DEFAULT_NEW_DATE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Rebuild each incoming segment with its mapped id and its header date set to `new_date`.

    Results are appended to `<output>/framed_rebuilds` and invalid lines to
    `<output>/framed_quarantine`.
    """
    job = StreamJob(spark, source, output, pace)
    lines = job.lines(FRAMED)
    segments = parsing.explode_segments(lines)
    snapshot = parsing.explode_segments(job.archive.lines(FRAMED))
    mapped = id_lists.with_mapped_id(
        segments, FRAMED, job.archive.read_list("id_maps"), snapshot
    )
    rebuilt = mapped.select(
        "line_id",
        "segment_no",
        times.replace_date_prefix(F.col("header"), F.lit(new_date)).alias("new_header"),
        "new_id",
        frames.rebuild_segment(F.col("fields"), F.col("new_id")).alias("new_segment"),
        F.lit(True).alias("synthetic"),
    )
    job.append(rebuilt, "framed_rebuilds")
    job.append(parsing.bad_lines(lines, FRAMED), "framed_quarantine")
    job.run()
    return job.appended(rebuilt, "framed_rebuilds")
