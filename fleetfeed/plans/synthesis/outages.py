"""Fill outages within recorded days with synthetic lines."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import ALL_FEEDS, Feed
from fleetfeed.functions import times
from fleetfeed.operators import calendar, volumes
from fleetfeed.operators.calendar import DayPlan
from fleetfeed.operators.census import profile_feed
from fleetfeed.operators.draws import DEFAULT_SEED
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.operators.rewrite import IdRemapRule, rewrite_lines
from fleetfeed.operators.rows import union_all
from fleetfeed.operators.volumes import QUARTER_HOUR_SECONDS, SHORTFALL_FACTOR
from fleetfeed.session import materialize, resolve_output_folder, run_concurrently
from fleetfeed.sinks.tables import StoredTable
from fleetfeed.sources.archive import Archive


def outage_fill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    shortfall: int = SHORTFALL_FACTOR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a synthetic patch for each outage in `feed_outages` to the `<output>/patches` table.

    A patch is rewritten from the same time window of another day. Among templates with reports in
    that window, the one whose report count is closest to the number missing is used, with ties
    broken by earliest date. Recorded lines are not modified. Returns every outage with a summary of
    its patch; an outage with no eligible template has a null `template_file` and is not `synthetic`.
    """
    archive = Archive(spark, source)
    outages = materialize(_outages_with_templates(archive, shortfall))
    patchable = outages.filter("src_file IS NOT NULL")
    days = calendar.collect_day_plans(patchable.select(*DayPlan._fields).distinct())
    start_slot, end_slot = (
        times.epoch_period_index(F.col(t), QUARTER_HOUR_SECONDS)
        for t in ("start_time", "end_time")
    )
    slot_index = F.explode(F.sequence(start_slot, end_slot - 1)).alias("quarter")
    patch_slots = LookupTable.of(
        patchable.select("feed", "src_file", slot_index, "start_time")
    )

    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/patches", ["feed"]
    )
    steps = (
        partial(_build_patch_lines, archive, feed, days, patch_slots, seed)
        for feed in ALL_FEEDS
    )
    table.replace(union_all(run_concurrently(spark, *steps)))

    output_counts = (
        table.read().groupBy("feed", "start_time").agg(*volumes.line_count_aggs())
    )
    return outages.join(output_counts, ["feed", "start_time"], "left").selectExpr(
        "feed",
        "start_time",
        "end_time",
        "src_file AS template_file",
        "coalesce(n_reports, 0) AS n_reports",
        "src_file IS NOT NULL AS synthetic",
    )


def _outages_with_templates(archive: Archive, shortfall: int) -> DataFrame:
    """Return each outage's `start_time` and `end_time` with the `DayPlan` fields for its patch."""
    reports = archive.dated_reports(keep_all_lines=True)
    slot_counts = materialize(
        volumes.count_reports_per_slot(reports, QUARTER_HOUR_SECONDS)
    )
    candidates = slot_counts.join(
        archive.templates(), "src_file", "left_semi"
    ).selectExpr(
        "feed",
        "slot",
        "struct(file_day, src_file) AS template",
        "n_reports AS n_offered",
    )
    count_error = F.expr("abs(sum(usual_reports - n_reports - n_offered)) AS misfit")
    is_eligible = F.expr(
        "sum(n_offered) > 0 AND template.file_day != file_day AS is_of_use"
    )
    return (
        volumes.find_low_volume_slots(slot_counts, shortfall)
        .join(candidates, ["feed", "slot"], "left")
        .groupBy("feed", "file_day", "outage", "template")
        .agg(*volumes.slot_range_aggs(), count_error, is_eligible)
        .groupBy(
            "feed", "start_time", "end_time", F.col("file_day").alias("target_date")
        )
        .agg(
            F.expr(
                "min(if(is_of_use, struct(misfit, template), NULL)).template AS template"
            )
        )
        .selectExpr(
            "* EXCEPT (template)", "date_sub(target_date, 1) AS prev_date", "template.*"
        )
    )


def _build_patch_lines(
    archive: Archive,
    feed: Feed,
    days: Sequence[DayPlan],
    wanted: LookupTable,
    seed: int,
) -> DataFrame:
    """Rewrite the feed's `days`, keeping lines in the 15-minute slots `wanted` lists per template.

    Reports dated outside the template's own day are excluded.
    """
    days = [day for day in days if day.feed == feed.name]
    profile = profile_feed(archive.lines(feed, [day.src_file for day in days]), feed)
    rewritten = (
        rewrite_lines(profile, days, IdRemapRule(seed))
        .filter("startswith(time, string(file_day))")
        .withColumn(
            "quarter",
            times.epoch_period_index(
                times.parse_utc_timestamp(F.col("new_time")), QUARTER_HOUR_SECONDS
            ),
        )
    )
    return wanted.attach(
        rewritten, ["feed", "src_file", "quarter"], "inner"
    ).selectExpr(
        "feed",
        "start_time",
        "line_id",
        "src_file AS template_file",
        "out_line AS line",
        "true AS synthetic",
    )
