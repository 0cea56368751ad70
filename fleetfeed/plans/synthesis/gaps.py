"""Fill missing dates in an archive with synthetic days."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import ALL_FEEDS, Feed
from fleetfeed.operators import calendar, parsing
from fleetfeed.operators.calendar import DayPlan
from fleetfeed.operators.census import profile_feed
from fleetfeed.operators.draws import DEFAULT_SEED
from fleetfeed.operators.rewrite import IdRemapRule, rewrite_lines
from fleetfeed.operators.rows import union_all
from fleetfeed.operators.volumes import line_count_aggs
from fleetfeed.session import materialize, resolve_output_folder, run_concurrently
from fleetfeed.sinks.tables import StoredTable
from fleetfeed.sources.archive import Archive

_DAY_KEY = ["feed", "archive_day"]


def archive_gap_fill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write each feed as a continuous daily series, filling gaps from the nearest template.

    The `<output>/lines` table flags every generated line as synthetic and records its template. On
    reruns, recorded data overwrites synthetic data but never the reverse, even if the recorded
    file has been removed from the archive. Returns a per-day summary of the table.
    """
    archive = Archive(spark, source)
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/lines", [*_DAY_KEY, "synthetic"]
    )
    date_spine = materialize(_build_date_spine(archive))
    existing_recorded_days = {
        (partition["feed"], partition["archive_day"])
        for partition in table.partitions
        if partition["synthetic"] == "false"
    }
    gaps = [
        day
        for day in calendar.collect_day_plans(
            date_spine.filter("recorded_file IS NULL")
        )
        if (day.feed, str(day.target_date)) not in existing_recorded_days
    ]

    is_filled = F.concat_ws(" ", "feed", "target_date").isin(
        [f"{day.feed} {day.target_date}" for day in gaps]
    )
    days = date_spine.select(
        "feed",
        F.col("target_date").alias("archive_day"),
        is_filled.alias("filled"),
        F.when(is_filled, F.col("src_file"))
        .otherwise(F.col("recorded_file"))
        .alias("used_file"),
    )
    steps = (partial(_fill_gaps, archive, feed, gaps, seed) for feed in ALL_FEEDS)
    days_to_reload = days.filter("used_file IS NOT NULL").select(*_DAY_KEY)
    table.reload(union_all(run_concurrently(spark, *steps)), days_to_reload)

    output_counts = table.read().groupBy(*_DAY_KEY, "src_file").agg(*line_count_aggs())
    return days.join(output_counts, _DAY_KEY, "left").selectExpr(
        *_DAY_KEY,
        "filled",
        "coalesce(used_file, src_file) AS src_file",
        "coalesce(n_lines, 0) AS n_lines",
        "coalesce(n_reports, 0) AS n_reports",
    )


def _build_date_spine(archive: Archive) -> DataFrame:
    """Return all dates from each feed's first to last file, with `recorded_file` and a template."""
    files = archive.dated_files()
    targets = (
        files.groupBy("feed")
        .agg(F.min("file_day").alias("first_day"), F.max("file_day").alias("last_day"))
        .select(
            "feed", calendar.date_series("first_day", "last_day").alias("target_date")
        )
        .withColumn("prev_date", F.date_sub("target_date", 1))
    )
    recorded_files = files.selectExpr(
        "feed", "file_day AS target_date", "src_file AS recorded_file"
    )
    date_spine = targets.join(recorded_files, ["feed", "target_date"], "left")
    return calendar.with_nearest_template(date_spine, archive.templates())


def _fill_gaps(
    archive: Archive, feed: Feed, gaps: list[DayPlan], seed: int
) -> DataFrame:
    """Union the feed's valid recorded lines with synthetic lines generated for its `gaps`."""
    lines = parsing.filter_good_lines(archive.dated_lines(feed), feed).selectExpr(
        "file_day AS archive_day",
        "line_id",
        "src_file",
        "false AS synthetic",
        "string(NULL) AS template_file",
        "raw_line AS line",
    )
    if days := [day for day in gaps if day.feed == feed.name]:
        profile = profile_feed(
            archive.lines(feed, [day.src_file for day in days]), feed
        )
        synthetic_lines = rewrite_lines(profile, days, IdRemapRule(seed)).selectExpr(
            "target_date AS archive_day",
            "line_id",
            "src_file",
            "true AS synthetic",
            "src_file AS template_file",
            "out_line AS line",
        )
        lines = lines.unionByName(synthetic_lines)
    return lines.withColumn("feed", F.lit(feed.name))
