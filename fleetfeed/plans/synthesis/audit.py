"""Validate backfill output before it is passed downstream."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import ALL_FEEDS, Feed
from fleetfeed.functions import times
from fleetfeed.operators import calendar, parsing
from fleetfeed.operators.calendar import DAY_SCHEMA, DayPlan
from fleetfeed.operators.draws import DEFAULT_SEED
from fleetfeed.operators.ordering import ordered_digests
from fleetfeed.operators.rewrite import unchanged_payload
from fleetfeed.operators.rows import local_table, union_all
from fleetfeed.plans.synthesis.backfill import Backfill
from fleetfeed.session import run_concurrently


def backfill_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_dates: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Read back the days in `run_dates` and reconcile them against their templates.

    Incomplete days are generated first. A day is `intact` if it passes three checks:

    1. Every line is valid and has the expected date.
    2. Its lines match, in order, those regenerated from its template and the seed in its marker
       file. This verifies the exact content and the id mapping.
    3. Its re-parsed reports match the template's except for ids and dates. This verifies the
       rewrite logic itself.

    `n_merged` is the number of vehicles lost to truncated ids or to plates shared by multiple
    identities.
    """
    run = Backfill(spark, source, output, seed)
    planned = run.with_drawn_template(
        run.listed_targets(ALL_FEEDS, run_dates), ALL_FEEDS
    )
    days = run.make(calendar.collect_day_plans(planned))
    days_by_feed = {
        feed: [day for day in days if day.feed == feed.name] for feed in ALL_FEEDS
    }
    steps = (
        partial(_audit, run, feed, feed_days)
        for feed, feed_days in days_by_feed.items()
    )
    return union_all(run_concurrently(spark, *steps))


def _audit(run: Backfill, feed: Feed, days: Sequence[DayPlan]) -> DataFrame:
    plan = local_table(run.spark, days, DAY_SCHEMA).selectExpr(
        "target_date",
        "prev_date",
        "src_file AS template_file",
        "string(target_date) AS src_file",
    )

    # Parse each output day as a source file, using its date as the file name.
    lines = run.folders.read(days).selectExpr(
        "NULL AS line_id", "string(target_date) AS src_file", "raw_line"
    )
    has_wrong_date = ~times.date_of(F.col("event_time")).isin(
        F.col("target_date"), F.col("prev_date")
    )
    output_reports = parsing.explode_reports(lines, feed).join(
        calendar.broadcast_days(plan), "src_file"
    )
    template_reports = parsing.explode_reports(
        run.archive.lines(feed, [day.src_file for day in days]), feed
    )

    actual = _summarize_traffic(
        output_reports.withColumn("is_faulty", ~F.col("is_good") | has_wrong_date), feed
    )
    expected = _summarize_traffic(
        template_reports.withColumn("is_faulty", F.lit(False)), feed
    ).select(F.col("src_file").alias("template_file"), F.struct("*").alias("template"))
    return (
        plan.join(actual, "src_file", "left")
        .fillna(0)
        .join(expected, "template_file", "left")
        .join(_compute_content_digests(run, feed, days), "target_date", "left")
        .selectExpr(
            f"'{feed.name}' AS feed",
            "target_date",
            "template_file",
            "n_reports",
            "n_vehicles",
            "template.n_vehicles - n_vehicles AS n_merged",
            "n_faulty",
            "n_faulty = 0 AND written <=> remade AND digest <=> template.digest AS intact",
        )
    )


def _compute_content_digests(
    run: Backfill, feed: Feed, days: Sequence[DayPlan]
) -> DataFrame:
    """Return per-date digests of the full stored (`written`) and regenerated (`remade`) lines."""
    days_by_seed = defaultdict(list, {run.seed: []})
    for day in days:
        days_by_seed[run.folders.origin(day).get("seed", run.seed)].append(day)
    regenerated = union_all(
        lines.select("target_date", "line_id", "out_line")
        for seed, seed_days in days_by_seed.items()
        for _, lines in run.with_seed(seed).rewrites(feed, seed_days)
    )
    expected, actual = run_concurrently(
        run.spark,
        lambda: ordered_digests(regenerated, ["target_date"], "line_id", "out_line"),
        lambda: ordered_digests(
            run.folders.read(days), ["target_date"], "place", "raw_line"
        ),
    )
    written_digests = actual.toDF("target_date", "written")
    return expected.toDF("target_date", "remade").join(
        written_digests, "target_date", "full"
    )


def _summarize_traffic(reports: DataFrame, feed: Feed) -> DataFrame:
    """Return per-file counts and an order-independent `digest` of each file's reports."""
    vehicle = F.when(F.col("is_good"), F.col(feed.vehicle))
    digest = F.when(vehicle.isNotNull(), F.xxhash64(unchanged_payload(feed))).otherwise(
        0
    )
    return reports.groupBy("src_file").agg(
        F.count(vehicle).alias("n_reports"),
        F.count_distinct(vehicle).alias("n_vehicles"),
        F.count_if("is_faulty").alias("n_faulty"),
        F.sum(digest.cast("decimal(28, 0)")).alias("digest"),
    )
