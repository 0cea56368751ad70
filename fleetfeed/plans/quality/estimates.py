"""Low-cost approximate aggregations using sketches whose size is independent of fleet size."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.functions import times
from fleetfeed.operators.calendar import day_pairs
from fleetfeed.session import materialize, resolve_output_folder
from fleetfeed.sinks.tables import StoredTable
from fleetfeed.sources.archive import Archive

# Distinct-vehicle sketches have 2 ** SKETCH_BITS buckets, for a standard error below 1%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A feed's per-partition sketches are merged in two stages: into this many groups, then into one.
MERGE_GROUPS = 64


def _vehicle_hash() -> Column:
    """Hash the vehicle id, since sketches skip the empty string even though it is a valid id."""
    return F.xxhash64("vehicle")


def _fleet_rollup_aggs() -> list[Column]:
    return [
        F.sum("n_reports").alias("n_reports"),
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles_estimate"),
    ]


def approx_fleet_size(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate each feed's distinct vehicles per day, per week and overall, to size id mappings.

    The daily sketches are saved to `<output>/daily_fleets` for use by `fleet_size_between`.

    Returns a row per feed and `period`: `day`, `week` (from Monday) or `all`. `n_reports` is exact.
    """
    table = StoredTable(spark, f"{resolve_output_folder(spark, output)}/daily_fleets")
    table.replace(
        Archive(spark, source)
        .dated_reports()
        .groupBy("feed", "file_day")
        .agg(
            F.count("*").alias("n_reports"),
            F.hll_sketch_agg(_vehicle_hash(), SKETCH_BITS).alias("vehicles"),
        )
    )
    periods_sql = """stack(3,
        'day', file_day,
        'week', date_sub(file_day, weekday(file_day)),
        'all', date(NULL)
    ) AS (period, start)"""
    return (
        table.read()
        .selectExpr("*", periods_sql)
        .groupBy("feed", "period", "start")
        .agg(
            F.coalesce("start", F.min("file_day")).alias("period_start"),
            *_fleet_rollup_aggs(),
        )
        .drop("start")
    )


def fleet_size_between(
    spark: SparkSession, source: str, *, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct vehicles in a date range. `source` is the output of `approx_fleet_size`."""
    daily_sketches = StoredTable(spark, f"{source}/daily_fleets").read()
    sketches_in_range = daily_sketches.filter(
        F.col("file_day").between(first_day, last_day)
    )
    return sketches_in_range.groupBy("feed").agg(*_fleet_rollup_aggs())


def approx_fleet_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the Jaccard similarity of the vehicle sets for each pair of days in a feed.

    Days with high overlap can use the same id mapping.
    """
    daily_sketches = materialize(
        Archive(spark, source)
        .dated_reports()
        .groupBy("feed", "file_day")
        .agg(F.theta_sketch_agg(_vehicle_hash(), SKETCH_BITS).alias("fleet"))
    )
    pairs = day_pairs(daily_sketches, ["feed"]).selectExpr(
        "feed", "a.file_day AS day_a", "b.file_day AS day_b"
    )
    for side in "ab":
        pairs = pairs.join(
            daily_sketches.toDF("feed", f"day_{side}", side), ["feed", f"day_{side}"]
        )
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    return pairs.select(
        "feed",
        "day_a",
        "day_b",
        F.date_diff("day_b", "day_a").alias("days_apart"),
        F.least(intersection_size / union_size, F.lit(1.0)).alias("overlap_estimate"),
    )


def approx_heavy_senders(
    spark: SparkSession, source: str, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters, such as factory-default ids, with at least `share` of a feed's reports.

    Vehicles below `share / 2` are never returned. The count error is less than `share / 8` of the
    feed's reports.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must lie between 0.0001 and 1")
    n_tracked = math.ceil(30 / share)
    n_candidates = math.ceil(2 / share)
    return (
        Archive(spark, source)
        .reports()
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("feed", "merge_group")
        .agg(
            F.count("*").alias("n_reports"),
            F.expr(f"approx_top_k_accumulate(vehicle, {n_tracked}) AS sketch"),
        )
        .groupBy("feed")
        .agg(
            F.sum("n_reports").alias("feed_reports"),
            F.expr(f"approx_top_k_combine(sketch, {n_tracked}) AS sketch"),
        )
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {n_candidates}))")
        .filter(F.col("count") >= F.col("feed_reports") * (0.75 * share))
        .selectExpr(
            "feed", "item AS vehicle", "feed_reports", "count AS reports_estimate"
        )
    )


def approx_report_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Estimate per-file quantiles of the gap, in seconds, between a vehicle's consecutive reports.

    This measures the density of a template's trajectories. Duplicate timestamps produce no gap.
    `n_gaps` is exact, and `p50`, `p90` and `p99` have a rank error of at most 0.05% of `n_gaps`.
    """
    vehicle_key = ["feed", "src_file", "vehicle"]
    hour = times.epoch_period_index(F.col("event_time"), times.SECONDS_PER_HOUR).alias(
        "hour"
    )

    # Collecting distinct timestamps per hour bounds the array size regardless of report volume.
    hourly_timestamps = (
        Archive(spark, source)
        .reports()
        .groupBy(*vehicle_key, hour)
        .agg(F.sort_array(F.collect_set(F.unix_millis("event_time"))).alias("times"))
    )
    within_hour_gaps = hourly_timestamps.selectExpr(
        *vehicle_key,
        "explode(transform(times, (time, place) -> time - get(times, place - 1))) AS gap",
    )
    window_sql = f"PARTITION BY {', '.join(vehicle_key)} ORDER BY hour"
    cross_hour_gaps = hourly_timestamps.selectExpr(
        *vehicle_key,
        "hour",
        "array_min(times) AS first_time",
        "array_max(times) AS last_time",
    ).selectExpr(
        *vehicle_key, f"first_time - lag(last_time) OVER ({window_sql}) AS gap"
    )

    quantiles = F.percentile_approx(
        F.col("gap") / 1000, [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        within_hour_gaps.unionByName(cross_hour_gaps)
        .filter("gap IS NOT NULL")
        .groupBy("feed", "src_file")
        .agg(F.count("*").alias("n_gaps"), quantiles.alias("q"))
        .selectExpr(
            "feed", "src_file", "n_gaps", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )
