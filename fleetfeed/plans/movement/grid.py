"""Traffic aggregated by hour of day and 0.01-degree grid cell, independent of ids and dates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import JSON_FEEDS, Feed
from fleetfeed.functions import positions, times
from fleetfeed.operators import parsing
from fleetfeed.operators.calendar import broadcast_days, day_pairs
from fleetfeed.operators.rows import union_all
from fleetfeed.session import materialize
from fleetfeed.sources.archive import Archive

_BIN_KEY = ["hour_of_day", "cell_x", "cell_y"]


def _bin_fixes(read_lines: Callable[[Feed], DataFrame]) -> DataFrame:
    bin_cols = [
        times.slot_of_day(F.col("event_time"), times.SECONDS_PER_HOUR).alias(
            "hour_of_day"
        ),
        positions.grid_cell(F.col("lon")).alias("cell_x"),
        positions.grid_cell(F.col("lat")).alias("cell_y"),
    ]
    return union_all(
        parsing.parse_fixes(read_lines(feed), feed).select(
            F.lit(feed.name).alias("feed"),
            "src_file",
            "file_day",
            F.col(feed.vehicle).alias("vehicle"),
            "speed",
            *bin_cols,
        )
        for feed in JSON_FEEDS
    )


def position_grid(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each file's traffic by hour and grid cell. A rewrite must preserve these values.

    `cell_x` and `cell_y` are longitude and latitude in hundredths of a degree, rounded down.
    `mean_speed` excludes invalid speeds.
    """
    return (
        _bin_fixes(Archive(spark, source).lines)
        .groupBy("feed", "src_file", *_BIN_KEY)
        .agg(
            F.count("*").alias("n_fixes"),
            F.count_distinct("vehicle").alias("n_vehicles"),
            F.avg(positions.parse_decimal(F.col("speed"))).alias("mean_speed"),
        )
    )


def day_pattern_distance(spark: SparkSession, source: str) -> DataFrame:
    """Compare the traffic of each pair of days in a feed to check if they are interchangeable.

    `distance` is the total variation distance, or the fraction of fixes that would have to change
    hour or cell for the distributions to match: 0 if identical, 1 if they have no bin in common.
    """
    bin_counts = materialize(
        _bin_fixes(Archive(spark, source).dated_lines)
        .groupBy("feed", "file_day", *_BIN_KEY)
        .agg(F.count("*").alias("n"))
    )
    daily_totals = bin_counts.groupBy("feed", "file_day").agg(F.sum("n").alias("total"))
    pair_cols = ["feed", "a.file_day AS day_a", "b.file_day AS day_b"]

    # The distance is 1 minus the sum of the per-bin minimum shares, so only shared bins are needed.
    # Summing integer counts keeps the result independent of the aggregation order.
    bin_shares = bin_counts.join(
        broadcast_days(daily_totals), ["feed", "file_day"]
    ).withColumn("share", F.expr("n / total"))
    overlaps = (
        day_pairs(bin_shares, ["feed", *_BIN_KEY], ["n", "share"])
        .selectExpr(*pair_cols, "a", "b")
        .groupBy("feed", "day_a", "day_b")
        .agg(
            F.expr("sum(if(a.share <= b.share, a.n, 0)) AS common_a"),
            F.expr("sum(if(a.share <= b.share, 0, b.n)) AS common_b"),
            F.count("*").alias("n_shared_bins"),
        )
    )
    return (
        day_pairs(daily_totals, ["feed"], ["total"])
        .selectExpr(*pair_cols, "a.total AS total_a", "b.total AS total_b")
        .join(overlaps, ["feed", "day_a", "day_b"], "left")
        .fillna(0)
        .selectExpr(
            "feed",
            "day_a",
            "day_b",
            "greatest(1 - common_a / total_a - common_b / total_b, 0) AS distance",
            "n_shared_bins",
        )
    )
