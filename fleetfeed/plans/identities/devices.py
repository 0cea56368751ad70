"""Audits of the side effects and limitations of remapping device ids in framed logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import FRAMED
from fleetfeed.functions import frames, times
from fleetfeed.operators import parsing
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.operators.occurrences import IdSearch
from fleetfeed.operators.rewrite import ID_WIDTH
from fleetfeed.operators.trajectories import DEVICE_KEY
from fleetfeed.sources.archive import Archive


def _find_remappable_ids(lines: DataFrame, id_width: int) -> DataFrame:
    """Return the device ids that a rewrite remaps in each file, with their `n_segments`."""
    segments = parsing.explode_segments(lines).filter(F.length("device_id") >= id_width)
    return segments.groupBy(*DEVICE_KEY).agg(F.count("*").alias("n_segments"))


def id_cut_collisions(
    spark: SparkSession, source: str, *, id_width: int = ID_WIDTH
) -> DataFrame:
    """Find device ids that collide within a file when a rewrite truncates them to `id_width`.

    Devices assigned these ids are merged in the synthetic day. Returns one row per file and
    `cut_id` shared by two or more `device_ids`.
    """
    return (
        _find_remappable_ids(Archive(spark, source).lines(FRAMED), id_width)
        .groupBy("src_file", F.substring("device_id", 1, id_width).alias("cut_id"))
        .agg(
            F.count("*").alias("n_ids"),
            F.sort_array(F.collect_list("device_id")).alias("device_ids"),
            F.sum("n_segments").alias("n_segments"),
        )
        .filter("n_ids > 1")
    )


def embedded_id_hits(
    spark: SparkSession, source: str, *, id_width: int = ID_WIDTH
) -> DataFrame:
    """Count all occurrences of a file's device ids in its lines, including overlapping matches.

    Matches in excess of `n_segments` would be missed by replacing only the id fields. `n_inside`
    counts matches adjacent to an ASCII letter or digit, which even whole-token replacement misses.
    """
    lines = Archive(spark, source).lines(FRAMED)
    hits = IdSearch(_find_remappable_ids(lines, id_width), scope=["src_file"]).hits(
        lines
    )
    return hits.groupBy(*DEVICE_KEY, "n_segments").agg(
        F.count_distinct("line_id").alias("n_lines"),
        F.count("*").alias("n_hits"),
        F.count_if(F.concat("before", "after").rlike("[A-Za-z0-9]")).alias("n_inside"),
    )


def device_clock_offsets(
    spark: SparkSession, source: str, *, tolerance_seconds: int = 300
) -> DataFrame:
    """Estimate each device's clock offset by comparing its timestamps with line arrival times.

    Segments are buffered before they are sent, so the minimum lag is the best estimate. In a
    rewritten log whose device timestamps were not shifted, all clocks are off by whole days.
    """
    device_time = times.parse_compact_timestamp(F.get("fields", 2))
    min_lag = F.col("least_lag_seconds")
    clock_status = (
        F.when(min_lag.isNull(), "unknown")
        .when(min_lag < -tolerance_seconds, "ahead")
        .when(min_lag > tolerance_seconds, "behind")
        .otherwise("right")
    )
    return (
        parsing.explode_segments(Archive(spark, source).lines(FRAMED))
        .withColumn("lag", F.unix_seconds("event_time") - F.unix_seconds(device_time))
        .groupBy(*DEVICE_KEY)
        .agg(
            F.count("*").alias("n_segments"),
            F.count("lag").alias("n_stamped"),
            F.min("lag").alias("least_lag_seconds"),
            F.max("lag").alias("most_lag_seconds"),
        )
        .withColumn("clock", clock_status)
    )


def address_identity_leak(spark: SparkSession, source: str) -> DataFrame:
    """Flag devices that can be re-identified by sender address, which a rewrite leaves unchanged.

    Simulates a linkage attack: for each device and day, take its most frequent address and predict
    the device that sent the most segments from that address across all other days. The device is
    `exposed` if the prediction is correct.
    """
    daily_counts = LookupTable.of(
        parsing.explode_segments(Archive(spark, source).dated_lines(FRAMED))
        .groupBy(
            "file_day", "device_id", frames.address(F.col("header")).alias("address")
        )
        .agg(F.count("*").alias("n_segments"))
        .filter("address IS NOT NULL")
    )
    main_addresses = (
        daily_counts.entries.groupBy("file_day", "device_id")
        .agg(F.expr("min(struct(-n_segments, address, n_segments)) AS main"))
        .select("file_day", "device_id", "main.address", "main.n_segments")
    )

    # Subtract each day's count from the device's total to avoid a pairwise join of devices.
    sender_totals = daily_counts.entries.groupBy("address", "device_id").agg(
        F.sum("n_segments").alias("n_total"),
        F.expr(
            "map_from_entries(collect_list(struct(file_day, n_segments))) AS n_by_day"
        ),
    )
    days_by_address = daily_counts.narrowed(
        lambda df: df.groupBy("address").agg(F.collect_set("file_day").alias("days"))
    )
    address_predictions = (
        days_by_address.attach(sender_totals, ["address"], spread_by="device_id")
        .selectExpr("*", "explode(days) AS file_day")
        .selectExpr("*", "n_total - coalesce(n_by_day[file_day], 0) AS n_elsewhere")
        .filter("n_elsewhere > 0")
        .groupBy("file_day", "address")
        .agg(
            F.expr("min(struct(-n_elsewhere, device_id)).device_id AS guessed_id"),
            F.count("*").alias("n_candidates"),
        )
    )
    device_predictions = LookupTable.of(address_predictions).attach(
        main_addresses, ["file_day", "address"], spread_by="device_id"
    )
    return device_predictions.selectExpr(
        *main_addresses.columns,
        "guessed_id",
        "coalesce(n_candidates, 0) AS n_candidates",
        "guessed_id <=> device_id AS exposed",
    )
