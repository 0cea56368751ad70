"""Streaming views of the feeds: deduplicated records, latest positions and windowed counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import ALL_FEEDS, BUS, JSON_FEEDS
from fleetfeed.functions import positions, times
from fleetfeed.operators import parsing
from fleetfeed.operators.rows import union_all
from fleetfeed.session import materialize
from fleetfeed.streaming.runner import AVAILABLE_NOW, Pace, StreamJob, is_new_batch

WINDOW_SECONDS = 300


def stream_bus_dedup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Deduplicate bus records across batches and append them to `<output>/bus_records`.

    Records are compared by value, ignoring whitespace, key order and unknown keys.
    """
    job = StreamJob(spark, source, output, pace)
    table = job.table("bus_records", ["event_date"])
    records = parsing.filter_good_lines(job.lines(BUS), BUS).select(
        F.col("record").alias("out_line"),
        F.col("vehicleNo").alias("vehicle_no"),
        "event_time",
        times.date_of(F.col("event_time")).alias("event_date"),
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.append(
            table.without_stored(batch_df.distinct(), "event_time"), batch_no=batch_no
        )

    job.keep_up_to_date(table, records, process_batch)
    job.run()
    return table.read().drop("event_date")


def stream_latest_position(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the latest GPS fix for each taxi and bus into `<output>/latest_positions`.

    Fixes are ordered by event time, so late data never overwrites a newer position.
    """
    job = StreamJob(spark, source, output, pace)
    table = job.table("latest_positions")
    numeric_columns = [
        positions.parse_decimal(F.col(name)).alias(name)
        for name in ("lon", "lat", "speed")
    ]
    fixes = union_all(
        parsing.parse_fixes(job.lines(feed), feed).select(
            F.lit(feed.name).alias("feed"),
            F.col(feed.vehicle).alias("vehicle"),
            "line_id",
            "event_time",
            *numeric_columns,
        )
        for feed in JSON_FEEDS
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.upsert(batch_df, _get_latest_fixes, batch_no=batch_no)

    job.keep_up_to_date(table, fixes, process_batch)
    job.run()
    return table.read()


def _get_latest_fixes(fixes: DataFrame) -> DataFrame:
    latest = F.max(F.struct("event_time", "line_id", "lon", "lat", "speed")).alias(
        "latest"
    )
    vehicles = fixes.groupBy("feed", "vehicle").agg(latest)
    return vehicles.select("feed", "vehicle", "latest.*").select(*fixes.columns)


def stream_feed_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Count reports, distinct vehicles and stray reports per five-minute window.

    Counts are stored in `<output>/windows`. A report is stray if its event date differs from its
    file's date. `<output>/window_vehicles` tracks the vehicles already counted in each window, so
    distinct counts stay exact with late data. Each batch rewrites only the affected dates.
    """
    job = StreamJob(spark, source, output, pace)
    windows = job.table("windows", ["event_date"])
    window_vehicles = job.table("window_vehicles", ["event_date"])
    event_date = times.date_of(F.col("event_time"))
    window_start = (
        times.epoch_period_index(F.col("event_time"), WINDOW_SECONDS) * WINDOW_SECONDS
    )
    reports = union_all(
        parsing.reports(job.lines(feed), feed) for feed in ALL_FEEDS
    ).select(
        "feed",
        "vehicle",
        F.timestamp_seconds(window_start).alias("window_start"),
        event_date.alias("event_date"),
        (event_date != F.col("file_day")).alias("is_stray"),
    )
    group_keys = ["feed", "window_start", "vehicle", "event_date"]

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        report_counts = materialize(
            batch_df.groupBy(*group_keys).agg(
                F.count("*").alias("n_reports"), F.count_if("is_stray").alias("n_stray")
            )
        )
        new_vehicles = materialize(
            window_vehicles.without_stored(
                report_counts.select(*group_keys), "window_start"
            )
        )

        # Write the window counts first: if the job stops between the two writes, the same vehicles
        # are still detected as new when the batch is retried.
        if is_new_batch(windows, batch_no):
            vehicle_counts = new_vehicles.withColumn("n_vehicles", F.lit(1))
            increments = report_counts.unionByName(
                vehicle_counts, allowMissingColumns=True
            ).fillna(0)
            windows.upsert(
                increments.drop("vehicle"), _sum_window_counts, batch_no=batch_no
            )
        window_vehicles.append(new_vehicles, batch_no=batch_no)

    job.keep_up_to_date(window_vehicles, reports, process_batch)
    job.run()
    return windows.read().drop("event_date")


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name) for name in ("n_reports", "n_vehicles", "n_stray")
    )
    return counts.groupBy("feed", "window_start", "event_date").agg(*totals)
