"""Jobs that ingest raw lines into tables that support per-file reloads."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import ALL_FEEDS, BUS, FRAMED, TAXI, Feed
from fleetfeed.functions import frames, positions, times
from fleetfeed.operators import parsing
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.operators.rows import union_all
from fleetfeed.session import resolve_output_folder, run_concurrently
from fleetfeed.sinks.quarantine import quarantine_bad_lines, quarantine_table
from fleetfeed.sinks.tables import StoredTable
from fleetfeed.sources.archive import Archive

_FILE_KEY = ["feed", "src_file"]


def _numbers(*fields: str) -> list[Column]:
    return [positions.parse_decimal(F.col(field)).alias(field) for field in fields]


def typed_taxi_records(lines: DataFrame) -> DataFrame:
    """Parse taxi lines into typed records. Malformed numbers become null; the row is kept."""
    return parsing.filter_good_lines(lines, TAXI).select(
        "line_id",
        "src_file",
        "file_day",
        "id",
        "event_time",
        *_numbers("lon", "lat", "speed", "dir", "alt"),
        "status",
        F.col("vehicleType").alias("vehicle_type"),
        "carry",
        F.col("vehicleNo").alias("vehicle_no"),
        parsing.is_fix().alias("is_fix"),
    )


def typed_bus_records(lines: DataFrame) -> DataFrame:
    """Parse bus lines into typed records. Malformed numbers become null; the row is kept."""
    return parsing.filter_good_lines(lines, BUS).select(
        "line_id",
        "src_file",
        "file_day",
        F.col("vehicleNo").alias("vehicle_no"),
        F.col("vehicleId").alias("vehicle_id"),
        F.col("vehicleCode").alias("vehicle_code"),
        "event_time",
        F.col("routeName").alias("route_name"),
        "is_link_up",
        F.col("lastPosition").alias("last_position"),
        F.col("currentStop").alias("current_stop"),
        *_numbers("lon", "lat", "speed"),
        parsing.is_fix().alias("is_fix"),
    )


def typed_segments(lines: DataFrame) -> DataFrame:
    """Parse framed lines into segments with header fields and the fields common to all types."""
    return parsing.explode_segments(lines).select(
        "line_id",
        "segment_no",
        "src_file",
        "file_day",
        "header",
        F.col("event_time").alias("received_at"),
        frames.address(F.col("header")).alias("address"),
        F.get("fields", 0).alias("code"),
        "device_id",
        times.parse_compact_timestamp(F.get("fields", 2)).alias("device_time"),
        "fields",
    )


def _ingest(
    archive: Archive,
    output: str | None,
    feed: Feed,
    files: list[str] | None,
    parse_lines: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    spark = archive.spark
    output = resolve_output_folder(spark, output)
    table = StoredTable(
        spark, f"{output}/{feed.name}_reports", ["file_day", "src_file"]
    )
    lines = archive.lines(feed, files, beside=table.read() if table.exists else None)
    run_concurrently(
        spark,
        lambda: table.reload(parse_lines(lines), lines.select("src_file")),
        lambda: quarantine_bad_lines({feed: lines}, output),
    )
    return table.read()


def taxi_feed_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: list[str] | None = None,
) -> DataFrame:
    """Load taxi files into the typed table `<output>/taxi_reports`, and quarantine bad lines.

    Reloading a file overwrites only that file's rows.
    """
    return _ingest(Archive(spark, source), output, TAXI, files, typed_taxi_records)


def bus_feed_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: list[str] | None = None,
) -> DataFrame:
    """Load bus files into the typed table `<output>/bus_reports`, and quarantine bad lines.

    Reloading a file overwrites only that file's rows.
    """
    return _ingest(Archive(spark, source), output, BUS, files, typed_bus_records)


def framed_segment_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: list[str] | None = None,
) -> DataFrame:
    """Load framed logs into the segment table `<output>/framed_reports`; quarantine bad lines.

    Reloading a file overwrites only that file's rows.
    """
    return _ingest(Archive(spark, source), output, FRAMED, files, typed_segments)


def bad_line_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write invalid lines from all feeds to `<output>/quarantine` with their rejection reason.

    `blank` applies to any feed. JSON lines can fail with `not_object`, `missing_field`,
    `null_field` or `bad_time`; the `field` column names the missing or null field. Framed lines can
    fail with `bad_header`, or with `no_device_id` if a segment lacks one.
    """
    archive = Archive(spark, source)
    output = resolve_output_folder(spark, output)
    quarantine_bad_lines({feed: archive.lines(feed) for feed in ALL_FEEDS}, output)
    return quarantine_table(spark, output).read()


def strict_file_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: list[str] | None = None,
) -> DataFrame:
    """Load files into `<output>/accepted_lines`, rejecting any file that contains a bad line.

    Reloading a file overwrites its existing lines, or deletes them if the file is now rejected.

    Returns one row per file. For rejected files, `bad_line_no` is the first bad line's number.
    """
    archive = Archive(spark, source)
    lines_by_feed = {feed: archive.lines(feed, files) for feed in ALL_FEEDS}
    lines = union_all(
        df.withColumn("feed", F.lit(feed.name)) for feed, df in lines_by_feed.items()
    )
    validation_results = LookupTable.of(
        union_all(
            parsing.classify_lines(df, feed).selectExpr(
                f"'{feed.name}' AS feed",
                "src_file",
                "if(is_good, NULL, line_id) AS bad_line_id",
            )
            for feed, df in lines_by_feed.items()
        )
        .groupBy(*_FILE_KEY)
        .agg(F.count("*").alias("n_lines"), F.min("bad_line_id").alias("bad_line_id"))
    )
    checked_lines = validation_results.attach(lines, _FILE_KEY)

    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/accepted_lines", _FILE_KEY
    )
    accepted_lines = checked_lines.filter("bad_line_id IS NULL").select(*lines.columns)
    table.reload(accepted_lines, validation_results.entries.select(*_FILE_KEY))

    loaded_counts = table.read().groupBy(*_FILE_KEY).agg(F.count("*").alias("n_loaded"))
    first_bad_lines = (
        checked_lines.filter("line_id <= bad_line_id")
        .groupBy(
            *_FILE_KEY, F.expr("if(line_id = bad_line_id, raw_line, NULL) AS text")
        )
        .count()
        .groupBy(*_FILE_KEY)
        .agg(F.sum("count").alias("bad_line_no"), F.max("text").alias("bad_line"))
    )
    return (
        validation_results.entries.join(loaded_counts, _FILE_KEY, "left")
        .join(first_bad_lines, _FILE_KEY, "left")
        .selectExpr(
            *_FILE_KEY,
            "n_lines",
            "bad_line_id IS NULL AS accepted",
            "coalesce(n_loaded, 0) AS n_loaded",
            "bad_line_id",
            "bad_line_no",
            "bad_line",
        )
    )
