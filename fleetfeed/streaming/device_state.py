"""Streaming jobs that track per-device state from the framed log."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import FRAMED
from fleetfeed.functions import times
from fleetfeed.operators import parsing
from fleetfeed.operators.calendar import date_series
from fleetfeed.operators.draws import DEFAULT_SEED, shuffle_ids
from fleetfeed.session import materialize, materialize_with_metrics
from fleetfeed.sinks.tables import PartitionPredicate, StoredTable
from fleetfeed.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

SURROGATE_ID_LENGTH = 10


def stream_id_assignment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Assign each new device a permanent surrogate id, stored in `<output>/stand_in_ids`.

    Surrogate ids are sequence numbers rather than hashes, so they never collide.
    """
    job = StreamJob(spark, source, output, pace)
    table = job.table("stand_in_ids")
    segments = parsing.explode_segments(job.lines(FRAMED)).selectExpr(
        "device_id",
        "string(NULL) AS new_id",
        "1L AS n_segments",
        "event_time AS first_time",
    )
    job.keep_up_to_date(table, segments, partial(_assign_surrogate_ids, table))
    job.run()
    return table.read()


def _assign_surrogate_ids(
    table: StoredTable, segments: DataFrame, batch_no: int
) -> None:
    combined = table.read().unionByName(segments) if table.exists else segments
    devices, metrics = materialize_with_metrics(
        combined.groupBy("device_id").agg(
            F.max("new_id").alias("new_id"),
            F.sum("n_segments").alias("n_segments"),
            F.min("first_time").alias("first_time"),
        ),
        n_issued=F.count("new_id"),
    )
    new_devices = shuffle_ids(
        devices.filter("new_id IS NULL"), ["device_id"], [], DEFAULT_SEED
    )
    assigned = new_devices.withColumn(
        "new_id", _surrogate_id(F.col("position") + metrics["n_issued"])
    )
    all_devices = devices.filter("new_id IS NOT NULL").unionByName(
        assigned.select(*devices.columns)
    )
    table.replace(all_devices, batch_no=batch_no)


def _surrogate_id(sequence_no: Column) -> Column:
    """Return `S` plus the base-36 sequence number, using `T` if that equals the device's own id."""
    digits = F.lpad(
        F.conv(sequence_no.cast("string"), 10, 36), SURROGATE_ID_LENGTH - 1, "0"
    )
    matches_device_id = F.concat(F.lit("S"), digits) == F.col("device_id")
    return F.concat(F.when(matches_device_id, "T").otherwise("S"), digits)


def stream_device_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_gap_seconds: int = 600,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each device's activity into `<output>/sessions`.

    An inactivity gap longer than `max_gap_seconds` ends a session. If late data fills the gap,
    the sessions on either side are merged.
    """
    job = StreamJob(spark, source, output, pace)
    table = job.table("sessions", ["start_date", "end_date"])
    segments = parsing.explode_segments(job.lines(FRAMED)).select(
        "device_id", "event_time"
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        partial_sessions = _build_partial_sessions(batch_df, max_gap_seconds)
        if not table.exists:
            table.append(
                _merge_sessions(partial_sessions, max_gap_seconds), batch_no=batch_no
            )
            return
        partial_sessions = materialize(partial_sessions)
        predicate = _build_session_partition_predicate(
            partial_sessions, max_gap_seconds
        )
        combined = (
            table.read(predicate)
            .select(*partial_sessions.columns)
            .unionByName(partial_sessions)
        )
        table.replace(
            _merge_sessions(combined, max_gap_seconds), predicate, batch_no=batch_no
        )

    job.keep_up_to_date(table, segments, process_batch)
    job.run()
    return table.read().drop("start_date", "end_date")


def _build_partial_sessions(segments: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Pre-aggregate each device's segments into time buckets too short to contain a session gap.

    The row count per device is then bounded by the time range, regardless of message volume.
    """
    period = times.epoch_period_index(F.col("event_time"), max_gap_seconds).alias(
        "period"
    )
    return (
        segments.groupBy("device_id", period)
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.count("*").alias("n_segments"),
        )
        .drop("period")
    )


def _build_session_partition_predicate(
    partial_sessions: DataFrame, max_gap_seconds: int
) -> PartitionPredicate:
    """Build a predicate for the partitions whose sessions could merge with `partial_sessions`."""
    gap = F.make_dt_interval(secs=F.lit(max_gap_seconds))
    first = times.date_of(F.col("start_time") - gap)
    last = times.date_of(F.col("end_time") + gap)
    dates_df = partial_sessions.select(date_series(first, last)).distinct()
    dates = [str(day) for (day,) in dates_df.collect()]

    def overlaps_dates(partition: Mapping[str, str]) -> bool:
        return any(
            partition["start_date"] <= day <= partition["end_date"] for day in dates
        )

    return overlaps_dates


def _merge_sessions(partial_sessions: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge partial sessions, which may be overlapping or nested, into full sessions."""
    device_window = "PARTITION BY device_id ORDER BY start_time, end_time"
    preceding_window = (
        f"{device_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    gap_ms = f"unix_millis(start_time) - unix_millis(max(end_time) OVER ({preceding_window}))"
    date_columns = {
        f"{bound}_date": times.date_of(F.col(f"{bound}_time"))
        for bound in ("start", "end")
    }
    return (
        partial_sessions.selectExpr(
            "*", f"{gap_ms} > {1000 * max_gap_seconds} AS follows_gap"
        )
        .selectExpr("*", f"count_if(follows_gap) OVER ({device_window}) AS session")
        .groupBy("device_id", "session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_segments").alias("n_segments"),
        )
        .drop("session")
        .withColumns(date_columns)
    )
