"""Generate synthetic framed logs by assigning each segment a randomly sampled device ID."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import FRAMED
from fleetfeed.functions import frames, times
from fleetfeed.operators import parsing, trajectories
from fleetfeed.operators.draws import DEFAULT_SEED
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.plans.synthesis.days import DEFAULT_NEW_DATE
from fleetfeed.session import resolve_output_folder, run_concurrently
from fleetfeed.sinks.days import mark_synthetic
from fleetfeed.sinks.quarantine import BadLinePolicy, handle_bad_lines
from fleetfeed.sinks.text import write_lines, write_single_files
from fleetfeed.sources.archive import Archive
from fleetfeed.storage import Storage

log = logging.getLogger(__name__)


def framed_log_resample(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    new_date: date = DEFAULT_NEW_DATE,
    files: list[str] | None = None,
    seed: int = DEFAULT_SEED,
    drop_ends: bool = True,
    on_bad: BadLinePolicy = "quarantine",
) -> DataFrame:
    """Generate a log that preserves the recorded traffic but none of the device trajectories.

    Each of `files` (default: all) is processed independently. Each device's first and last
    segments are dropped unless `drop_ends` is false. The remaining segments are assigned IDs
    sampled from the file's devices and merged by header. One sorted file per input is written to
    `<output>/resampled/<new_date>/`, which must not already exist. Its `_SYNTHETIC` marker records
    the segment and ID counts of each input.

    Returns the output lines with their `line_no`; `bare_line` is the line without its sampled IDs.
    """
    output = resolve_output_folder(spark, output)
    folder = f"{output}/resampled/{new_date}"
    storage = Storage(spark, output)
    storage.require_absent(folder)
    lines = Archive(spark, source).lines(FRAMED, files)
    profile = trajectories.device_census(lines)
    device_pool, input_sizes, _ = run_concurrently(
        spark,
        lambda: trajectories.build_device_pool(profile.senders),
        lambda: _collect_input_sizes(profile.senders),
        lambda: handle_bad_lines([profile], output, on_bad),
    )

    resampled_df = trajectories.with_sampled_ids(
        parsing.explode_segments(lines), device_pool, seed, drop_ends=drop_ends
    )
    with storage.staging_folder(output) as staging_root:
        staging_path = f"{staging_root}/resampled"
        output_df = write_single_files(
            trajectories.merge_by_header(resampled_df, new_date),
            staging_path,
            by="src_file",
            values=[size["src_file"] for size in input_sizes],
            line="out_line",
            order=["new_header"],
        )
        mark_synthetic(
            storage,
            staging_path,
            {"new_date": new_date, "seed": seed, "inputs": input_sizes},
        )
        storage.move(staging_path, folder)
    return output_df.withColumn(
        "bare_line", frames.clear_segment_ids(F.col("out_line"))
    ).selectExpr(
        "src_file",
        "new_header",
        "position AS line_no",
        "n_segments",
        "bare_line",
        "out_line",
        "true AS synthetic",
    )


def _count_devices(device_spans: DataFrame) -> DataFrame:
    return device_spans.groupBy("src_file").agg(
        F.sum("n_segments").alias("n_segments"),
        F.count("*").alias("n_devices"),
        F.expr("count_if(n_segments <= 2) AS n_vanished"),
    )


def _collect_input_sizes(device_spans: DataFrame) -> list[dict]:
    sizes = sorted(_count_devices(device_spans).drop("n_vanished").collect())
    for size in sizes:
        log.info("%s has %d segments of %d distinct ids", *size)
    return [size.asDict() for size in sizes]


def framed_trajectory_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: list[str] | None = None,
    by_hour: bool = False,
) -> DataFrame:
    """Export framed logs to `<output>/trajectories/` as one line per device.

    Each line is a single value and must fit in one task's memory. Set `by_hour` to write one line
    per device and hour when so many terminals share an ID that a full day would not fit.

    A `trajectory` holds the device's segments in chronological order, each formatted as
    `header*segment` and delimited by `@`.
    """
    segments = parsing.explode_segments(Archive(spark, source).lines(FRAMED, files))
    group_segments = (
        trajectories.hourly_trajectories if by_hour else trajectories.whole_trajectories
    )
    trajectories_df = group_segments(segments)
    write_lines(
        trajectories_df,
        f"{resolve_output_folder(spark, output)}/trajectories",
        by=["src_file"],
        line="trajectory",
        order=["device_id", "first_time"],
    )
    return trajectories_df


def resample_loss(spark: SparkSession, source: str) -> DataFrame:
    """Count the data that resampling would drop and retain for each framed file.

    Resampling drops bad lines, complete frames in trailers, each device's first and last segments,
    and each segment's last field, even when it holds data rather than a checksum (`n_open_ended`).
    """
    lines = Archive(spark, source).lines(FRAMED)
    has_trailer_frame = F.col("is_good") & frames.trailer(F.col("raw_line")).endswith(
        "#"
    )
    line_counts = (
        parsing.classify_lines(lines, FRAMED)
        .groupBy("src_file")
        .agg(
            F.expr("count_if(NOT is_good) AS n_bad"),
            F.count_if(has_trailer_frame).alias("n_trailer_frames"),
        )
    )
    segments = parsing.explode_segments(lines)
    device_spans = LookupTable.of(trajectories.device_census(lines).senders)
    is_unterminated = "size(fields) >= 3 AND NOT endswith(element_at(fields, -1), '#')"
    retained_counts = (
        trajectories.drop_endpoint_segments(segments, device_spans)
        .groupBy("src_file", times.strip_date_prefix(F.col("header")))
        .agg(
            F.count("*").alias("n_kept"),
            F.expr(f"count_if({is_unterminated}) AS n_open_ended"),
        )
        .groupBy("src_file")
        .agg(
            F.sum("n_kept").alias("n_kept"),
            F.count("*").alias("n_out_lines"),
            F.sum("n_open_ended").alias("n_open_ended"),
        )
    )
    device_counts = _count_devices(device_spans.entries)
    return (
        line_counts.join(device_counts, "src_file", "left")
        .join(retained_counts, "src_file", "left")
        .fillna(0)
    )
