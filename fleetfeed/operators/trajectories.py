"""Trim, resample and regroup trajectories: a device's segments within one file, in report order."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfeed.feeds import FRAMED
from fleetfeed.functions import frames, times
from fleetfeed.operators.census import FeedProfile, profile_feed
from fleetfeed.operators.draws import random_position
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.operators.ordering import number_rows
from fleetfeed.operators.skew import find_hot_keys
from fleetfeed.session import materialize

DEVICE_KEY = ("src_file", "device_id")
SEGMENT_ORDER = ("event_time", "line_id", "segment_no")


def device_census(lines: DataFrame) -> FeedProfile:
    """Profile each sender's *span*: `n_segments` and the sort keys of its first and last segment."""
    sort_key = F.struct(*SEGMENT_ORDER)
    return profile_feed(
        lines,
        FRAMED,
        n_segments=F.count("*"),
        first_place=F.min(sort_key),
        last_place=F.max(sort_key),
    )


def drop_endpoint_segments(segments: DataFrame, spans: LookupTable) -> DataFrame:
    """Drop each device's first and last segment, as given by `spans`.

    Trajectories are neither sorted nor collected, so their length does not matter.
    """
    sort_key = F.struct(*SEGMENT_ORDER)
    is_endpoint = (sort_key == F.col("first_place")) | (sort_key == F.col("last_place"))
    return spans.attach(segments, DEVICE_KEY).filter(~is_endpoint)


def build_device_pool(spans: DataFrame) -> LookupTable:
    """Build a lookup of `spans`, numbered within each file so devices can be sampled by position."""
    return LookupTable.of(number_rows(spans, ["src_file"], ["device_id"]))


def with_sampled_ids(
    segments: DataFrame, pool: LookupTable, seed: int, *, drop_ends: bool = False
) -> DataFrame:
    """Add `drawn_id`, sampled uniformly per segment from its file's `build_device_pool` entries."""
    joined_df = (
        drop_endpoint_segments(segments, pool)
        if drop_ends
        else pool.attach(segments, DEVICE_KEY)
    )
    sampled_position = random_position(
        "group_size", seed, "src_file", "line_id", "segment_no"
    )
    ids_by_position = pool.narrowed(
        lambda devices: devices.selectExpr(
            "src_file", "position", "device_id AS drawn_id"
        )
    )
    sampled_df = joined_df.select(*segments.columns, sampled_position.alias("position"))
    return ids_by_position.attach(sampled_df, ["src_file", "position"]).drop("position")


def merge_by_header(sampled_df: DataFrame, new_date: date) -> DataFrame:
    """Rebuild segments with their `drawn_id` into one line per file and re-dated header."""
    rebuilt = F.struct(
        "line_id",
        "segment_no",
        frames.rebuild_segment(F.col("fields"), F.col("drawn_id")).alias("text"),
    )
    new_header = times.replace_date_prefix(F.col("header"), F.lit(new_date)).alias(
        "new_header"
    )
    return (
        sampled_df.groupBy("src_file", new_header)
        .agg(F.sort_array(F.collect_list(rebuilt)).alias("rebuilt"))
        .select(
            "src_file",
            "new_header",
            F.size("rebuilt").cast("long").alias("n_segments"),
            F.concat("new_header", F.array_join("rebuilt.text", "")).alias("out_line"),
        )
    )


def _concat_in_order(order: tuple[str, ...], text: str) -> Column:
    items = f"sort_array(collect_list(struct({', '.join(order)}, {text} AS text)))"
    return F.expr(f"array_join({items}.text, '@') AS trajectory")


def _build_trajectories(segments: DataFrame, by_hour: Column) -> DataFrame:
    """Materialize one trajectory per device, or per device and `hour` where `by_hour` is true."""
    hour = F.when(
        by_hour, times.epoch_period_index(F.col("event_time"), times.SECONDS_PER_HOUR)
    )
    return materialize(
        segments.groupBy(*DEVICE_KEY, hour.alias("hour")).agg(
            F.count("*").alias("n_segments"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            _concat_in_order(SEGMENT_ORDER, "concat(header, '*', segment)"),
        )
    )


def hourly_trajectories(segments: DataFrame) -> DataFrame:
    """Return one trajectory string per device and hour: `header*segment` items joined by `@`."""
    return _build_trajectories(segments, F.lit(True)).drop("hour")


def whole_trajectories(segments: DataFrame) -> DataFrame:
    """Return one trajectory string per device, in the format of `hourly_trajectories`.

    Only hot devices need two-stage aggregation: hours are sorted in parallel, then concatenated.
    """
    hot_keys = find_hot_keys(segments, DEVICE_KEY)
    if hot_keys is None:
        return _build_trajectories(segments, F.lit(False)).drop("hour")
    flagged_df = segments.join(F.broadcast(hot_keys), list(DEVICE_KEY), "left")
    partial_df = _build_trajectories(flagged_df, F.col("n_parts").isNotNull())
    hot_trajectories = (
        partial_df.filter("hour IS NOT NULL")
        .groupBy(*DEVICE_KEY)
        .agg(
            F.sum("n_segments").alias("n_segments"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            _concat_in_order(("first_time",), "trajectory"),
        )
    )
    return partial_df.filter("hour IS NULL").drop("hour").unionByName(hot_trajectories)
