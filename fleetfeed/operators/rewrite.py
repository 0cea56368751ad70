"""Generate synthetic days from recorded ones by permuting vehicle ids and shifting dates.

Any number of days are generated in one pass. Each template is parsed and joined to its mapping
once, with one entry per vehicle holding its replacement identities for all dates. Lines are
replicated per date only after the last shuffle, which partitions them by line range.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfeed.feeds import FRAMED, TAXI, Feed
from fleetfeed.functions import json_lines, positions, times
from fleetfeed.operators import parsing
from fleetfeed.operators.calendar import DAY_SCHEMA, DayPlan, broadcast_days
from fleetfeed.operators.census import FeedProfile
from fleetfeed.operators.draws import permute
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.operators.occurrences import IdSearch, filled
from fleetfeed.operators.ordering import join_in_line_ranges
from fleetfeed.operators.rows import local_table

ID_WIDTH = 10

# Each task sorts its output lines, so cap them at about 250 MB to avoid spilling. The minimum
# avoids launching tasks for less than a few megabytes.
MOST_REPORTS_PER_TASK = 1_000_000
MIN_REPORTS_PER_TASK = 10_000


@dataclass(frozen=True)
class IdRemapRule:
    """Settings for remapping a template's vehicle ids.

    Bus records are matched by plate, or with `whole_identity` by plate, id and code. In framed
    logs, only ids of at least `id_width` characters are remapped, as shorter ones would produce
    false matches. With `cut_ids`, new ids are truncated to `id_width` characters when written.
    """

    seed: int
    whole_identity: bool = False
    id_width: int = ID_WIDTH
    cut_ids: bool = True

    def __post_init__(self) -> None:
        if self.id_width < 1:
            raise ValueError("id_width must be at least 1")


def rewrite_lines(
    profile: FeedProfile, days: Sequence[DayPlan], rule: IdRemapRule
) -> DataFrame:
    """Return one row per valid line and target day. `profile` must cover the days' templates.

    Each row has the fields of its `DayPlan`, `line_id`, the original `time`, `new_time` and
    `out_line`. The result is partitioned by line range regardless of the join strategy.
    """
    return apply_mapping(profile, generate_mapping(profile, days, rule), days, rule)


def apply_mapping(
    profile: FeedProfile, mapping: DataFrame, days: Sequence[DayPlan], rule: IdRemapRule
) -> DataFrame:
    """Like `rewrite_lines`, but apply any `mapping` with the schema of `generate_mapping`."""
    lines = profile.lines.filter(
        F.col("src_file").isin(sorted({day.src_file for day in days}))
    )
    n_ranges = _estimate_write_tasks(profile, days)
    if profile.feed.is_json:
        return _rewrite_records(
            lines, profile.feed, LookupTable.of(mapping), days, n_ranges
        )
    return _rewrite_framed_lines(lines, mapping, days, rule, n_ranges)


def generate_mapping(
    profile: FeedProfile, days: Sequence[DayPlan], rule: IdRemapRule
) -> DataFrame:
    """Build a `replacement` array per template and vehicle: one identity per day, oldest first.

    Each day uses its own permutation. A bus plate shared by several identities gets the smallest
    of their replacements.
    """
    feed, senders = profile.feed, profile.senders
    if feed == FRAMED:
        senders = senders.filter(F.length("device_id") >= rule.id_width)
    day_keys = ["src_file", "target_date"]
    permuted_df = permute(
        _replicate_per_day(senders, days), feed.identity, day_keys, rule.seed
    )

    join_keys = feed.identity if rule.whole_identity else (feed.vehicle,)
    if join_keys != feed.identity:
        permuted_df = permuted_df.groupBy(*day_keys, *join_keys).agg(
            F.min("image").alias("image")
        )
    by_date = F.sort_array(F.collect_list(F.struct("target_date", "image")))
    return permuted_df.groupBy("src_file", *join_keys).agg(
        by_date["image"].alias("replacement")
    )


def identity_replacements(
    feed: Feed, image: Column | Mapping[str, Column]
) -> dict[str, Column]:
    """Map identity fields to their new values in `image`. A taxi's new id is also its plate."""
    updates = {field: image[field] for field in feed.identity}
    if feed == TAXI:
        updates["vehicleNo"] = image["id"]
    return updates


def _rewrite_records(
    lines: DataFrame,
    feed: Feed,
    mapping: LookupTable,
    days: Sequence[DayPlan],
    n_ranges: int,
) -> DataFrame:
    """Apply the `mapping` for `days` to a JSON feed, keeping the original fields beside `image`."""
    join_keys = [name for name in mapping.entries.columns if name != "replacement"]

    def with_replacement(rows: DataFrame) -> DataFrame:
        return mapping.attach(
            parsing.filter_good_lines(rows, feed).drop("file_day"), join_keys
        )

    records = join_in_line_ranges(lines, mapping, with_replacement, n_ranges)
    new_time = times.remap_timestamp_date(
        *map(F.col, ("time", "file_text", "target_text", "prev_text"))
    )
    updates = identity_replacements(feed, F.col("image")) | {"time": F.col("new_time")}
    return (
        _replicate_per_day(records, days)
        .withColumns({"image": F.expr("replacement[turn]"), "new_time": new_time})
        .withColumn(
            "out_line", json_lines.replace_field_values(F.col("record"), feed, updates)
        )
    )


def _rewrite_framed_lines(
    lines: DataFrame,
    mapping: DataFrame,
    days: Sequence[DayPlan],
    rule: IdRemapRule,
    n_ranges: int,
) -> DataFrame:
    """Apply the `mapping` for `days` to every occurrence of an id in framed lines.

    `old_ids` lists the replaced occurrences and `new_ids` their untruncated replacements.
    """

    def format_id(new_id: Column) -> Column:
        return F.substring(new_id, 1, rule.id_width) if rule.cut_ids else new_id

    entries = mapping.withColumn("replacement", F.col("replacement.device_id"))
    split_lines = IdSearch(entries, scope=["src_file"]).cut_at_ids(
        lines, n_ranges=n_ranges
    )
    return (
        _replicate_per_day(split_lines, days)
        .withColumn(
            "new_time", times.replace_date_prefix(F.col("time"), F.col("target_text"))
        )
        .withColumn(
            "new_ids", F.expr("transform(replacements, images -> images[turn])")
        )
        .withColumn(
            "out_line", F.concat("new_time", filled(F.col("new_ids"), format_id))
        )
    )


def unchanged_payload(feed: Feed) -> Column:
    """Return a record's or segment's text without the identity and date that a rewrite changes."""
    if feed.is_json:
        blank_ids = identity_replacements(feed, dict.fromkeys(feed.identity, F.lit("")))
        time_of_day = times.strip_date_prefix(F.col("time"))
        return json_lines.replace_field_values(
            F.col("record"), feed, blank_ids | {"time": time_of_day}
        )

    # Messages may contain ids, so only a segment's code, timestamp and position are invariant.
    code, timestamp, lon, lat = (F.get("fields", index) for index in (0, 2, 3, 4))
    position = F.when(positions.is_valid_position(lon, lat), F.array(lon, lat))
    return F.concat_ws(
        ",", times.strip_date_prefix(F.col("header")), code, timestamp, position
    )


def _estimate_write_tasks(profile: FeedProfile, days: Sequence[DayPlan]) -> int:
    """Estimate the task count from output size. Spark would use input size, which may be far less."""
    n_reports = (
        profile.n_reports * len(days) / max(len({day.src_file for day in days}), 1)
    )
    n_cores = profile.lines.sparkSession.sparkContext.defaultParallelism
    min_parallelism = min(n_cores, math.ceil(n_reports / MIN_REPORTS_PER_TASK))
    return max(math.ceil(n_reports / MOST_REPORTS_PER_TASK), min_parallelism, 1)


def _replicate_per_day(rows: DataFrame, days: Sequence[DayPlan]) -> DataFrame:
    """Replicate a template's rows per target day. `turn` is the day's 0-based index in date order.

    The dates are also added as strings to avoid formatting them for every line.
    """
    day_counters = defaultdict(count)
    indexed_days = [(*day, next(day_counters[day.src_file])) for day in sorted(days)]
    dates = local_table(
        rows.sparkSession, indexed_days, f"{DAY_SCHEMA}, turn int"
    ).selectExpr(
        "*",
        "string(file_day) AS file_text",
        "string(target_date) AS target_text",
        "string(prev_date) AS prev_text",
    )
    return rows.join(broadcast_days(dates), "src_file")
