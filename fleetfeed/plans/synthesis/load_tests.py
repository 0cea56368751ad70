"""Generate synthetic days for load tests: real-time replay and a scaled-up fleet."""

import math
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import ALL_FEEDS, FRAMED, Feed
from fleetfeed.functions import times
from fleetfeed.operators import parsing
from fleetfeed.operators.calendar import DayPlan
from fleetfeed.operators.census import FeedProfile, profile_feed
from fleetfeed.operators.draws import DEFAULT_SEED
from fleetfeed.operators.ordering import number_rows
from fleetfeed.operators.rewrite import (
    ID_WIDTH,
    IdRemapRule,
    apply_mapping,
    rewrite_lines,
)
from fleetfeed.operators.rows import union_all
from fleetfeed.plans.synthesis.days import DEFAULT_NEW_DATE
from fleetfeed.session import (
    resolve_output_folder,
    run_concurrently,
    get_shuffle_partitions,
)
from fleetfeed.sinks.days import DayFolders, mark_synthetic
from fleetfeed.sinks.quarantine import handle_bad_lines
from fleetfeed.sinks.text import Compression, write_lines
from fleetfeed.sources.archive import Archive
from fleetfeed.storage import Storage

# Start of the new id sequence. The prefix avoids collisions with dates, timestamps and phone numbers.
FIRST_NEW_ID = 7_000_000_000

# Send times are assigned to blocks of consecutive lines within a day. Each task gets about 150 MB
# of blocks, which it can sort without spilling.
LINES_PER_BLOCK = 50_000
LINES_PER_TASK = 600_000

_FILE_KEY = ["feed", "src_file"]


def day_replay_schedule(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    new_date: date = DEFAULT_NEW_DATE,
    prev_date: date | None = None,
    seed: int = DEFAULT_SEED,
    compression: Compression = "gzip",
) -> DataFrame:
    """Rewrite every recorded day and assign each line a send time for real-time replay.

    Days are written as in `make_day`, but gzipped unless `compression` is "none", and then read
    back. Lines are sent in their recorded order, so late-arriving records are also late in the
    replay. To preserve the daily load pattern, the nth line is sent at its day's nth earliest event
    time, but no earlier than the start of `new_date`.

    The schedule is written as Parquet to `<output>/schedule/<new_date>/`, partitioned by feed and
    template. Returns one row per line with `line_no`, `line_time` (event time) and `send_time`.
    """
    archive = Archive(spark, source)
    output = resolve_output_folder(spark, output)
    folders = DayFolders(spark, output, per_template=True, compression=compression)
    table_path = f"{output}/schedule/{new_date}"
    all_days = _plan_days(archive.dated_files(), new_date, prev_date)
    folders.require_absent(all_days)
    Storage(spark, output).require_absent(table_path)

    def write_and_read_back(profile: FeedProfile, days: Sequence[DayPlan]) -> DataFrame:
        folders.write(rewrite_lines(profile, days, IdRemapRule(seed)), days, seed)
        lines = folders.read_numbered(days).selectExpr(
            "line_no AS line_id", "src_file", "raw_line"
        )
        return parsing.classify_lines(lines, profile.feed).selectExpr(
            f"'{profile.feed.name}' AS feed",
            "src_file",
            "line_id AS line_no",
            "event_time AS line_time",
            "raw_line AS out_line",
        )

    lines = _for_each_feed(write_and_read_back, archive, all_days, output)
    schedule = _with_send_times(lines, new_date).selectExpr(
        *_FILE_KEY, "line_no", "line_time", "send_time", "out_line", "true AS synthetic"
    )
    sorted_schedule = schedule.sortWithinPartitions(*_FILE_KEY, "line_no")
    sorted_schedule.write.partitionBy(*_FILE_KEY).parquet(
        table_path, compression="zstd"
    )
    return (
        spark.read.schema(schedule.schema).parquet(table_path).select(*schedule.columns)
    )


def fleet_overlay_day(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    new_date: date = DEFAULT_NEW_DATE,
    prev_date: date | None = None,
) -> DataFrame:
    """Merge each feed's templates into one date to simulate a fleet larger than any recorded.

    Each (template, vehicle) pair gets a unique ten-digit id not used by any template. For buses, it
    replaces the plate, id and code. Lines are otherwise rewritten as in `make_day`, and written in
    event-time order to `<output>/overlay/<new_date>/<feed>/`, which must not already exist.

    Returns the written lines with their `line_no`, `old_ids` and `new_ids`.
    """
    archive = Archive(spark, source)
    output = resolve_output_folder(spark, output)
    storage = Storage(spark, output)
    root = f"{output}/overlay/{new_date}"
    for feed in ALL_FEEDS:
        storage.require_absent(f"{root}/{feed.name}")
    all_days = _plan_days(archive.templates(), new_date, prev_date)

    def write_overlay(profile: FeedProfile, days: Sequence[DayPlan]) -> DataFrame:
        lines = number_rows(
            _overlay_days(profile, days), [], ["new_time", "line_id"], keep_ranges=True
        )
        with storage.staging_folder(root) as staging_dir:
            staged_path = f"{staging_dir}/lines"
            write_lines(lines, staged_path, by=[], order=["position"])
            provenance = {
                "new_date": new_date,
                "template_files": [day.src_file for day in days],
            }
            mark_synthetic(storage, staged_path, provenance)
            storage.move(staged_path, f"{root}/{profile.feed.name}")
        return lines

    return _for_each_feed(write_overlay, archive, all_days, output).selectExpr(
        "feed",
        "line_id",
        "src_file AS template_file",
        "position AS line_no",
        "old_ids",
        "new_ids",
        "new_time",
        "out_line",
        "true AS synthetic",
    )


def _plan_days(
    files: DataFrame, new_date: date, prev_date: date | None
) -> list[DayPlan]:
    """Return a plan for `new_date` from each of the dated `files`."""
    dates = {
        "target_date": new_date,
        "prev_date": prev_date or new_date - timedelta(days=1),
    }
    return sorted(DayPlan(**file.asDict(), **dates) for file in files.collect())


def _for_each_feed(
    process_feed: Callable[[FeedProfile, Sequence[DayPlan]], DataFrame],
    archive: Archive,
    days: Sequence[DayPlan],
    output: str,
) -> DataFrame:
    """Apply `process_feed` to each feed's profile and days, and union the results.

    Bad lines are quarantined concurrently.
    """
    days_by_feed = {
        feed: [day for day in days if day.feed == feed.name] for feed in ALL_FEEDS
    }

    def build_profile(feed: Feed) -> FeedProfile:
        return profile_feed(
            archive.lines(feed, [day.src_file for day in days_by_feed[feed]]), feed
        )

    profiles = run_concurrently(
        archive.spark, *(partial(build_profile, feed) for feed in ALL_FEEDS)
    )
    _, *results = run_concurrently(
        archive.spark,
        partial(handle_bad_lines, profiles, output, "quarantine"),
        *(
            partial(process_feed, profile, days_by_feed[profile.feed])
            for profile in profiles
        ),
    )
    return union_all(results)


def _with_send_times(lines: DataFrame, new_date: date) -> DataFrame:
    """Add `send_time`, shuffling the line text once by block so the write needs no extra shuffle."""
    block_key = [*_FILE_KEY, "block"]
    send_time = F.greatest(
        "line_time", times.timestamp_from_day_offset(F.lit(new_date), F.lit(0))
    )
    ranked = number_rows(lines.drop("out_line"), _FILE_KEY, ["line_time", "line_no"])
    min_partitions = get_shuffle_partitions(lines.sparkSession)
    n_partitions = max(math.ceil(ranked.count() / LINES_PER_TASK), min_partitions)

    def with_block_index(df: DataFrame, row_number_col: str) -> DataFrame:
        return df.withColumn(
            "block", F.expr(f"({row_number_col} - 1) DIV {LINES_PER_BLOCK}")
        )

    send_times = F.sort_array(F.collect_list(send_time)).alias("send_times")
    block_times = (
        with_block_index(ranked, "position").groupBy(*block_key).agg(send_times)
    )
    return (
        with_block_index(lines, "line_no")
        .repartition(n_partitions, *block_key)
        .join(
            block_times.repartition(n_partitions, *block_key).hint("shuffle_hash"),
            block_key,
        )
        .withColumn(
            "send_time", F.expr(f"send_times[int((line_no - 1) % {LINES_PER_BLOCK})]")
        )
        .drop("block", "send_times")
    )


def _overlay_days(profile: FeedProfile, days: Sequence[DayPlan]) -> DataFrame:
    feed = profile.feed
    lines = apply_mapping(
        profile, _allocate_unused_ids(profile), days, IdRemapRule(DEFAULT_SEED)
    )
    if feed.is_json:
        id_columns = {
            "old_ids": F.array(feed.vehicle),
            "new_ids": F.array(f"image.{feed.vehicle}"),
        }
        lines = lines.withColumns(id_columns)
    return lines.select(
        "feed", "line_id", "src_file", "old_ids", "new_ids", "new_time", "out_line"
    )


def _allocate_unused_ids(profile: FeedProfile) -> DataFrame:
    """Map the nth (template, vehicle) pair to the nth unused id."""
    feed = profile.feed
    pairs = profile.senders.select("src_file", feed.vehicle).distinct()
    if feed == FRAMED:
        pairs = pairs.filter(F.length(feed.vehicle) >= ID_WIDTH)
    numbered = number_rows(pairs, [], pairs.columns)

    # Each pair can collide with at most one candidate id, so twice the pair count is enough.
    candidate_ids = pairs.sparkSession.range(
        FIRST_NEW_ID, FIRST_NEW_ID + 2 * numbered.count()
    )
    used_ids = pairs.select(F.col(feed.vehicle).alias("new_id"))
    unused_ids = candidate_ids.selectExpr("string(id) AS new_id").join(
        used_ids, "new_id", "left_anti"
    )
    new_ids = number_rows(unused_ids, [], ["new_id"]).select("position", "new_id")
    new_identity = F.struct(*(F.col("new_id").alias(field) for field in feed.identity))
    replacement = F.array(new_identity).alias("replacement")
    return numbered.join(new_ids, "position").select(*pairs.columns, replacement)
