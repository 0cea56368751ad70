"""Backfill multiple synthetic days in a single run.

Each day is written to `<output>/<feed>/<yyyy-MM-dd>/`. Its template and id mapping depend only on
the seed and the date, so an interrupted run can be resumed: completed days are skipped, and the
rest get the same output as in an uninterrupted run.

The `run_dates` and `run_ranges` lists are read from the archive unless a job overrides their
paths.
"""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from functools import partial
from itertools import batched
from operator import attrgetter
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import ALL_FEEDS, BUS, FRAMED, JSON_FEEDS, Feed
from fleetfeed.functions import frames, times
from fleetfeed.operators import calendar
from fleetfeed.operators.calendar import DayPlan
from fleetfeed.operators.census import FeedProfile, profile_feed
from fleetfeed.operators.draws import DEFAULT_SEED
from fleetfeed.operators.rewrite import IdRemapRule, rewrite_lines
from fleetfeed.operators.rows import local_table, union_all
from fleetfeed.session import resolve_output_folder, run_concurrently
from fleetfeed.sinks.days import DayFolders
from fleetfeed.sinks.quarantine import handle_bad_lines, report_rejected_rows
from fleetfeed.sinks.text import SUCCESS_MARKER, Compression
from fleetfeed.sources.archive import Archive

DEFAULT_RUN_DATE = date(2016, 12, 21)

# Days are published after each job, so an interruption loses at most this many days of work. This
# also limits the number of replacement identities stored per vehicle in an id mapping.
DAYS_PER_JOB = 128

Batch = tuple[DayPlan, ...]


class Backfill:
    """A backfill run that reads the archive at `source` and writes days under `output`.

    `measures` are aggregations computed per sender when the templates are profiled.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None,
        seed: int,
        compression: Compression = "none",
        **measures: Column,
    ):
        self.spark = spark
        self.archive = Archive(spark, source)
        self.output = resolve_output_folder(spark, output)
        self.folders = DayFolders(spark, self.output, compression=compression)
        self.seed = seed
        self._measures = measures
        self._censuses: dict[tuple[Feed, frozenset[str]], FeedProfile] = {}
        self._rewrites: dict[tuple[Feed, Batch], DataFrame] = {}

    def with_seed(self, seed: int) -> Self:
        """Return this run if it uses `seed`, otherwise an equivalent run with that seed."""
        if seed == self.seed:
            return self
        source = self.archive.root
        compression = self.folders.compression
        return type(self)(
            self.spark, source, self.output, seed, compression, **self._measures
        )

    def listed_targets(self, feeds: Sequence[Feed], path: str | None) -> DataFrame:
        """Return the target dates listed in `run_dates` and report its invalid rows."""
        validated = calendar.validate_dates(self.archive.read_list("run_dates", path))
        report_rejected_rows(validated, self.output, "run_dates")
        return calendar.listed_targets(validated).filter(_is_in_feeds(feeds))

    def covered_targets(self, feeds: Sequence[Feed], path: str | None) -> DataFrame:
        """Return the target dates covered by `run_ranges` and report its invalid rows."""
        validated = calendar.validate_ranges(self.archive.read_list("run_ranges", path))
        report_rejected_rows(validated, self.output, "run_ranges")
        return calendar.covered_targets(validated).filter(_is_in_feeds(feeds))

    def with_drawn_template(
        self, targets: DataFrame, feeds: Sequence[Feed]
    ) -> DataFrame:
        return calendar.with_drawn_template(
            targets, self.archive.templates(feeds), self.seed
        )

    def census(self, feed: Feed, days: Sequence[DayPlan]) -> FeedProfile:
        """Profile the feed's templates for `days`, caching the result."""
        key = feed, frozenset(day.src_file for day in days if day.feed == feed.name)
        if key not in self._censuses:
            self._censuses[key] = profile_feed(
                self.archive.lines(*key), feed, **self._measures
            )
        return self._censuses[key]

    def rewrites(
        self, feed: Feed, days: Sequence[DayPlan]
    ) -> Iterator[tuple[Batch, DataFrame]]:
        """Yield each batch of the feed's `days` with its rewritten lines.

        Batches are memoized, so their id mappings are generated only once. If there are no days,
        yields one empty batch whose DataFrame still has the expected schema.
        """
        feed_days = sorted(
            (day for day in days if day.feed == feed.name), key=attrgetter("file_day")
        )
        for batch in list(batched(feed_days, DAYS_PER_JOB)) or [()]:
            if (feed, batch) not in self._rewrites:
                profile = self.census(feed, days)
                self._rewrites[feed, batch] = rewrite_lines(
                    profile, batch, IdRemapRule(self.seed)
                )
            yield batch, self._rewrites[feed, batch]

    def make(self, days: Sequence[DayPlan]) -> list[DayPlan]:
        """Write any incomplete `days` and return all plans, updated to match what is on disk."""
        finished = {
            day: self.folders.as_finished(day)
            for day in days
            if self.folders.is_finished(day)
        }
        pending = [day for day in days if day not in finished]
        if feeds := [
            feed for feed in ALL_FEEDS if any(day.feed == feed.name for day in pending)
        ]:
            profiles = run_concurrently(
                self.spark, *(partial(self.census, f, pending) for f in feeds)
            )
            run_concurrently(
                self.spark,
                partial(handle_bad_lines, profiles, self.output, "quarantine"),
                *(partial(self._write, feed, pending) for feed in feeds),
            )
        return [finished.get(day, day) for day in days]

    def _write(self, feed: Feed, days: Sequence[DayPlan]) -> None:
        for batch, lines in self.rewrites(feed, days):
            self.folders.write(lines, batch, self.seed)


def _is_in_feeds(feeds: Sequence[Feed]) -> Column:
    return F.col("feed").isin([feed.name for feed in feeds])


def _backfill_framed(run: Backfill, targets: DataFrame, detail_col: str) -> DataFrame:
    """Generate framed logs for `targets` and count the lines and segments in each folder."""
    days = run.make(
        calendar.collect_day_plans(run.with_drawn_template(targets, [FRAMED]))
    )
    output_counts = run.folders.summarise(
        days,
        n_lines=F.count("*"),
        n_segments=F.sum(frames.segment_count(F.col("raw_line"))),
    )
    return output_counts.join(
        targets.select("target_date", detail_col), "target_date"
    ).selectExpr(
        "target_date",
        detail_col,
        "src_file AS template_file",
        "n_lines",
        "n_segments",
        "true AS synthetic",
    )


def framed_backfill_days_back(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    least_days_back: int = 245,
    most_days_back: int = 355,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a framed log for each date in a lookback window before `run_date`.

    Both bounds are inclusive, and a template is sampled for each date. Returns one row per date
    with the line and segment counts read back from its folder.
    """
    if least_days_back > most_days_back:
        raise ValueError("least_days_back must not exceed most_days_back")
    targets = local_table(
        spark,
        [
            (
                FRAMED.name,
                run_date - timedelta(offset),
                run_date - timedelta(offset + 1),
                offset,
            )
            for offset in range(least_days_back, most_days_back + 1)
        ],
        "feed string, target_date date, prev_date date, days_back int",
    )
    return _backfill_framed(Backfill(spark, source, output, seed), targets, "days_back")


def framed_backfill_date_list(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_dates: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a framed log for each distinct date in `run_dates`.

    A template is sampled for each date. Invalid list rows are written to
    `<output>/rejected_run_dates`. Returns one row per date with the line and segment counts read
    back from its folder.
    """
    run = Backfill(spark, source, output, seed)
    return _backfill_framed(run, run.listed_targets([FRAMED], run_dates), "n_listed")


def json_feeds_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_dates: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate the taxi and bus days in `run_dates`, using the previous date listed for each.

    `n_previous` counts the output records dated `prev_date`. When `prev_date` equals the target
    date, those records are indistinguishable, so the count comes from the template instead.
    """
    is_outside_file_day = times.date_of(F.col("event_time")) != F.col("file_day")
    run = Backfill(
        spark, source, output, seed, n_strays=F.count_if(is_outside_file_day)
    )
    planned = run.with_drawn_template(
        run.listed_targets(JSON_FEEDS, run_dates), JSON_FEEDS
    )
    days = run.make(calendar.collect_day_plans(planned))
    senders = (
        run.census(feed, days).senders.select("src_file", "n_strays")
        for feed in JSON_FEEDS
    )
    outside_day_counts = (
        union_all(senders).groupBy("src_file").agg(F.sum("n_strays").alias("n_strays"))
    )
    # Quotes inside JSON values are escaped, so this substring can only match the `time` field.
    is_on_prev_date = F.expr("""contains(raw_line, concat('","time":"', prev_date))""")
    output_counts = run.folders.summarise(
        days, n_lines=F.count("*"), n_previous=F.count_if(is_on_prev_date)
    )
    return output_counts.join(outside_day_counts, "src_file", "left").selectExpr(
        "feed",
        "target_date",
        "prev_date",
        "src_file AS template_file",
        "n_lines",
        "if(prev_date = target_date, coalesce(n_strays, 0), n_previous) AS n_previous",
        "true AS synthetic",
    )


def date_range_expansion(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_ranges: str | None = None,
) -> DataFrame:
    """Expand the ranges in `run_ranges` into dates and report invalid ranges.

    Both bounds are inclusive, and the time of day is ignored. Returns one row per feed and date,
    with the number of ranges that cover it and the id of the first. Invalid ranges are written to
    `<output>/rejected_run_ranges`, with the rejection reason in `problem`.
    """
    dates = Backfill(spark, source, output, DEFAULT_SEED).covered_targets(
        ALL_FEEDS, run_ranges
    )
    midnight = times.format_compact_timestamp(
        F.col("target_date"), F.lit("000000")
    ).alias("compact_text")
    return dates.select(
        "feed", "target_date", "prev_date", midnight, "n_ranges", "first_range_id"
    )


def range_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_ranges: str | None = None,
    seed: int = DEFAULT_SEED,
    compression: Compression = "gzip",
) -> DataFrame:
    """Backfill every feed and date covered by `run_ranges` from randomly sampled templates.

    The output can be many times larger than the archive, so part files are gzipped unless
    `compression` is "none". Returns one row per feed and date with the line count read back from
    its folder.
    """
    run = Backfill(spark, source, output, seed, compression)
    planned = run.with_drawn_template(
        run.covered_targets(ALL_FEEDS, run_ranges), ALL_FEEDS
    )
    output_counts = run.folders.summarise(
        run.make(calendar.collect_day_plans(planned)), n_lines=F.count("*")
    )
    return output_counts.selectExpr(
        "feed",
        "target_date",
        "src_file AS template_file",
        "n_lines",
        "true AS synthetic",
    )


def bus_weekday_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_ranges: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate the bus days in `run_ranges` from templates with the same day of the week.

    A random template could give a Sunday the traffic of a working day. Returns the rewritten lines.
    """
    run = Backfill(spark, source, output, seed)
    targets = run.covered_targets([BUS], run_ranges)
    planned = calendar.with_weekday_template(targets, run.archive.templates([BUS]))
    days = run.make(calendar.collect_day_plans(planned))
    return union_all(lines for _, lines in run.rewrites(BUS, days)).selectExpr(
        "target_date",
        "line_id",
        "src_file AS template_file",
        "vehicleNo AS old_no",
        "new_time",
        "out_line",
        "true AS synthetic",
    )


def _summarize_day_folders(output_files: DataFrame, root: str) -> DataFrame:
    """Aggregate a file listing into status, file count and size per day folder under `root`."""
    relative_path = F.substr("file_path", F.lit(len(root) + 2))
    return (
        output_files.filter(F.col("file_path").startswith(f"{root}/"))
        .withColumn("levels", F.split(relative_path, "/", 3))
        .filter("size(levels) = 3")
        .groupBy(
            F.get("levels", 0).alias("feed"),
            times.parse_date(F.get("levels", 1)).alias("target_date"),
        )
        .agg(
            F.bool_or(F.get("levels", 2) == SUCCESS_MARKER).alias("finished"),
            F.count("*").alias("old_files"),
            F.sum("size_bytes").alias("old_bytes"),
        )
    )


def backfill_resume(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_dates: str | None = None,
    seed: int = DEFAULT_SEED,
    listed_root: str = "result",
) -> DataFrame:
    """Resume an interrupted backfill of `run_dates` for all feeds and return the action per day.

    A day is `skipped` if its folder is complete, `redone` if the folder contains partial output,
    and `new` otherwise. Folders that exist in `output` are inspected directly. The rest fall back
    to the archive's `output_files` listing, if present, whose paths start with `listed_root`.
    """
    run = Backfill(spark, source, output, seed)
    planned = run.with_drawn_template(
        run.listed_targets(ALL_FEEDS, run_dates), ALL_FEEDS
    )
    listed_folders = _summarize_day_folders(
        run.archive.read_list("output_files", optional=True), listed_root
    )

    outcomes, pending = [], []
    for row in planned.join(listed_folders, ["feed", "target_date"], "left").collect():
        day = DayPlan(*(row[name] for name in DayPlan._fields))
        finished = row.finished
        n_files = row.old_files or 0
        n_bytes = row.old_bytes or 0
        if run.folders.exists(day):
            finished, (n_files, n_bytes) = run.folders.is_finished(
                day
            ), run.folders.usage(day)
        action = "skipped" if finished else "redone" if n_files else "new"
        outcomes.append((day.feed, day.target_date, action, n_files, n_bytes))
        if day.src_file is not None and not finished:
            pending.append(day)

    output_counts = run.folders.summarise(run.make(pending), n_lines=F.count("*"))
    outcomes_df = local_table(
        spark,
        outcomes,
        "feed string, target_date date, action string, old_files bigint, old_bytes bigint",
    )
    return outcomes_df.join(output_counts, ["feed", "target_date"], "left").selectExpr(
        *outcomes_df.columns,
        "src_file AS template_file",
        "coalesce(n_lines, 0) AS n_lines",
    )
