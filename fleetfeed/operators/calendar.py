"""Plan which synthetic days to generate and which template to use for each.

These tables have at most one row per feed and calendar day, regardless of feed size.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfeed.feeds import ALL_FEEDS
from fleetfeed.functions import times
from fleetfeed.operators.draws import random_position
from fleetfeed.operators.rows import explode_pairs


class DayPlan(NamedTuple):
    """Plan for one synthetic day: shift the template `src_file` from `file_day` to `target_date`.

    `prev_date` is the date assigned to template records that fall outside `file_day`.
    """

    feed: str
    target_date: date
    prev_date: date
    src_file: str
    file_day: date


DAY_SCHEMA = (
    "feed string, target_date date, prev_date date, src_file string, file_day date"
)


def collect_day_plans(plans: DataFrame) -> list[DayPlan]:
    """Collect the plan rows that have a template into a sorted list."""
    rows = plans.filter("src_file IS NOT NULL").select(*DayPlan._fields).collect()
    return sorted(DayPlan(*row) for row in rows)


def broadcast_days(df: DataFrame) -> DataFrame:
    """Broadcast a table with one narrow row per feed and day (a few hundred rows per year)."""
    return F.broadcast(df)


def date_series(start_date: str | Column, end_date: str | Column) -> Column:
    """Return an expression that generates one row per date in `[start_date, end_date]`."""
    return F.explode(F.sequence(start_date, end_date, F.expr("INTERVAL 1 DAY")))


def day_pairs(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's `file_day` pairs as structs `a` and `b` (later), with `value_cols`.

    Each group must have at most one row per day, which bounds its size and number of pairs.
    """
    days = F.sort_array(F.collect_list(F.struct("file_day", *value_cols))).alias("days")
    return explode_pairs(df.groupBy(*group_cols).agg(days), "days")


def _is_unknown_feed() -> Column:
    return ~F.coalesce(
        F.col("feed").isin([feed.name for feed in ALL_FEEDS]), F.lit(False)
    )


def validate_dates(run_dates: DataFrame) -> DataFrame:
    """Add the parsed `target_date` and the validation error `problem` (null for valid rows)."""
    target_date = times.parse_date(F.col("new_date"))
    error_code = F.when(_is_unknown_feed(), "unknown_feed").when(
        target_date.isNull(), "bad_date"
    )
    return run_dates.withColumns({"target_date": target_date, "problem": error_code})


def listed_targets(validated_dates: DataFrame) -> DataFrame:
    """Return each feed's distinct valid dates, with `prev_date` and `n_listed`.

    Expects the output of `validate_dates`. `prev_date` comes from the row with the lowest `run_id`
    and defaults to the previous day if it is missing or invalid.
    """
    listed_prev_date = times.parse_date(F.min_by("prev_date", "run_id"))
    return (
        validated_dates.filter("problem IS NULL")
        .groupBy("feed", "target_date")
        .agg(
            F.coalesce(listed_prev_date, F.date_sub("target_date", 1)).alias(
                "prev_date"
            ),
            F.count("*").alias("n_listed"),
        )
    )


def validate_ranges(run_ranges: DataFrame) -> DataFrame:
    """Add `begin_date`, `end_date` and the validation error `problem` (null for valid rows)."""

    def parse_compact_date(col_name: str) -> Column:
        timestamp_text = F.expr(
            f"if(length({col_name}) = 8, {col_name} || '000000', {col_name})"
        )
        return times.date_of(times.parse_compact_timestamp(timestamp_text))

    error_code = (
        F.when(_is_unknown_feed(), "unknown_feed")
        .when(F.isnull("begin_date"), "bad_begin")
        .when(F.isnull("end_date"), "bad_end")
        .when(F.expr("begin_date > end_date"), "reversed")
    )
    date_cols = {
        "begin_date": parse_compact_date("begin_text"),
        "end_date": parse_compact_date("end_text"),
    }
    return run_ranges.withColumns(date_cols).withColumn("problem", error_code)


def covered_targets(validated_ranges: DataFrame) -> DataFrame:
    """Expand the valid ranges from `validate_ranges` into one row per feed and date."""
    return (
        validated_ranges.filter("problem IS NULL")
        .select(
            "feed",
            "range_id",
            date_series("begin_date", "end_date").alias("target_date"),
        )
        .groupBy("feed", "target_date")
        .agg(F.count("*").alias("n_ranges"), F.min("range_id").alias("first_range_id"))
        .withColumn("prev_date", F.date_sub("target_date", 1))
    )


def _with_template(
    targets: DataFrame, templates: DataFrame, selector: Column
) -> DataFrame:
    """Add the `src_file` and `file_day` of the template picked by `selector`.

    `selector` reads the `templates` column, an array of the feed's templates sorted oldest first.
    Both added columns are null if the feed has no templates.
    """
    templates_by_feed = (
        templates.groupBy("feed")
        .agg(F.expr("sort_array(collect_set(struct(file_day, src_file))) AS templates"))
        .agg(F.expr("map_from_entries(collect_list(struct(feed, templates)))"))
        .scalar()
    )
    with_candidates = targets.withColumn(
        "templates", F.try_element_at(templates_by_feed, "feed")
    )
    return with_candidates.withColumn("choice", selector).select(
        *targets.columns, "choice.*"
    )


def with_drawn_template(
    targets: DataFrame, templates: DataFrame, seed: int
) -> DataFrame:
    """Assign each target a uniformly sampled template, independently of the other targets."""
    position = random_position(F.array_size("templates"), seed, "feed", "target_date")
    return _with_template(
        targets, templates, F.element_at("templates", position.cast("int"))
    )


def with_weekday_template(targets: DataFrame, templates: DataFrame) -> DataFrame:
    """Assign each target the latest same-weekday template, falling back to the latest overall."""
    same_weekday_sql = (
        "filter(templates, t -> weekday(t.file_day) = weekday(target_date))"
    )
    selector = F.expr(f"coalesce(array_max({same_weekday_sql}), array_max(templates))")
    return _with_template(targets, templates, selector)


def with_nearest_template(targets: DataFrame, templates: DataFrame) -> DataFrame:
    """Assign each target the template with the closest date, preferring the earlier on ties."""
    distances_sql = "transform(templates, t -> struct(abs(datediff(t.file_day, target_date)), t AS t))"
    return _with_template(targets, templates, F.expr(f"array_min({distances_sql}).t"))
