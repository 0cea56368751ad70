"""Generate a single synthetic day from a recorded day.

The output is test data. It reuses the template's real ids and leaves positions unchanged, so it is
not anonymized and does not represent real observations for the new date.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.errors import FleetFeedError
from fleetfeed.feeds import BUS, FRAMED, TAXI, Feed
from fleetfeed.functions import frames, times
from fleetfeed.operators import calendar, parsing
from fleetfeed.operators.calendar import DayPlan
from fleetfeed.operators.census import profile_feed
from fleetfeed.operators.draws import DEFAULT_SEED
from fleetfeed.operators.rewrite import ID_WIDTH, IdRemapRule, rewrite_lines
from fleetfeed.operators.rows import project_once, local_table
from fleetfeed.session import resolve_output_folder, run_concurrently
from fleetfeed.sinks.days import DayFolders
from fleetfeed.sinks.quarantine import BadLinePolicy, handle_bad_lines
from fleetfeed.sources.archive import Archive

DEFAULT_NEW_DATE = date(2016, 12, 2)

# Sentinel template name: rewrite each of the feed's dated files independently.
ALL_TEMPLATES = "all"

_RESULT_COLUMNS = {
    TAXI: ["id AS old_id", "image.id AS new_id", "new_time"],
    BUS: [
        "vehicleNo AS old_no",
        "image.vehicleNo AS new_no",
        "image.vehicleId AS new_id",
        "image.vehicleCode AS new_code",
        "new_time",
    ],
    FRAMED: ["new_time", "old_ids", "new_ids"],
}


def plan_day(
    archive: Archive,
    feed: Feed,
    new_date: date,
    prev_date: date | None,
    template: str | None,
    seed: int,
) -> list[DayPlan]:
    """Plan `new_date` from a named template, `ALL_TEMPLATES`, or a random template if None."""
    prev_date = prev_date or new_date - timedelta(days=1)
    if template is None:
        target = local_table(
            archive.spark,
            [(feed.name, new_date, prev_date)],
            "feed string, target_date date, prev_date date",
        )
        planned = calendar.with_drawn_template(target, archive.templates([feed]), seed)
        if days := calendar.collect_day_plans(planned):
            return days
        raise FleetFeedError(f"the {feed.name} feed has no template to draw from")

    files = archive.dated_files(
        [feed], None if template == ALL_TEMPLATES else [template]
    ).collect()
    days = sorted(
        DayPlan(feed.name, new_date, prev_date, f.src_file, f.file_day) for f in files
    )
    if not days and template != ALL_TEMPLATES:
        raise FleetFeedError(f"{template} is not a dated file of the {feed.name} feed")
    return days


def make_day(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed: Feed,
    new_date: date,
    prev_date: date | None = None,
    template: str | None = None,
    seed: int = DEFAULT_SEED,
    on_bad: BadLinePolicy = "quarantine",
    whole_identity: bool = False,
    id_width: int = ID_WIDTH,
    cut_ids: bool = True,
) -> DataFrame:
    """Generate a synthetic day for any feed by permuting a template's ids and changing its date.

    If `template` is omitted, one is sampled from the feed's template list. Records dated outside
    the template's day move to `prev_date`, which defaults to the day before `new_date`. Lines are
    written to `<output>/<feed>/<new_date>_from_<template date>/`, which must not already exist.
    The part files preserve the template's line order.

    Bus records are matched by plate, or by plate, id and code if `whole_identity` is set. In framed
    logs, ids of at least `id_width` characters are remapped, and truncated to that width if
    `cut_ids` is set. Returns the written lines with their old and new ids.
    """
    rule = IdRemapRule(seed, whole_identity, id_width, cut_ids)
    archive = Archive(spark, source)
    output = resolve_output_folder(spark, output)
    days = plan_day(archive, feed, new_date, prev_date, template, seed)
    folders = DayFolders(spark, output, per_template=True)
    folders.require_absent(days)

    profile = profile_feed(archive.lines(feed, [day.src_file for day in days]), feed)
    rewritten, _ = run_concurrently(
        spark,
        lambda: rewrite_lines(profile, days, rule),
        lambda: handle_bad_lines([profile], output, on_bad),
    )
    folders.write(rewritten, days, seed)
    return rewritten.selectExpr(
        "line_id", "src_file", *_RESULT_COLUMNS[feed], "out_line", "true AS synthetic"
    )


def taxi_day_rewrite(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    new_date: date = DEFAULT_NEW_DATE,
    prev_date: date | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a synthetic day from every recorded taxi day, permuting its ids.

    Runs `make_day` on all dated files, with a separate id mapping per file. Returns one row per
    record with `old_id`, `new_id`, `new_time` and the written `out_line`.
    """
    dates = {"new_date": new_date, "prev_date": prev_date}
    return make_day(
        spark, source, output, feed=TAXI, template=ALL_TEMPLATES, seed=seed, **dates
    )


def bus_day_rewrite(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    new_date: date = DEFAULT_NEW_DATE,
    prev_date: date | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a synthetic day from every recorded bus day, permuting plate, id and code together.

    Runs `make_day` on all dated files, with a separate id mapping per file. Returns one row per
    record with its old plate, its new plate, id and code, `new_time` and the written `out_line`.
    """
    dates = {"new_date": new_date, "prev_date": prev_date}
    return make_day(
        spark, source, output, feed=BUS, template=ALL_TEMPLATES, seed=seed, **dates
    )


def framed_day_rewrite(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    new_date: date = DEFAULT_NEW_DATE,
    id_width: int = ID_WIDTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a synthetic day from every recorded framed day, remapping ids anywhere in a line.

    Runs `make_day` on all dated files, with a separate id mapping per file. Returns one row per
    valid line with its `old_ids`, their untruncated `new_ids` and the written `out_line`.
    """
    options = {"new_date": new_date, "id_width": id_width}
    return make_day(
        spark, source, output, feed=FRAMED, template=ALL_TEMPLATES, seed=seed, **options
    )


def framed_stamp_shift(
    spark: SparkSession, source: str, *, new_date: date = DEFAULT_NEW_DATE
) -> DataFrame:
    """Shift framed days to a new date, including the device timestamps in their segments.

    A regular rewrite changes only the header date, leaving the payload on the template's date.

    Returns one row per valid line of each dated file. Timestamps move by `shift_days`, the offset
    from the file's date to `new_date`; `n_shifted` counts the valid timestamps that were shifted.
    A timestamp that would fall outside the years 1 to 9999 is left unchanged and not counted. Ids
    and the trailer are also unchanged.
    """
    line = F.col("raw_line")
    parts = F.split(line, r"\*")
    shifted = F.transform(
        parts,
        lambda part, index: F.when(
            index.between(1, F.col("n_segments")),
            frames.with_shifted_stamp(part, F.col("shift_days")),
        ),
    )
    shifted_line = F.array_join(
        F.zip_with("shifted", parts, lambda a, b: F.coalesce(a, b)), "*"
    )
    derived_columns = {
        "shift_days": F.date_diff(F.lit(new_date), "file_day"),
        "n_segments": frames.segment_count(line),
    }
    return (
        parsing.filter_good_lines(Archive(spark, source).dated_lines(FRAMED), FRAMED)
        .select("*", project_once(derived_columns))
        .select("*", project_once({"shifted": shifted}))
        .select(
            "line_id",
            "src_file",
            "shift_days",
            F.size(F.array_compact("shifted")).cast("long").alias("n_shifted"),
            times.replace_date_prefix(shifted_line, F.lit(new_date)).alias("out_line"),
            F.lit(True).alias("synthetic"),
        )
    )
