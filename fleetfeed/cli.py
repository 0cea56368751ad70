"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from fleetfeed.errors import FleetFeedError
from fleetfeed.feeds import Feed, feed_named
from fleetfeed.plans.identities import (
    buses,
    devices,
    lists,
    permutations,
    relabel,
    taxis,
)
from fleetfeed.plans.loading import exports, ingest, merging, text_files
from fleetfeed.plans.models import resampling, shifts, speeds, volumes
from fleetfeed.plans.movement import grid, tracks
from fleetfeed.plans.quality import copies, estimates, profiles, screening
from fleetfeed.plans.synthesis import (
    audit,
    backfill,
    days,
    gaps,
    load_tests,
    outages,
    reconciliation,
    resample,
)
from fleetfeed.session import build_session
from fleetfeed.sources.archive import LIST_SCHEMAS
from fleetfeed.streaming import device_state, monitors, replay, rewrites
from fleetfeed.streaming.runner import Pace

JOBS: tuple[Callable[..., DataFrame], ...] = (
    days.make_day,
    days.taxi_day_rewrite,
    days.bus_day_rewrite,
    days.framed_day_rewrite,
    days.framed_stamp_shift,
    load_tests.day_replay_schedule,
    load_tests.fleet_overlay_day,
    resample.framed_log_resample,
    resample.framed_trajectory_export,
    resample.resample_loss,
    backfill.framed_backfill_days_back,
    backfill.framed_backfill_date_list,
    backfill.json_feeds_backfill,
    backfill.range_backfill,
    backfill.bus_weekday_backfill,
    backfill.backfill_resume,
    backfill.date_range_expansion,
    audit.backfill_audit,
    gaps.archive_gap_fill,
    outages.outage_fill,
    reconciliation.rewrite_reconciliation,
    ingest.taxi_feed_ingest,
    ingest.bus_feed_ingest,
    ingest.framed_segment_ingest,
    ingest.bad_line_quarantine,
    ingest.strict_file_load,
    merging.late_record_merge,
    merging.vehicle_registry_upsert,
    text_files.import_text_files,
    text_files.export_text_files,
    exports.json_fixed_layout,
    exports.framed_sorted_export,
    exports.vehicle_sample,
    permutations.id_permutation_export,
    permutations.bus_identity_permutation,
    relabel.taxi_remap_by_list,
    relabel.bus_remap_by_list,
    relabel.framed_remap_by_list,
    lists.id_list_check,
    lists.id_map_chains,
    taxis.taxi_shared_ids,
    devices.id_cut_collisions,
    devices.embedded_id_hits,
    devices.device_clock_offsets,
    devices.address_identity_leak,
    buses.bus_plate_conflicts,
    buses.bus_identity_history,
    buses.bus_identity_groups,
    profiles.source_file_catalog,
    profiles.feed_profile,
    profiles.json_key_census,
    profiles.spillover_profile,
    profiles.resent_record_profile,
    profiles.fleet_turnover,
    screening.template_day_screening,
    screening.feed_outages,
    copies.copied_day_detection,
    copies.copied_track_relink,
    copies.similar_tracks,
    estimates.approx_fleet_size,
    estimates.fleet_size_between,
    estimates.approx_fleet_overlap,
    estimates.approx_heavy_senders,
    estimates.approx_report_gaps,
    tracks.track_jump_check,
    tracks.taxi_trips,
    tracks.bus_stop_visits,
    grid.position_grid,
    grid.day_pattern_distance,
    speeds.taxi_speed_fill,
    shifts.shift_clusters,
    resampling.resampled_track_detector,
    volumes.hourly_volume_forecast,
    rewrites.stream_taxi_rewrite,
    rewrites.stream_framed_rebuild,
    monitors.stream_bus_dedup,
    monitors.stream_latest_position,
    monitors.stream_feed_counts,
    device_state.stream_id_assignment,
    device_state.stream_device_sessions,
    replay.replay_id_assignment,
)

_CONVERTERS = {date: date.fromisoformat, Feed: feed_named}

# Help text for common options. Job-specific options are documented in the job's description.
_HELP = {
    "source": "the folder to read, usually an archive",
    "output": "the folder below which the job writes",
    "feed": "taxi, bus or framed",
    "files": "names of the files to read, if not all",
    "template": f"the name of a dated file, or '{days.ALL_TEMPLATES}'",
    "new_date": "yyyy-MM-dd",
    "prev_date": "yyyy-MM-dd",
    "seed": "the same seed gives the same draws",
    **dict.fromkeys(
        LIST_SCHEMAS, "a CSV or Parquet list to use instead of the archive's"
    ),
    "bytes_per_batch": "the most input that one batch takes",
    "files_per_batch": "the same in files; overrides --bytes-per-batch",
    "interval": "keep running and look for files this often, such as '1 minute'",
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if get_origin(annotation) is UnionType:
        (annotation,) = (
            member for member in get_args(annotation) if member is not NoneType
        )

    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(annotation) is Literal:
        kwargs = {"choices": get_args(annotation)}
    elif get_origin(annotation) is list:
        kwargs = {"nargs": "+"}
    else:
        kwargs = {"type": _CONVERTERS.get(annotation, annotation)}

    help_text = _HELP.get(name, "")
    # Require --output: the randomly named default for trial runs is not useful from the CLI.
    if default is inspect.Parameter.empty or name == "output":
        kwargs["required"] = True
    elif default is not None:
        kwargs["default"] = default
        help_text += " (default: %(default)s)"
    parser.add_argument(f"--{name.replace('_', '-')}", help=help_text, **kwargs)


def _parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetfeed", description="Load, check and rewrite vehicle-position feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in _parameters(job):
            if parameter.annotation is Pace:
                for field in fields(Pace):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="save the returned table as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print N of its rows (default: 20)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in `argv` and return the exit code."""
    args = vars(build_parser().parse_args(argv))
    job_kwargs = {
        parameter.name: (
            Pace(**{field.name: args[field.name] for field in fields(Pace)})
            if parameter.annotation is Pace
            else args[parameter.name]
        )
        for parameter in _parameters(args["job"])
    }
    logging.basicConfig(format="%(levelname)s %(message)s")
    log = logging.getLogger("fleetfeed")
    log.setLevel(logging.INFO)

    start = time.monotonic()
    spark = build_session()
    try:
        result = args["job"](spark, **job_kwargs)
    except (FleetFeedError, ValueError) as error:
        print(f"fleetfeed: {error}", file=sys.stderr)
        return 1
    if args["save"]:
        result.write.parquet(args["save"])
        result = spark.read.parquet(args["save"])
    if args["show"]:
        result.show(args["show"], truncate=60)
    log.info("finished in %.1f s", time.monotonic() - start)
    return 0
