"""Detection of position jumps, trips and stop visits in taxi and bus trajectories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import BUS, JSON_FEEDS, TAXI
from fleetfeed.functions.positions import great_circle_km
from fleetfeed.functions.times import SECONDS_PER_HOUR
from fleetfeed.operators import parsing
from fleetfeed.operators.ordering import RunRule, collapse_runs, with_adjacent_rows
from fleetfeed.operators.rows import union_all
from fleetfeed.session import materialize
from fleetfeed.sources.archive import Archive

MAX_GAP_SECONDS = 600

_POINT_COLUMNS = [
    "event_time",
    "line_id",
    "try_cast(lon AS double) lon",
    "try_cast(lat AS double) lat",
]


def track_jump_check(
    spark: SparkSession,
    source: str,
    *,
    least_km: float = 1.0,
    top_speed_kmh: float = 200.0,
) -> DataFrame:
    """Count implausible jumps per trajectory, which indicate shared ids or faulty positions.

    A segment between consecutive fixes is a jump if it is longer than `least_km` and implies a
    speed above `top_speed_kmh`. `driven_km` is the total length of all other segments.
    """
    archive = Archive(spark, source)
    fixes = union_all(
        parsing.parse_fixes(archive.lines(feed), feed).selectExpr(
            f"'{feed.name}' AS feed",
            "src_file",
            f"{feed.vehicle} AS vehicle",
            *_POINT_COLUMNS,
        )
        for feed in JSON_FEEDS
    )
    track_key = ["feed", "src_file", "vehicle"]
    km = great_circle_km(*map(F.col, ("previous.lon", "previous.lat", "lon", "lat")))
    gap_seconds = F.expr("unix_seconds(event_time) - unix_seconds(previous.event_time)")
    threshold_km = F.greatest(
        F.lit(least_km), gap_seconds * top_speed_kmh / SECONDS_PER_HOUR
    )
    return (
        with_adjacent_rows(fixes, track_key, ["event_time", "lon", "lat"])
        .withColumns({"km": km, "reach_km": threshold_km})
        .groupBy(*track_key)
        .agg(
            F.count("*").alias("n_fixes"),
            F.expr("count_if(km > reach_km) AS n_jumps"),
            F.expr(
                "min(if(km > reach_km, struct(event_time, line_id), NULL)).line_id"
            ).alias("first_jump_line_id"),
            F.expr("sum(if(km <= reach_km, km, 0)) AS driven_km"),
        )
    )


def taxi_trips(
    spark: SparkSession, source: str, *, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Segment taxi trajectories into passenger trips, with their endpoints and lengths.

    Taxis are keyed by id and plate to distinguish those that share a factory-default id.

    A trip is two or more consecutive fixes with `carry` 1 and no gap longer than
    `max_gap_seconds`. `length_km` is the sum of the great-circle distances between them.
    """
    fixes = parsing.parse_fixes(Archive(spark, source).lines(TAXI), TAXI).selectExpr(
        "src_file",
        "id",
        "vehicleNo AS vehicle_no",
        "carry = '1' AS hired",
        *_POINT_COLUMNS,
    )
    km = great_circle_km(
        *map(F.col, ("origin.lon", "origin.lat", "target.lon", "target.lat"))
    )
    rule = RunRule(
        keys=["src_file", "id", "vehicle_no"],
        same=["hired"],
        max_gap_seconds=max_gap_seconds,
        ends=["lon", "lat"],
        step_sums={"length_km": km},
    )
    trips = collapse_runs(fixes, rule).filter("hired AND n_rows > 1")
    return trips.selectExpr(
        "first_line_id AS start_line_id",
        *rule.keys,
        "first_event_time AS start_time",
        "last_event_time AS end_time",
        "first_lon AS start_lon",
        "first_lat AS start_lat",
        "last_lon AS end_lon",
        "last_lat AS end_lat",
        "n_rows AS n_fixes",
        "length_km",
    )


def bus_stop_visits(
    spark: SparkSession, source: str, *, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Segment bus trajectories into stop visits, with the dwell time and headway of each.

    Headway is the time since the previous arrival at the stop on the same route and direction.

    A visit is a run of consecutive records for one plate with the same route, direction and stop,
    and no gap longer than `max_gap_seconds`.
    """
    stop_key = ["route_name", "is_link_up", "current_stop"]
    records = parsing.filter_good_lines(
        Archive(spark, source).lines(BUS), BUS
    ).withColumnsRenamed(
        {
            "vehicleNo": "vehicle_no",
            "routeName": "route_name",
            "currentStop": "current_stop",
        }
    )
    rule = RunRule(
        keys=["src_file", "vehicle_no"], same=stop_key, max_gap_seconds=max_gap_seconds
    )
    visits = collapse_runs(records, rule).selectExpr(
        *rule.keys,
        *stop_key,
        "first_event_time AS event_time",
        "first_line_id AS line_id",
        "n_rows AS n_records",
        "unix_seconds(last_event_time) - unix_seconds(first_event_time) AS dwell_seconds",
    )
    return with_adjacent_rows(
        materialize(visits), ["src_file", *stop_key], ["event_time"]
    ).selectExpr(
        "line_id AS first_line_id",
        *rule.keys,
        *stop_key,
        "event_time AS arrived_at",
        "n_records",
        "dwell_seconds",
        "unix_seconds(event_time) - unix_seconds(previous.event_time) AS headway_seconds",
    )
