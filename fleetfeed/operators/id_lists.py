"""Apply manually maintained id mappings to the feeds.

Each mapping is applied once, so ids can be swapped and chains are not resolved transitively.
Relabelled lines are partitioned with `partition_by_line_range` so they can be written in order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfeed.feeds import BUS, FRAMED, TAXI, Feed
from fleetfeed.functions import json_lines, times
from fleetfeed.operators import parsing
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.operators.occurrences import LETTER_OR_NUMBER, IdSearch, filled
from fleetfeed.operators.ordering import join_in_line_ranges
from fleetfeed.operators.rewrite import identity_replacements

SINGLE_ID_FEEDS = (TAXI, FRAMED)

# Maps each bus identity field to its mapping table column, without the `old_` or `new_` prefix.
BUS_MAPPING_COLUMNS = {
    "vehicleNo": "vehicle_no",
    "vehicleId": "vehicle_id",
    "vehicleCode": "vehicle_code",
}


def filter_valid_mappings(id_maps: DataFrame) -> DataFrame:
    """Return the mappings for single-id feeds that have a non-null `old_id` and `new_id`."""
    is_single_id_feed = F.col("feed").isin([feed.name for feed in SINGLE_ID_FEEDS])
    return id_maps.filter(is_single_id_feed).dropna(subset=["old_id", "new_id"])


def get_latest_mappings(id_maps: DataFrame) -> DataFrame:
    """Return the latest valid `new_id` for each `feed` and `old_id`."""
    latest_id = F.max_by("new_id", "map_id").alias("new_id")
    return filter_valid_mappings(id_maps).groupBy("feed", "old_id").agg(latest_id)


def _get_feed_mappings(id_maps: DataFrame, feed: Feed) -> DataFrame:
    mappings = get_latest_mappings(id_maps).filter(F.col("feed") == feed.name)
    return mappings.selectExpr(f"old_id AS {feed.vehicle}", "new_id AS listed_id")


def with_mapped_id(
    reports: DataFrame, feed: Feed, id_maps: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Add `new_id` (the mapped vehicle id, or the original if unmapped) and a `mapped` flag.

    If `reports` is streaming, `history` must hold the reports seen so far, for hot key detection.
    """
    return _join_mappings(
        reports, feed, LookupTable.of(_get_feed_mappings(id_maps, feed)), history
    )


def _join_mappings(
    reports: DataFrame,
    feed: Feed,
    mappings: LookupTable,
    history: DataFrame | None = None,
) -> DataFrame:
    return mappings.attach(reports, [feed.vehicle], so_far=history).selectExpr(
        "* EXCEPT (listed_id)",
        f"coalesce(listed_id, {feed.vehicle}) AS new_id",
        "listed_id IS NOT NULL AS mapped",
    )


def relabel_taxis(lines: DataFrame, id_maps: DataFrame) -> DataFrame:
    """Return taxi records with `new_id`, `mapped` and `out_line`; mapped ids also set the plate."""
    mappings = LookupTable.of(_get_feed_mappings(id_maps, TAXI))
    records = join_in_line_ranges(
        lines,
        mappings,
        lambda df: _join_mappings(parsing.filter_good_lines(df, TAXI), TAXI, mappings),
    )
    record = F.col("record")
    replacements = identity_replacements(TAXI, {"id": F.col("new_id")})
    out_line = F.when(
        F.col("mapped"), json_lines.replace_field_values(record, TAXI, replacements)
    )
    return records.withColumn("out_line", out_line.otherwise(record))


def relabel_buses(lines: DataFrame, bus_maps: DataFrame) -> DataFrame:
    """Return bus records with their new identity `image`, match type `matched` and `out_line`.

    Uses the latest mapping for the full identity, falling back to the latest for the plate.
    """
    old_cols = [f"old_{name} AS {field}" for field, name in BUS_MAPPING_COLUMNS.items()]
    new_cols = [f"new_{name} AS {field}" for field, name in BUS_MAPPING_COLUMNS.items()]
    identity_lookup = LookupTable.of(
        bus_maps.dropna()
        .selectExpr(
            *old_cols,
            f"struct(map_id, struct({', '.join(new_cols)}) AS image) AS entry",
        )
        .groupBy(*BUS.identity)
        .agg(F.max("entry").alias("for_identity"))
    )
    plate_lookup = identity_lookup.narrowed(
        lambda entries: entries.groupBy(BUS.vehicle).agg(
            F.max("for_identity").alias("for_plate")
        )
    )

    def join_bus_mappings(df: DataFrame) -> DataFrame:
        records = parsing.filter_good_lines(df, BUS)
        return plate_lookup.attach(
            identity_lookup.attach(records, BUS.identity), [BUS.vehicle]
        )

    original_identity_sql = f"struct({', '.join(BUS.identity)})"
    joined = join_in_line_ranges(lines, identity_lookup, join_bus_mappings).selectExpr(
        "* EXCEPT (for_identity, for_plate)",
        f"coalesce(for_identity.image, for_plate.image, {original_identity_sql}) AS image",
        """CASE WHEN for_identity IS NOT NULL THEN 'identity'
                WHEN for_plate IS NOT NULL THEN 'plate'
                ELSE 'none' END AS matched""",
    )
    replacements = identity_replacements(BUS, F.col("image"))
    return joined.withColumn(
        "out_line", json_lines.replace_field_values(F.col("record"), BUS, replacements)
    )


def relabel_tokens(lines: DataFrame, id_maps: DataFrame) -> DataFrame:
    """Replace mapped ids in valid framed lines, adding `out_line` and `n_replaced`.

    Only whole tokens (maximal alphanumeric runs) after the line's timestamp are replaced.
    """
    is_token = times.is_full_match(F.col("device_id"), f"{LETTER_OR_NUMBER}+")
    mappings = _get_feed_mappings(id_maps, FRAMED).withColumnRenamed(
        "listed_id", "replacement"
    )
    return (
        IdSearch(mappings.filter(is_token))
        .cut_at_tokens(lines)
        .withColumn("n_replaced", F.size("old_ids").cast("long"))
        .withColumn("out_line", F.concat("time", filled(F.col("replacements"))))
    )
