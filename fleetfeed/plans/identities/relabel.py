"""Jobs that relabel an entire feed using a mapping list, leaving dates unchanged.

Mappings are read from the archive unless another path is given. Lines are written in their
original order to `<output>/relabelled/<feed>/`, partitioned by source file.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetfeed.feeds import BUS, FRAMED, TAXI, Feed
from fleetfeed.operators import id_lists
from fleetfeed.session import resolve_output_folder
from fleetfeed.sinks.text import write_lines
from fleetfeed.sources.archive import Archive


def _write_relabelled(
    relabelled: DataFrame, output: str | None, feed: Feed
) -> DataFrame:
    folder = f"{resolve_output_folder(relabelled.sparkSession, output)}/relabelled/{feed.name}"
    write_lines(relabelled, folder, by=["src_file"], order=["line_id"])
    return relabelled


def taxi_remap_by_list(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    id_maps: str | None = None,
) -> DataFrame:
    """Set each taxi's id and plate to its new id from `id_maps`; unmapped taxis keep theirs."""
    archive = Archive(spark, source)
    mappings = archive.read_list("id_maps", id_maps)
    relabelled = id_lists.relabel_taxis(archive.lines(TAXI), mappings).selectExpr(
        "line_id", "src_file", "id AS old_id", "new_id", "mapped", "out_line"
    )
    return _write_relabelled(relabelled, output, TAXI)


def bus_remap_by_list(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    bus_maps: str | None = None,
) -> DataFrame:
    """Relabel buses using `bus_maps`, matching on the full identity and falling back to the plate.

    Returns one row per record, with the match type in `matched`: `identity`, `plate` or `none`.
    """
    archive = Archive(spark, source)
    mappings = archive.read_list("bus_maps", bus_maps)
    relabelled = id_lists.relabel_buses(archive.lines(BUS), mappings).selectExpr(
        "line_id",
        "src_file",
        "matched",
        "image.vehicleNo AS new_no",
        "image.vehicleId AS new_id",
        "image.vehicleCode AS new_code",
        "out_line",
    )
    return _write_relabelled(relabelled, output, BUS)


def framed_remap_by_list(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    id_maps: str | None = None,
) -> DataFrame:
    """Replace whole-token matches of the device ids from `id_maps` in framed lines.

    A token is a maximal alphanumeric sequence. Unlike in a day rewrite, new ids are never truncated
    and ids embedded in longer tokens are left unchanged. Returns one row per valid line.
    """
    archive = Archive(spark, source)
    mappings = archive.read_list("id_maps", id_maps)
    relabelled = id_lists.relabel_tokens(archive.lines(FRAMED), mappings).select(
        "line_id", "src_file", "n_replaced", "out_line"
    )
    return _write_relabelled(relabelled, output, FRAMED)
