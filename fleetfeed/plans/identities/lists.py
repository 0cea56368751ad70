"""Validate a manually maintained id mapping list, from the archive or a given path, before use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.operators import graphs, id_lists
from fleetfeed.sources.archive import Archive


def id_list_check(
    spark: SparkSession, source: str, *, id_maps: str | None = None
) -> DataFrame:
    """Validate `id_maps` against the taxi and framed feeds; a valid list returns no rows.

    The `problem` column is one of:

    - `unlisted`: a vehicle has no mapping; `n` counts its reports.
    - `unused`: a mapping matches no vehicle; `n` counts its rows in the list.
    - `merged`: multiple vehicles would end up with the same id; `n` counts the vehicles.
    - `contradicted`: an id has conflicting mappings; `n` counts its distinct new ids.
    """
    archive = Archive(spark, source)
    report_counts = (
        archive.reports(id_lists.SINGLE_ID_FEEDS)
        .groupBy("feed", F.col("vehicle").alias("id"))
        .agg(F.count("*").alias("n_reports"))
    )
    mappings = (
        id_lists.filter_valid_mappings(archive.read_list("id_maps", id_maps))
        .groupBy("feed", F.col("old_id").alias("id"))
        .agg(
            F.max_by("new_id", "map_id").alias("new_id"),
            F.count("*").alias("n_rows"),
            F.count_distinct("new_id").alias("n_new_ids"),
        )
    )
    findings = report_counts.join(mappings, ["feed", "id"], "full").selectExpr(
        "feed",
        """stack(4,
            'unlisted', id, if(new_id IS NULL, n_reports, NULL),
            'unused', id, if(n_reports IS NULL, n_rows, NULL),
            'contradicted', id, if(n_new_ids > 1, n_new_ids, NULL),
            'merged', coalesce(new_id, id), if(n_reports IS NULL, NULL, 1L)
        ) AS (problem, id, n)""",
    )
    return (
        findings.filter("n IS NOT NULL")
        .groupBy("feed", "problem", "id")
        .agg(F.sum("n").alias("n"))
        .filter("problem != 'merged' OR n > 1")
    )


def id_map_chains(
    spark: SparkSession, source: str, *, id_maps: str | None = None
) -> DataFrame:
    """Resolve each mapping in `id_maps` transitively to its final id or the cycle it enters.

    This shows the effect of applying the mappings repeatedly.

    Each row has either a `final_id` and the number of hops to it (`n_moves`), or the smallest id in
    the cycle (`ring_id`) and the cycle length (`ring_size`). A self-mapping is a cycle of length 1.
    """
    mappings = Archive(spark, source).read_list("id_maps", id_maps)
    edges = id_lists.get_latest_mappings(mappings).selectExpr(
        "struct(feed, old_id AS id) AS node", "struct(feed, new_id AS id) AS next"
    )
    return graphs.follow_links(edges).selectExpr(
        "node.feed",
        "node.id AS old_id",
        "final.id AS final_id",
        "n_moves",
        "ring.id AS ring_id",
        "ring_size",
    )
