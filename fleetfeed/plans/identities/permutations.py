"""Archive-wide id permutations, saved so that a rewrite can be reproduced or reversed.

Each permutation is saved as a mapping list for the jobs in `relabel`; swapping its old and new
columns gives the inverse mapping. Every new id is a real id from the same feed, so this is not
anonymisation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import BUS
from fleetfeed.operators import parsing
from fleetfeed.operators.draws import DEFAULT_SEED, check_permutation, permute
from fleetfeed.operators.id_lists import BUS_MAPPING_COLUMNS, SINGLE_ID_FEEDS
from fleetfeed.session import materialize, resolve_output_folder, run_concurrently
from fleetfeed.sinks.text import write_lines
from fleetfeed.sources.archive import Archive
from fleetfeed.storage import Storage


def _build_validated_permutation(
    id_counts: DataFrame, key_columns: list[str], group_columns: list[str], seed: int
) -> DataFrame:
    ids = materialize(id_counts)
    mapping = materialize(permute(ids, key_columns, group_columns, seed))
    check_permutation(mapping, ids, key_columns, group_columns)
    return mapping


def id_permutation_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Permute taxi and device ids per feed and write `old,new` lines to `<output>/id_pairs/`.

    The text output is not escaped. The Parquet mapping list `<output>/id_permutation` holds the
    same pairs and is lossless even for ids that contain commas or line breaks.
    """
    output = resolve_output_folder(spark, output)
    text_folder = f"{output}/id_pairs"
    mapping_folder = f"{output}/id_permutation"
    for folder in (text_folder, mapping_folder):
        Storage(spark, output).require_absent(folder)
    id_counts = (
        Archive(spark, source)
        .reports(SINGLE_ID_FEEDS)
        .groupBy("feed", F.col("vehicle").alias("old_id"))
        .agg(F.count("*").alias("n_reports"))
    )
    pairs = _build_validated_permutation(
        id_counts, ["old_id"], ["feed"], seed
    ).selectExpr(
        "feed",
        "old_id",
        "image.old_id AS new_id",
        "concat(old_id, ',', image.old_id) AS pair_text",
        "n_reports",
    )
    mappings = pairs.selectExpr("0L AS map_id", "feed", "old_id", "new_id")
    run_concurrently(
        spark,
        lambda: write_lines(
            pairs, text_folder, by=["feed"], line="pair_text", order=["old_id"]
        ),
        lambda: mappings.write.parquet(mapping_folder),
    )
    return pairs


def bus_identity_permutation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Permute bus identities and write the mapping list to `<output>/bus_permutation`.

    The plate, id and terminal code are always remapped as a unit.
    """
    folder = f"{resolve_output_folder(spark, output)}/bus_permutation"
    Storage(spark, folder).require_absent(folder)
    identity_counts = (
        parsing.filter_good_lines(Archive(spark, source).lines(BUS), BUS)
        .groupBy(*BUS.identity)
        .agg(F.count("*").alias("n_records"))
    )
    pairs = _build_validated_permutation(
        identity_counts, list(BUS.identity), [], seed
    ).selectExpr(
        *(f"{field} AS old_{name}" for field, name in BUS_MAPPING_COLUMNS.items()),
        *(
            f"image.{field} AS new_{name}"
            for field, name in BUS_MAPPING_COLUMNS.items()
        ),
        "n_records",
    )
    pairs.selectExpr("0L AS map_id", "*").write.parquet(folder)
    return pairs.toDF(
        "old_no", "old_id", "old_code", "new_no", "new_id", "new_code", "n_records"
    )
