"""Near-duplicate detection for taxi days and trajectories.

A rewrite changes ids and dates but preserves each fix's fingerprint (`mark` in column names):
its time of day and position.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import TAXI
from fleetfeed.functions import positions, times
from fleetfeed.operators import parsing, track_matching
from fleetfeed.operators.rows import explode_pairs
from fleetfeed.session import materialize
from fleetfeed.sources.archive import Archive

SLOT_SECONDS = 600


def _fix_fingerprint() -> Column:
    return F.concat_ws(" ", F.substring_index("time", " ", -1), "lon", "lat")


def copied_day_detection(
    spark: SparkSession, source: str, *, least_overlap: float = 0.5
) -> DataFrame:
    """Find taxi days that share most of their fingerprints, so copies aren't treated as real data.

    `overlap` is relative to the smaller day, so downsampled copies are also detected. A day is
    `relabelled` if every plate equals its id, as is the case after a rewrite.
    """
    records = parsing.filter_good_lines(Archive(spark, source).dated_lines(TAXI), TAXI)

    # Pre-aggregate fingerprints that occur on the same set of days before generating day pairs.
    day_sets = materialize(
        records.groupBy(F.when(parsing.is_fix(), _fix_fingerprint()).alias("mark"))
        .agg(
            F.expr("sort_array(collect_set(file_day)) AS days"),
            F.expr(
                "sort_array(collect_set(if(vehicleNo = id, NULL, file_day))) AS plated_days"
            ),
        )
        .groupBy("days", "plated_days")
        .agg(F.count("mark").alias("n_marks"))
    )
    daily_stats = (
        day_sets.withColumn("file_day", F.explode("days"))
        .groupBy("file_day")
        .agg(
            F.sum("n_marks"),
            F.expr("NOT bool_or(array_contains(plated_days, file_day))"),
        )
    )
    pairs = (
        explode_pairs(day_sets, "days")
        .groupBy(F.col("a").alias("day_a"), F.col("b").alias("day_b"))
        .agg(F.sum("n_marks").alias("n_shared"))
    )
    for side in "ab":
        side_stats = daily_stats.toDF(
            f"day_{side}", f"n_marks_{side}", f"relabelled_{side}"
        )
        pairs = pairs.join(side_stats, f"day_{side}")
    return pairs.selectExpr(
        "day_a",
        "day_b",
        "n_marks_a",
        "n_marks_b",
        "n_shared",
        "try_divide(n_shared, least(n_marks_a, n_marks_b)) AS overlap",
        "relabelled_a",
        "relabelled_b",
    ).filter(F.col("overlap") >= least_overlap)


def copied_track_relink(
    spark: SparkSession, source: str, *, least_shared: int = 3
) -> DataFrame:
    """Recover the id mapping between a taxi day and its later copies using only fingerprints.

    This re-identification shows that shuffling ids does not anonymise the data.

    For each track and later day, returns the track with the most fingerprints in common, provided
    there are at least `least_shared`. Ties are broken by the smallest id.
    """
    fixes = parsing.parse_fixes(Archive(spark, source).dated_lines(TAXI), TAXI)
    fingerprints = fixes.select(
        F.col("file_day").alias("day"), "id", _fix_fingerprint().alias("item")
    )
    return track_matching.find_best_later_matches(
        fingerprints, least_shared
    ).selectExpr(
        "day_a",
        "id_a",
        "day_b",
        "id_b",
        "n_shared",
        "size_a AS n_marks_a",
        "size_b AS n_marks_b",
    )


def similar_tracks(
    spark: SparkSession,
    source: str,
    *,
    least_similarity: float = 0.7,
    least_bins: int = 10,
    band_length: int = track_matching.BAND_LENGTH,
) -> DataFrame:
    """Find near-duplicate taxi trajectories on different days.

    Trajectories are compared by the grid cells they visit in each ten-minute slot of the day,
    which are largely unaffected by downsampling and position jitter.

    Returns pairs whose Jaccard `similarity` is at least `least_similarity`. Scores are exact, but
    about 0.3% of the least similar pairs are missed. A larger `band_length` reduces comparisons
    for very large fleets, and a smaller one allows a lower `least_similarity`.
    """
    fixes = parsing.parse_fixes(Archive(spark, source).dated_lines(TAXI), TAXI)
    slot = times.slot_of_day(F.col("event_time"), SLOT_SECONDS)
    bin_id = positions.grid_bin(slot, F.col("lon"), F.col("lat"))
    bins = fixes.select(F.col("file_day").alias("day"), "id", bin_id.alias("item"))
    return track_matching.find_similar_pairs(
        bins, least_similarity, least_bins, band_length
    )
