"""Jobs that export the archive as normalised, sorted or sampled text."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import FRAMED, JSON_FEEDS, TAXI
from fleetfeed.functions import json_lines, times
from fleetfeed.operators import parsing
from fleetfeed.operators.draws import DEFAULT_SEED, shuffle_ids
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.operators.rows import union_all
from fleetfeed.session import resolve_output_folder
from fleetfeed.sinks.text import read_written_lines, write_lines, write_single_files
from fleetfeed.sources.archive import Archive


def json_fixed_layout(
    spark: SparkSession, source: str, output: str | None = None, *, escape: bool = True
) -> DataFrame:
    """Write taxi and bus records with a fixed field order to `<output>/fixed_layout/`.

    `out_line` is valid JSON; `plain_line` is unescaped, for legacy readers that do not decode
    escape sequences. Writes `out_line` if `escape` is true, otherwise `plain_line`.
    """
    archive = Archive(spark, source)
    formatted_lines = union_all(
        parsing.filter_good_lines(archive.lines(feed), feed).select(
            F.lit(feed.name).alias("feed"),
            "line_id",
            F.col("record").alias("out_line"),
            json_lines.unescape_line(F.col("record"), feed).alias("plain_line"),
            "raw_line",
        )
        for feed in JSON_FEEDS
    )
    folder = f"{resolve_output_folder(spark, output)}/fixed_layout"
    write_lines(
        formatted_lines,
        folder,
        by=["feed"],
        line="out_line" if escape else "plain_line",
    )
    return formatted_lines.selectExpr(
        "* EXCEPT (raw_line)",
        "out_line = plain_line AS plain_is_safe",
        "out_line != raw_line AS changed",
    )


def framed_sorted_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge all framed logs into one sorted file per day, under `<output>/sorted/`.

    Lines are partitioned by header date, regardless of their source file.

    Sorting is on the full line text, which also orders by time. Returns the lines with their
    `line_no` in the output file.
    """
    lines = Archive(spark, source).lines(FRAMED)
    log_date = times.parse_date(F.left("raw_line", F.lit(times.DATE_LENGTH))).alias(
        "log_date"
    )
    numbered_lines = write_single_files(
        parsing.filter_good_lines(lines, FRAMED).select(
            "line_id", log_date, "raw_line"
        ),
        f"{resolve_output_folder(spark, output)}/sorted",
        by="log_date",
        values=[day for (day,) in lines.select(log_date).distinct().collect() if day],
        line="raw_line",
        order=["raw_line", "line_id"],
    )
    return numbered_lines.selectExpr(
        "line_id", "log_date", "position AS line_no", "raw_line"
    )


def vehicle_sample(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    share: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample taxi ids and write all their valid lines to `<output>/sample/` as smaller templates.

    Ids are sampled uniformly. The sample size is exactly `share` of the ids, rounded up.

    Returns one row per id, with a `chosen` flag and its line count read back from the output.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    numerator, denominator = Fraction(share).limit_denominator().as_integer_ratio()
    records = parsing.filter_good_lines(Archive(spark, source).lines(TAXI), TAXI)
    id_counts = records.groupBy("id").agg(
        F.count("*").alias("n_records"), F.count_distinct("src_file").alias("n_files")
    )
    flagged_ids = shuffle_ids(id_counts, ["id"], [], seed).selectExpr(
        *id_counts.columns,
        f"(position - 1) * {denominator} < group_size * {numerator} AS chosen",
    )

    folder = f"{resolve_output_folder(spark, output)}/sample"
    sampled_records = LookupTable.of(flagged_ids.filter("chosen").select("id")).attach(
        records, ["id"], "inner"
    )
    write_lines(sampled_records, folder, by=["src_file"], line="raw_line")

    written_lines = read_written_lines(spark, folder, "src_file string").withColumn(
        "line_id", F.lit(None)
    )
    written_counts = (
        parsing.filter_good_lines(written_lines, TAXI)
        .groupBy("id")
        .agg(F.count("*").alias("n_written"))
    )
    return flagged_ids.join(written_counts, "id", "left").fillna(0, ["n_written"])
