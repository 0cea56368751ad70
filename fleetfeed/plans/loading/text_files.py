"""Jobs that convert an archive between its two storage formats: raw text files and line tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import ALL_FEEDS, Feed
from fleetfeed.operators.ordering import ordered_digests
from fleetfeed.operators.rows import local_table, union_all
from fleetfeed.session import resolve_output_folder, run_concurrently
from fleetfeed.sinks.text import write_source_files
from fleetfeed.sources.archive import Archive
from fleetfeed.storage import Storage


def import_text_files(
    spark: SparkSession, source: str, output: str | None = None, *, feed: Feed
) -> DataFrame:
    """Append a feed's files to its line table in the `output` archive, skipping existing files.

    Line tables are faster to read than text, and streaming jobs consume the appended rows.
    Returns the line count of each file in the table.
    """
    origin = Archive(spark, source)
    target = Archive(spark, resolve_output_folder(spark, output))
    target.add_files(origin, feed, target.files_lacking_from(origin, feed))
    return target.lines(feed).groupBy("src_file").agg(F.count("*").alias("n_lines"))


def export_text_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the files of all feeds to `<output>/text`, for tools that require raw text.

    Each file becomes a folder of part files with all its lines in order, including bad lines. The
    folder takes the file's name, percent-encoded if it is not a safe folder name. The output is
    then read back as an archive for verification. Returns one row per file, with the exported line
    count and an `identical` flag for whether both content and line order match the original.
    """
    root = f"{resolve_output_folder(spark, output)}/text"
    Storage(spark, root).require_absent(root)
    origin = Archive(spark, source)
    target = Archive(spark, root)
    export_tasks = (partial(_export, origin, target, feed) for feed in ALL_FEEDS)
    return union_all(run_concurrently(spark, *export_tasks))


def _export(origin: Archive, target: Archive, feed: Feed) -> DataFrame:
    lines = origin.lines(feed)
    folder_by_file, source_digests = run_concurrently(
        origin.spark,
        lambda: write_source_files(lines, target.root, feed),
        lambda: _compute_file_digests(lines).toDF("src_file", "original"),
    )
    target_digests = _compute_file_digests(target.lines(feed)).toDF("folder", "written")
    folders = local_table(
        origin.spark, folder_by_file.items(), "src_file string, folder string"
    )
    return source_digests.join(
        target_digests.join(folders, "folder"), "src_file", "left"
    ).selectExpr(
        f"'{feed.name}' AS feed",
        "src_file",
        "coalesce(written.n_lines, 0) AS n_lines",
        "written <=> original AS identical",
    )


def _compute_file_digests(lines: DataFrame) -> DataFrame:
    return ordered_digests(lines, ["src_file"], "line_id", "raw_line")
