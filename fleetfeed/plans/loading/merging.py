"""Jobs that incrementally upsert batches of daily files into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import ALL_FEEDS, TAXI, Feed
from fleetfeed.functions import times
from fleetfeed.operators import parsing
from fleetfeed.operators.rows import split_evenly, union_all
from fleetfeed.session import resolve_output_folder
from fleetfeed.sinks.tables import StoredTable
from fleetfeed.sources.archive import Archive


def _list_candidate_files(
    archive: Archive, feeds: Sequence[Feed], files: list[str] | None
) -> list[Row]:
    """List the dated files of `feeds`, optionally restricted to `files`, oldest first."""
    dated_files = archive.dated_files(feeds, files).collect()
    return sorted(dated_files, key=lambda file: (file.file_day, file.feed))


def late_record_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: list[str] | None = None,
    n_loads: int = 2,
) -> DataFrame:
    """Upsert dated taxi files into `<output>/taxi_records`, partitioned by event date.

    Late-arriving records go to their event date's partition. Records are deduplicated per taxi and
    second, keeping the one from the latest file and line, so loads are idempotent and
    order-independent. `files` are processed in `n_loads` batches, each of which rewrites only the
    affected partitions.
    """
    archive = Archive(spark, source)
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/taxi_records", ["event_date"]
    )
    for batch in split_evenly(_list_candidate_files(archive, [TAXI], files), n_loads):
        lines = archive.lines(TAXI, [file.src_file for file in batch])
        records = parsing.filter_good_lines(lines, TAXI).select(
            "id",
            F.col("vehicleNo").alias("vehicle_no"),
            "event_time",
            times.date_of(F.col("event_time")).alias("event_date"),
            "line_id",
            "file_day",
            F.col("record").alias("out_line"),
        )
        table.upsert(records, _get_latest_records)
    return table.read()


def _get_latest_records(records: DataFrame) -> DataFrame:
    dedup_key = ["event_date", "id", "vehicle_no", "event_time"]
    latest = F.max(F.struct("file_day", "line_id", "out_line")).alias("winner")
    return (
        records.groupBy(*dedup_key)
        .agg(latest)
        .select(*dedup_key, "winner.*")
        .select(*records.columns)
    )


def vehicle_registry_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: list[str] | None = None,
    n_loads: int = 2,
) -> DataFrame:
    """Upsert new daily files into `<output>/registry`, the table of all vehicles seen so far.

    Loaded files are tracked in the table's metadata (`notes`), so none is read or counted twice.
    A vehicle is `active` if it appears in its feed's latest file.
    """
    archive = Archive(spark, source)
    table = StoredTable(spark, f"{resolve_output_folder(spark, output)}/registry")
    loaded_files = {feed.name: {} for feed in ALL_FEEDS} | table.notes.get(
        "loaded_files", {}
    )
    candidate_files = _list_candidate_files(archive, ALL_FEEDS, files)
    new_files = [
        file for file in candidate_files if file.src_file not in loaded_files[file.feed]
    ]
    for batch in split_evenly(new_files, n_loads):
        for file in batch:
            loaded_files[file.feed] = {
                **loaded_files[file.feed],
                file.src_file: str(file.file_day),
            }
        table.upsert(
            _build_daily_registry(archive, batch),
            _merge_registry_rows,
            loaded_files=loaded_files,
        )

    latest_days = [
        f"{feed} {max(days.values())}" for feed, days in loaded_files.items() if days
    ]
    return table.read().withColumn(
        "active", F.concat_ws(" ", "feed", "last_day").isin(latest_days)
    )


def _build_daily_registry(archive: Archive, batch: Sequence[Row]) -> DataFrame:
    """Build one registry row per feed, vehicle and file day in the batch."""
    file_names = {
        feed: [file.src_file for file in batch if file.feed == feed.name]
        for feed in ALL_FEEDS
    }
    feeds = [feed for feed in ALL_FEEDS if file_names[feed]] or ALL_FEEDS
    return (
        union_all(
            parsing.reports(archive.lines(feed, file_names[feed]), feed)
            for feed in feeds
        )
        .groupBy("feed", "vehicle", "file_day")
        .count()
        .selectExpr(
            "feed",
            "vehicle",
            "file_day AS first_day",
            "file_day AS last_day",
            "1L AS n_days",
            "count AS n_reports",
        )
    )


def _merge_registry_rows(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("feed", "vehicle").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("n_days").alias("n_days"),
        F.sum("n_reports").alias("n_reports"),
    )
