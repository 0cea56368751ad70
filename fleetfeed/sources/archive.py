"""Access to the input archive that all jobs read from."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.errors import FleetFeedError
from fleetfeed.feeds import ALL_FEEDS, Feed
from fleetfeed.operators import parsing
from fleetfeed.operators.rows import local_table, union_all
from fleetfeed.sources.text import (
    LINE_NO_BITS,
    assign_file_numbers,
    parse_file_number,
    read_text_lines,
)
from fleetfeed.storage import Storage

LINE_SCHEMA = "line_id bigint, src_file string, raw_line string"

LIST_SCHEMAS = {
    "id_maps": "map_id bigint, feed string, old_id string, new_id string",
    "bus_maps": (
        "map_id bigint, old_vehicle_no string, old_vehicle_id string, old_vehicle_code string, "
        "new_vehicle_no string, new_vehicle_id string, new_vehicle_code string"
    ),
    "template_files": "src_file string, feed string",
    "run_dates": "run_id bigint, feed string, new_date string, prev_date string",
    "run_ranges": "range_id bigint, feed string, begin_text string, end_text string",
    "output_files": "file_path string, size_bytes bigint, modified_at timestamp",
}


class Archive:
    """A folder of feeds and control lists. Only those that a job reads need to exist.

    A feed is either a `<feed>_lines.parquet` table with `LINE_SCHEMA` or a `<feed>` folder of raw
    text files. A control list is `<name>.parquet`, or `<name>.csv` with a header row.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._storage = Storage(spark, self.root)

    def line_table(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}_lines.parquet"

    def has_line_table(self, feed: Feed) -> bool:
        return self._storage.exists(self.line_table(feed))

    def lines(
        self,
        feed: Feed,
        files: Collection[str] | None = None,
        *,
        beside: DataFrame | None = None,
    ) -> DataFrame:
        """Read the feed's lines from `files` (default: all).

        When appending text lines, pass the existing rows as `beside` to keep line IDs consistent.
        """
        if not self.has_line_table(feed):
            return read_text_lines(
                self.spark, self.root, feed, self._numbers(feed, files, beside)
            )
        lines = self.spark.read.schema(LINE_SCHEMA).parquet(self.line_table(feed))
        return (
            lines
            if files is None
            else lines.filter(F.col("src_file").isin(sorted(set(files))))
        )

    def dated_lines(self, feed: Feed) -> DataFrame:
        """Read lines from files with a date in their name, adding that date as `file_day`."""
        return parsing.with_file_day(self.lines(feed), feed).filter(
            "file_day IS NOT NULL"
        )

    def reports(
        self, feeds: Sequence[Feed] = ALL_FEEDS, *, keep_all_lines: bool = False
    ) -> DataFrame:
        """Parse each feed with `parsing.reports` and union the results."""
        return union_all(
            parsing.reports(self.lines(feed), feed, keep_all_lines=keep_all_lines)
            for feed in feeds
        )

    def dated_reports(
        self, feeds: Sequence[Feed] = ALL_FEEDS, *, keep_all_lines: bool = False
    ) -> DataFrame:
        """Like `reports`, but only for files with a date in their name."""
        return union_all(
            parsing.reports(self.dated_lines(feed), feed, keep_all_lines=keep_all_lines)
            for feed in feeds
        )

    def files(
        self, feeds: Sequence[Feed] = ALL_FEEDS, include: Collection[str] | None = None
    ) -> DataFrame:
        """List `feed`, `src_file` and `file_day` of non-empty files in `include` (default: all)."""
        return union_all(
            parsing.with_file_day(self._file_names(feed, include), feed).select(
                F.lit(feed.name).alias("feed"), "src_file", "file_day"
            )
            for feed in feeds
        )

    def dated_files(
        self, feeds: Sequence[Feed] = ALL_FEEDS, include: Collection[str] | None = None
    ) -> DataFrame:
        """List the `files` with a date in their name (at most one per feed and calendar day)."""
        return self.files(feeds, include).filter("file_day IS NOT NULL")

    def templates(self, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
        """List the `dated_files` that `template_files` allows as templates for synthetic days.

        The allowlist has one row per file rather than per line. It is collected to the driver so
        that scans can prune all other files.
        """
        allowlist = self.read_list("template_files").dropna().collect()
        return union_all(
            self.dated_files(
                [feed], {row.src_file for row in allowlist if row.feed == feed.name}
            )
            for feed in feeds
        )

    def files_lacking_from(self, source: Self, feed: Feed) -> list[str]:
        """List the feed's file names that are in `source` but not in this archive, oldest first."""
        files = source.files([feed])
        if self.has_line_table(feed):
            files = files.join(self.files([feed]), "src_file", "left_anti")
        sorted_files = sorted(
            (row.file_day or date.max, row.src_file) for row in files.collect()
        )
        return [name for _, name in sorted_files]

    def add_files(self, source: Self, feed: Feed, files: Collection[str]) -> None:
        """Append `files` from the `source` archive to the feed's line table."""
        existing_df = self.lines(feed) if self.has_line_table(feed) else None
        source.lines(feed, files, beside=existing_df).write.mode("append").parquet(
            self.line_table(feed)
        )

    def read_list(
        self, name: str, path: str | None = None, *, optional: bool = False
    ) -> DataFrame:
        """Read a control list defined in `LIST_SCHEMAS` from the archive or an explicit `path`.

        Returns an empty DataFrame if the list is missing and `optional` is true.
        """
        reader = self.spark.read.schema(LIST_SCHEMAS[name])
        paths = (
            [str(path)]
            if path
            else [f"{self.root}/{name}.parquet", f"{self.root}/{name}.csv"]
        )
        for candidate_path in paths:
            if Storage(self.spark, candidate_path).exists(candidate_path):
                if candidate_path.endswith(".csv"):
                    return reader.csv(candidate_path, header=True, enforceSchema=False)
                return reader.parquet(candidate_path)
        if optional:
            return local_table(self.spark, [], LIST_SCHEMAS[name])
        raise FleetFeedError(f"found no {' or '.join(paths)}")

    def _file_names(self, feed: Feed, include: Collection[str] | None) -> DataFrame:
        if self.has_line_table(feed):
            return self.lines(feed, include).select("src_file").distinct()
        paths = self._text_files(feed, include)
        non_empty_files = [
            [name] for name, path in paths.items() if self._storage.usage(path).n_bytes
        ]
        return local_table(self.spark, non_empty_files, "src_file string")

    def _numbers(
        self, feed: Feed, include: Collection[str] | None, beside: DataFrame | None
    ) -> dict[str, int]:
        """Assign file numbers to a feed's text files, independent of which files are read."""
        names = self._text_files(feed, None)
        existing_numbers = {}
        if beside is not None and any(
            parse_file_number(name, feed) is None for name in names
        ):
            existing_df = beside.filter("line_id < 0")
            file_number = F.shiftright("line_id", LINE_NO_BITS)
            existing_numbers = dict(
                existing_df.select("src_file", file_number).distinct().collect()
            )
        file_numbers = assign_file_numbers(names, feed, existing_numbers)
        return {
            name: file_numbers[name]
            for name in names
            if include is None or name in include
        }

    def _text_files(
        self, feed: Feed, include: Collection[str] | None
    ) -> dict[str, str]:
        """Return a mapping from file name to path for a feed's text files."""
        folder = f"{self.root}/{feed.name}"
        if not self._storage.is_folder(folder):
            raise FleetFeedError(
                f"found neither {self.line_table(feed)} nor the folder {folder}"
            )
        names = self._storage.names(folder)
        return {
            name: f"{folder}/{name}"
            for name in names
            if include is None or name in include
        }
