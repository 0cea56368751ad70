"""Text output with one folder per synthetic day: `<root>/<feed>/<yyyy-MM-dd>/`.

A folder is *finished* once it has a top-level `_SUCCESS` marker. The `_SYNTHETIC` marker flags
the data as generated rather than measured and records its provenance.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.errors import OutputExistsError
from fleetfeed.operators.calendar import DAY_SCHEMA, DayPlan, broadcast_days
from fleetfeed.operators.rows import local_table
from fleetfeed.session import run_concurrently
from fleetfeed.sinks.text import SUCCESS_MARKER, Compression, write_lines
from fleetfeed.sources.text import with_line_numbers, scan_order_key
from fleetfeed.storage import Storage, StorageUsage

SYNTHETIC_MARKER = "_SYNTHETIC"


def mark_synthetic(
    storage: Storage, folder: str, provenance: Mapping[str, Any]
) -> None:
    """Write a `_SYNTHETIC` marker with provenance metadata to `folder`."""
    marker_json = json.dumps(
        {"synthetic": True, **provenance}, default=str, ensure_ascii=False
    )
    storage.write_text(f"{folder}/{SYNTHETIC_MARKER}", marker_json + "\n")


class DayFolders:
    """Reader and writer for the synthetic day folders under `root`.

    With `per_template`, the same date can be generated from multiple templates, in folders named
    `<yyyy-MM-dd>_from_<template date>`. New part files are written with `compression`; reads
    support both compressed and uncompressed files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        per_template: bool = False,
        compression: Compression = "none",
    ):
        self.spark = spark
        self.root = root
        self.compression = compression
        self._storage = Storage(spark, root)
        self._per_template = per_template

    def _name(self, day: DayPlan) -> str:
        template_suffix = f"_from_{day.file_day}" if self._per_template else ""
        return f"{day.feed}/{day.target_date}{template_suffix}"

    def path(self, day: DayPlan) -> str:
        return f"{self.root}/{self._name(day)}"

    def exists(self, day: DayPlan) -> bool:
        return self._storage.exists(self.path(day))

    def usage(self, day: DayPlan) -> StorageUsage:
        return self._storage.usage(self.path(day))

    def is_finished(self, day: DayPlan) -> bool:
        return self._storage.exists(f"{self.path(day)}/{SUCCESS_MARKER}")

    def origin(self, day: DayPlan) -> dict[str, Any]:
        """Return a finished day's `_SYNTHETIC` metadata, or an empty dict if it has no marker."""
        marker = f"{self.path(day)}/{SYNTHETIC_MARKER}"
        return (
            json.loads(self._storage.read_text(marker))
            if self._storage.exists(marker)
            else {}
        )

    def as_finished(self, day: DayPlan) -> DayPlan:
        """Return a finished day's recorded plan, which may reflect another seed or control list."""
        if not (provenance := self.origin(day)):
            return day
        return day._replace(
            prev_date=date.fromisoformat(provenance["prev_date"]),
            src_file=provenance["template_file"],
            file_day=date.fromisoformat(provenance["template_day"]),
        )

    def require_absent(self, days: Sequence[DayPlan]) -> None:
        for day in days:
            self._storage.require_absent(self.path(day))

    def write(self, lines: DataFrame, days: Sequence[DayPlan], seed: int) -> None:
        """Stage the `rewrite_lines` output for one feed's `days` in one job, then publish each day.

        Reading a day's part files in numeric order preserves the template's line order. Partial
        output from an interrupted run is moved to `<root>/leftovers/`.
        """
        partition_by = ["file_day", "target_date"]
        with self._storage.staging_folder(self.root) as staging_root:
            staging_path = f"{staging_root}/days"
            write_lines(
                lines,
                staging_path,
                by=partition_by,
                order=["line_id"],
                compression=self.compression,
            )
            steps = (partial(self._publish, staging_path, day, seed) for day in days)
            run_concurrently(self.spark, *steps)

    def _publish(self, staging_path: str, day: DayPlan, seed: int) -> None:
        partition_path = (
            f"{staging_path}/file_day={day.file_day}/target_date={day.target_date}"
        )
        folder = self.path(day)
        provenance = {
            "feed": day.feed,
            "target_date": day.target_date,
            "prev_date": day.prev_date,
            "template_file": day.src_file,
            "template_day": day.file_day,
            "seed": seed,
        }
        mark_synthetic(self._storage, partition_path, provenance)
        if self.exists(day):
            if self.is_finished(day):
                raise OutputExistsError(
                    f"{folder} was finished by another run meanwhile"
                )
            backup_path = f"{self.root}/leftovers/{self._name(day)}-{uuid.uuid4().hex}"
            self._storage.move(folder, backup_path)
        self._storage.move(partition_path, folder)
        # Write the success marker last because moves are not atomic on object stores.
        self._storage.write_text(f"{folder}/{SUCCESS_MARKER}", "")

    def read(self, days: Sequence[DayPlan]) -> DataFrame:
        """Read the output for `days` as `raw_line`, sort key `place` and the `DayPlan` fields."""
        lines = self._scan(days).select(
            _folder(), scan_order_key().alias("place"), _line()
        )
        return lines.join(broadcast_days(self._table(days)), "name").drop("name")

    def read_numbered(self, days: Sequence[DayPlan]) -> DataFrame:
        """Like `read`, but with a per-day `line_no` instead of `place`."""
        return with_line_numbers(self._scan(days), _folder(), self._table(days)).drop(
            "name"
        )

    def summarise(self, days: Sequence[DayPlan], **metrics: Column) -> DataFrame:
        """Return one row per day plan, with `metrics` aggregated over its output lines."""
        aggs = [metric.alias(name) for name, metric in metrics.items()]
        lines = self._scan(days).select(_folder(), _line())
        totals = (
            lines.join(broadcast_days(self._table(days)), "name")
            .groupBy("name")
            .agg(*aggs)
        )
        return self._table(days).join(totals, "name", "left").fillna(0).drop("name")

    def _table(self, days: Sequence[DayPlan]) -> DataFrame:
        rows = [(self._name(day), *day) for day in days]
        return local_table(self.spark, rows, f"name string, {DAY_SCHEMA}")

    def _scan(self, days: Sequence[DayPlan]) -> DataFrame:
        return self.spark.read.text([self.path(day) for day in days], lineSep="\n")


def _folder() -> Column:
    relative_path = F.substring_index("_metadata.file_path", "/", -3)
    return F.substring_index(relative_path, "/", 2).alias("name")


def _line() -> Column:
    return F.col("value").alias("raw_line")
