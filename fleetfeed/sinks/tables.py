"""Partitioned Parquet tables with atomic partition-level updates.

Overwriting a partition in place loses data if the job fails mid-write. Instead, each update writes
a new `update=` folder, then commits a small index of the active partition folders. An update that
fails before the commit has no effect and is safe to retry. A table supports one writer at a time,
and each writer cleans up only its own superseded updates.

Updates are stored in the hidden `_updates` folder so that a plain Parquet reader finds no data and
fails, rather than returning superseded rows as current.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetfeed.errors import FleetFeedError
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.storage import Storage

PartitionPredicate = Callable[[Mapping[str, str]], bool]

# Reduces a DataFrame with the table's schema to one row per key.
MergeFunction = Callable[[DataFrame], DataFrame]

# Maximum number of folders per partition. Appending at this limit triggers compaction.
MOST_PIECES = 100

# Spark's folder name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parse_partition_values(folder: str) -> dict[str, str]:
    """Parse partition values from a path such as `update=1-5f/feed=taxi/file_day=2016-06-01`."""
    pairs = (component.split("=", 1) for component in folder.split("/")[1:])
    return {
        name: "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for name, value in pairs
    }


def every_partition(values: Mapping[str, str]) -> bool:
    return True


def build_partition_predicate(rows: DataFrame) -> PartitionPredicate:
    """Build a predicate for the partitions in `rows`, which must have only partition columns."""
    columns = rows.columns
    keys_df = rows.distinct().selectExpr(
        *(f"coalesce(string({name}), '')" for name in columns)
    )
    partition_keys = {tuple(row) for row in keys_df.collect()}
    return lambda values: tuple(values[name] for name in columns) in partition_keys


class StoredTable:
    """A versioned Parquet table in `folder`. Only writers need to specify `partition_by`.

    `notes` holds writer-defined metadata, such as the files already loaded. It is committed
    atomically with the data, so a restarted job can determine where to resume.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.partition_by = list(partition_by)
        self._updates = f"{self.folder}/_updates"
        self._storage = Storage(spark, self.folder)
        self._index = {"version": 0, "schema": None, "folders": [], "notes": {}}
        if versions := self._storage.names(f"{self.folder}/_index"):
            index_json = self._storage.read_text(f"{self.folder}/_index/{versions[-1]}")
            self._index = json.loads(index_json)

    @property
    def exists(self) -> bool:
        return self._index["version"] > 0

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._index["notes"]

    @property
    def partitions(self) -> list[dict[str, str]]:
        return [parse_partition_values(folder) for folder in self._index["folders"]]

    def read(self, predicate: PartitionPredicate = every_partition) -> DataFrame:
        """Read the current rows from the partitions matching `predicate` (default: all)."""
        if not self.exists:
            raise FleetFeedError(f"nothing has been stored in {self.folder}")
        schema = StructType.fromJson(self._index["schema"])
        paths = [
            f"{self._updates}/{folder}"
            for folder in self._index["folders"]
            if predicate(parse_partition_values(folder))
        ]
        rows = (
            self.spark.read.schema(schema)
            .option("basePath", self._updates)
            .parquet(*paths)
        )
        return rows.select(*schema.names).fillna("", self._index["partition_by"])

    def without_stored(self, rows: DataFrame, time: str) -> DataFrame:
        """Anti-join `rows` against the table to exclude rows that are already stored.

        Only the affected partitions are read, and only stored rows with a matching `time` value
        are shuffled. This avoids joining a one-minute batch against a full day of data.
        """
        if not self._index["folders"]:
            return rows
        time_keys = LookupTable.of(rows.select(*self.partition_by, time).distinct())
        existing_df = self.read(self._touched_by(time_keys.entries))
        if time_keys.is_small:
            existing_df = time_keys.attach(
                existing_df, time_keys.entries.columns, "inner"
            )
        return rows.join(existing_df, rows.columns, "left_anti")

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append `rows`, compacting any partition that has reached `MOST_PIECES` folders."""
        folder_counts = Counter(tuple(values.values()) for values in self.partitions)

        def needs_compaction(values: Mapping[str, str]) -> bool:
            return folder_counts[tuple(values.values())] >= MOST_PIECES

        if any(map(needs_compaction, self.partitions)):
            rows = rows.unionByName(self.read(needs_compaction))
        self.replace(rows, needs_compaction, **notes)

    def replace(
        self,
        rows: DataFrame,
        predicate: PartitionPredicate = every_partition,
        **notes: Any,
    ) -> None:
        """Atomically drop the partitions matching `predicate` and add `rows`."""
        version = self._index["version"] + 1
        previous_folders = self._index["folders"]
        retained_folders = [
            folder
            for folder in previous_folders
            if not predicate(parse_partition_values(folder))
        ]
        index = {
            "version": version,
            "schema": rows.schema.jsonValue(),
            "partition_by": self.partition_by,
            "folders": retained_folders + self._write(rows, version),
            "notes": {**self.notes, **notes},
        }
        temp_index_path = f"{self.folder}/_index/_draft-{uuid.uuid4().hex}"
        self._storage.write_text(temp_index_path, json.dumps(index))
        self._storage.move(temp_index_path, f"{self.folder}/_index/{version:012d}.json")
        self._index = index

        # Retain the previous version's files for concurrent readers.
        referenced_updates = {
            f"{self._updates}/{path.split('/')[0]}"
            for path in previous_folders + index["folders"]
        }
        for update_path in self._storage.own_folders - referenced_updates:
            self._storage.remove_own(update_path)

    def reload(self, rows: DataFrame, scope: DataFrame) -> None:
        """Overwrite the partitions in `scope` with `rows`, clearing any that receive no rows."""
        if self._index["folders"]:
            self.replace(rows, build_partition_predicate(scope))
        else:
            self.append(rows)

    def upsert(self, rows: DataFrame, merge: MergeFunction, **notes: Any) -> None:
        """Merge `rows` into the affected partitions without reading the others."""
        if not self._index["folders"]:
            self.append(merge(rows), **notes)
            return
        is_affected = self._touched_by(rows)
        self.replace(
            merge(self.read(is_affected).unionByName(rows)), is_affected, **notes
        )

    def _touched_by(self, rows: DataFrame) -> PartitionPredicate:
        if not self.partition_by:
            return every_partition
        return build_partition_predicate(rows.select(*self.partition_by))

    def _write(self, rows: DataFrame, version: int) -> list[str]:
        """Write a new update folder and return the relative paths of its partitions."""
        update_path = self._storage.new_folder(self._updates, f"update={version}")
        if self.partition_by:
            # Rebalance so task and file counts scale with partition size. Open Parquet writers are
            # memory-intensive, so sort to let each task write one file at a time.
            rows = rows.hint("rebalance", *self.partition_by)
            rows = rows.sortWithinPartitions(*self.partition_by)
        rows.write.partitionBy(*self.partition_by).parquet(update_path, mode="append")

        partition_paths = [update_path.removeprefix(f"{self._updates}/")]
        for _ in self.partition_by:
            partition_paths = [
                f"{parent}/{name}"
                for parent in partition_paths
                for name in self._storage.names(f"{self._updates}/{parent}")
            ]
        return partition_paths
