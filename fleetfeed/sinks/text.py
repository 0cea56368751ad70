"""Write text in a feed's native format. Existing output is never overwritten."""

import re
from collections.abc import Sequence
from typing import Literal
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfeed.feeds import Feed
from fleetfeed.operators.ordering import partition_by_line_range, number_rows
from fleetfeed.operators.rows import local_table
from fleetfeed.session import materialize
from fleetfeed.sinks.tables import parse_partition_values
from fleetfeed.storage import Storage

SUCCESS_MARKER = "_SUCCESS"

Compression = Literal["none", "gzip"]


def write_lines(
    rows: DataFrame,
    folder: str,
    *,
    by: Sequence[str],
    line: str = "out_line",
    order: Sequence[str] = (),
    compression: Compression = "none",
) -> None:
    """Write the `line` column as text, partitioned by the `by` columns.

    Tasks write in parallel without a shuffle. Each part file is sorted by `order`, if given.
    """
    Storage(rows.sparkSession, folder).require_absent(folder)
    output_df = rows.sortWithinPartitions(*by, *order) if order else rows
    writer = (
        output_df.select(*by, line)
        .write.partitionBy(*by)
        .option("maxRecordsPerFile", 0)
    )
    writer.text(folder, compression=compression)


def write_single_files(
    rows: DataFrame,
    folder: str,
    *,
    by: str,
    values: Sequence,
    line: str,
    order: Sequence[str],
) -> DataFrame:
    """Write exactly one sorted file per value of `by`, each in its own subfolder.

    `values` must list every possible value of `by`. Returns the rows with their 1-based `position`
    in the file. The text is shuffled once. On file systems that support concatenation, such as
    HDFS, sorted ranges are written in parallel and then concatenated. Otherwise each file is
    limited to one writer, so it gets a dedicated task whose sort spills to disk.
    """
    storage = Storage(rows.sparkSession, folder)
    storage.require_absent(folder)
    if not storage.can_concatenate(folder):
        numbered_df = materialize(_repartition_and_number_rows(rows, by, values, order))
        write_lines(numbered_df, folder, by=[by], line=line, order=["position"])
        return numbered_df

    numbered_df = number_rows(rows, [by], order, keep_ranges=True)
    with storage.staging_folder(folder) as staging_root:
        write_lines(
            numbered_df, f"{staging_root}/parts", by=[by], line=line, order=["position"]
        )
        for partition in storage.names(f"{staging_root}/parts"):
            staging_path = f"{staging_root}/parts/{partition}"
            parts = sorted(
                storage.names(staging_path), key=lambda part: int(part.split("-")[1])
            )
            storage.concatenate(
                [f"{staging_path}/{part}" for part in parts], f"{staging_path}/joined"
            )
            storage.move(
                f"{staging_path}/joined", f"{folder}/{partition}/part-00000.txt"
            )
    storage.write_text(f"{folder}/{SUCCESS_MARKER}", "")
    return numbered_df


def _repartition_and_number_rows(
    rows: DataFrame, by: str, values: Sequence, order: Sequence[str]
) -> DataFrame:
    schema = f"task int, {by} {rows.schema[by].dataType.simpleString()}"
    task_ids = local_table(rows.sparkSession, enumerate(values), schema)
    partitioned_df = rows.join(task_ids, by, "left").repartitionById(
        max(len(values), 1), "task"
    )
    file_window = Window.partitionBy("task", by).orderBy(*order)
    return partitioned_df.withColumn("position", F.count("*").over(file_window)).drop(
        "task"
    )


def write_source_files(lines: DataFrame, root: str, feed: Feed) -> dict[str, str]:
    """Write each source file as a folder of part files in `<root>/<feed>/`, preserving line order.

    Returns a mapping from `src_file` to folder name.
    """
    storage = Storage(lines.sparkSession, root)
    folders = {}
    with storage.staging_folder(root) as staging_root:
        staging_path = f"{staging_root}/{feed.name}"
        write_lines(
            partition_by_line_range(lines),
            staging_path,
            by=["src_file"],
            line="raw_line",
            order=["line_id"],
        )
        for partition in storage.names(staging_path):
            name = parse_partition_values(f"/{partition}")["src_file"]
            # Escape a leading dot or underscore because readers skip such paths as hidden.
            escaped_name = re.sub(
                "^[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe="")
            )
            folders[name] = escaped_name or "%"
            storage.move(
                f"{staging_path}/{partition}", f"{staging_path}/{folders[name]}"
            )
        storage.move(staging_path, f"{root}/{feed.name}")
    return folders


def read_written_lines(spark: SparkSession, folder: str, by: str) -> DataFrame:
    """Read `write_lines` output as `raw_line` plus the partition columns in the DDL schema `by`."""
    lines = spark.read.schema(f"value string, {by}").text(folder, lineSep="\n")
    return lines.withColumnRenamed("value", "raw_line")
