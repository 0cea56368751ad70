"""Read incoming lines and run streaming queries with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fleetfeed.errors import FleetFeedError
from fleetfeed.feeds import Feed
from fleetfeed.session import resolve_output_folder
from fleetfeed.sinks.tables import StoredTable
from fleetfeed.sources.archive import LINE_SCHEMA, Archive
from fleetfeed.storage import Storage


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and trigger interval.

    `files_per_batch` overrides `bytes_per_batch`. Without an `interval`, such as "1 minute", the
    stream stops after processing all available data.
    """

    bytes_per_batch: int = 256 * 1024**3
    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """A job's streaming queries, which read `source` and write data and checkpoints to `output`."""

    def __init__(
        self, spark: SparkSession, source: str, output: str | None, pace: Pace
    ):
        self.spark = spark
        self.archive = Archive(spark, source)
        self.output = resolve_output_folder(spark, output)
        self._pace = pace
        self._writers: list[DataStreamWriter] = []

    def lines(self, feed: Feed) -> DataFrame:
        """Read the feed's Parquet line table as a streaming DataFrame."""
        path = self.archive.line_table(feed)
        if not self.archive.has_line_table(feed):
            raise FleetFeedError(
                f"found no {path}; text files must be imported before streaming"
            )

        reader = self.spark.readStream.schema(LINE_SCHEMA)
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self._pace.bytes_per_batch)

        # By default Spark skips files a week older than the newest, which can drop restored files.
        reader = reader.option("maxFileAge", "36500d")
        if not Storage(self.spark, path).is_folder(path):
            # A single-file table can only be streamed through a glob pattern.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.parquet(path)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/{name}", partition_by)

    def append(
        self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Register a sink that appends `rows` to the Parquet directory `name`."""
        writer = rows.writeStream.format("parquet").option(
            "path", f"{self.output}/{name}"
        )
        self._add(writer.partitionBy(*partition_by), name)

    def appended(self, rows: DataFrame, name: str) -> DataFrame:
        """Read the current contents of the Parquet sink `name`, using the schema of `rows`."""
        folder = f"{self.output}/{name}"
        return self.spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)

    def keep_up_to_date(
        self,
        table: StoredTable,
        rows: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Register `process_batch` to run on each micro-batch not yet committed to `table`.

        The callback receives the batch and its number. Its last step must be a table update that
        records `batch_no` in the table's `notes`.
        """
        name = table.folder.removeprefix(f"{self.output}/")
        if table.exists and not Storage(self.spark, self.output).exists(
            self._progress(name)
        ):
            raise FleetFeedError(
                f"{table.folder} cannot be continued without its progress folder"
            )

        def process_batch_if_new(batch_df: DataFrame, batch_no: int) -> None:
            if is_new_batch(table, batch_no):
                process_batch(batch_df, batch_no)

        self._add(rows.writeStream.foreachBatch(process_batch_if_new), name)

    def _progress(self, name: str) -> str:
        return f"{self.output}/progress/{name}"

    def _add(self, writer: DataStreamWriter, name: str) -> None:
        if self._pace.interval:
            writer = writer.trigger(processingTime=self._pace.interval)
        else:
            writer = writer.trigger(availableNow=True)
        self._writers.append(writer.option("checkpointLocation", self._progress(name)))

    def run(self) -> None:
        """Run the queries concurrently until all terminate. If one fails, stop the rest."""
        active_queries = []
        try:
            for writer in self._writers:
                active_queries.append(writer.start())
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(5)
                ]
        finally:
            for query in active_queries:
                query.stop()


def is_new_batch(table: StoredTable, batch_no: int) -> bool:
    """Return whether the batch is newer than the last `batch_no` committed to the table."""
    return batch_no > table.notes.get("batch_no", -1)
