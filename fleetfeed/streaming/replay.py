"""Replay a recorded archive through a streaming job, simulating files arriving in batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetfeed.feeds import FRAMED, Feed
from fleetfeed.operators.rows import split_evenly
from fleetfeed.session import resolve_output_folder
from fleetfeed.sources.archive import Archive
from fleetfeed.streaming.device_state import stream_id_assignment

Stream = Callable[[SparkSession, str, str], DataFrame]


def replay(
    stream: Stream, archive: Archive, feed: Feed, output: str, n_deliveries: int
) -> DataFrame:
    """Load the feed's files into `<output>/inbox` in batches and run `stream` after each batch.

    Files are loaded oldest first, skipping any loaded by an earlier replay. The archive may
    contain text files, which streaming jobs cannot read directly.
    """
    inbox = Archive(archive.spark, f"{output}/inbox")
    for file_batch in split_evenly(
        inbox.files_lacking_from(archive, feed), n_deliveries
    ):
        inbox.add_files(archive, feed, file_batch)
        result = stream(archive.spark, inbox.root, output)
    return result


def replay_id_assignment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n_deliveries: int = 2,
) -> DataFrame:
    """Backfill the surrogate id table from a recorded archive, numbering earlier devices first.

    `stream_id_assignment` can then resume from `<output>/inbox` with the same `output`.
    """
    archive = Archive(spark, source)
    return replay(
        stream_id_assignment,
        archive,
        FRAMED,
        resolve_output_folder(spark, output),
        n_deliveries,
    )
