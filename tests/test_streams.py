"""Tests that streaming results are independent of input order, batching and restarts."""

import random
import re
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from fleetfeed.errors import FleetFeedError
from fleetfeed.feeds import ALL_FEEDS, FRAMED, TAXI
from fleetfeed.sinks.tables import StoredTable
from fleetfeed.sources.archive import LINE_SCHEMA
from fleetfeed.statements import statement_of
from fleetfeed.streaming import device_state, monitors, rewrites
from fleetfeed.streaming.replay import replay_id_assignment
from fleetfeed.streaming.runner import Pace
from tests.support import model
from tests.support.archives import framed_line, make_line_rows, read_table, write_table
from tests.support.compare import assert_same_table, group_rows, query
from tests.support.runs import parametrize_runs
from tests.support.stops import stopping_before_update

STATEFUL_STREAMS = [
    monitors.stream_bus_dedup,
    monitors.stream_latest_position,
    monitors.stream_feed_counts,
    device_state.stream_device_sessions,
]
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def deliver(archive, inbox, *parts, name="part"):
    """Split each feed into four random parts and write the selected parts to the inbox."""
    for feed in ALL_FEEDS:
        lines = [
            tuple(row.values()) for row in read_table(archive, f"{feed.name}_lines")
        ]
        random.Random(8).shuffle(lines)
        for part in parts:
            path = inbox / f"{feed.name}_lines.parquet" / f"{name}-{part}.parquet"
            write_table(path, LINE_SCHEMA, lines[part::4])
    (inbox / "id_maps.parquet").write_bytes((archive / "id_maps.parquet").read_bytes())
    return inbox


def deliver_framed(inbox, name, *lines):
    path = inbox / "framed_lines.parquet" / f"{name}.parquet"
    write_table(path, LINE_SCHEMA, make_line_rows({name: lines}))
    return inbox


@pytest.mark.parametrize("job", STATEFUL_STREAMS, ids=lambda job: job.__name__)
def test_stateful_streams_handle_out_of_order_input_and_restarts(
    spark, odd, tmp_path, job
):
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    job(spark, deliver(odd, inbox, 0), output)
    deliver(odd, inbox, 1, 2, 3)
    with stopping_before_update(2), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        job(spark, inbox, output, pace=ONE_FILE_PER_BATCH)

    expected = query(odd, statement_of(job))
    assert_same_table(job(spark, inbox, output, pace=ONE_FILE_PER_BATCH), expected)

    # A failure after the table updates but before Spark's checkpoint commit replays the last batch.
    for commit in output.glob("progress/*/commits/*3*"):
        commit.unlink()
    assert_same_table(job(spark, inbox, output), expected)


@pytest.mark.parametrize(
    ("job", "feed"),
    [(rewrites.stream_taxi_rewrite, TAXI), (rewrites.stream_framed_rebuild, FRAMED)],
)
def test_rewrites_resume_and_quarantine_invalid_lines(spark, odd, tmp_path, job, feed):
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    job(spark, deliver(odd, inbox, 0, 1), output, pace=ONE_FILE_PER_BATCH)
    for commit in output.glob("progress/*/commits/*1*"):
        commit.unlink()
    result = job(spark, deliver(odd, inbox, 2, 3), output)
    assert_same_table(result, query(odd, statement_of(job)))

    valid_ids = {
        r["line_id"]
        for r in model.good_lines(odd, feed)
        if r["file_day"] or feed == FRAMED
    }
    invalid_ids = {
        row["line_id"] for row in read_table(odd, f"{feed.name}_lines")
    } - valid_ids
    quarantined = spark.read.parquet(str(output / f"{feed.name}_quarantine")).collect()
    assert sorted(row.line_id for row in quarantined) == sorted(invalid_ids)


def test_redelivered_bus_records_are_deduplicated(spark, odd, tmp_path):
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    monitors.stream_bus_dedup(spark, deliver(odd, inbox, 0, 1, 2, 3), output)
    result = monitors.stream_bus_dedup(
        spark, deliver(odd, inbox, 0, 1, 2, 3, name="again"), output
    )
    assert_same_table(result, query(odd, statement_of(monitors.stream_bus_dedup)))


def test_stream_rejects_existing_table_without_checkpoint(spark, tmp_path):
    StoredTable(spark, tmp_path / "output" / "sessions").append(
        spark.range(1), batch_no=5
    )
    inbox = deliver_framed(tmp_path / "inbox", "first", framed_line("a"))
    with pytest.raises(FleetFeedError, match="progress"):
        device_state.stream_device_sessions(spark, inbox, tmp_path / "output")


def test_late_line_merges_sessions_across_midnight(spark, tmp_path):
    def sessionize(name, *times):
        inbox = deliver_framed(
            tmp_path / "inbox", name, *(framed_line("a", time=t) for t in times)
        )
        result = device_state.stream_device_sessions(spark, inbox, tmp_path / "output")
        return [row.n_segments for row in result.orderBy("start_time").collect()]

    initial_times = [
        "2016-12-07 23:45:00.000",
        "2016-12-08 00:05:00.000",
        "2016-12-08 00:15:00.001",
    ]
    assert sessionize("early", *initial_times) == [1, 1, 1]
    assert sessionize("late", "2016-12-07 23:55:00.000") == [3, 1]


@parametrize_runs(replay_id_assignment)
def test_each_device_gets_unique_surrogate_id(run):
    rows = run.rows
    expected = [
        (
            device,
            len(segments),
            datetime.fromisoformat(min(s["time"] for s in segments)),
        )
        for device, segments in group_rows(
            model.reports(run.archive, FRAMED), "vehicle"
        ).items()
    ]
    actual = [(row["device_id"], row["n_segments"], row["first_time"]) for row in rows]
    assert sorted(actual) == sorted(expected)
    assert len({row["new_id"] for row in rows}) == len(rows)
    assert all(re.fullmatch("[A-Za-z0-9]{10}", row["new_id"]) for row in rows)


def test_surrogate_ids_persist_across_restarts_and_differ_from_device_id(
    spark, tmp_path
):
    def assign_ids(name, *devices):
        inbox = deliver_framed(tmp_path / "inbox", name, framed_line(*devices))
        rows = device_state.stream_id_assignment(
            spark, inbox, tmp_path / "output"
        ).collect()
        return {row.device_id: (row.new_id, row.n_segments) for row in rows}

    assert assign_ids("first", "S000000001") == {"S000000001": ("T000000001", 1)}
    with stopping_before_update(1), pytest.raises(StreamingQueryException):
        assign_ids("second", "S000000001", "a")
    assert assign_ids("third", "a", "0") == {
        "S000000001": ("T000000001", 2),
        "a": ("S000000002", 2),
        "0": ("S000000003", 1),
    }


def test_feed_counts_batch_rewrites_only_affected_date_partitions(spark, tmp_path):
    def run_batch_and_list_files(name, *days):
        lines = (framed_line("a", time=f"{day} 08:00:00.000") for day in days)
        inbox = deliver_framed(tmp_path / "inbox", name, *lines)
        return set(
            monitors.stream_feed_counts(spark, inbox, tmp_path / "out").inputFiles()
        )

    for feed in ("taxi", "bus"):
        write_table(tmp_path / "inbox" / f"{feed}_lines.parquet", LINE_SCHEMA, [])
    files_before = run_batch_and_list_files("first", "2016-12-07", "2016-12-08")
    (unchanged_file,) = files_before & run_batch_and_list_files("second", "2016-12-08")
    assert "event_date=2016-12-07" in unchanged_file
