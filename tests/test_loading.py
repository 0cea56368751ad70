"""Tests that loads are order-independent, idempotent and resumable."""

import gzip
from urllib.parse import quote

import pytest

from fleetfeed.errors import FleetFeedError, OutputExistsError
from fleetfeed.feeds import ALL_FEEDS, TAXI
from fleetfeed.plans.loading import exports, ingest, merging, text_files
from fleetfeed.sinks.quarantine import quarantine_table
from fleetfeed.sinks.tables import StoredTable
from fleetfeed.sinks.text import write_source_files
from fleetfeed.sources.archive import Archive
from fleetfeed.sources.text import LINE_NO_BITS
from fleetfeed.statements import statement_of
from fleetfeed.storage import Storage
from tests.support import model
from tests.support.archives import (
    list_part_files,
    read_table,
    taxi_line,
    write_archive,
    write_text_files,
    read_output_lines,
)
from tests.support.compare import assert_same_table, group_rows, query, collect_rows
from tests.support.runs import parametrize_runs
from tests.support.stops import stopping_before_update

FIRST = "FCDGPS_01-06-16.txt"
SECOND = "FCDGPS_02-06-16.txt"


def test_text_lines_are_numbered_in_file_order_across_splits(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    texts = [f"line {i} 岚" * (i % 7) for i in range(900)]
    files = {FIRST: texts, "odd name+%41[1].log": texts[:300], "empty.log": []}
    folder = write_text_files(tmp_path / "taxi", files)
    (folder / "packed.txt.gz").write_bytes(gzip.compress(b"a\r\nb\xff"))
    (folder / "_SUCCESS").touch()
    write_text_files(folder / SECOND, {"part-1": texts[100:], "part-0": texts[:100]})
    archive = Archive(spark, tmp_path)

    lines = collect_rows(archive.lines(TAXI).orderBy("line_id"))
    actual = {
        name: [(row["line_id"] % 2**LINE_NO_BITS, row["raw_line"]) for row in rows]
        for name, rows in group_rows(lines, "src_file").items()
    }
    files |= {"packed.txt.gz": ["a", "b\ufffd"], SECOND: texts}
    assert actual == {
        name: list(enumerate(texts, 1)) for name, texts in files.items() if texts
    }
    assert len({row["line_id"] for row in lines}) == len(lines)
    assert {row.src_file for row in archive.files([TAXI]).collect()} == set(actual)
    assert archive.lines(TAXI, []).isEmpty()


def test_archive_reads_csv_lists_and_reports_missing_inputs(spark, tmp_path):
    (tmp_path / "id_maps.csv").write_text("map_id,feed,old_id,new_id\n1,taxi,007, 8\n")
    archive = Archive(spark, tmp_path)
    assert archive.read_list("id_maps").collect() == [(1, "taxi", "007", " 8")]
    with pytest.raises(FleetFeedError, match="run_dates"):
        archive.read_list("run_dates")
    with pytest.raises(FleetFeedError, match="taxi_lines"):
        archive.lines(TAXI)


def test_text_files_are_imported_once(spark, tmp_path):
    def import_files(files):
        write_text_files(tmp_path / "in" / "taxi", files)
        table = text_files.import_text_files(
            spark, tmp_path / "in", tmp_path / "out", feed=TAXI
        )
        return dict(table.collect())

    assert import_files({FIRST: ["a", "b"]}) == {FIRST: 2}
    assert import_files({SECOND: ["c"]}) == import_files({}) == {FIRST: 2, SECOND: 1}


@parametrize_runs(text_files.export_text_files, on=["odd_as_large"])
def test_export_preserves_line_order(run):
    for feed in ALL_FEEDS:
        files = group_rows(read_table(run.archive, f"{feed.name}_lines"), "src_file")
        for name, rows in files.items():
            written = read_output_lines(
                run.output / "text" / feed.name / (quote(name, safe="") or "%")
            )
            assert written == [row["raw_line"] for row in rows]


def test_export_detects_reordered_lines(spark, monkeypatch, tmp_path):
    def reverse_and_write(lines, *args):
        return write_source_files(lines.withColumn("line_id", -lines.line_id), *args)

    monkeypatch.setattr(text_files, "write_source_files", reverse_and_write)
    source = write_archive(
        tmp_path, taxi={FIRST: ["a", "b"], "_both: ways/1": ["a", "b", "a"]}
    )
    report = text_files.export_text_files(spark, source).select("src_file", "identical")
    assert dict(report.collect()) == {FIRST: False, "_both: ways/1": True}


def test_line_ids_are_unique_and_stable_across_imports(spark, tmp_path):
    # The last two names have the same CRC-32.
    batches = [["351.log", "3367.log", "0351.log", FIRST, "plumless"], ["buckeroo"]]
    imported, ingested = [], []
    for names in batches:
        write_text_files(tmp_path / "in" / "taxi", dict.fromkeys(names, [taxi_line()]))
        text_files.import_text_files(
            spark, tmp_path / "in", tmp_path / "out", feed=TAXI
        )
        table = ingest.taxi_feed_ingest(spark, tmp_path / "in", tmp_path / "out")
        ingested.append(dict(table.select("line_id", "src_file").collect()))
        lines = Archive(spark, tmp_path / "out").lines(TAXI)
        imported.append(dict(lines.select("line_id", "src_file").collect()))

    assert imported == ingested and [*map(len, imported)] == [5, 6]
    assert imported[0].items() <= imported[1].items()
    assert (
        Archive(spark, tmp_path / "in").lines(TAXI).select("line_id").distinct().count()
        == 6
    )


def test_reloading_file_replaces_only_its_rows(spark, tmp_path):
    def load(contents, **options):
        source = write_archive(tmp_path / "in", taxi=contents)
        table = ingest.taxi_feed_ingest(spark, source, tmp_path / "out", **options)
        quarantined = quarantine_table(spark, tmp_path / "out").read()
        return sorted(r.id for r in table.collect()), sorted(
            r.raw_line for r in quarantined.collect()
        )

    files = {
        FIRST: [taxi_line("a"), "x"],
        SECOND: [taxi_line("b"), "y"],
        "é =:": [taxi_line("c")],
    }
    assert load(files) == load(files) == (["a", "b", "c"], ["x", "y"])
    assert load({FIRST: [taxi_line("d")], SECOND: ["z"]}, files=[FIRST]) == (
        ["b", "c", "d"],
        ["y"],
    )
    assert load({SECOND: ["z"]}) == (["c", "d"], ["z"])


def test_strict_load_removes_rows_when_reloaded_file_is_invalid(spark, tmp_path):
    def load(files):
        source = write_archive(tmp_path / "in", taxi=files)
        report = ingest.strict_file_load(spark, source, tmp_path / "out")
        table = StoredTable(spark, tmp_path / "out" / "accepted_lines").read()
        return dict(report.select("src_file", "n_loaded").collect()), table.count()

    files = {FIRST: [taxi_line()] * 2, SECOND: [taxi_line()]}
    assert load(files) == load(files) == ({FIRST: 2, SECOND: 1}, 3)
    assert load({FIRST: [taxi_line(), ""]}) == ({FIRST: 0}, 1)


@pytest.mark.parametrize(
    "job", [merging.late_record_merge, merging.vehicle_registry_upsert]
)
def test_loads_are_order_independent_idempotent_and_resumable(
    spark, odd, tmp_path, job
):
    names = sorted(
        (name for feed in ALL_FEEDS for name in model.dated_files(odd, feed))
    )
    job(spark, odd, tmp_path, files=names[1::2], n_loads=1)
    with stopping_before_update(2), pytest.raises(InterruptedError):
        job(spark, odd, tmp_path, n_loads=3)
    job(spark, odd, tmp_path, files=names[:8], n_loads=1)
    assert_same_table(job(spark, odd, tmp_path), query(odd, statement_of(job)))


def test_merge_rewrites_only_affected_date_partitions(spark, tmp_path):
    files = {
        FIRST: [taxi_line("a", "2016-05-31 23:00:00"), taxi_line("a", speed="1")],
        SECOND: [taxi_line("a", speed="2")],
    }
    source = write_archive(tmp_path / "in", taxi=files)
    files_before = merging.late_record_merge(
        spark, source, tmp_path / "out", files=[FIRST]
    ).inputFiles()
    merged = merging.late_record_merge(spark, source, tmp_path / "out", files=[SECOND])
    (unchanged_file,) = set(files_before) & set(merged.inputFiles())
    assert "event_date=2016-05-31" in unchanged_file
    assert sorted(row.out_line for row in merged.collect()) == [
        files[FIRST][0],
        files[SECOND][0],
    ]


@pytest.mark.parametrize(
    ("escape", "column"), [(True, "out_line"), (False, "plain_line")]
)
def test_fixed_layout_export_respects_escape_option(
    spark, odd, tmp_path, escape, column
):
    rows = collect_rows(exports.json_fixed_layout(spark, odd, tmp_path, escape=escape))
    for feed, records in group_rows(rows, "feed").items():
        written = read_output_lines(tmp_path / "fixed_layout" / f"feed={feed}")
        assert sorted(written) == sorted(record[column] for record in records)


@pytest.fixture(params=["one writer", "joined parts"])
def any_file_system(spark, request, tmp_path):
    """Run on Hadoop's default local file system and RawLocalFileSystem; only the latter has concat."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    if request.param == "joined parts":
        for key, value in settings.items():
            hadoop_conf.set(key, value)
    supports_concat = Storage(spark, str(tmp_path)).can_concatenate(str(tmp_path))
    yield
    for key in settings:
        hadoop_conf.unset(key)
    assert supports_concat == (request.param == "joined parts")


def test_export_writes_one_sorted_file_per_day(
    spark, odd, as_on_large_data, any_file_system, tmp_path
):
    result = exports.framed_sorted_export(spark, odd, tmp_path)
    for day, rows in group_rows(
        collect_rows(result.orderBy("line_no")), "log_date"
    ).items():
        folder = tmp_path / "sorted" / f"log_date={day}"
        assert len(list_part_files(folder)) == 1
        assert read_output_lines(folder) == [row["raw_line"] for row in rows]
    with pytest.raises(OutputExistsError):
        exports.framed_sorted_export(spark, odd, tmp_path)
