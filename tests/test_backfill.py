"""Tests for multi-day backfills: date and template selection, output and restarts."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest

from fleetfeed.feeds import ALL_FEEDS, BUS, FRAMED, feed_named
from fleetfeed.plans.synthesis import backfill, days
from fleetfeed.plans.synthesis.audit import backfill_audit
from fleetfeed.plans.synthesis.gaps import archive_gap_fill
from fleetfeed.plans.synthesis.outages import outage_fill
from fleetfeed.sinks.days import DayFolders
from fleetfeed.sinks.tables import StoredTable
from fleetfeed.statements import statement_of
from tests.support import model
from tests.support.archives import (
    compact_json,
    framed_line,
    list_part_files,
    read_table,
    snapshot_files,
    taxi_line,
    write_archive,
    write_text_files,
    read_output_lines,
)
from tests.support.compare import assert_same_rows, group_rows, query, collect_rows
from tests.support.runs import parametrize_runs


def get_covered_dates(archive):
    rows = query(archive, statement_of(backfill.date_range_expansion)).to_pylist()
    return {(row["feed"], row["target_date"]) for row in rows}


def read_day_contents(output):
    return {
        folder.relative_to(output): sorted(read_output_lines(folder))
        for feed in ALL_FEEDS
        for folder in (output / feed.name).glob("*")
    }


def assert_day_is_written(row, feed, archive, output, gzipped=False):
    """Assert that the day has both marker files and its template's line count; return its lines."""
    folder = output / feed.name / str(row["target_date"])
    assert row["template_file"] in model.templates(archive, feed)
    assert (folder / "_SUCCESS").exists()
    assert (
        json.loads((folder / "_SYNTHETIC").read_text())["template_file"]
        == row["template_file"]
    )
    n_good_lines = model.count_by_file(model.good_lines(archive, feed))[
        row["template_file"]
    ]
    lines = read_output_lines(folder, gzipped)
    assert row["n_lines"] == len(lines) == n_good_lines
    return lines


def assert_framed_days(rows, archive, output):
    segment_counts = model.count_by_file(model.reports(archive, FRAMED))
    contents = set()
    for row in rows:
        lines = assert_day_is_written(row, FRAMED, archive, output)
        assert all(line.startswith(str(row["target_date"])) for line in lines)
        assert row["n_segments"] == segment_counts[row["template_file"]]
        contents.add(frozenset(line[10:] for line in lines))
    assert len(contents) == len(rows), "two dates share a mapping"


@parametrize_runs(backfill.framed_backfill_days_back, on=["odd"])
def test_days_back_backfill(run):
    rows = run.rows
    assert sorted(row["days_back"] for row in rows) == list(range(245, 356))
    assert all(
        r["target_date"] + timedelta(r["days_back"]) == date(2016, 12, 21) for r in rows
    )
    template_counts = Counter(row["template_file"] for row in rows)
    assert len(template_counts) == 2 and min(template_counts.values()) > 35
    assert_framed_days(rows, run.archive, run.output)


def test_days_back_backfill_is_empty_without_templates(spark, empty):
    assert backfill.framed_backfill_days_back(spark, empty).isEmpty()


@parametrize_runs(backfill.framed_backfill_date_list)
def test_date_list_backfill(spark, run):
    rows = run.rows
    requested = model.read_listed_dates(run.archive, "framed")
    expected = [(day, len(entries)) for (_, day), entries in requested.items()]
    assert sorted((row["target_date"], row["n_listed"]) for row in rows) == sorted(
        expected
    )
    assert_framed_days(rows, run.archive, run.output)

    n_valid = sum(
        map(len, model.read_listed_dates(run.archive, "taxi", "bus", "framed").values())
    )
    rejected_df = StoredTable(spark, run.output / "rejected_run_dates").read()
    assert rejected_df.count() == len(read_table(run.archive, "run_dates")) - n_valid


@parametrize_runs(backfill.json_feeds_backfill)
def test_json_feeds_backfill(run):
    rows = run.rows
    requested = model.read_listed_dates(run.archive, "taxi", "bus")
    assert sorted((row["feed"], row["target_date"]) for row in rows) == sorted(
        requested
    )
    for row in rows:
        feed = feed_named(row["feed"])
        day = row["target_date"]
        listed_prev_date = model.parse_strict_date(
            requested[feed.name, day][0]["prev_date"]
        )
        assert row["prev_date"] == (listed_prev_date or day - timedelta(1))

        template = group_rows(model.reports(run.archive, feed), "src_file")[
            row["template_file"]
        ]
        assert row["n_previous"] == sum(
            r["time"][:10] != str(r["file_day"]) for r in template
        )
        lines = assert_day_is_written(row, feed, run.archive, run.output)
        dates = [day] * (len(lines) - row["n_previous"]) + [row["prev_date"]] * row[
            "n_previous"
        ]
        assert sorted(json.loads(line)["time"][:10] for line in lines) == sorted(
            map(str, dates)
        )


@parametrize_runs(backfill.range_backfill, on=["sample", "odd"])
def test_range_backfill(run):
    rows = run.rows
    requested = get_covered_dates(run.archive)
    assert sorted((row["feed"], row["target_date"]) for row in rows) == sorted(
        requested
    )
    for row in rows:
        assert_day_is_written(
            row, feed_named(row["feed"]), run.archive, run.output, gzipped=True
        )


def test_range_backfill_compression_reduces_size_and_preserves_lines(spark, tmp_path):
    source = write_archive(
        tmp_path / "in",
        taxi={"FCDGPS_01-06-16.txt": [taxi_line(str(i)) for i in range(500)]},
        template_files=[("FCDGPS_01-06-16.txt", "taxi")],
        run_ranges=[(1, "taxi", "20160301", "20160303")],
    )
    gzip_dir = tmp_path / "packed" / "taxi"
    plain_dir = tmp_path / "plain" / "taxi"
    rows = collect_rows(backfill.range_backfill(spark, source, gzip_dir.parent))
    lines = read_output_lines(gzip_dir, gzipped=True)
    assert len(lines) == 1500
    assert 4 * sum(part.stat().st_size for part in list_part_files(gzip_dir)) < sum(
        map(len, lines)
    )

    # The second run finds the uncompressed days already complete and only counts them.
    for compression in ("none", "gzip"):
        result = backfill.range_backfill(
            spark, source, plain_dir.parent, compression=compression
        )
        assert_same_rows(collect_rows(result), rows)
        assert read_output_lines(plain_dir) == lines


@parametrize_runs(backfill.range_backfill, backfill.date_range_expansion, on=["odd"])
def test_invalid_ranges_are_reported(spark, run):
    rejected_df = StoredTable(spark, run.output / "rejected_run_ranges").read()
    problems = [row.problem for row in rejected_df.orderBy("range_id").collect()]
    assert problems == ["reversed", "bad_begin", "bad_end", "bad_begin", "unknown_feed"]


@parametrize_runs(backfill.bus_weekday_backfill)
def test_bus_weekday_backfill(run):
    rows_by_day = group_rows(run.rows, "target_date")
    assert set(rows_by_day) == {
        day for feed, day in get_covered_dates(run.archive) if feed == "bus"
    }
    templates = model.templates(run.archive, BUS)
    records_by_file = group_rows(model.reports(run.archive, BUS), "src_file")
    for day, rows in rows_by_day.items():
        _, _, name = max(
            (d.weekday() == day.weekday(), d, name) for name, d in templates.items()
        )
        records = {record["line_id"]: record for record in records_by_file[name]}
        assert sorted(row["line_id"] for row in rows) == sorted(records)
        output_lines = read_output_lines(run.output / "bus" / str(day))
        assert sorted(output_lines) == sorted(row["out_line"] for row in rows)

        identities = {}
        for row in rows:
            old, new = records[row["line_id"]]["values"], json.loads(row["out_line"])
            is_other_day = old["time"][:10] != str(templates[name])
            time = f"{day - timedelta(is_other_day)}{old['time'][10:]}"
            new_ids = identities.setdefault(
                old["vehicleNo"], {f: new[f] for f in BUS.identity}
            )
            assert (row["template_file"], row["old_no"]) == (name, old["vehicleNo"])
            assert row["new_time"] == time
            assert row["out_line"] == compact_json(old | new_ids | {"time": time})


@parametrize_runs(backfill.backfill_resume)
def test_resumes_from_file_listing(run):
    rows = run.rows
    requested = model.read_listed_dates(run.archive, "taxi", "bus", "framed")
    assert sorted((row["feed"], row["target_date"]) for row in rows) == sorted(
        requested
    )
    listing = {
        r["file_path"]: r["size_bytes"] for r in read_table(run.archive, "output_files")
    }
    for row in rows:
        folder = f"result/{row['feed']}/{row['target_date']}/"
        sizes = [size for path, size in listing.items() if path.startswith(folder)]
        assert (row["old_files"], row["old_bytes"]) == (len(sizes), sum(sizes))
        if f"{folder}_SUCCESS" in listing:
            assert (row["action"], row["template_file"], row["n_lines"]) == (
                "skipped",
                None,
                0,
            )
            assert not (run.output / row["feed"] / str(row["target_date"])).exists()
        else:
            assert row["action"] == ("redone" if sizes else "new")
            assert_day_is_written(row, feed_named(row["feed"]), run.archive, run.output)


def test_resumed_run_matches_uninterrupted_run(spark, odd, tmp_path):
    baseline_dir = tmp_path / "unbroken"
    output = tmp_path / "stopped"
    backfill.framed_backfill_date_list(spark, odd, baseline_dir)
    backfill.json_feeds_backfill(spark, odd, baseline_dir)

    original_write = DayFolders.write

    def write_then_interrupt(folders, *args):
        original_write(folders, *args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "DAYS_PER_JOB", 1)
        patch.setattr(DayFolders, "write", write_then_interrupt)
        backfill.framed_backfill_date_list(spark, odd, output)
    write_text_files(
        output / "bus" / "2016-02-29" / "retry", {"_SUCCESS": [], "part-9": ["half"]}
    )
    write_text_files(output / "notes", {"part-0": ["nobody asked for this"]})
    preserved_files = snapshot_files(output / "framed") | snapshot_files(
        output / "notes"
    )

    resumed_rows = collect_rows(
        backfill.backfill_resume(spark, odd, output, listed_root="")
    )
    assert Counter(row["action"] for row in resumed_rows) == {
        "skipped": 1,
        "redone": 1,
        "new": 6,
    }
    (redone_row,) = group_rows(resumed_rows, "action")["redone"]
    assert (redone_row["old_files"], redone_row["old_bytes"]) == (2, 5)
    assert read_day_contents(output) == read_day_contents(baseline_dir)
    assert preserved_files.items() <= snapshot_files(output).items()
    assert read_output_lines(output / "leftovers") == ["half"]

    before = snapshot_files(output)
    rerun_rows = collect_rows(
        backfill.backfill_resume(spark, odd, output, listed_root="")
    )
    assert {row["action"] for row in rerun_rows} == {"skipped"}
    assert snapshot_files(output) == before


def test_feed_without_templates_does_not_block_other_feeds(spark, tmp_path):
    source = write_archive(
        tmp_path,
        taxi={"FCDGPS_01-06-16.txt": [taxi_line()]},
        template_files=[
            ("FCDGPS_01-06-16.txt", "taxi"),
            ("BUSGPS_01-01-16.txt", "bus"),
        ],
        run_dates=[(1, "bus", "2016-03-01", None), (2, "taxi", "2016-03-01", None)],
    )
    assert [
        row.feed for row in backfill.json_feeds_backfill(spark, source).collect()
    ] == ["taxi"]
    result = backfill.backfill_resume(spark, source).select(
        "action", "template_file", "n_lines"
    )
    assert set(result.collect()) == {
        ("new", None, 0),
        ("new", "FCDGPS_01-06-16.txt", 1),
    }


def test_reads_date_list_from_outside_archive(spark, odd, tmp_path):
    dates_path = tmp_path / "dates.csv"
    dates_path.write_text("run_id,feed,new_date,prev_date\n1,bus,2017-01-01,\n")
    (row,) = backfill.json_feeds_backfill(
        spark, odd, run_dates=str(dates_path)
    ).collect()
    assert row[:3] == ("bus", date(2017, 1, 1), date(2016, 12, 31))


def test_rerun_with_new_seed_reports_completed_days_unchanged(spark, odd, tmp_path):
    first = collect_rows(backfill.json_feeds_backfill(spark, odd, tmp_path, seed=1))
    contents = read_day_contents(tmp_path)
    assert_same_rows(
        collect_rows(backfill.json_feeds_backfill(spark, odd, tmp_path, seed=2)), first
    )
    assert read_day_contents(tmp_path) == contents


def test_day_output_is_independent_of_other_days_in_run(spark, odd, tmp_path):
    backfill.framed_backfill_date_list(spark, odd, tmp_path, seed=7)
    single_day_df = days.make_day(
        spark, odd, feed=FRAMED, new_date=date(2016, 4, 12), seed=7
    )
    output_lines = read_output_lines(tmp_path / "framed" / "2016-04-12")
    assert sorted(output_lines) == sorted(
        row.out_line for row in single_day_df.collect()
    )


def summarize_traffic(lines, feed):
    """Return the distinct vehicles in valid lines, and report counts ignoring IDs and dates."""
    vehicles, reports = set(), Counter()
    for line in lines:
        if feed.is_json:
            values = model.parse_record(line, feed)
            vehicles.add(values[feed.vehicle])
            masked = dict.fromkeys([*feed.identity, "vehicleNo"]) | {
                "time": values["time"][10:]
            }
            reports[compact_json(values | masked)] += 1
            continue
        for code, device, *rest in model.parse_frame(line):
            vehicles.add(device)
            is_fix = len(rest) > 2 and model.is_fix({"lon": rest[1], "lat": rest[2]})
            reports[line.split("*")[0][10:], code, *rest[: 3 if is_fix else 1]] += 1
    return vehicles, reports


@parametrize_runs(backfill_audit)
def test_audit_compares_each_day_with_its_template(run):
    expected = []
    for name, day in model.read_listed_dates(run.archive, "taxi", "bus", "framed"):
        feed = feed_named(name)
        folder = run.output / name / str(day)
        template = json.loads((folder / "_SYNTHETIC").read_text())["template_file"]
        src_rows = group_rows(model.good_lines(run.archive, feed), "src_file")[template]
        old_vehicles, old_reports = summarize_traffic(
            (row["raw_line"] for row in src_rows), feed
        )
        vehicles, reports = summarize_traffic(read_output_lines(folder), feed)
        expected.append(
            {"feed": name, "target_date": day, "template_file": template}
            | {"n_reports": reports.total(), "n_vehicles": len(vehicles)}
            | {"n_merged": len(old_vehicles) - len(vehicles)}
            | {"n_faulty": 0, "intact": reports == old_reports}
        )
        # A rewrite can only corrupt reports when a device ID collides with a timestamp.
        assert reports == old_reports or "20161207075959" in old_vehicles
    assert_same_rows(run.rows, expected)


def corrupt_part_files(folder, corrupt):
    parts = list_part_files(folder)
    corrupted_text = corrupt("".join(part.read_text() for part in parts))
    for part in parts:
        part.write_text(corrupted_text if part == parts[0] else "")
        part.with_name(f".{part.name}.crc").unlink()


def test_previous_date_count_is_computed_from_output_lines(spark, tmp_path):
    source = write_archive(
        tmp_path / "in",
        taxi={"FCDGPS_01-06-16.txt": [taxi_line()]},
        template_files=[("FCDGPS_01-06-16.txt", "taxi")],
        run_dates=[(1, "taxi", "2016-03-02", None)],
    )
    assert backfill.json_feeds_backfill(spark, source, tmp_path).first().n_previous == 0
    corrupt_part_files(tmp_path / "taxi", lambda text: text.replace("03-02", "03-01"))
    assert backfill.json_feeds_backfill(spark, source, tmp_path).first().n_previous == 1


def test_audit_detects_modified_framed_days_regardless_of_seed(spark, tmp_path):
    a, b, c = "1111111111", "2222222222", "3333333333"
    header = "2016-12-07 09:00:00.000 - /10.0.0.2:4000:"
    corruptions = [
        lambda text: text,
        lambda text: text.replace(",0,90,", ",999,999,"),
        lambda text: text.replace("hello", "hullo"),
        lambda text: text.replace("*end", "*"),
        lambda text: text.replace("*end", "*e"),
        lambda text: "".join(text.splitlines(True)[:-1]),
        lambda text: "".join(text.splitlines(True)[::-1]),
        lambda text: text.replace(a, "?").replace(b, a).replace("?", b),
    ]
    name = "FcdBusProxyMessage.2016-12-07.log"
    source = write_archive(
        tmp_path / "in",
        framed={
            name: [framed_line(a, b, c), f"{header}*120,{a},now,hello#*end", header]
        },
        template_files=[(name, "framed")],
        run_dates=[
            (i, "framed", f"2016-03-1{i}", None) for i in range(len(corruptions))
        ],
    )
    backfill.framed_backfill_date_list(spark, source, tmp_path / "out", seed=5)
    for i, corrupt in enumerate(corruptions):
        corrupt_part_files(tmp_path / "out" / "framed" / f"2016-03-1{i}", corrupt)

    audit_rows = (
        backfill_audit(spark, source, tmp_path / "out").orderBy("target_date").collect()
    )
    assert [row.intact for row in audit_rows] == [True] + [False] * 7


def test_audit_detects_corrupted_days(spark, tmp_path):
    cases = {
        "2016-03-01": (lambda text: text, 0, True),
        "2016-03-02": (lambda text: text.replace("134.5", "134.6"), 0, False),
        "2016-03-03": (lambda text: text.replace("2016-03", "2016-04"), 1, False),
        "2016-03-04": (lambda text: text + text[:20], 1, False),
        "2016-03-05": (lambda text: text * 3, 0, False),
        "2016-03-06": (lambda text: "", 0, False),
    }
    source = write_archive(
        tmp_path / "in",
        taxi={"FCDGPS_01-06-16.txt": [taxi_line()]},
        template_files=[("FCDGPS_01-06-16.txt", "taxi")],
        run_dates=[(i, "taxi", day, None) for i, day in enumerate(cases)],
    )
    backfill.json_feeds_backfill(spark, source, tmp_path / "out")
    for day, (corrupt, _, _) in cases.items():
        corrupt_part_files(tmp_path / "out" / "taxi" / day, corrupt)

    audit_rows = backfill_audit(spark, source, tmp_path / "out").collect()
    actual = {str(row.target_date): (row.n_faulty, row.intact) for row in audit_rows}
    assert actual == {day: case[1:] for day, case in cases.items()}


@parametrize_runs(archive_gap_fill)
def test_gaps_are_filled_from_nearest_template(spark, run):
    expected = []
    for feed in ALL_FEEDS:
        recorded = {
            day: name for name, day in model.dated_files(run.archive, feed).items()
        }
        line_counts = model.count_by_file(model.good_lines(run.archive, feed))
        report_counts = model.count_by_file(model.reports(run.archive, feed))
        templates = model.templates(run.archive, feed)
        n_days = (max(recorded) - min(recorded)).days + 1 if recorded else 0
        for day in (min(recorded) + timedelta(offset) for offset in range(n_days)):
            nearest = min((abs(d - day), d, n) for n, d in templates.items())
            name = recorded.get(day, nearest[2])
            expected.append(
                {"feed": feed.name, "archive_day": day, "filled": day not in recorded}
                | {
                    "src_file": name,
                    "n_lines": line_counts[name],
                    "n_reports": report_counts[name],
                }
            )
    assert_same_rows(run.rows, expected)

    lines = group_rows(
        collect_rows(StoredTable(spark, run.output / "lines").read()), "synthetic"
    )
    good_lines = (
        line for feed in ALL_FEEDS for line in model.good_lines(run.archive, feed)
    )
    recorded_lines = sorted(line["raw_line"] for line in good_lines if line["file_day"])
    assert sorted(row["line"] for row in lines[False]) == recorded_lines
    assert all(row["template_file"] == row["src_file"] for row in lines[True])


def test_recorded_days_take_precedence_over_filled_days(spark, tmp_path):
    def fill_second_day(*recorded_days, templates=(("FCDGPS_01-06-16.txt", "taxi"),)):
        files = {
            f"FCDGPS_0{day}-06-16.txt": [taxi_line()] * day for day in recorded_days
        }
        source = write_archive(tmp_path / "in", taxi=files, template_files=templates)
        result = archive_gap_fill(spark, source, tmp_path / "out")
        (row,) = result.filter("archive_day = '2016-06-02'").collect()
        return row.filled, row.src_file, row.n_lines

    assert fill_second_day(1, 3, templates=()) == (False, None, 0)
    assert fill_second_day(1, 3) == (True, "FCDGPS_01-06-16.txt", 1)
    assert fill_second_day(1, 2, 3) == (False, "FCDGPS_02-06-16.txt", 2)
    assert fill_second_day(1, 3) == (False, "FCDGPS_02-06-16.txt", 2)


def test_patch_covers_exactly_the_outage_window(spark, tmp_path):
    def make_lines(day, *times):
        return [
            taxi_line(taxi, f"2016-06-0{day} {time}")
            for time in times
            for taxi in "aab"
        ]

    report_times = ["07:59:59", "08:00:00", "08:29:59", "08:30:00"]
    files = {
        "FCDGPS_01-06-16.txt": make_lines(1, *report_times) * 2,
        "FCDGPS_02-06-16.txt": make_lines(2, *report_times) + make_lines(1, "08:05:00"),
        "FCDGPS_03-06-16.txt": make_lines(3, report_times[0], report_times[-1]),
    }
    templates = [(name, "taxi") for name in files]
    source = write_archive(tmp_path / "in", taxi=files, template_files=templates)
    (outage,) = outage_fill(spark, source, tmp_path / "out").collect()

    assert outage.template_file == "FCDGPS_02-06-16.txt"
    patch = (
        StoredTable(spark, tmp_path / "out" / "patches")
        .read()
        .orderBy("line_id")
        .collect()
    )
    assert [row.line for row in patch] == [
        taxi_line(taxi, f"2016-06-03 {time}", vehicleNo=taxi)
        for time in report_times[1:3]
        for taxi in "bba"
    ]
