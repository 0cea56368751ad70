"""End-to-end CLI tests, from raw text files to daily output."""

import pytest

from fleetfeed import cli
from tests.support.archives import (
    bus_line,
    taxi_line,
    write_text_files,
    read_output_lines,
)

TEMPLATE = "FCDGPS_01-06-16.txt"


@pytest.fixture
def fleetfeed(spark, monkeypatch, tmp_path):
    """Return a CLI runner that by default reads the archive `in` and writes to `out`."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command, source="in", output="out"):
        path_args = [
            "--source",
            str(tmp_path / source),
            "--output",
            str(tmp_path / output),
        ]
        return cli.main([*command.split(), *path_args])

    return run_command


def test_make_day_uses_listed_text_file_and_does_not_overwrite(
    fleetfeed, tmp_path, capsys
):
    lines = [taxi_line("a"), taxi_line("b", "2016-05-31 23:59:00")]
    write_text_files(tmp_path / "in" / "taxi", {TEMPLATE: lines})
    (tmp_path / "in" / "template_files.csv").write_text(
        f"src_file,feed\n{TEMPLATE},taxi\n"
    )
    command = (
        "make-day --feed taxi --new-date 2016-12-02 --prev-date 2016-11-30 --seed 5"
    )

    assert fleetfeed(command) == 0
    assert read_output_lines(
        tmp_path / "out" / "taxi" / "2016-12-02_from_2016-06-01"
    ) == [
        taxi_line("b", "2016-12-02 08:00:00", vehicleNo="b"),
        taxi_line("a", "2016-11-30 23:59:00", vehicleNo="a"),
    ]
    assert fleetfeed(command) == 1
    assert "exists already" in capsys.readouterr().err


def test_streams_imported_files_and_saves_result(spark, fleetfeed, tmp_path):
    write_text_files(
        tmp_path / "in" / "bus", {"a.txt": [bus_line()] * 2, "b.txt": [bus_line("x")]}
    )
    assert fleetfeed("import-text-files --feed bus", output="tables") == 0
    command = f"stream-bus-dedup --files-per-batch 1 --save {tmp_path / 'saved'}"
    assert fleetfeed(command, source="tables") == 0
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 2


@pytest.mark.parametrize(
    "options", ["--feed ferry --new-date 2016-12-02", "--feed bus"]
)
def test_rejects_invalid_arguments(fleetfeed, options):
    with pytest.raises(SystemExit, match="2"):
        fleetfeed(f"make-day {options}")


def test_help_includes_docstring_summary_for_every_job(capsys):
    parser = cli.build_parser()
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__.replace("_", "-"), "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out
