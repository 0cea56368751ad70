"""Tests that text output preserves source order and that part file count depends on data size."""

import re

from fleetfeed.plans.identities import relabel
from fleetfeed.plans.synthesis import backfill, days
from tests.support.archives import (
    LINES_PER_SCRAMBLED_FILE,
    list_part_files,
    read_output_lines,
)
from tests.support.runs import parametrize_runs

REMAPS = (
    relabel.taxi_remap_by_list,
    relabel.bus_remap_by_list,
    relabel.framed_remap_by_list,
)
REWRITES = (
    days.taxi_day_rewrite,
    days.bus_day_rewrite,
    days.framed_day_rewrite,
    backfill.backfill_resume,
)
SCRAMBLED_ARCHIVES = ["scrambled", "scrambled_as_large"]


def list_text_folders(output):
    folders = {part.parent for part in list_part_files(output) if part.suffix == ".txt"}
    assert len(folders) >= 4
    return folders


@parametrize_runs(*REWRITES, *REMAPS, on=SCRAMBLED_ARCHIVES)
def test_part_files_sorted_by_name_preserve_source_order(run):
    for folder in list_text_folders(run.output):
        positions = [
            int(re.search(r"place(\d+)", line)[1]) for line in read_output_lines(folder)
        ]
        assert positions == list(range(LINES_PER_SCRAMBLED_FILE))


@parametrize_runs(*REWRITES, *REMAPS, on=SCRAMBLED_ARCHIVES)
def test_small_day_is_written_to_few_part_files(run):
    assert all(
        len(list_part_files(folder)) <= 4 for folder in list_text_folders(run.output)
    )
