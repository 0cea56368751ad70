"""Tests for the query plan and session properties required to run at scale."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetfeed.errors import FleetFeedError
from fleetfeed.feeds import ALL_FEEDS, TAXI
from fleetfeed.operators import parsing, trajectories
from fleetfeed.operators.calendar import DayPlan
from fleetfeed.operators.census import profile_feed
from fleetfeed.operators.rewrite import IdRemapRule, rewrite_lines
from fleetfeed.plans.loading.exports import framed_sorted_export
from fleetfeed.plans.synthesis.backfill import framed_backfill_date_list
from fleetfeed.plans.synthesis.resample import (
    framed_log_resample,
    framed_trajectory_export,
)
from fleetfeed.session import materialize, get_checkpoint_folder
from fleetfeed.sinks import text
from fleetfeed.sources.archive import Archive
from tests.support import model
from tests.support.compare import assert_same_rows, collect_rows


def get_physical_plan(df, capsys):
    """Return the physical plan as text, from the root operator down to the scans."""
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("feed", ALL_FEEDS, ids=lambda feed: feed.name)
def test_date_fan_out_happens_after_last_shuffle(spark, sample, capsys, feed):
    name, file_day = min(model.templates(sample, feed).items())
    dates = [date(2016, 3, day) for day in range(1, 6)]
    day_plans = [
        DayPlan(feed.name, day, day - timedelta(1), name, file_day) for day in dates
    ]
    profile = profile_feed(Archive(spark, sample).lines(feed, [name]), feed)
    plan = get_physical_plan(
        rewrite_lines(profile, day_plans, IdRemapRule(seed=1)).select("out_line"),
        capsys,
    )

    assert "Exchange" not in plan[: plan.index("BroadcastHashJoin")]
    plan_above_scan, _ = plan.split("FileScan")
    assert (
        plan_above_scan.count(" Exchange ")
        == plan_above_scan.count("rangepartitioning")
        == 1
    )
    assert not any(
        operator in plan for operator in ("Python", "NestedLoop", "Cartesian")
    )


def test_lines_are_validated_once_and_file_filter_is_pushed_down(
    spark, configure, sample, capsys
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    lines = Archive(spark, sample).lines(TAXI, ["FCDGPS_01-06-16.txt"])
    plan = get_physical_plan(
        parsing.parse_fixes(lines, TAXI).filter("id != ''").select("id", "lon"), capsys
    )
    assert plan.count('"vehicleType":"[^') == 1
    assert "EqualTo(src_file,FCDGPS_01-06-16.txt)" in plan
    assert "ReadSchema: struct<src_file:string,raw_line:string>" in plan


def test_sampled_ids_and_line_numbers_are_stable_after_shuffle_loss(
    spark, odd, as_on_large_data
):
    result = framed_log_resample(spark, odd)
    before = collect_rows(result)
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )
    assert_same_rows(collect_rows(result), before)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized = materialize(spark.range(10))
    assert get_checkpoint_folder(spark) == checkpoint_dir
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - before
    assert materialized.count() == 10


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FleetFeedError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("job", "module", "n_shuffles"),
    [
        (framed_sorted_export, text, [1, 0]),
        (framed_log_resample, text, [2, 0]),
        # The second shuffle moves only the hourly rows of hot devices.
        (framed_trajectory_export, trajectories, [1, 1]),
    ],
)
def test_text_is_shuffled_once_for_grouping_and_once_for_sorting(
    spark, sample, monkeypatch, capsys, job, module, n_shuffles
):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_physical_plan(df, capsys))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", record_plan_and_materialize)
    plans.append(get_physical_plan(job(spark, sample), capsys))
    assert [plan.count(" Exchange ") for plan in plans] == n_shuffles


def test_job_leaves_session_config_unchanged(spark, odd):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    before = session.conf.getAll
    framed_backfill_date_list(session, odd).collect()
    assert session.conf.getAll == before
