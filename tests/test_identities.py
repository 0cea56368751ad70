"""Tests for saved ID permutations, archive relabelling and vehicle sampling."""

import math
from collections import Counter

from fleetfeed.feeds import BUS, FRAMED, TAXI
from fleetfeed.plans.identities import permutations, relabel
from fleetfeed.plans.identities.lists import id_list_check
from fleetfeed.plans.loading.exports import vehicle_sample
from tests.support import model
from tests.support.archives import (
    compact_json,
    taxi_line,
    write_archive,
    read_output_lines,
)
from tests.support.compare import assert_same_rows, group_rows, collect_rows
from tests.support.runs import parametrize_runs

RELABELLED_FEEDS = {
    relabel.taxi_remap_by_list: TAXI,
    relabel.bus_remap_by_list: BUS,
    relabel.framed_remap_by_list: FRAMED,
}


@parametrize_runs(permutations.id_permutation_export)
def test_id_permutation_export(run):
    rows_by_feed = group_rows(run.rows, "feed")
    for feed in (TAXI, FRAMED):
        rows = rows_by_feed[feed.name]
        counts = Counter(
            report["vehicle"] for report in model.reports(run.archive, feed)
        )
        assert sorted((r["old_id"], r["n_reports"]) for r in rows) == sorted(
            counts.items()
        )
        model.assert_derangement(
            {row["old_id"]: row["new_id"] for row in rows}, set(counts)
        )
        pairs = [f"{row['old_id']},{row['new_id']}" for row in rows]
        assert [row["pair_text"] for row in rows] == pairs
        assert sorted(
            read_output_lines(run.output / "id_pairs" / f"feed={feed.name}")
        ) == sorted(pairs)


@parametrize_runs(permutations.bus_identity_permutation)
def test_bus_identity_permutation(spark, run):
    rows = run.tuples
    records = model.reports(run.archive, BUS)
    counts = Counter(
        tuple(r["values"][field] for field in BUS.identity) for r in records
    )
    assert sorted((row[:3], row.n_records) for row in rows) == sorted(counts.items())
    model.assert_derangement({row[:3]: row[3:6] for row in rows}, set(counts))
    saved_df = spark.read.parquet(str(run.output / "bus_permutation")).drop("map_id")
    assert_same_rows(collect_rows(saved_df.toDF(*run.table.column_names)), run.rows)


@parametrize_runs(permutations.bus_identity_permutation, on=["odd"])
def test_saved_bus_permutation_round_trips(spark, run, tmp_path):
    map_path = str(run.output / "bus_permutation")
    inverse_path = str(tmp_path / "inverse")
    mapped = relabel.bus_remap_by_list(spark, run.archive, bus_maps=map_path).orderBy(
        "line_id"
    )
    archive = write_archive(
        tmp_path, bus={"all": [row.out_line for row in mapped.collect()]}
    )

    map_df = spark.read.parquet(map_path)
    prefix_swap = {"old": "new", "new": "old"}
    swapped_columns = (
        prefix_swap.get(name[:3], name[:3]) + name[3:] for name in map_df.columns
    )
    map_df.toDF(*swapped_columns).write.parquet(inverse_path)
    restored = relabel.bus_remap_by_list(spark, archive, bus_maps=inverse_path).orderBy(
        "line_id"
    )

    originals = [
        compact_json(record["values"]) for record in model.reports(run.archive, BUS)
    ]
    assert [row.out_line for row in restored.collect()] == originals
    assert all(
        row.out_line != line
        for row, line in zip(mapped.collect(), originals, strict=True)
    )


@parametrize_runs(permutations.id_permutation_export, on=["odd"])
def test_saved_id_permutation_is_valid_id_mapping(spark, run):
    map_path = str(run.output / "id_permutation")
    assert id_list_check(spark, run.archive, id_maps=map_path).isEmpty()
    remapped_rows = relabel.taxi_remap_by_list(
        spark, run.archive, id_maps=map_path
    ).collect()
    expected_pairs = {
        (row.old_id, row.new_id) for row in run.tuples if row.feed == "taxi"
    }
    assert {(row.old_id, row.new_id) for row in remapped_rows} == expected_pairs


@parametrize_runs(*RELABELLED_FEEDS, on=["sample"])
def test_relabelled_lines_are_partitioned_by_source_file(run):
    folder = run.output / "relabelled" / RELABELLED_FEEDS[run.job].name
    for name, rows in group_rows(run.rows, "src_file").items():
        output_lines = read_output_lines(folder / f"src_file={name}")
        assert sorted(output_lines) == sorted(row["out_line"] for row in rows)


@parametrize_runs(vehicle_sample)
def test_sample_includes_all_records_of_sampled_vehicles(run):
    rows = run.rows
    records_by_id = group_rows(model.reports(run.archive, TAXI), "vehicle")
    sampled = {row["id"] for row in rows if row["chosen"]}
    assert len(sampled) == math.ceil(len(records_by_id) / 10)
    expected = [
        {
            "id": vehicle,
            "n_records": len(records),
            "n_files": len(model.count_by_file(records)),
        }
        | {
            "chosen": vehicle in sampled,
            "n_written": len(records) if vehicle in sampled else 0,
        }
        for vehicle, records in records_by_id.items()
    ]
    assert_same_rows(rows, expected)
    expected_lines = [
        r["raw_line"] for vehicle in sampled for r in records_by_id[vehicle]
    ]
    assert sorted(read_output_lines(run.output / "sample")) == sorted(expected_lines)


def test_sample_has_exact_size_and_is_determined_by_seed(spark, tmp_path):
    lines = [taxi_line(f"{i}") for i in range(100)]

    def sample_ids(name, input_lines, seed):
        source = write_archive(tmp_path / name, taxi={name: input_lines})
        sample_df = vehicle_sample(spark, source, share=0.07, seed=seed)
        return {row.id for row in sample_df.filter("chosen").collect()}

    ids = sample_ids("a", lines, seed=1)
    assert len(ids) == 7
    assert (
        sample_ids("b", lines[::-1] + lines[:9], seed=1)
        == ids
        != sample_ids("c", lines, seed=2)
    )
