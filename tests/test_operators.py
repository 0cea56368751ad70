"""Tests that compare the generic operators with brute-force implementations on skewed input."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetfeed.errors import CheckFailedError
from fleetfeed.operators import draws, graphs, ordering, skew
from fleetfeed.operators.lookup import LookupTable, broadcast_limit
from fleetfeed.operators.rows import local_table
from tests.support import model
from tests.support.compare import assert_same_rows, group_rows, collect_rows


@pytest.fixture(params=["no hot vehicle", "spread over hours", "all in one second"])
def skewed_reports(spark, request):
    """Return reports with or without a hot vehicle that accounts for about a third of the rows."""
    rng = random.Random(2)
    start = datetime(2016, 6, 1, tzinfo=UTC)
    rows = []
    for line_id in rng.sample(range(10**6), 6000):
        is_hot = rng.random() < 1 / 3 and request.param != "no hot vehicle"
        vehicle = "hot" if is_hot else f"v{rng.randrange(150)}"
        has_fixed_time = vehicle == "hot" and request.param == "all in one second"
        time = start + timedelta(
            seconds=0 if has_fixed_time else rng.randrange(0, 90000, 30)
        )
        rows.append(
            (vehicle, time, line_id, rng.choices("ab", [30, 1])[0], rng.randrange(100))
        )
    schema = (
        "vehicle string, event_time timestamp, line_id bigint, state string, x bigint"
    )
    return local_table(spark, rows, schema)


def test_adjacent_rows_match_lag_and_lead(skewed_reports, either_size):
    window = Window.partitionBy("vehicle").orderBy("event_time", "line_id")
    expected = skewed_reports.withColumns(
        {
            "previous": F.lag(F.struct("x")).over(window),
            "next": F.lead(F.struct("x")).over(window),
        }
    )
    actual = ordering.with_adjacent_rows(skewed_reports, ["vehicle"], ["x"])
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_adjacent_rows_spread_hot_key_across_partitions(
    skewed_reports, as_on_large_data
):
    result = ordering.with_adjacent_rows(skewed_reports, ["vehicle"], ["x"])
    rows = collect_rows(result.withColumn("task", F.spark_partition_id()))
    partition_sizes = Counter(row["task"] for row in rows)
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_runs_are_merged_across_blocks(skewed_reports, either_size):
    delta = F.col("target.x") - F.col("origin.x")
    rule = ordering.RunRule(
        keys=["vehicle"],
        same=["state"],
        ends=["x"],
        step_sums={
            "travel": F.abs(delta),
            "leaps": F.when(delta > 80, F.col("target.line_id")),
        },
    )
    expected = []
    for vehicle, track in group_rows(collect_rows(skewed_reports), "vehicle").items():
        track.sort(key=lambda row: (row["event_time"], row["line_id"]))
        for state, rows in groupby(track, key=lambda row: row["state"]):
            run = list(rows)
            steps = [(b["x"] - a["x"], b["line_id"]) for a, b in pairwise(run)]
            jump_line_ids = [line_id for dx, line_id in steps if dx > 80]
            expected.append(
                {"vehicle": vehicle, "state": state, "n_rows": len(run)}
                | {f"first_{name}": run[0][name] for name in rule.end_columns}
                | {f"last_{name}": run[-1][name] for name in rule.end_columns}
                | {"travel": sum(abs(dx) for dx, _ in steps) if steps else None}
                | {"leaps": sum(jump_line_ids) if jump_line_ids else None}
            )
    assert_same_rows(
        collect_rows(ordering.collapse_runs(skewed_reports, rule)), expected
    )


@pytest.mark.parametrize("within", [[], ["vehicle"]])
def test_number_rows_matches_row_number(skewed_reports, either_size, within):
    window = Window.partitionBy(*within or [F.lit(0)])
    expected = skewed_reports.withColumns(
        {
            "position": F.row_number().over(window.orderBy("event_time", "line_id")),
            "group_size": F.count("*").over(window),
        }
    )
    actual = ordering.number_rows(skewed_reports, within, ["event_time", "line_id"])
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_large_lookup_spreads_hot_key_across_partitions(spark, as_on_large_data):
    df = spark.range(60000).selectExpr(
        "id AS line_id", "if(id % 3 = 0, 0, id % 997) AS key"
    )
    lookup = LookupTable.of(spark.range(900).selectExpr("id AS key", "-id AS value"))
    assert not lookup.is_small
    assert [row.key for row in skew.find_hot_keys(df, ["key"]).collect()] == [0]

    joined = collect_rows(
        lookup.attach(df, ["key"]).withColumn("task", F.spark_partition_id())
    )
    assert sorted(row["line_id"] for row in joined) == list(range(60000))
    assert all(
        row["value"] == (-row["key"] if row["key"] < 900 else None) for row in joined
    )
    assert max(Counter(row["task"] for row in joined).values()) < len(joined) / 4


def test_lookup_respects_session_broadcast_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "2KB")
    assert broadcast_limit(spark) == 2048
    assert LookupTable.of(spark.range(10)).is_small
    assert not LookupTable.of(spark.range(1000)).is_small


def collect_permutations(ids, seed):
    df = draws.permute(ids, ["id"], ["size"], seed).selectExpr(
        "size", "id", "image.id AS image"
    )
    groups = group_rows(collect_rows(df), "size")
    return {
        size: {row["id"]: row["image"] for row in rows} for size, rows in groups.items()
    }


def test_permutations_depend_only_on_seed(spark, monkeypatch):
    ids = spark.range(1).selectExpr("explode(array(1, 2, 3, 20, 3000)) AS size")
    ids = ids.selectExpr("size", "explode(sequence(1, size)) AS id")
    baseline = collect_permutations(ids, seed=1)
    for size, mapping in baseline.items():
        model.assert_derangement(mapping, set(range(1, size + 1)))

    assert (
        len(baseline[3000].items() & collect_permutations(ids, seed=2)[3000].items())
        < 10
    )
    monkeypatch.setattr(draws, "ARC_BITS", 3)
    assert collect_permutations(ids.repartition(5), seed=1) == baseline


@pytest.mark.parametrize("image", ["least(id + 1, 4)", "id + 1"])
def test_check_permutation_rejects_invalid_mapping(spark, image):
    ids = spark.range(5)
    mapping = ids.selectExpr("id", f"struct({image} AS id) AS image")
    with pytest.raises(CheckFailedError):
        draws.check_permutation(mapping, ids, ["id"])


def test_random_position_is_uniformly_distributed(spark):
    histogram = (
        spark.range(70000).groupBy(draws.random_position(F.lit(7), 5, "id")).count()
    )
    counts = dict(histogram.collect())
    assert sorted(counts) == list(range(1, 8))
    assert all(abs(count - 10000) < 400 for count in counts.values())


def test_follow_links_finds_terminal_node_or_cycle(spark, either_size):
    rng = random.Random(4)
    links = {node: rng.randrange(330) for node in range(300)}
    for start, length, cycle_length in [
        (1000, 150, 0),
        (2000, 90, 37),
        (3000, 64, 64),
        (4000, 9, 1),
    ]:
        path = rng.sample(range(start, start + 900), length)
        links |= dict(pairwise(path)) | (
            {path[-1]: path[-cycle_length]} if cycle_length else {}
        )

    expected = []
    for node in links:
        visited, current = [], node
        while current in links and current not in visited:
            visited.append(current)
            current = links[current]
        cycle = visited[visited.index(current) :] if current in visited else None
        outcome = (
            (None, None, min(cycle), len(cycle))
            if cycle
            else (current, len(visited), None, None)
        )
        expected.append((node, *outcome))
    actual = graphs.follow_links(
        local_table(spark, links.items(), "node bigint, next bigint")
    )
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_connected_components_of_paths_stars_and_isolated_nodes(spark, either_size):
    path = random.Random(5).sample(range(100, 900), 60)
    edges = [*pairwise(path), *((99, leaf) for leaf in range(10, 40)), (5, 5), (99, 10)]
    expected = dict.fromkeys(path, min(path)) | dict.fromkeys([99, *range(10, 40)], 10)
    expected |= {5: 5, 6: 6}

    nodes = local_table(spark, [[node] for node in expected], "node bigint")
    actual = graphs.with_component(
        nodes, local_table(spark, edges, "a bigint, b bigint")
    )
    assert dict(actual.select("node", "component").collect()) == expected
