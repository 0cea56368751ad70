"""Tests that compare the id search with a brute-force scan, using synthetic ids and lines."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fleetfeed.operators.occurrences import IdSearch, filled
from fleetfeed.operators.rows import local_table
from fleetfeed.sources.archive import LINE_SCHEMA
from tests.support import model
from tests.support.archives import make_line_rows

TIME = "2016-12-07 08:00:00.001"

# Kept small so that ids often overlap. Includes regex metacharacters.
ALPHABET = "111122a\\$.|(é🚌𠀀 "


def random_texts(rng, n, min_length, max_length, alphabet):
    return [
        "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
        for _ in range(n)
    ]


@pytest.fixture
def images():
    ids = sorted(set(random_texts(random.Random(1), 120, 2, 5, ALPHABET)))
    return {old_id: f"<{old_id[::-1]}>" for old_id in ids}


@pytest.fixture
def texts():
    """Return single-segment lines with many id-like substrings in the header and trailer."""
    rng = random.Random(2)
    headers, trailers = (
        random_texts(rng, 600, 0, 40, ALPHABET + ",") for _ in range(2)
    )
    return [f"{TIME}{a}*1,12*{b}" for a, b in zip(headers, trailers, strict=True)]


def make_search_and_lines(spark, id_map, texts):
    entries = local_table(spark, id_map.items(), "device_id string, replacement string")
    return IdSearch(entries), local_table(
        spark, make_line_rows({"log": [*texts, "11"]}), LINE_SCHEMA
    )


def collect_replacements(split_df):
    rows = split_df.orderBy("line_id").select(
        "old_ids", F.concat("time", filled(F.col("replacements")))
    )
    return [tuple(row) for row in rows.collect()]


@pytest.mark.parametrize("n_ranges", [None, 5])
def test_search_uses_leftmost_longest_match(
    spark, either_size, images, texts, n_ranges
):
    search, lines = make_search_and_lines(spark, images, texts)
    expected = [model.replace_ids(text, images, None) for text in texts]
    assert collect_replacements(search.cut_at_ids(lines, n_ranges=n_ranges)) == expected


def test_stem_prefilter_misses_no_ids_in_large_fleet(
    spark, configure, capsys, images, texts
):
    configure("spark.sql.autoBroadcastJoinThreshold", "2KB")
    search, lines = make_search_and_lines(spark, images | {"111111": "<6>"}, texts)
    split_df = search.cut_at_ids(lines)
    split_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin [stem" in plan and "SortMergeJoin [device_id" in plan
    assert collect_replacements(split_df) == [
        model.replace_ids(t, images | {"111111": "<6>"}, None) for t in texts
    ]


def test_search_avoids_per_line_regex_compilation(spark, capsys, images, texts):
    unmatched_ids = {"x" * length: "junk" for length in range(10, 160)}
    search, lines = make_search_and_lines(spark, images | unmatched_ids, texts)
    split_df = search.cut_at_ids(lines)
    split_df.explain()
    plan = capsys.readouterr().out
    assert "regexp_replace(" not in plan and "split(" not in plan
    assert collect_replacements(split_df) == [
        model.replace_ids(text, images, None) for text in texts
    ]


def test_only_whole_tokens_are_replaced(spark, images, texts):
    images = {old_id: new_id for old_id, new_id in images.items() if old_id.isalnum()}
    expected = []
    for text in texts:
        tokens = [
            "".join(token) for _, token in groupby(text[len(TIME) :], str.isalnum)
        ]
        new_text = TIME + "".join(images.get(token, token) for token in tokens)
        expected.append(([token for token in tokens if token in images], new_text))
    search, lines = make_search_and_lines(spark, images, texts)
    assert collect_replacements(search.cut_at_tokens(lines)) == expected


def test_search_finds_all_overlapping_matches(spark, images, texts):
    expected = Counter(
        (text[offset - 1], old_id, text[offset + len(old_id) :][:1])
        for text in texts
        for offset in range(len(TIME), len(text))
        for old_id in images
        if text.startswith(old_id, offset)
    )
    search, lines = make_search_and_lines(spark, images, texts)
    matches = search.hits(lines).select("before", "device_id", "after")
    assert Counter(map(tuple, matches.collect())) == expected


def test_empty_id_map_leaves_lines_unchanged(spark, texts):
    search, lines = make_search_and_lines(spark, {}, texts)
    assert collect_replacements(search.cut_at_ids(lines)) == [
        ([], text) for text in texts
    ]
