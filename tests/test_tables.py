"""Tests for updatable tables and their file cleanup rules."""

import pytest
from pyspark.errors import AnalysisException

from fleetfeed.sinks import tables
from fleetfeed.sinks.tables import StoredTable
from fleetfeed.storage import Storage


def list_update_numbers(folder):
    updates = folder.glob("_updates/update=*")
    return sorted(int(path.name.split("=")[1].split("-")[0]) for path in updates)


def test_writer_removes_only_its_own_superseded_updates(spark, tmp_path):
    def upsert_day(table, day):
        df = spark.range(1).selectExpr("id", f"'{day}' AS day")
        table.upsert(df, lambda combined: combined.distinct())

    upsert_day(StoredTable(spark, tmp_path, ["day"]), "busy")
    table = StoredTable(spark, tmp_path, ["day"])
    for day in ("quiet", "busy", "busy"):
        upsert_day(table, day)
    previous_snapshot = table.read()
    upsert_day(table, "busy")

    assert list_update_numbers(tmp_path) == [1, 2, 4, 5]
    assert previous_snapshot.count() == table.read().count() == 2


def test_small_appends_are_compacted(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "MOST_PIECES", 3)
    table = StoredTable(spark, tmp_path, ["day"])
    rows = list(enumerate(["quiet"] + ["busy"] * 5))
    for row_id, day in rows:
        table.append(
            spark.range(row_id, row_id + 1).selectExpr("id", f"'{day}' AS day")
        )

    assert sorted(table.read().collect()) == rows
    assert [partition["day"] for partition in table.partitions] == [
        "quiet",
        "busy",
        "busy",
    ]


def test_direct_parquet_read_fails_instead_of_returning_stale_rows(spark, tmp_path):
    for _ in range(2):
        StoredTable(spark, tmp_path, ["day"]).replace(
            spark.range(3).selectExpr("id", "1 AS day")
        )
    assert StoredTable(spark, tmp_path).read().count() == 3
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_file_count_scales_with_partition_size(
    spark, configure, as_on_large_data, tmp_path
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    table = StoredTable(spark, tmp_path, ["day"])
    df = spark.range(0, 100_000, 1, 16).selectExpr("id", "least(id % 1000, 3) AS day")
    table.replace(df)
    n_files = [
        sum(f"day={day}" in file for file in table.read().inputFiles())
        for day in range(4)
    ]
    assert n_files[:3] == [1, 1, 1] and n_files[3] > 2


def test_storage_cannot_remove_folders_it_does_not_own(spark, tmp_path):
    with pytest.raises(KeyError):
        Storage(spark, str(tmp_path)).remove_own(str(tmp_path))
    assert tmp_path.exists()
