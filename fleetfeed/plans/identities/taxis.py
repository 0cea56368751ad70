"""Relationships between taxi ids and plates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import TAXI
from fleetfeed.operators import parsing
from fleetfeed.sources.archive import Archive


def taxi_shared_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find ids shared by multiple plates within one file.

    A rewrite overwrites the plate with the new id, merging these taxis into a single vehicle with
    conflicting positions. `main_plate` is the plate with the most records, with ties broken by the
    lexicographically smallest plate.
    """
    return (
        parsing.filter_good_lines(Archive(spark, source).lines(TAXI), TAXI)
        .groupBy("src_file", "id", "vehicleNo")
        .agg(F.count("*").alias("n"))
        .groupBy("src_file", "id")
        .agg(
            F.count("*").alias("n_plates"),
            F.sum("n").alias("n_records"),
            F.expr("min(struct(-n, vehicleNo)).vehicleNo AS main_plate"),
            F.max("n").alias("n_main_records"),
        )
        .filter("n_plates > 1")
    )
