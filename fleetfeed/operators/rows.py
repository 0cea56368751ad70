"""Small helpers for building and combining DataFrames."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def split_evenly(items: Sequence, n_chunks: int) -> list[Sequence]:
    """Split `items` in order into at most `n_chunks` chunks. Empty input gives one empty chunk."""
    size = max(math.ceil(len(items) / n_chunks), 1)
    return [items[start : start + size] for start in range(0, max(len(items), 1), size)]


def explode_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode a sorted array of bounded length into one row per item `a` and later item `b`."""
    return (
        df.selectExpr("*", f"posexplode({array_col}) AS (place, a)")
        .selectExpr(
            "*", f"explode(slice({array_col}, place + 2, size({array_col}))) AS b"
        )
        .drop(array_col, "place")
    )


def project_once(columns: Mapping[str, Column]) -> Column:
    """Return a select expression that adds `columns` and evaluates them only once per row.

    Spark inlines a projected expression into every filter that references it, which would parse a
    line several times. Generator output is not inlined.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of job parameters whose size Spark knows when planning joins."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
