"""Helpers for running this package's Python code in Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

import fleetfeed
from fleetfeed.session import materialize, resolve_output_folder
from fleetfeed.storage import Storage

_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_to:
            return
        package_dir = Path(fleetfeed.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{resolve_output_folder(spark)}/fleetfeed-tasks.zip"
        storage = Storage(spark, path)
        storage.write_bytes(path, zip_buffer.getvalue())
        sc.addPyFile(storage.uri(path))
        _shipped_to.add(sc.applicationId)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    ship_library(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(apply, from_arrow_schema(schema))


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Iterable[pa.Array]],
    return_type: pa.DataType,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from `func`, which yields one or more arrays per batch, in row order."""
    ship_library(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in func(batch):
                yield result.cast(return_type)
        _release_memory()

    return F.arrow_udf(apply, from_arrow_type(return_type))


def _release_memory() -> None:
    """Free unused memory so reused workers do not retain peak Arrow and NumPy allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and delete its upstream shuffle files."""
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df
