"""Spark session setup and checkpointing of intermediate results to shared storage."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fleetfeed.errors import FleetFeedError

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries; these three settings reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Raw lines compress about 10x and are expensive to parse, so Spark's default minimum split
    # size of 4 MB would leave most cores idle on a single day's file.
    "spark.sql.files.openCostInBytes": "128k",
}

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("fleetfeed")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a session that runs on one machine may do without the setting; it gets a temporary
    folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if urlsplit(configured_dir).path.rstrip("/") + "/" not in (
                current_dir or ""
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise FleetFeedError(
                    "set spark.checkpoint.dir to a folder all executors share"
                )
            sc.setCheckpointDir(_get_temp_folder())
    return configured_dir or sc.getCheckpointDir()


def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="fleetfeed-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return `output`, defaulting to a unique path in the checkpoint folder for trial runs."""
    if output is not None:
        return str(output).rstrip("/")
    return f"{get_checkpoint_folder(spark).rstrip('/')}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute the aggregate `metrics` in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so straggler tasks in one do not block the next."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(min(len(steps), 8)) as pool:
        run_step = inheritable_thread_target(spark)(lambda step: step())
        return list(pool.map(run_step, steps))
