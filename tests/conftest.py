import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetfeed.session import build_session
from tests.support.archives import (
    write_archive,
    write_large_fleet,
    write_scrambled_archive,
)
from tests.support.odd_archive import write_odd_archive
from tests.support.runs import Run, run_job

# Test queries are too short to benefit from the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)

# Simulate large inputs by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session that rejects implicit cross joins.

    Its time zone is far from UTC and observes daylight saving, which must not affect results.
    """
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.driver.memory": "8g",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test, then restore them."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_large_data(configure: Callable[[str, object], None]) -> None:
    for key, value in LARGE_DATA_SETTINGS.items():
        configure(key, value)


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default settings and once with `LARGE_DATA_SETTINGS`."""
    if request.param == "large":
        request.getfixturevalue("as_on_large_data")


@pytest.fixture(scope="session")
def sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_odd_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def large_fleet(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_large_fleet(tmp_path_factory.mktemp("large_fleet"))


@pytest.fixture(scope="session")
def scrambled(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_scrambled_archive(tmp_path_factory.mktemp("scrambled"))


@pytest.fixture(scope="session")
def runs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> dict[tuple[Callable, str], Future[Run]]:
    """Run the jobs for all selected tests. `<archive>_as_large` uses `LARGE_DATA_SETTINGS`."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(key, value)

    tests = (test for test in request.session.items if "run" in test.fixturenames)
    futures = {}
    with ThreadPoolExecutor(6) as pool:
        for job, name in dict.fromkeys(test.callspec.params["run"] for test in tests):
            session = large_data_session if name.endswith("_as_large") else spark
            archive = request.getfixturevalue(name.removesuffix("_as_large"))
            output = tmp_path_factory.mktemp(job.__name__)
            futures[job, name] = pool.submit(run_job, session, job, archive, output)
    return futures


@pytest.fixture
def run(
    request: pytest.FixtureRequest, runs: dict[tuple[Callable, str], Future[Run]]
) -> Run:
    """Return the job run that `parametrize_runs` selected for the test."""
    return runs[request.param].result()
