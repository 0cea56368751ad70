"""Helpers for running jobs with default parameters, for tests that only check the results.

On a small archive, Spark query planning dominates a job's runtime. The `run` fixture therefore runs
the jobs of all selected tests concurrently when the first result is requested.
"""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import Row, SparkSession

from tests.support.compare import collect_arrow_table

# Every job must produce correct results on these archives.
ALL_ARCHIVES = ("sample", "odd", "odd_as_large", "empty")


@dataclass(frozen=True)
class Run:
    """The input archive, output path and result of a job run."""

    job: Callable
    archive: Path
    output: Path
    table: pa.Table

    @property
    def rows(self) -> list[dict]:
        return self.table.to_pylist()

    @property
    def tuples(self) -> list[Row]:
        return [Row(**row) for row in self.rows]


def run_job(spark: SparkSession, job: Callable, archive: Path, output: Path) -> Run:
    options = (
        {"output": str(output)} if "output" in inspect.signature(job).parameters else {}
    )
    return Run(
        job, archive, output, collect_arrow_table(job(spark, str(archive), **options))
    )


def parametrize_runs(
    *jobs: Callable, on: Sequence[str] = ALL_ARCHIVES
) -> pytest.MarkDecorator:
    """Parametrize the `run` fixture over each job and each archive fixture named in `on`."""
    cases = [
        pytest.param((job, name), id=f"{job.__name__}-{name}")
        for job in jobs
        for name in on
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)
