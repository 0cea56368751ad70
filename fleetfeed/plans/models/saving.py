"""Persist a model and its evaluation metrics under `<output>/<name>/`."""

import json
import logging
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from fleetfeed.session import resolve_output_folder
from fleetfeed.storage import Storage

log = logging.getLogger(__name__)


class ModelFolder:
    """Output folder for one training run. Fails before training if the folder already exists."""

    def __init__(self, spark: SparkSession, output: str | None, name: str):
        self.path = f"{resolve_output_folder(spark, output)}/{name}"
        self._storage = Storage(spark, self.path)
        self._storage.require_absent(self.path)

    def save(self, model: MLWritable) -> None:
        model.save(f"{self.path}/model")

    def report(self, **metrics: Any) -> None:
        """Log the metrics and write them to `report.json`."""
        log.info("%s: %s", self.path, metrics)
        self._storage.write_text(f"{self.path}/report.json", json.dumps(metrics) + "\n")
