"""Spark jobs that load, validate and rewrite vehicle-position feeds.

The jobs in `fleetfeed.plans` and `fleetfeed.streaming` take a SparkSession and an archive
directory. They are built from the DataFrame operators in `fleetfeed.operators` and the column
expressions in `fleetfeed.functions`.
"""

__version__ = "0.1.0"
