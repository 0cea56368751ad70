"""Clustering of taxi shift patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import TAXI
from fleetfeed.functions import times
from fleetfeed.operators import parsing
from fleetfeed.operators.draws import DEFAULT_SEED
from fleetfeed.plans.models.saving import ModelFolder
from fleetfeed.session import materialize_with_metrics
from fleetfeed.sources.archive import Archive

BLOCKS_PER_DAY = 6


def shift_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n_clusters: int = 4,
    least_records: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the daily activity profiles of individual taxis to identify each day's shifts.

    `profile` holds the fraction of a taxi's records in each four-hour block of the day. The k-means
    model is saved to `<output>/shift_model/`, along with a report listing the cluster centres.
    """
    model_folder = ModelFolder(spark, output, "shift_model")
    block = times.slot_of_day(
        F.col("event_time"), times.SECONDS_PER_DAY // BLOCKS_PER_DAY
    )
    shares_sql = ", ".join(
        f"count_if(block = {i}) / count(*)" for i in range(BLOCKS_PER_DAY)
    )
    profiles, metrics = materialize_with_metrics(
        parsing.filter_good_lines(Archive(spark, source).dated_lines(TAXI), TAXI)
        .withColumn("block", block)
        .groupBy("src_file", "id")
        .agg(F.count("*").alias("n_records"), F.expr(f"array({shares_sql}) AS profile"))
        .filter(F.col("n_records") >= least_records),
        lowest=F.min("profile"),
        highest=F.max("profile"),
    )
    if metrics["lowest"] == metrics["highest"]:
        model_folder.report(centres=[metrics["lowest"]] if metrics["lowest"] else [])
        return profiles.withColumn("cluster", F.lit(0))

    features = profiles.withColumn("features", array_to_vector("profile"))
    estimator = KMeans(
        k=n_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster"
    )
    model = estimator.fit(features)
    model_folder.save(model)
    model_folder.report(centres=[centre.tolist() for centre in model.clusterCenters()])
    return model.transform(features).drop("features")
