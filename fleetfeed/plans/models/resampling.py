"""Classify trajectories as resampled or recorded."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import FRAMED
from fleetfeed.functions import frames, positions, times
from fleetfeed.operators import parsing, trajectories
from fleetfeed.operators.census import profile_feed
from fleetfeed.operators.draws import DEFAULT_SEED
from fleetfeed.plans.models.saving import ModelFolder
from fleetfeed.session import materialize_with_metrics, run_concurrently
from fleetfeed.sources.archive import Archive

# Shorter tracks carry too little signal to be used for model evaluation.
MIN_SEGMENTS = 5

_TRACK_KEY = [*trajectories.DEVICE_KEY, "kind"]


def resampled_track_detector(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a classifier for resampled trajectories, so unlabelled synthetic logs can be flagged.

    Each dated log is resampled once to produce examples of both classes. A logistic regression is
    trained on odd days of the month, and the held-out tracks from even days are scored and
    returned. The model and its ROC AUC are saved to `<output>/resampling_model/`.
    """
    folder = ModelFolder(spark, output, "resampling_model")
    lines = Archive(spark, source).dated_lines(FRAMED)
    pool = trajectories.build_device_pool(profile_feed(lines, FRAMED).senders)
    examples = trajectories.with_sampled_ids(
        parsing.explode_segments(lines), pool, seed
    ).selectExpr(
        "* EXCEPT (device_id, drawn_id)",
        "stack(2, device_id, 'recorded', drawn_id, 'resampled') AS (device_id, kind)",
    )
    # Include an empty resampled track for devices that were assigned no segments.
    devices = pool.entries.selectExpr(*trajectories.DEVICE_KEY, "'resampled' AS kind")
    is_training = F.dayofmonth(times.file_day(F.col("src_file"), FRAMED)) % 2 == 1
    tracks, metrics = materialize_with_metrics(
        compute_track_features(
            examples.unionByName(devices, allowMissingColumns=True), _TRACK_KEY
        ).withColumns(
            {"trains": is_training, "label": F.expr("double(kind = 'resampled')")}
        ),
        n_training_tracks=F.count_if("trains"),
        n_test_tracks=F.expr(f"count_if(NOT trains AND n_segments >= {MIN_SEGMENTS})"),
    )
    holdout_tracks = tracks.filter("NOT trains")
    if not metrics["n_training_tracks"]:
        folder.report(**metrics, area_under_roc=None)
        return holdout_tracks.selectExpr(*_TRACK_KEY, "n_segments", "0.5D AS score")

    training_tracks = tracks.filter("trains").withColumn(
        "features", array_to_vector("features")
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-3).fit(training_tracks)
    scored_tracks = with_score(holdout_tracks, model)
    test_tracks = scored_tracks.filter(F.col("n_segments") >= MIN_SEGMENTS)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    roc_auc, _ = run_concurrently(
        spark,
        lambda: evaluator.evaluate(test_tracks) if metrics["n_test_tracks"] else None,
        lambda: folder.save(model),
    )
    folder.report(**metrics, area_under_roc=roc_auc)
    return scored_tracks.select(*_TRACK_KEY, "n_segments", "score")


def compute_track_features(segments: DataFrame, track_key: list[str]) -> DataFrame:
    """Compute each track's `n_segments` and `features`, which measure its segments' diversity.

    A real device reuses its connection, sends several segments per line and stays in one area for
    a while. Segments sampled from the whole fleet rarely share these attributes.
    """
    lon, lat = F.get("fields", 3), F.get("fields", 4)
    attributes = {
        "address": frames.address(F.col("header")),
        "connection": F.substr("header", F.lit(frames.HEADER_TIME_LENGTH + 1)),
        "moment": F.col("event_time"),
        "hour": times.epoch_period_index(F.col("event_time"), times.SECONDS_PER_HOUR),
        "cell": F.when(
            positions.is_valid_position(lon, lat),
            positions.grid_bin(F.lit(0), lon, lat),
        ),
    }
    diversity_exprs = (
        f"ln(greatest(approx_count_distinct({name}, 0.1), 1)) / ln(greatest(count({name}), 2))"
        for name in attributes
    )
    return (
        segments.withColumns(attributes)
        .groupBy(*track_key)
        .agg(
            F.count("header").alias("n_segments"),
            F.expr(
                f"array({', '.join(diversity_exprs)}, ln(1 + count(header))) AS features"
            ),
        )
    )


def with_score(tracks: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add `score`, the probability that a track is resampled, to `compute_track_features` output.

    The model is applied as a column expression because `model.transform` would send its training
    summary to the executors. The summary references the session, which is not serialisable once it
    has observed a query.
    """
    terms = (
        F.get("features", i) * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return tracks.withColumn(
        "score", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )
