"""Imputation of missing taxi speeds."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import TAXI
from fleetfeed.functions import positions, times
from fleetfeed.operators import parsing
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.operators.ordering import with_adjacent_rows
from fleetfeed.plans.models.saving import ModelFolder
from fleetfeed.session import materialize, materialize_with_metrics
from fleetfeed.sources.archive import Archive

MAX_SPEED_KMH = 200.0
MAX_GAP_SECONDS = 600
HOLDOUT_INTERVAL_MINUTES = 5

_TAXI_KEY = ["src_file", "id", "vehicleNo"]
_TAXI_TIME_KEY = [*_TAXI_KEY, "event_time"]
_SPEED_FEATURES = [
    "covered_before",
    "covered_after",
    "reported_before",
    "reported_after",
]


def taxi_speed_fill(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Impute missing and invalid speeds in taxi GPS fixes from the surrounding trajectory.

    Fits a linear regression on the speeds derived from positions before and after each fix and
    the speeds reported by adjacent fixes. Every fifth minute is held out from training and also
    predicted. The model and its holdout error are saved to `<output>/speed_model/`.
    """
    model_folder = ModelFolder(spark, output, "speed_model")
    fixes, training_metrics = materialize_with_metrics(
        _read_masked_fixes(Archive(spark, source)), mean_speed=F.avg("usable_speed")
    )
    fixes_to_predict = fixes.filter("held_out OR known_speed IS NULL")
    if training_metrics["mean_speed"] is None:
        imputed_fixes = fixes_to_predict.withColumn("predicted_speed", F.lit(0.0))
    else:
        features = materialize(_compute_speed_features(fixes)).withColumn(
            "features", array_to_vector(_imputed_features())
        )
        estimator = LinearRegression(
            labelCol="usable_speed", regParam=1e-3, solver="normal"
        )
        model = estimator.fit(features.filter("usable_speed IS NOT NULL"))
        model_folder.save(model)
        speed = F.round(_clamp_speed(F.col("prediction")), 2).alias("predicted_speed")
        predictions = model.transform(features.filter("is_wanted")).select(
            *_TAXI_TIME_KEY, speed
        )
        imputed_fixes = LookupTable.of(predictions).attach(
            fixes_to_predict, _TAXI_TIME_KEY
        )

    result, holdout_metrics = materialize_with_metrics(
        imputed_fixes.select("line_id", "known_speed", "predicted_speed"),
        n_held_out=F.count("known_speed"),
        mean_error_kmh=F.expr("avg(abs(predicted_speed - known_speed))"),
        mean_error_of_mean_kmh=F.avg(
            F.abs(F.col("known_speed") - (training_metrics["mean_speed"] or 0.0))
        ),
    )
    model_folder.report(**holdout_metrics)
    return result


def _clamp_speed(speed: Column) -> Column:
    return (
        F.when(speed < 0, 0.0)
        .when(speed > MAX_SPEED_KMH, MAX_SPEED_KMH)
        .otherwise(speed)
    )


def _read_masked_fixes(archive: Archive) -> DataFrame:
    """Read taxi fixes with `usable_speed`, the only speed the model uses, null for holdout rows."""
    known_speed = positions.parse_decimal(F.col("speed"))
    minute = times.slot_of_day(F.col("event_time"), times.SECONDS_PER_MINUTE)
    held_out = minute % HOLDOUT_INTERVAL_MINUTES == 0
    return parsing.parse_fixes(archive.lines(TAXI), TAXI).select(
        *_TAXI_TIME_KEY,
        "line_id",
        F.col("lon").try_cast("double").alias("lon"),
        F.col("lat").try_cast("double").alias("lat"),
        known_speed.alias("known_speed"),
        held_out.alias("held_out"),
        F.when(~held_out, _clamp_speed(known_speed)).alias("usable_speed"),
    )


def _compute_speed_features(fixes: DataFrame) -> DataFrame:
    """Compute `_SPEED_FEATURES` after deduplicating fixes by taxi and timestamp."""
    deduplicated = fixes.groupBy(*_TAXI_TIME_KEY).agg(
        F.min("line_id").alias("line_id"),
        F.min_by("lon", "line_id").alias("lon"),
        F.min_by("lat", "line_id").alias("lat"),
        F.min("usable_speed").alias("usable_speed"),
        F.expr("bool_or(usable_speed IS NULL) AS is_wanted"),
    )
    feature_exprs = {}
    for neighbour, suffix in ((F.col("previous"), "before"), (F.col("next"), "after")):
        gap_seconds = F.abs(
            F.unix_seconds(neighbour["event_time"]) - F.unix_seconds("event_time")
        )
        km = positions.great_circle_km(
            neighbour["lon"], neighbour["lat"], F.col("lon"), F.col("lat")
        )
        derived_speed = km * times.SECONDS_PER_HOUR / gap_seconds
        within_max_gap = gap_seconds <= MAX_GAP_SECONDS
        feature_exprs[f"covered_{suffix}"] = F.when(
            within_max_gap & (derived_speed <= MAX_SPEED_KMH), derived_speed
        )
        feature_exprs[f"reported_{suffix}"] = F.when(
            within_max_gap, neighbour["usable_speed"]
        )
    neighbour_cols = ["event_time", "lon", "lat", "usable_speed"]
    with_neighbours = with_adjacent_rows(
        materialize(deduplicated), _TAXI_KEY, neighbour_cols
    )
    return with_neighbours.withColumns(feature_exprs).select(
        *_TAXI_TIME_KEY, "usable_speed", "is_wanted", *_SPEED_FEATURES
    )


def _imputed_features() -> Column:
    """Build the feature array, filling nulls with the first non-null feature, or 0 if none exists.

    `covered_before` is the strongest predictor, so the features get separate coefficients for
    rows where it is null.
    """
    fallback_sql = f"coalesce({', '.join(_SPEED_FEATURES)})"
    interaction_terms = [
        f"if(covered_before IS {null_check}, coalesce({feature}, {fallback_sql}, 0), 0)"
        for null_check in ("NOT NULL", "NULL")
        for feature in _SPEED_FEATURES
    ]
    missing_indicators = [
        "double(covered_before IS NULL)",
        f"double({fallback_sql} IS NULL)",
    ]
    return F.expr(f"array({', '.join([*interaction_terms, *missing_indicators])})")
