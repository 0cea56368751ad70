"""Hourly report volume forecasting for template selection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfeed.functions.times import SECONDS_PER_HOUR
from fleetfeed.operators import calendar
from fleetfeed.operators.volumes import count_reports_per_slot
from fleetfeed.plans.models.saving import ModelFolder
from fleetfeed.session import materialize, run_concurrently
from fleetfeed.sources.archive import Archive

# Days below this fraction of the median daily volume are incomplete and excluded from training.
MIN_VOLUME_RATIO = 0.6

# Weight, in days, of the prior from similar weekdays relative to a weekday's own observations.
PRIOR_DAYS = 2


def hourly_volume_forecast(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Forecast hourly report counts for each date in `run_dates` and select the best template.

    `template_file` is the listed template whose hourly counts are closest to the forecast, or the
    closest recorded day if the feed has no templates. `template_reports` is that file's count for
    the hour. The model is saved to `<output>/volume_model/`, along with its error on each feed's
    last day when that day is held out from training.
    """
    model_folder = ModelFolder(spark, output, "volume_model")
    archive = Archive(spark, source)
    hourly_volumes = materialize(_read_hourly_volumes(archive))
    training_volumes = hourly_volumes.filter("is_full")
    model, holdout_errors = run_concurrently(
        spark,
        lambda: materialize(fit_volume_model(training_volumes)),
        lambda: compute_holdout_errors(training_volumes).collect(),
    )
    model.write.parquet(f"{model_folder.path}/model")
    model_folder.report(last_day=[row.asDict() for row in sorted(holdout_errors)])

    targets = calendar.listed_targets(
        calendar.validate_dates(archive.read_list("run_dates"))
    )
    return (
        targets.withColumn("weekday", F.weekday("target_date"))
        .join(_with_closest_day(model, hourly_volumes), ["feed", "weekday"])
        .select(
            "feed",
            "target_date",
            "hour_of_day",
            "forecast_reports",
            "template_file",
            "template_reports",
        )
    )


def _read_hourly_volumes(archive: Archive) -> DataFrame:
    templates = archive.read_list("template_files", optional=True).distinct()
    return (
        count_reports_per_slot(
            archive.dated_reports(keep_all_lines=True), SECONDS_PER_HOUR
        )
        .selectExpr("*", "sum(n_reports) OVER (PARTITION BY feed, file_day) AS volume")
        .selectExpr("*", "median(volume) OVER (PARTITION BY feed) AS usual_volume")
        .join(
            templates.withColumn("is_listed", F.lit(True)), ["feed", "src_file"], "left"
        )
        .selectExpr(
            "* EXCEPT (slot, volume, usual_volume)",
            "slot AS hour_of_day",
            f"volume >= {MIN_VOLUME_RATIO} * usual_volume AS is_full",
        )
    )


def fit_volume_model(hourly_volumes: DataFrame) -> DataFrame:
    """Compute `forecast_reports` for each feed, `weekday` (Monday is 0) and hour of the day.

    The forecast is the median of the weekday's observed counts and `PRIOR_DAYS` copies of a prior,
    the median for working days or weekend days. The prior is needed because a weekday may appear
    only once or not at all, and an outage on a single day must not determine the forecast.
    """
    same_day_type_sql = "(weekday(file_day) >= 5) = (weekday >= 5)"
    prior_sql = (
        f"coalesce(median(if({same_day_type_sql}, n_reports, NULL)), median(n_reports))"
    )
    observed_sql = (
        "collect_list(if(weekday(file_day) = weekday, double(n_reports), NULL))"
    )
    return (
        hourly_volumes.selectExpr("*", "explode(sequence(0, 6)) AS weekday")
        .groupBy("feed", "weekday", "hour_of_day")
        .agg(
            F.expr(
                f"sort_array({observed_sql} || array_repeat({prior_sql}, {PRIOR_DAYS})) AS days"
            )
        )
        .selectExpr(
            "* EXCEPT (days)",
            "(days[(size(days) - 1) DIV 2] + days[size(days) DIV 2]) / 2 AS forecast_reports",
        )
    )


def compute_holdout_errors(hourly_volumes: DataFrame) -> DataFrame:
    """Compute the hourly MAE of the model and of a mean baseline on each feed's last day."""
    last_day = F.max("file_day").over(Window.partitionBy("feed"))
    flagged_volumes = hourly_volumes.withColumn(
        "is_last", F.col("file_day") == last_day
    )
    training_volumes = flagged_volumes.filter("NOT is_last")
    baseline = training_volumes.groupBy("feed").agg(
        F.avg("n_reports").alias("flat_reports")
    )
    return (
        flagged_volumes.filter("is_last")
        .withColumn("weekday", F.weekday("file_day"))
        .join(fit_volume_model(training_volumes), ["feed", "weekday", "hour_of_day"])
        .join(baseline, "feed")
        .groupBy("feed")
        .agg(
            F.expr("avg(abs(forecast_reports - n_reports)) AS mean_error"),
            F.expr("avg(abs(flat_reports - n_reports)) AS mean_error_of_flat_forecast"),
        )
    )


def _with_closest_day(model: DataFrame, hourly_volumes: DataFrame) -> DataFrame:
    error_sql = "sum(abs(forecast_reports - n_reports)) OVER (PARTITION BY feed, weekday, file_day)"
    order_by_sql = "is_listed NULLS LAST, round(miss, 6), file_day"
    rank_sql = f"rank() OVER (PARTITION BY feed, weekday ORDER BY {order_by_sql})"
    return (
        model.join(hourly_volumes, ["feed", "hour_of_day"])
        .withColumn("miss", F.expr(error_sql))
        .withColumn("rank", F.expr(rank_sql))
        .filter("rank = 1")
        .withColumnsRenamed(
            {"src_file": "template_file", "n_reports": "template_reports"}
        )
    )
