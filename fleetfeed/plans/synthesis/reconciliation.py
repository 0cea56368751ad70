"""Reconcile rewritten output against its source template."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.errors import CheckFailedError
from fleetfeed.feeds import TAXI
from fleetfeed.functions import times
from fleetfeed.operators import parsing, rewrite
from fleetfeed.operators.census import profile_feed
from fleetfeed.operators.draws import DEFAULT_SEED
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.plans.synthesis.days import DEFAULT_NEW_DATE, ALL_TEMPLATES, plan_day
from fleetfeed.session import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    run_concurrently,
)
from fleetfeed.sinks.days import DayFolders
from fleetfeed.sources.archive import Archive


def rewrite_reconciliation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    new_date: date = DEFAULT_NEW_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rewrite every taxi day, then invert the rewrite and count unrecoverable values.

    The ID mapping is saved to `<output>/mapping/<new_date>/` alongside the daily output. Fails if
    a line or ID is missing, or if data loss exceeds what is expected from the rewrite.
    """
    archive = Archive(spark, source)
    output = resolve_output_folder(spark, output)
    days = plan_day(archive, TAXI, new_date, None, ALL_TEMPLATES, seed)
    folders = DayFolders(spark, output, per_template=True)
    folders.require_absent(days)

    lines = archive.lines(TAXI, [day.src_file for day in days])
    profile = profile_feed(lines, TAXI)
    rule = rewrite.IdRemapRule(seed)
    mapping = materialize(rewrite.generate_mapping(profile, days, rule))
    id_pairs = mapping.selectExpr(
        "src_file", "id AS old_id", "replacement[0].id AS new_id"
    )
    mapping_folder = f"{output}/mapping/{new_date}"
    run_concurrently(
        spark,
        lambda: folders.write(
            rewrite.apply_mapping(profile, mapping, days, rule), days, seed
        ),
        lambda: id_pairs.write.parquet(mapping_folder),
    )
    saved_id_pairs = spark.read.schema(id_pairs.schema).parquet(mapping_folder)
    return reconcile(lines, folders.read(days), saved_id_pairs, new_date)


def reconcile(
    template_lines: DataFrame,
    output_lines: DataFrame,
    id_pairs: DataFrame,
    new_date: date,
) -> DataFrame:
    """Return reconciliation counts per `src_file`, or raise `CheckFailedError` on a mismatch.

    `output_lines` has `src_file` (the template) and `raw_line`; `id_pairs` has `src_file`,
    `old_id` and `new_id`. License plates are never recoverable, nor are dates other than the
    template date and the preceding day.
    """
    record_counts = (
        _parse_template_records(template_lines)
        .unionByName(
            _invert_rewrite(output_lines, id_pairs, new_date), allowMissingColumns=True
        )
        .groupBy("src_file", "id", "time", "payload")
        .agg(
            F.count("is_original").alias("n_records"),
            F.count("is_written").alias("n_written"),
            F.count_if("keeps_date").alias("n_restorable"),
            F.count_if("loses_plate").alias("n_plates_lost"),
        )
        .withColumn("n_restored", F.least("n_records", "n_written"))
    )
    count_columns = (
        "n_records",
        "n_written",
        "n_restorable",
        "n_restored",
        "n_plates_lost",
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_columns]
    file_counts = (
        record_counts.groupBy("src_file", "id")
        .agg(*sum_exprs)
        .groupBy("src_file")
        .agg(
            *sum_exprs,
            F.expr("count_if(n_written > 0) AS n_ids"),
            F.expr("count_if(n_records > 0) AS n_template_ids"),
        )
    )
    invariant = (
        "n_written = n_records AND n_ids = n_template_ids AND n_restored = n_restorable"
    )
    report, metrics = materialize_with_metrics(
        file_counts, fault=F.expr(f"min(if({invariant}, NULL, to_json(struct(*))))")
    )
    if metrics["fault"]:
        raise CheckFailedError(
            f"a rewrite does not match its template: {metrics['fault']}"
        )
    return report.selectExpr(
        "src_file",
        "n_records",
        "n_written",
        "n_ids",
        "n_restored",
        "n_records - n_restored AS n_dates_lost",
        "n_plates_lost",
    )


def _payload_digest() -> Column:
    """Hash the unchanged fields. Hashes are compared only within the same ID and second."""
    return F.xxhash64(rewrite.unchanged_payload(TAXI)).alias("payload")


def _parse_template_records(lines: DataFrame) -> DataFrame:
    days_late = F.date_diff("file_day", times.date_of(F.col("event_time")))
    return parsing.filter_good_lines(lines, TAXI).select(
        "src_file",
        "id",
        "time",
        _payload_digest(),
        F.lit(True).alias("is_original"),
        days_late.isin(0, 1).alias("keeps_date"),
        F.expr("vehicleNo != id AS loses_plate"),
    )


def _invert_rewrite(
    output_lines: DataFrame, id_pairs: DataFrame, new_date: date
) -> DataFrame:
    lines = output_lines.selectExpr(
        "monotonically_increasing_id() AS line_id", "src_file", "raw_line"
    )
    reverse_lookup = LookupTable.of(
        id_pairs.selectExpr("src_file", "new_id AS id", "old_id")
    )
    file_day = F.col("file_day")
    old_time = times.remap_timestamp_date(
        F.col("time"), F.lit(new_date), file_day, F.date_sub(file_day, 1)
    )
    return reverse_lookup.attach(
        parsing.classify_lines(lines, TAXI), ["src_file", "id"]
    ).select(
        "src_file",
        F.col("old_id").alias("id"),
        old_time.alias("time"),
        _payload_digest(),
        F.lit(True).alias("is_written"),
    )
