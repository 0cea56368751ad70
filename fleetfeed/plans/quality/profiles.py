"""Data profiling for the archive's files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfeed.feeds import ALL_FEEDS, JSON_FEEDS, Feed
from fleetfeed.functions import json_lines, times
from fleetfeed.operators import parsing
from fleetfeed.operators.rows import project_once, union_all
from fleetfeed.session import materialize
from fleetfeed.sources.archive import Archive


def source_file_catalog(spark: SparkSession, source: str) -> DataFrame:
    """List every feed file with its date and size, and whether it is listed as a template.

    A listed file that is missing from the archive appears with a line count of zero.
    """
    archive = Archive(spark, source)
    file_sizes = (
        union_all(
            archive.lines(feed).withColumn("feed", F.lit(feed.name))
            for feed in ALL_FEEDS
        )
        .groupBy("feed", "src_file")
        .agg(
            F.count("*").alias("n_lines"),
            F.expr("sum(octet_length(raw_line) + 1L) AS n_bytes"),
            F.expr("bigint(max(octet_length(raw_line))) AS max_line_bytes"),
        )
    )
    templates = (
        archive.read_list("template_files")
        .filter(F.col("feed").isin([feed.name for feed in ALL_FEEDS]))
        .selectExpr("feed", "src_file", "true AS listed")
        .distinct()
    )
    file_day_exprs = (
        F.when(F.col("feed") == feed.name, times.file_day(F.col("src_file"), feed))
        for feed in ALL_FEEDS
    )
    return (
        file_sizes.join(templates, ["feed", "src_file"], "full")
        .withColumn("file_day", F.coalesce(*file_day_exprs))
        .select(
            "feed",
            "src_file",
            "file_day",
            "listed",
            "n_lines",
            "n_bytes",
            "max_line_bytes",
        )
        .fillna(0)
        .fillna(False)
    )


def feed_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count each file's lines, reports, vehicles and identities, and find its most active vehicle.

    The vehicle count gives the size of the file's id mapping, and the top vehicle indicates the
    skew of a join to it. Identities differ from vehicles only for buses. `first_time` and
    `last_time` include timestamps from faulty clocks.
    """
    rollup_aggs = [
        *(
            F.sum(name).alias(name)
            for name in ("n_lines", "n_bad", "n_reports", "n_identities")
        ),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    identity_stats = (
        Archive(spark, source)
        .reports(keep_all_lines=True)
        .groupBy("feed", "src_file", "vehicle", "equipment")
        .agg(
            F.expr("count_if(starts_line) AS n_lines"),
            F.expr("count_if(NOT is_good) AS n_bad"),
            F.expr("count(vehicle) AS n_reports"),
            F.expr("if(vehicle IS NULL, 0, 1) AS n_identities"),
            F.expr("if(vehicle IS NULL, NULL, min(event_time)) AS first_time"),
            F.expr("if(vehicle IS NULL, NULL, max(event_time)) AS last_time"),
        )
    )
    vehicle_stats = identity_stats.groupBy("feed", "src_file", "vehicle").agg(
        *rollup_aggs
    )
    file_stats = vehicle_stats.groupBy("feed", "src_file").agg(
        *rollup_aggs,
        F.count("vehicle").alias("n_vehicles"),
        F.expr("min(struct(-n_reports, vehicle)).vehicle AS top_vehicle"),
        F.max("n_reports").alias("top_reports"),
    )
    return file_stats.select(
        "feed",
        "src_file",
        "n_lines",
        "n_bad",
        "n_reports",
        "n_vehicles",
        "n_identities",
        "top_vehicle",
        "top_reports",
        "first_time",
        "last_time",
    )


def json_key_census(spark: SparkSession, source: str) -> DataFrame:
    """Count key occurrences in the JSON feeds to detect schema drift.

    Includes every line that is a single JSON object, even if it is not a valid record. Returns a
    row per feed and top-level key, counting the lines where it is present, null or absent. Keys
    that are not `known` are dropped by a rewrite.
    """
    archive = Archive(spark, source)
    counts = union_all(
        _count_json_keys(archive.lines(feed), feed) for feed in JSON_FEEDS
    )
    key_stats = materialize(
        counts.groupBy("feed", "json_key", "known").agg(
            F.sum("count").alias("n_lines"),
            F.expr("sum(if(is_null, count, 0)) AS n_null"),
            F.count_distinct("src_file").alias("n_files"),
        )
    )
    feed_totals = key_stats.filter("json_key IS NULL").selectExpr(
        "feed", "n_lines AS n_objects"
    )
    return (
        key_stats.filter("json_key IS NOT NULL")
        .join(F.broadcast(feed_totals), "feed")
        .withColumn("n_absent", F.expr("n_objects - n_lines"))
        .select("feed", "json_key", "known", "n_lines", "n_null", "n_absent", "n_files")
    )


def _count_json_keys(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count the JSON objects containing each key, per file. A null `json_key` counts all objects.

    Lines with the same keys are pre-aggregated before the keys are exploded.
    """
    line = F.col("raw_line")
    parsed_map = json_lines.parse_single_object(line, "map<string, string>").alias(
        "members"
    )
    fallback_parse = F.when(~json_lines.is_plain(line, feed), F.struct(parsed_map))
    members = F.col("loose.members")
    keys = F.when(F.isnull("loose"), F.lit(list(feed.fields))).otherwise(
        F.map_keys(members)
    )
    null_flags = F.transform(F.map_values(members), lambda value: value.isNull())
    last_is_null_sql = (
        "get(reverse(nulls), int(array_position(reverse(keys), json_key)) - 1)"
    )
    return (
        lines.select("src_file", project_once({"loose": fallback_parse}))
        .groupBy("src_file", keys.alias("keys"), null_flags.alias("nulls"))
        .count()
        .selectExpr(
            "*", "explode(array_append(array_distinct(keys), string(NULL))) AS json_key"
        )
        .select(
            F.lit(feed.name).alias("feed"),
            "src_file",
            "json_key",
            F.col("json_key").isin(list(feed.fields)).alias("known"),
            F.expr(last_is_null_sql).alias("is_null"),
            "count",
        )
    )


def spillover_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the offset between event date and file date for taxi and bus records.

    A rewrite maps records only to the new or previous date, so any other offset is `distorted`.

    Returns a row per file and `day_offset` (negative for late-arriving records), with its `share`
    of the file and the date it is `moved_to`.
    """
    offset = F.date_diff(times.date_of(F.col("event_time")), "file_day").alias(
        "day_offset"
    )
    return (
        Archive(spark, source)
        .dated_reports(JSON_FEEDS)
        .groupBy("feed", "file_day", offset)
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("vehicle").alias("n_vehicles"),
        )
        .selectExpr(
            "*",
            "n_records / sum(n_records) OVER (PARTITION BY feed, file_day) AS share",
            "if(day_offset = 0, 'new', 'previous') AS moved_to",
            "day_offset NOT IN (0, -1) AS distorted",
        )
    )


def resent_record_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate records in each taxi and bus file.

    A rewrite keeps duplicates, so they inflate every day generated from the file. `n_repeats`
    counts the extra copies within the file. Of its distinct records, `n_seen_before` also appear
    in an earlier file and `n_new` do not; undated files sort last. Records are compared by their
    128-bit digests.
    """
    archive = Archive(spark, source)
    digest_counts = union_all(
        parsing.filter_good_lines(archive.lines(feed), feed)
        .groupBy("src_file", F.unhex(F.md5("record")).alias("digest"))
        .agg(F.count("*").alias("n_copies"))
        .withColumns(
            {"feed": F.lit(feed.name), "day": times.file_day(F.col("src_file"), feed)}
        )
        for feed in JSON_FEEDS
    )
    digest_window = Window.partitionBy("feed", "digest").orderBy(
        F.asc_nulls_last("day"), "src_file"
    )
    return (
        digest_counts.withColumn("is_new", F.row_number().over(digest_window) == 1)
        .groupBy("feed", "src_file")
        .agg(
            F.sum("n_copies").alias("n_records"),
            F.expr("sum(n_copies - 1) AS n_repeats"),
            F.expr("count_if(NOT is_new) AS n_seen_before"),
            F.count_if("is_new").alias("n_new"),
        )
    )


def fleet_turnover(spark: SparkSession, source: str) -> DataFrame:
    """Count the vehicles that join and leave each feed between consecutive recorded days.

    This shows how quickly a template's ids become stale.

    Returns a row per dated file. `prior_day` is the date of the feed's previous file, regardless
    of the gap. `n_first_seen` counts the vehicles that appear in no earlier file.
    """
    # Keep the null vehicle so that days without reports still appear in the result.
    counts_by_last_seen = (
        Archive(spark, source)
        .dated_reports(keep_all_lines=True)
        .groupBy("feed", "vehicle")
        .agg(F.sort_array(F.collect_set("file_day")).alias("days"))
        .selectExpr("*", "posexplode(days) AS (place, file_day)")
        .groupBy("feed", "file_day", F.expr("get(days, place - 1) AS last_seen"))
        .agg(F.count("vehicle").alias("n"))
    )
    feed_window = Window.partitionBy("feed").orderBy(F.unix_date("file_day"))
    prior_day = F.max("file_day").over(
        feed_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts_by_last_seen.withColumn("prior_day", prior_day)
        .groupBy("feed", "file_day", "prior_day")
        .agg(
            F.sum("n").alias("n_vehicles"),
            F.expr("sum(if(last_seen = prior_day, n, 0)) AS n_stayed"),
            F.expr("sum(if(last_seen IS NULL, n, 0)) AS n_first_seen"),
        )
        .withColumn("n_prior", F.lag("n_vehicles", 1, 0).over(feed_window))
        .selectExpr(
            "feed",
            "file_day",
            "prior_day",
            "n_vehicles",
            "n_vehicles - n_stayed AS n_joined",
            "n_prior - n_stayed AS n_left",
            "n_first_seen",
        )
    )
