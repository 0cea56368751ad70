"""Profile a feed in a single pass to collect the statistics needed before a rewrite."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfeed.feeds import Feed
from fleetfeed.operators import parsing
from fleetfeed.session import materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedProfile:
    """A feed's input `lines`, distinct `senders` per file, `bad_lines` and source `files`."""

    feed: Feed
    lines: DataFrame
    senders: DataFrame
    bad_lines: DataFrame
    files: DataFrame
    n_reports: int


def profile_feed(lines: DataFrame, feed: Feed, **metrics: Column) -> FeedProfile:
    """Profile a feed's lines, aggregating `metrics` over each sender's reports per file.

    The resulting `senders` has `src_file`, the feed's identity columns and one column per metric.
    """
    # Group valid reports by sender, and put each bad line in its own group.
    sender_cols = [
        F.expr(f"if(is_good, {name}, NULL) AS {name}") for name in feed.identity
    ]
    bad_line_cols = [
        F.expr(f"if(is_good, NULL, {name}) AS {name}")
        for name in ("line_id", "raw_line")
    ]
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    grouped = parsing.explode_reports(lines, feed).groupBy(
        "src_file", *sender_cols, *bad_line_cols
    )
    summary, totals = materialize_with_metrics(
        grouped.agg(F.count_if("is_good").alias("n_good"), *aggregates),
        n_reports=F.expr(f"coalesce(sum(if({feed.vehicle} IS NULL, 0, n_good)), 0)"),
        n_senders=F.count(feed.vehicle),
        n_bad=F.expr("count_if(n_good = 0)"),
    )
    counts = (totals[name] for name in ("n_reports", "n_senders", "n_bad"))
    log.info("%s: %d reports from %d senders, and %d bad lines", feed.name, *counts)

    bad_lines = summary.filter("n_good = 0").withColumn("is_good", F.lit(False))
    return FeedProfile(
        feed,
        lines,
        senders=summary.dropna(subset=feed.vehicle).select(
            "src_file", *feed.identity, *metrics
        ),
        bad_lines=parsing.with_rejection_reason(bad_lines, feed),
        files=summary.select(F.lit(feed.name).alias("feed"), "src_file").distinct(),
        n_reports=totals["n_reports"],
    )
