"""Order-dependent operators for groups that may be too large for one task.

A window partitioned by vehicle sends all of its rows to one task, and a single factory-default id
can account for a third of a feed. These operators split a skewed group's ordered rows into
*blocks*, process the blocks in parallel and then merge the results using only the rows at block
boundaries. The output is the same as that of a plain window.

*Report order* is by `event_time`, then `line_id`.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfeed.functions import times
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.operators.skew import find_hot_keys
from fleetfeed.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

REPORT_ORDER = ("event_time", "line_id")

# Blocks are hash-partitioned, so they must be much smaller than a partition to balance the load.
BLOCKS_PER_TASK = 8


def _range_partition(df: DataFrame, order_cols: Sequence[str]) -> tuple[DataFrame, int]:
    """Return `df` in evenly sized range partitions, even if mostly duplicates, and its row count.

    `block` is the partition id. `place` increases with the sort order and is consecutive within a
    partition. Spark resamples range bounds on each evaluation, so the result is materialized.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    index_cols = {
        "block": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    ranged_df, metrics = materialize_with_metrics(
        sorted_df.withColumns(index_cols), n_rows=F.count("*")
    )
    return ranged_df, metrics["n_rows"]


def _assign_report_blocks(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, bool]:
    """Return `df` with a `block` column, and whether any key was split into multiple blocks.

    Hot keys are split into time buckets, with shorter buckets for larger keys, which needs no extra
    pass. Falls back to range partitioning only if a bucket is itself hot, as with a stuck clock.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumn("block", F.lit(0)), False

    bucket_seconds = F.ceil(
        times.SECONDS_PER_DAY / (BLOCKS_PER_TASK * F.col("n_parts"))
    )
    bucket = F.coalesce(
        times.epoch_period_index(F.col("event_time"), bucket_seconds), F.lit(0)
    )
    bucketed_df = df.join(F.broadcast(hot_keys), list(keys), "left").withColumn(
        "block", bucket
    )
    if find_hot_keys(bucketed_df, [*keys, "block"]) is None:
        return bucketed_df.drop("n_parts"), True

    ranged_df, n_rows = _range_partition(df, [*keys, *REPORT_ORDER])
    block_size = math.ceil(
        n_rows / (BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession))
    )
    return (
        ranged_df.withColumn("block", F.expr(f"place DIV {block_size}")).drop("place"),
        True,
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    keep_ranges: bool = False,
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    `order_cols` must uniquely identify a row within its group, and `group_cols` must not be null.
    With `keep_ranges`, the result is guaranteed to be range-partitioned in sort order.
    """
    blocks, _ = _range_partition(df, [*group_cols, *order_cols])
    group_window = Window.partitionBy(*group_cols)
    running_count = F.sum("n_rows").over(group_window.orderBy("block"))
    offsets = (
        blocks.groupBy(*group_cols, "block")
        .agg(F.count("*").alias("n_rows"), F.max("place").alias("last_place"))
        .select(
            *group_cols,
            "block",
            (running_count - F.col("last_place")).alias("shift"),
            F.sum("n_rows").over(group_window).alias("group_size"),
        )
    )
    offset_lookup = LookupTable.of(offsets)
    numbered = offset_lookup.attach(blocks, [*group_cols, "block"], spread_by="place")
    if keep_ranges and not offset_lookup.is_small:
        numbered = numbered.repartitionByRange("place")
    return numbered.withColumn("position", F.expr("place + shift")).drop(
        "block", "place", "shift"
    )


def partition_by_line_range(lines: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Range-partition by file and line id, so each partition holds consecutive lines of few files.

    Without `n_ranges`, the partition count depends on the size in bytes. At least two are used,
    since Spark does not treat a single partition as range-partitioned and may redistribute it.
    """
    partition_args = [max(n_ranges, 2)] if n_ranges else []
    return lines.repartitionByRange(*partition_args, "src_file", "line_id")


def join_in_line_ranges(
    lines: DataFrame,
    lookup: LookupTable,
    join_fn: Callable[[DataFrame], DataFrame],
    n_ranges: int | None = None,
) -> DataFrame:
    """Join `lookup` to `lines` using `join_fn`, with the result partitioned by line range.

    A broadcast join preserves partitioning, so in that case the raw lines are partitioned first.
    This is cheaper because Spark evaluates the input of a range partitioning twice.
    """
    if lookup.is_small:
        return join_fn(partition_by_line_range(lines, n_ranges))
    return partition_by_line_range(join_fn(lines), n_ranges)


def ordered_digests(
    df: DataFrame, group_cols: Sequence[str], order_col: str, text_col: str
) -> DataFrame:
    """Return a `content` struct per group: `n_lines` and an order-sensitive `digest` of its text."""
    hashes = materialize(
        df.select(*group_cols, order_col, F.xxhash64(text_col).alias("hash"))
    )
    digest = F.sum(F.xxhash64("position", "hash").cast("decimal(28, 0)")).alias(
        "digest"
    )
    content = F.struct(F.count("*").alias("n_lines"), digest).alias("content")
    return (
        number_rows(hashes, group_cols, [order_col]).groupBy(*group_cols).agg(content)
    )


def with_adjacent_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous` and `next` structs holding the lag and lead of `columns` in report order.

    `previous` is null for a key's first row, and `next` for its last.
    """
    values = F.struct(*columns)
    blocks, is_split = _assign_report_blocks(df, keys)
    block_window = Window.partitionBy(*keys, "block").orderBy(*REPORT_ORDER)
    adjacent_df = blocks.withColumns(
        {
            "previous": F.lag(values).over(block_window),
            "next": F.lead(values).over(block_window),
        }
    ).drop("block")
    if not is_split:
        return adjacent_df

    is_boundary = F.expr("previous IS NULL OR next IS NULL")
    key_window = Window.partitionBy(*keys).orderBy(*REPORT_ORDER)
    boundary_df = adjacent_df.filter(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(values).over(key_window)),
            "next": F.coalesce("next", F.lead(values).over(key_window)),
        }
    )
    return adjacent_df.filter(~is_boundary).unionByName(boundary_df)


@dataclass(frozen=True)
class RunRule:
    """Sessionization rule: how to group consecutive rows into runs and what to aggregate.

    Adjacent rows belong to the same run if they match on `keys` and `same` and are at most
    `max_gap_seconds` apart. Each `step_sums` expression is summed over a run's adjacent row pairs.
    It can reference the two rows as the structs `origin` and `target`, which hold `event_time`,
    `line_id` and the `ends` columns.
    """

    keys: Sequence[str]
    same: Sequence[str] = ()
    max_gap_seconds: int | None = None
    ends: Sequence[str] = ()
    step_sums: Mapping[str, Column] = field(default_factory=dict)

    @property
    def end_columns(self) -> list[str]:
        return [*REPORT_ORDER, *self.ends]


def collapse_runs(df: DataFrame, rule: RunRule) -> DataFrame:
    """Sessionize rows in report order and return one row per maximal run.

    The output has the rule's `keys` and `same`, `n_rows`, the `step_sums` (null for a single-row
    run), and `first_<name>` and `last_<name>` for `event_time`, `line_id` and each of its `ends`.
    """
    projected_df = df.select(*rule.keys, *rule.same, *rule.end_columns)
    blocks, is_split = _assign_report_blocks(projected_df, rule.keys)

    # Each row starts as a partial run. Add the run columns after the shuffle to keep it small.
    single_row_runs = (
        blocks.withColumnRenamed("block", "stretch")
        .repartition(*rule.keys, "stretch")
        .selectExpr(
            *rule.keys,
            *rule.same,
            "stretch",
            "stretch AS block",
            "1L AS n_rows",
            *(
                f"{name} AS {end}_{name}"
                for name in rule.end_columns
                for end in ("first", "last")
            ),
            *(f"NULL AS {name}" for name in rule.step_sums),
        )
    )
    runs = _merge_partial_runs(single_row_runs, rule, "true")
    if is_split:
        # Only a block's first and last runs can continue in another block, so regroup only those.
        regrouped = runs.withColumn("stretch", F.expr("if(at_seam, NULL, block)"))
        runs = _merge_partial_runs(regrouped, rule, "origin.block != block")
    return runs.drop("stretch", "block", "at_seam")


def _merge_partial_runs(
    partial_runs: DataFrame, rule: RunRule, merge_condition: str
) -> DataFrame:
    """Merge adjacent partial runs within each key and `stretch`."""
    partition_cols = ", ".join([*rule.keys, "stretch"])
    window_spec = (
        f"PARTITION BY {partition_cols} ORDER BY first_event_time, first_line_id"
    )
    last_cols = [f"last_{name} AS {name}" for name in rule.end_columns]
    first_cols = [f"first_{name} AS {name}" for name in rule.end_columns]
    conditions = [
        "origin IS NOT NULL",
        merge_condition,
        *(f"origin.{c} <=> {c}" for c in rule.same),
    ]
    if rule.max_gap_seconds is not None:
        gap_ms = "unix_millis(target.event_time) - unix_millis(origin.event_time)"
        conditions.append(f"{gap_ms} <= {1000 * rule.max_gap_seconds}")
    continues_run = " AND ".join(conditions)

    labeled_df = partial_runs.selectExpr(
        "*",
        f"lag(struct({', '.join([*last_cols, *rule.same, 'block'])})) OVER ({window_spec}) AS origin",
        f"struct({', '.join(first_cols)}) AS target",
        f"row_number() OVER ({window_spec}) AS place",
        f"lead(block) OVER ({window_spec}) IS NULL AS is_last",
    ).selectExpr(
        "*",
        f"{continues_run} AS goes_on",
        f"count_if(NOT ({continues_run})) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS run",
    )

    step_aggs = []
    for name, step_expr in rule.step_sums.items():
        partial_sum = F.col(name)
        step = F.when(F.col("goes_on"), step_expr)
        step_aggs.append(
            F.sum(F.coalesce(partial_sum + step, partial_sum, step)).alias(name)
        )
    run_aggs = [
        *(f"min_by(first_{name}, place) AS first_{name}" for name in rule.end_columns),
        *(f"max_by(last_{name}, place) AS last_{name}" for name in rule.end_columns),
        "sum(n_rows) AS n_rows",
        "min(block) AS block",
        "bool_or(place = 1 OR is_last) AS at_seam",
    ]
    grouped = labeled_df.groupBy(*rule.keys, "stretch", "run", *rule.same)
    return grouped.agg(*map(F.expr, run_aggs), *step_aggs).drop("run")
