"""Join a feed to a lookup table whose size grows with the fleet."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from fleetfeed.operators.skew import find_hot_keys
from fleetfeed.session import materialize_with_metrics

# Used when the session sets no threshold. Spark's 10 MB default allows for estimation error, but
# sizes here are measured, so the threshold can be higher.
DEFAULT_BROADCAST_LIMIT = "64m"

JoinType = Literal["left", "inner"]


def broadcast_limit(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if it is off."""
    setting = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_LIMIT
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _estimated_size_sql(column: StructField) -> str:
    """Build SQL that estimates a value's size in bytes. Only nested types are serialized."""
    type_name = column.dataType.typeName()
    if type_name in ("array", "map", "struct"):
        return f"8L + coalesce(octet_length(to_json(`{column.name}`)), 0)"
    if type_name in ("string", "binary"):
        return f"8L + coalesce(octet_length(`{column.name}`), 0)"
    return "8L"


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table that chooses its join strategy based on its measured size.

    Spark only learns the size of a table derived from a feed after it has shuffled the feed as
    well. Measuring up front avoids that shuffle whenever the table can be broadcast.
    """

    entries: DataFrame
    is_small: bool
    measures: Mapping[str, Any]

    @classmethod
    def of(cls, entries: DataFrame, **metrics: Column) -> Self:
        """Materialize `entries` and compute the aggregate `metrics` in the same pass."""
        size_bytes = F.expr(
            f"coalesce(sum({' + '.join(map(_estimated_size_sql, entries.schema))}), 0)"
        )
        materialized, metric_values = materialize_with_metrics(
            entries, n_bytes=size_bytes, **metrics
        )
        return cls(
            materialized,
            metric_values["n_bytes"] <= broadcast_limit(entries.sparkSession),
            metric_values,
        )

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a projected or aggregated copy. `transform` must not increase the table's size."""
        return replace(self, entries=transform(self.entries))

    def attach(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: JoinType = "left",
        *,
        spread_by: str = "line_id",
        so_far: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup table to `df` with a left or inner join.

        Small tables are broadcast. Otherwise both sides are shuffled: rows with hot keys are salted
        by the `spread_by` column, and only the entries for those keys are replicated. A stream
        cannot be scanned for hot keys, so `so_far` must hold the rows it has received so far.
        """
        join_keys = list(join_keys)
        if self.is_small:
            return df.join(F.broadcast(self.entries), join_keys, how)
        hot_keys = find_hot_keys(so_far if df.isStreaming else df, join_keys, spread_by)
        if hot_keys is None:
            return df.join(self.entries.hint("merge"), join_keys, how)

        def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
            with_salt_count = side.join(F.broadcast(hot_keys), join_keys, "left")
            return with_salt_count.withColumn("salt", F.expr(salt_sql)).drop("n_parts")

        salted = add_salt(df, f"pmod(xxhash64({spread_by}), coalesce(n_parts, 1))")
        replicated = add_salt(
            self.entries, "explode(sequence(0L, coalesce(n_parts, 1) - 1))"
        )
        return salted.join(replicated.hint("merge"), [*join_keys, "salt"], how).drop(
            "salt"
        )
