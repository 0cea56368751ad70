"""Detect hot keys that would cause data skew.

Key sizes are estimated from a sample of the rows. The estimates only affect how work is
distributed across tasks; every row is processed and the results do not depend on them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfeed.session import materialize_with_metrics, get_shuffle_partitions

# Sample one row in 2 ** SAMPLE_BITS.
SAMPLE_BITS = 5

# Keys with at most this many sampled rows are too small to matter.
MIN_SAMPLE_COUNT = 16

# A key is hot if fewer than this many keys of its size would fit in an average shuffle partition.
MAX_HOT_KEYS_PER_PARTITION = 4


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_id: str = "line_id"
) -> DataFrame | None:
    """Return the hot keys with the `n_parts` to split each into, or None if there are none.

    There are at most `MAX_HOT_KEYS_PER_PARTITION` per shuffle partition regardless of data size, so
    the result is safe to broadcast. Rows are sampled by a hash of `row_id`, which lets Spark push
    the filter down ahead of parsing.
    """
    is_sampled = (
        f"shiftrightunsigned(xxhash64('probe', {row_id}), {64 - SAMPLE_BITS}) = 0"
    )
    counts = df.filter(is_sampled).groupBy(*keys).count()
    max_parts = MAX_HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    part_size = counts.agg(F.sum("count")).scalar() / max_parts
    hot_keys, metrics = materialize_with_metrics(
        counts.filter(F.col("count") > MIN_SAMPLE_COUNT)
        .select(*keys, F.ceil(F.col("count") / part_size).alias("n_parts"))
        .filter("n_parts > 1"),
        n_keys=F.count("*"),
    )
    return hot_keys if metrics["n_keys"] else None
