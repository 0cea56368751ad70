"""Deterministic random sampling and permutations.

Each random value is a hash of the seed and the key columns. Results are therefore independent of
row order and partitioning, and stable across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfeed.errors import CheckFailedError
from fleetfeed.operators.ordering import number_rows
from fleetfeed.operators.rows import union_all

DEFAULT_SEED = 0

# Permutations are sorted in 2 ** ARC_BITS independent buckets. This does not affect the result.
ARC_BITS = 14


def seeded_hash(seed: int, *columns: str | Column) -> Column:
    """Return a uniformly distributed 64-bit hash of `seed` and `columns`."""
    return F.xxhash64(F.lit(str(seed)), *columns)


def random_position(size: str | Column, seed: int, *columns: str | Column) -> Column:
    """Return a uniform random integer in `[1, size]`, independent per combination of values."""
    return F.pmod(seeded_hash(seed, *columns), size) + 1


def shuffle_ids(
    ids: DataFrame, keys: Sequence[str], group_cols: Sequence[str], seed: int
) -> DataFrame:
    """Number each group's distinct ids in random order, adding `position` and `group_size`."""
    hashed = ids.withColumn("lot", seeded_hash(seed, *group_cols, *keys))
    return number_rows(hashed, group_cols, ["lot", *keys]).drop("lot")


def permute(
    ids: DataFrame, keys: Sequence[str], group_cols: Sequence[str], seed: int
) -> DataFrame:
    """Randomly permute each group's distinct ids, adding the new id as the struct `image`.

    Each id maps to its successor on a hash ring, so it only maps to itself if it is alone in its
    group. The ring is split into buckets (`arc`) by the leading bits of the hash. Only the last id
    of each bucket needs a cross-bucket lookup.
    """
    identity = F.struct(*keys)
    id_hash = seeded_hash(seed, *group_cols, *keys)
    bucket_window = Window.partitionBy(*group_cols, "arc").orderBy("lot", *keys)
    bucketed = ids.withColumns(
        {"lot": id_hash, "arc": F.shiftright(id_hash, 64 - ARC_BITS)}
    ).withColumns(
        {
            "image": F.lead(identity).over(bucket_window),
            "head": F.first(identity).over(bucket_window),
        }
    )

    # Mapped ids stay partitioned by bucket; the last id of each bucket goes to the null partition.
    boundary_window = Window.partitionBy(
        *group_cols, F.expr("if(image IS NULL, NULL, arc)")
    ).orderBy("arc")
    successor = F.coalesce(
        "image",
        F.lead("head").over(boundary_window),
        F.first("head").over(boundary_window),
    )
    return bucketed.withColumn("image", successor).drop("lot", "arc", "head")


def check_permutation(
    mapping: DataFrame,
    ids: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str] = (),
) -> None:
    """Raise `CheckFailedError` unless `mapping` is a permutation of the distinct `ids`."""
    identity_sql = f"struct({', '.join(keys)})"
    sides = {
        "wanted": (ids, identity_sql),
        "old": (mapping, identity_sql),
        "new": (mapping, "image"),
    }
    occurrences = union_all(
        df.selectExpr(*group_cols, f"{id_sql} AS identity", f"'{side}' AS side")
        for side, (df, id_sql) in sides.items()
    )
    violation = (
        occurrences.groupBy(*group_cols, "identity")
        .agg(*(F.expr(f"count_if(side = '{side}') AS n_{side}") for side in sides))
        .filter(" OR ".join(f"n_{side} != 1" for side in sides))
        .first()
    )
    if violation:
        raise CheckFailedError(
            f"the mapping is not a permutation of the ids: {violation}"
        )
