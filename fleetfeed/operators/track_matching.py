"""Match tracks across days by their shared items.

The input has the columns `day`, `id` and `item`. A *track* is the set of items for one day and id.
Identical tracks within a day are deduplicated before comparison, with the smallest id as their
*representative*, so a large group of duplicates does not multiply the work.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfeed.operators.lookup import LookupTable
from fleetfeed.operators.rows import union_all
from fleetfeed.session import materialize

# Tracks are joined directly on an item only if at most this many contain it. Items above the limit
# are *frequent*; they count equally, but are matched on deduplicated tracks.
CROWD_SIZE = 64

# False negative rate: the probability that a pair at the similarity threshold is never compared.
MISS_RATE = 0.003

# MinHash values per LSH band. Longer bands give fewer false positives but need more hashing.
BAND_LENGTH = 5
MAX_BANDS = 1000

# Tracks with at most this many frequent items are matched by enumerating all subsets of them.
FEW_ITEMS = 8

_TRACK_KEY = ["day", "id"]
_QUERY_KEY = ["day_a", "id_a", "day_b"]
_PAIR_KEY = [*_QUERY_KEY, "id_b"]


def find_best_later_matches(items: DataFrame, min_shared: int) -> DataFrame:
    """For each track and later day, find that day's track with the most shared items.

    The result is exact, with ties broken by smallest id. Returns both tracks' days and ids,
    `n_shared` (at least `min_shared`), and the track sizes `size_a` and `size_b`.
    """
    items = materialize(items.distinct())
    multi_day_items = _build_multi_day_lookup(items, "item")
    rare_items = multi_day_items.narrowed(
        lambda rows: rows.filter(F.col("n_holders") <= CROWD_SIZE)
    )
    pairs = (
        _self_join_across_days(rare_items, "item")
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("n_shared"))
    )
    if (multi_day_items.measures["most_holders"] or 0) > CROWD_SIZE:
        frequent_items = multi_day_items.entries.filter(F.col("n_holders") > CROWD_SIZE)
        pairs = (
            _with_common_item_count(pairs, frequent_items, frequent_items)
            .selectExpr(*_PAIR_KEY, "n_shared + n_common AS n_shared")
            .unionByName(_match_by_frequent_items(frequent_items, min_shared))
        )

    best_matches = _best(pairs.filter(F.col("n_shared") >= min_shared), _QUERY_KEY)
    sizes = LookupTable.of(items.groupBy(*_TRACK_KEY).agg(F.count("*").alias("size")))
    for side in "ab":
        side_sizes = sizes.narrowed(lambda rows, side=side: _suffix_columns(rows, side))
        best_matches = side_sizes.attach(
            best_matches, [f"day_{side}", f"id_{side}"], spread_by="id_a"
        )
    return best_matches


def _best(pairs: DataFrame, keys: list[str]) -> DataFrame:
    best_match = F.expr("min(struct(-n_shared, id_b, n_shared)) AS winner")
    return (
        pairs.groupBy(*keys)
        .agg(best_match)
        .select(*keys, "winner.id_b", "winner.n_shared")
    )


def _match_by_frequent_items(frequent_items: DataFrame, min_shared: int) -> DataFrame:
    """Find each track's best later matches, counting only `frequent_items`.

    Ties between duplicate tracks always go to the smallest id, so only that representative is
    matched, and its matches are then joined back to all its duplicates.
    """
    tracks = materialize(
        frequent_items.groupBy(*_TRACK_KEY)
        .agg(_fingerprint(), F.count("*").alias("size"))
        .filter(F.col("size") >= min_shared)
    )
    deduped_tracks = LookupTable.of(
        tracks.groupBy("day", "fingerprint", "size").agg(F.min("id").alias("id")),
        largest=F.max("size"),
    )
    track_items = materialize(
        deduped_tracks.attach(
            frequent_items, _TRACK_KEY, "inner", spread_by="item"
        ).drop("fingerprint")
    )
    is_short = F.col("size") <= FEW_ITEMS
    short_df = track_items.filter(is_short)
    long_df = track_items.filter(~is_short)
    candidates = [_find_candidates_by_subsets(short_df, min_shared)]
    if (deduped_tracks.measures["largest"] or 0) > FEW_ITEMS:
        candidates += [
            _find_candidates_by_rare_items(long_df, track_items),
            _find_candidates_by_rare_items(short_df, long_df),
        ]

    best_matches = _best(union_all(candidates), _QUERY_KEY)
    matches = best_matches.join(
        _suffix_columns(deduped_tracks.entries, "a"), ["day_a", "id_a"]
    ).drop("id_a", "size_a")
    join_keys = ["day_a", "fingerprint_a"]
    matched_df = LookupTable.of(matches).attach(
        _suffix_columns(tracks, "a"), join_keys, "inner", spread_by="id_a"
    )
    return matched_df.select(*_PAIR_KEY, "n_shared")


def _find_candidates_by_subsets(items: DataFrame, min_shared: int) -> DataFrame:
    """Return candidates that include the best matches among tracks of at most `FEW_ITEMS` items.

    Avoids a pairwise join of tracks: each subset of a track's items is matched to the smallest id
    that also contains it on each later day.
    """
    subsets = materialize(
        items.groupBy(*_TRACK_KEY)
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(items)) - 1)) AS choice"
        )
        .filter(F.bit_count("choice") >= min_shared)
        .selectExpr(
            *_TRACK_KEY, "filter(items, (item, no) -> getbit(choice, no) = 1) AS items"
        )
        .selectExpr(
            *_TRACK_KEY,
            "unhex(md5(to_json(items))) AS subset",
            "size(items) AS n_shared",
        )
    )
    min_ids_by_subset = (
        subsets.groupBy("subset", F.col("day").alias("day_b"))
        .agg(F.min("id").alias("id_b"))
        .groupBy("subset")
        .agg(F.collect_list(F.struct("day_b", "id_b")).alias("firsts"))
        .filter("size(firsts) > 1")
    )
    return (
        LookupTable.of(min_ids_by_subset)
        .attach(subsets, ["subset"], "inner", spread_by="id")
        .selectExpr(
            "day AS day_a",
            "id AS id_a",
            "inline(firsts)",
            "bigint(n_shared) AS n_shared",
        )
        .filter("day_a < day_b")
    )


def _find_candidates_by_rare_items(
    query_items: DataFrame, target_items: DataFrame
) -> DataFrame:
    """Return candidates that include each query track's best later matches among the targets.

    With items sorted by descending frequency, a track's *prefix* is its longest leading sequence
    shared by more than `CROWD_SIZE` query tracks that day. Only the remaining, rarer items are
    joined to the targets. Any other target can overlap only with the prefix, so each distinct
    prefix is matched once, as a track of its own.
    """
    frequency_window = "OVER (PARTITION BY day, id ORDER BY n_holders DESC, item)"
    ranked_items = materialize(
        query_items.select(
            *_TRACK_KEY, "item", "days", "n_holders", _fingerprint(frequency_window)
        )
    )
    frequent_prefixes = LookupTable.of(
        ranked_items.groupBy("day", "fingerprint")
        .count()
        .filter(F.col("count") > CROWD_SIZE),
        n_tails=F.count("*"),
    )
    flagged_items = frequent_prefixes.attach(
        ranked_items, ["day", "fingerprint"], spread_by="id"
    )
    queries = (
        flagged_items.filter("count IS NULL")
        .selectExpr("day AS day_a", "id AS id_a", "item", "explode(days) AS day_b")
        .filter("day_a < day_b")
    )
    target_lookup = LookupTable.of(
        target_items.selectExpr("day AS day_b", "id AS id_b", "item")
    )
    joined_df = target_lookup.attach(
        queries, ["item", "day_b"], "inner", spread_by="id_a"
    )
    pairs = joined_df.groupBy(*_PAIR_KEY).agg(F.count("*").alias("n_shared"))
    if not frequent_prefixes.measures["n_tails"]:
        return pairs

    prefix_items = materialize(
        flagged_items.filter("count IS NOT NULL").drop("count", "fingerprint")
    )
    prefixes = materialize(prefix_items.groupBy(*_TRACK_KEY).agg(_fingerprint()))
    deduped_prefixes = LookupTable.of(
        prefixes.groupBy("day", "fingerprint").agg(F.min("id").alias("id"))
    )
    prefix_candidates = _find_candidates_by_rare_items(
        deduped_prefixes.attach(
            prefix_items, _TRACK_KEY, "inner", spread_by="item"
        ).drop("fingerprint"),
        target_items,
    )
    best_by_prefix = _best(prefix_candidates, _QUERY_KEY).join(
        _suffix_columns(deduped_prefixes.entries, "a"), ["day_a", "id_a"]
    )
    prefix_matches = LookupTable.of(best_by_prefix.drop("id_a")).attach(
        _suffix_columns(prefixes, "a"),
        ["day_a", "fingerprint_a"],
        "inner",
        spread_by="id_a",
    )
    pair_totals = _with_common_item_count(pairs, prefix_items, target_items).selectExpr(
        *_PAIR_KEY, "n_shared + n_common AS n_shared"
    )
    return pair_totals.unionByName(prefix_matches.drop("fingerprint_a"))


def find_similar_pairs(
    items: DataFrame,
    least_similarity: float,
    min_size: int,
    band_length: int = BAND_LENGTH,
) -> DataFrame:
    """Find pairs of tracks on different days whose Jaccard `similarity` meets the threshold.

    Candidates are generated with MinHash LSH and verified exactly, so there are no false positives
    and the false negative rate is at most `MISS_RATE`. Whether a pair is missed depends only on its
    two tracks. Tracks with fewer than `min_size` items are ignored.
    """
    if not 0 < least_similarity <= 1 or band_length < 1:
        raise ValueError(
            "least_similarity must be above 0 and at most 1, and band_length positive"
        )
    n_bands = compute_num_bands(least_similarity, band_length)
    if n_bands > MAX_BANDS:
        raise ValueError(
            f"so low a similarity needs {n_bands} bands; choose a shorter band_length"
        )
    items = materialize(items.distinct())
    bands = (
        ", ".join(
            f"min(xxhash64({band * band_length + i}, item))" for i in range(band_length)
        )
        for band in range(n_bands)
    )
    buckets = f"array({', '.join(f'xxhash64({band})' for band in bands)}) AS buckets"
    tracks = materialize(
        items.groupBy(*_TRACK_KEY)
        .agg(_fingerprint(), F.count("*").alias("size"), F.expr(buckets))
        .filter(F.col("size") >= min_size)
    )
    track_buckets = (
        tracks.groupBy("day", "fingerprint", "size", "buckets")
        .agg(F.min("id").alias("id"))
        .select(
            *_TRACK_KEY, "fingerprint", "size", F.explode("buckets").alias("bucket")
        )
    )
    size_filter = (
        F.expr("least(size_a, size_b) / greatest(size_a, size_b)") >= least_similarity
    )
    candidates = _self_join_across_days(
        _build_multi_day_lookup(track_buckets, "bucket"), "bucket"
    ).filter(size_filter)
    similar_pairs = (
        _with_common_item_count(candidates.drop("bucket").distinct(), items, items)
        .withColumn("similarity", F.expr("n_common / (size_a + size_b - n_common)"))
        .filter(F.col("similarity") >= least_similarity)
        .drop("id_a", "id_b")
    )
    for side in "ab":
        track_ids = _suffix_columns(tracks.select(*_TRACK_KEY, "fingerprint"), side)
        join_keys = [f"day_{side}", f"fingerprint_{side}"]
        similar_pairs = LookupTable.of(similar_pairs).attach(
            track_ids, join_keys, "inner", spread_by=f"id_{side}"
        )
    return similar_pairs.select(*_PAIR_KEY, "similarity")


def compute_num_bands(similarity: float, band_length: int) -> int:
    """Return the LSH band count needed for `MISS_RATE`. Tracks are compared if any band matches."""
    collision_prob = similarity**band_length
    return (
        math.ceil(math.log(MISS_RATE) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def _fingerprint(window: str = "") -> Column:
    """Return an order-independent 128-bit hash of the distinct items in a group or `window`."""
    hashes = (
        f"hex(bit_xor(xxhash64('{salt}', item)) {window})" for salt in ("left", "right")
    )
    return F.expr(f"concat_ws('-', {', '.join(hashes)}) AS fingerprint")


def _suffix_columns(
    rows: DataFrame, side: str, join_key: str | None = None
) -> DataFrame:
    """Append `_<side>` to every column name except `join_key`."""
    return rows.toDF(
        *(name if name == join_key else f"{name}_{side}" for name in rows.columns)
    )


def _build_multi_day_lookup(rows: DataFrame, join_key: str) -> LookupTable:
    """Build a lookup of the rows whose `join_key` value occurs on multiple days.

    Adds the `days` on which the value occurs and its row count, `n_holders`.
    """
    multi_day_keys = (
        rows.groupBy(join_key)
        .agg(F.collect_set("day").alias("days"), F.count("*").alias("n_holders"))
        .filter("size(days) > 1")
    )
    multi_day_df = LookupTable.of(multi_day_keys).attach(
        rows, [join_key], "inner", spread_by="id"
    )
    return LookupTable.of(multi_day_df, most_holders=F.max("n_holders"))


def _self_join_across_days(lookup: LookupTable, join_key: str) -> DataFrame:
    """Self-join a `_build_multi_day_lookup` result on `join_key`, with `b` on a later day than `a`.

    Day pairs are generated first, so rows from the same day are never joined.
    """
    earlier_df = _suffix_columns(lookup.entries.drop("n_holders"), "a", join_key)
    queries = (
        earlier_df.withColumn("day_b", F.explode("days_a"))
        .filter("day_a < day_b")
        .drop("days_a")
    )
    target_lookup = lookup.narrowed(
        lambda rows: _suffix_columns(rows.drop("days", "n_holders"), "b", join_key)
    )
    return target_lookup.attach(queries, [join_key, "day_b"], "inner", spread_by="id_a")


def _with_common_item_count(
    pairs: DataFrame, items_a: DataFrame, items_b: DataFrame
) -> DataFrame:
    """Add `n_common`, the number of distinct items shared by the two tracks of each pair."""
    indexed_pairs = LookupTable.of(
        pairs.withColumn("pair_no", F.monotonically_increasing_id())
    )

    def join_items(side: str, items: DataFrame) -> DataFrame:
        track_cols = [f"{name}_{side} AS {name}" for name in _TRACK_KEY]
        tracks = indexed_pairs.narrowed(
            lambda rows: rows.selectExpr("pair_no", *track_cols)
        )
        return tracks.attach(
            items.select(*_TRACK_KEY, "item"), _TRACK_KEY, "inner", spread_by="item"
        )

    common_counts = (
        join_items("a", items_a)
        .unionByName(join_items("b", items_b))
        .groupBy("pair_no")
        .agg(F.expr("count(*) - count(DISTINCT item) AS n_common"))
    )
    joined_df = indexed_pairs.entries.join(common_counts, "pair_no", "left")
    return joined_df.fillna(0, ["n_common"]).drop("pair_no")
