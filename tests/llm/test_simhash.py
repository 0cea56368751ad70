import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fleetfeed.llm.simhash import (
    group_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from fleetfeed.operators.rows import local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_input_preserved,
    make_documents_df,
    generate_prose,
)
from tests.support.compare import collect_rows


def plain_fingerprint(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_component_ids(fingerprints, ids, max_distance=3) -> list[int | None]:
    bits = np.array(fingerprints, np.uint64)
    null_sentinel = 2**63 - 1
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.array([null_sentinel if n is None else n for n in ids], np.int64)
    while (
        (
            min_labels := np.where(adjacency, labels, null_sentinel).min(
                1, initial=null_sentinel
            )
        )
        < labels
    ).any():
        labels = min_labels
    return [None if label == null_sentinel else label for label in labels.tolist()]


def test_simhash_groups_matches_brute_force(spark, corpus, corpus_documents):
    ids, texts = zip(*sorted(corpus_documents), strict=True)
    fingerprints = [*map(plain_fingerprint, texts)]
    expected = zip(
        ids, fingerprints, brute_force_component_ids(fingerprints, ids), strict=True
    )
    assert sorted(map(tuple, simhash_groups(spark, str(corpus)).collect())) == [
        (doc_id, f"{bits:016x}", component_id, component_id == doc_id)
        for doc_id, bits, component_id in expected
    ]


NEAR_DUPLICATES = [
    (n, generate_prose(0, 300).replace(" the ", f" {n} ", n % 4))
    for n in range(100, 200)
]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES, []], ids=["odd", "empty"]
)
def test_keeps_one_document_per_group_on_edge_case_rows(spark, as_on_large_data, rows):
    result = collect_rows(group_near_duplicates(make_documents_df(spark, rows)))
    assert_input_preserved(result, rows)
    fingerprints = [plain_fingerprint(row["text"]) for row in result]
    component_ids = brute_force_component_ids(
        fingerprints, [row["doc_id"] for row in result]
    )
    assert [row["fingerprint"] % 2**64 for row in result] == fingerprints
    assert [row["component_id"] for row in result] == component_ids
    group_ids = brute_force_component_ids(fingerprints, range(len(result)))
    representatives = [
        (group_ids[n], row["doc_id"]) for n, row in enumerate(result) if row["kept"]
    ]
    assert Counter(representatives) == Counter(
        set(zip(group_ids, component_ids, strict=True))
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(3, 1024), (3, 40), (0, 40), (6, 1024)]
)
def test_link_fingerprints_matches_brute_force_including_split_buckets(
    spark, max_distance, bucket_size
):
    rng = random.Random(8)

    def flip_random_bits(bits: int, n_flips: int, n_low_bits: int = 64) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(n_low_bits), n_flips))

    originals = [rng.getrandbits(64) for _ in range(500)]
    variants = [
        flip_random_bits(bits, max_distance + n % 2) for n, bits in enumerate(originals)
    ]
    skewed_fingerprints = [
        flip_random_bits(originals[0], 4, n_low_bits=40) for _ in range(300)
    ]
    fingerprints = sorted(
        {*originals, *variants, *skewed_fingerprints}, key=lambda bits: bits % 1009
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = local_table(
        spark, enumerate(signed_fingerprints), "first_id long, node long"
    )
    result_df = link_fingerprints(fingerprints_df, max_distance, bucket_size).orderBy(
        "first_id"
    )
    expected = brute_force_component_ids(
        fingerprints, range(len(signed_fingerprints)), max_distance
    )
    assert [row["component_id"] for row in collect_rows(result_df)] == expected
