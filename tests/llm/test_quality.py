import random
import re
from collections import Counter

import pytest

from fleetfeed.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    Rule,
    assess_quality,
    fit_label_model,
    quality_verdicts,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_input_preserved,
    assert_no_python_udfs,
    make_documents_df,
    generate_prose,
)
from tests.support.archives import read_table
from tests.support.compare import collect_rows


def compute_reference_metrics(text) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_quality_verdicts_matches_reference_metrics_and_held_out_labels(spark, sample):
    verdicts_df = quality_verdicts(spark, str(sample))
    assert_no_python_udfs(verdicts_df)
    result = {row["doc_id"]: row for row in collect_rows(verdicts_df)}
    for doc in read_table(sample, "documents"):
        assert (
            compute_reference_metrics(doc["text"]).items()
            <= result[doc["doc_id"]].items()
        )
    eligible_labels = [
        r
        for r in read_table(sample, "labels")
        if not result[r["doc_id"]]["base_failed"]
    ]
    confusion_matrix = Counter(
        (row["quality"], result[row["doc_id"]]["kept"]) for row in eligible_labels
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    result = collect_rows(assess_quality(make_documents_df(spark, rows)))
    assert_input_preserved(result, rows)
    for row in result:
        assert compute_reference_metrics(row["text"]).items() <= row.items()
        assert row["kept"] == (not row["base_failed"])
        assert row["text"] or set(row["votes"].values()) == {ABSTAIN}


def test_base_filter_boundary_values(spark):
    half_repeated = " ".join(["again"] * 30 + [f"w{n}" for n in range(30)])
    rows = list(
        enumerate(
            [
                generate_prose(1, 49),
                generate_prose(1, 50),
                half_repeated,
                f"again {half_repeated}",
            ]
        )
    )
    result = assess_quality(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    assert [row.base_failed for row in result] == [True, False, False, True]


def test_filters_only_low_quality_documents_despite_noisy_rule(spark):
    # Generate the low-quality documents by deliberately corrupting prose.
    corruptions = [
        lambda t: t.upper().replace(" ", "!! "),
        lambda t: t.replace(" ", "$$$ "),
    ]
    rows = [
        (n, corruptions[n % 2](generate_prose(n)) if n < 40 else generate_prose(n))
        for n in range(300)
    ]
    noisy_rule = Rule("coin", "word_chars % 2 = 0", "word_chars % 2 = 1")
    result = collect_rows(
        assess_quality(make_documents_df(spark, rows), [*RULES, noisy_rule])
    )
    assert {row["doc_id"] for row in result if not row["kept"]} == set(range(40))
    assert sum(row["kept"] and row["votes"]["coin"] == BAD for row in result) > 80


def test_label_model_recovers_simulated_rule_accuracies():
    rng = random.Random(5)
    accuracy_on_good = [0.95, 0.9, 0.7, 0.85]
    accuracy_on_bad = [0.9, 0.6, 0.8, 0.75]

    def simulate_votes():
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)

    model = fit_label_model(Counter(simulate_votes() for _ in range(50_000)), 4)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
