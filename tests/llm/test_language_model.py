import math
import zlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetfeed.llm.language_model import elias_fano
from fleetfeed.llm.language_model.scoring import (
    LanguageModel,
    document_scores,
    score_documents,
    train_and_score,
)
from fleetfeed.llm.language_model.trie import QUANTISATION_UNIT, Smoothing
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_prose
from tests.support.compare import collect_rows


def extract_trigrams(text):
    """Return the trigram ending at each word and at the end-of-text marker."""
    tokens = [None, b"", *(text or "").encode().lower().split(), b""]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


class ReferenceModel:
    """Reference trigram model that applies the same smoothing to in-memory n-gram counts."""

    def __init__(self, texts, smoothing=Smoothing()):
        self.a, self.b = smoothing
        self.trigrams = Counter(
            trigram for text in texts for trigram in extract_trigrams(text)
        )
        self.bigrams = Counter(trigram[1:] for trigram in self.trigrams.elements())
        self.words = Counter(trigram[2] for trigram in self.trigrams.elements())
        self.n_tokens = self.words.total()

    def probabilities(self, u, v, w):
        unigram = (self.words[w] + 0.5) / (self.n_tokens + 0.5 * (len(self.words) + 1))
        bigram = (self.bigrams[v, w] + self.a * unigram) / (self.words[v] + self.a)
        trigram = (self.trigrams[u, v, w] + self.b * bigram) / (
            self.bigrams[u, v] + self.b
        )
        return unigram, bigram, bigram if u is None else trigram

    def stored_score(self, u, v, w):
        """Return the log probability with each of its three factors quantised as in the trie."""

        def quantise_log(factor):
            return (
                -QUANTISATION_UNIT
                * round(math.sqrt(abs(math.log10(factor)) / QUANTISATION_UNIT)) ** 2
            )

        _, bigram, trigram = self.probabilities(u, v, w)
        backoff_weight = self.b / (self.bigrams[u, v] + self.b)
        bigram_score = (
            quantise_log(bigram) if self.bigrams[v, w] else math.log10(bigram)
        )
        return (
            bigram_score
            + quantise_log(backoff_weight)
            - quantise_log(bigram * backoff_weight / trigram)
        )

    def check(self, row, text):
        trigrams = extract_trigrams(text)
        base_score, _, exact_score = np.log10(
            [self.probabilities(*trigram) for trigram in trigrams]
        ).sum(axis=0)
        n_known = sum(self.words[w] > 0 for *_, w in trigrams)
        assert (row["n_tokens"], row["n_known"]) == (len(trigrams), n_known)
        assert (row["train_tokens"], row["base_score"]) == (
            self.n_tokens,
            pytest.approx(base_score),
        )
        quantised_score = sum(self.stored_score(*trigram) for trigram in trigrams)
        assert row["score"] == pytest.approx(
            quantised_score, abs=QUANTISATION_UNIT * len(trigrams)
        )
        assert row["score"] == pytest.approx(exact_score, abs=0.05 * len(trigrams))


@settings(deadline=None, database=None)
@given(
    values=st.lists(st.integers(0, 50) | st.integers(0, 2**60), max_size=40),
    repeats=st.sampled_from([1, 40]),
    data=st.data(),
)
def test_elias_fano_access_and_successor(values, repeats, data):
    sorted_values = sorted(values * repeats)
    encoded = np.frombuffer(
        elias_fano.encode(np.array(sorted_values, np.int64)), np.uint8
    )
    sequence = elias_fano.EliasFano(encoded)
    assert sequence.at(np.arange(len(sorted_values))).tolist() == sorted_values

    begin = data.draw(st.integers(0, len(sorted_values)))
    end = data.draw(st.integers(begin, len(sorted_values)))
    targets = [0, 2**62, *values, *(value + 1 for value in values)]
    indices, found = sequence.successor(
        np.array(targets), np.array(begin), np.array(end)
    )
    assert indices.tolist() == [
        bisect_left(sorted_values, value, begin, end) for value in targets
    ]
    assert found.tolist() == [value in sorted_values[begin:end] for value in targets]


def test_elias_fano_is_compact():
    assert 8 * len(elias_fano.encode(np.arange(0, 1_600_000, 16))) < 6.5 * 100_000


def test_document_scores_matches_reference_model(spark, corpus, corpus_documents):
    is_held_out = {n: zlib.crc32(str(n).encode()) % 5 == 1 for n, _ in corpus_documents}
    model = ReferenceModel(
        text for doc_id, text in corpus_documents if not is_held_out[doc_id]
    )
    result = collect_rows(document_scores(spark, str(corpus)))
    texts = dict(corpus_documents)
    assert sorted((r["doc_id"], r["held_out"]) for r in result) == sorted(
        is_held_out.items()
    )
    for row in result:
        model.check(row, texts[row["doc_id"]])
    assert (
        sum(row["score"] - row["base_score"] for row in result if row["held_out"]) > 0
    )


def test_scores_edge_case_rows_and_skewed_bigram_across_shards(
    spark, tmp_path, as_on_large_data
):
    skewed_rows = [
        (n, " hot pair ".join(generate_prose(n, 60).split())) for n in range(100, 200)
    ]
    rows = EDGE_CASE_DOCUMENTS + skewed_rows
    model_dir = str(tmp_path / "model")
    smoothing = Smoothing(20, 5)
    docs_df = make_documents_df(spark, rows)
    held_out = F.pmod("doc_id", 5) == 0
    result = collect_rows(
        train_and_score(docs_df, model_dir, held_out, smoothing, shard_tokens=1500)
    )
    model = ReferenceModel((text for n, text in rows if n is None or n % 5), smoothing)

    def sort_key(doc_id, text):
        return str(doc_id), sum(
            math.log10(model.probabilities(*t)[0]) for t in extract_trigrams(text)
        )

    result.sort(key=lambda row: (str(row["doc_id"]), row["base_score"]))
    for row, (_, text) in zip(
        result, sorted(rows, key=lambda row: sort_key(*row)), strict=True
    ):
        model.check(row, text)
    assert len(LanguageModel.load(spark, model_dir).sharding.split_bigrams) == 2

    unseen_texts = dict(
        enumerate(
            f"{word} ab ab unheard hot pair" for word in generate_prose(1, 30).split()
        )
    )
    for row in collect_rows(
        score_documents(make_documents_df(spark, unseen_texts.items()), model_dir)
    ):
        model.check(row, unseen_texts.pop(row["doc_id"]))
    assert not unseen_texts


@pytest.mark.parametrize(
    "rows", [[], [(1, "nothing is known")]], ids=["empty", "untrained"]
)
def test_scores_are_zero_without_training_data(spark, tmp_path, rows):
    result = collect_rows(
        train_and_score(
            make_documents_df(spark, rows), str(tmp_path / "model"), F.lit(True)
        )
    )
    assert [(r["n_known"], r["base_score"], r["score"]) for r in result] == [
        (0, 0, 0)
    ] * len(rows)
