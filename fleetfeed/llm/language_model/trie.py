"""One model shard, stored as a trie of trigrams in reverse word order.

Each level is two Elias-Fano sequences (Pibiri and Venturini, "Efficient data structures for massive
n-gram datasets", 2017). The pointers mark where each parent's children begin. Word ids are offset
by the previous parent's last stored value, which makes them monotone; a child is found by a
successor search relative to that value. Log probabilities and back-off weights take one byte each.

Probabilities are smoothed with a Dirichlet prior based on the lower-order model (MacKay and Peto,
1995), with prior weights `a` and `b` and counts `c`:

    P(w)       = (c(w) + 0.5) / (N + 0.5 (V + 1))
    P(w | v)   = (c(v w) + a P(w)) / (c(v) + a)
    P(w | u v) = (c(u v w) + b P(w | v)) / (c(u v) + b)

P(w | u v) equals P(w | v) times the back-off weight b / (c(u v) + b), divided by the prior's share
of the numerator. The share is stored on the trigram node. The weight is stored on the bigram u v
and applied to the previous token, which already looks up that bigram. A shard therefore only needs
the unigram counts and the counts of n-grams that end in its own bigrams.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from fleetfeed.llm.language_model import elias_fano
from fleetfeed.llm.language_model.elias_fano import EliasFano
from fleetfeed.llm.language_model.vocabulary import END, WordCounts
from fleetfeed.llm.support import arrays

# Byte n encodes the log10 value -QUANTISATION_UNIT * n * n, which is most precise near probability
# 1. Costs are summed as integer multiples of the unit, so scores do not depend on summation order.
QUANTISATION_UNIT = 16 / 255**2


class Smoothing(NamedTuple):
    """Dirichlet prior weights: the count at which a context and its back-off have equal weight."""

    bigram_prior: float = 1000.0
    trigram_prior: float = 1000.0


class Trigrams(NamedTuple):
    """Columnar trigrams: word ids from last to first, and a count or document index in `number`."""

    word: np.ndarray
    before: np.ndarray
    earlier: np.ndarray
    number: np.ndarray

    def take(self, indexer: np.ndarray) -> "Trigrams":
        return Trigrams(*(column[indexer] for column in self))

    def summed(self) -> "Trigrams":
        """Group by trigram and sum `number`, returning the rows in trie order."""
        rows = self.take(_argsort_pairs(self.word, self.before))
        bigram_ids = np.cumsum(arrays.run_start_mask(rows.word, rows.before))
        order = _argsort_pairs(bigram_ids, rows.earlier)
        prev2_word = rows.earlier[order]
        bounds = arrays.run_bounds(bigram_ids, prev2_word)
        sums = np.diff(arrays.lengths_to_offsets(rows.number[order])[bounds])
        starts = bounds[:-1]
        return Trigrams(
            rows.word[starts], rows.before[starts], prev2_word[starts], sums
        )


def _argsort_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    order = arrays.stable_argsort(minor)
    return order[arrays.stable_argsort(major[order])]


def _quantise(probabilities: np.ndarray) -> bytes:
    levels = np.sqrt(np.maximum(-np.log10(probabilities), 0) / QUANTISATION_UNIT)
    return np.minimum(np.rint(levels), 255).astype(np.uint8).tobytes()


def _encode_level(pointers: np.ndarray, word_ids: np.ndarray) -> list[bytes]:
    """Encode one trie level. `word_ids` must be ascending between consecutive `pointers`."""
    n_children = np.diff(pointers)
    offsets = arrays.lengths_to_offsets(
        np.append(0, word_ids)[pointers[1:]] * (n_children > 0)
    )
    monotone_ids = np.append(0, word_ids + np.repeat(offsets[:-1], n_children))
    return [elias_fano.encode(pointers), elias_fano.encode(monotone_ids)]


def build_trie(
    trigram_counts: Trigrams,
    word_counts: WordCounts,
    split_bigrams: Mapping[tuple[int, int], int],
    smoothing: Smoothing,
) -> bytes:
    """Build a shard's serialised trie from its sorted, distinct trigrams.

    `split_bigrams` holds the global counts of (word, before) keys that are split across shards.
    """
    trigram_pointers = arrays.run_bounds(trigram_counts.word, trigram_counts.before)
    word, prev_word, *_ = trigram_counts.take(trigram_pointers[:-1])
    bigram_pointers = arrays.run_bounds(word)
    bigram_counts = np.diff(
        arrays.lengths_to_offsets(trigram_counts.number)[trigram_pointers]
    )
    for (split_word, split_prev_word), count in split_bigrams.items():
        bigram_counts[(word == split_word) & (prev_word == split_prev_word)] = count

    a, b = smoothing
    bigram_probs = (bigram_counts + a * word_counts.probability(word)) / (
        word_counts.count(prev_word) + a
    )
    # No token follows the end of a text, and the first word's only context is the start marker.
    back_off = np.where(word == END, 1, b / (bigram_counts + b))
    observed_counts = np.where(trigram_counts.before == END, 0, trigram_counts.number)
    prior = b * np.repeat(bigram_probs, np.diff(trigram_pointers))
    sections = [
        *_encode_level(
            np.array([0, len(bigram_pointers) - 1]), word[bigram_pointers[:-1]]
        ),
        *_encode_level(bigram_pointers, prev_word),
        *_encode_level(trigram_pointers, trigram_counts.earlier),
        *map(_quantise, (bigram_probs, back_off, prior / (observed_counts + prior))),
    ]
    return arrays.lengths_to_offsets([*map(len, sections)]).astype(
        "<i8"
    ).tobytes() + b"".join(sections)


class _Level(NamedTuple):
    pointers: EliasFano
    words: EliasFano

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word), or -1 if absent or the parent is -1."""
        nodes = np.full(len(parents), -1)
        valid_idx = np.flatnonzero(parents >= 0)
        is_run_start = arrays.run_start_mask(parents[valid_idx])
        run_parents = parents[valid_idx[is_run_start]]
        run_idx = np.cumsum(is_run_start) - 1
        begin, end = self.pointers.at(np.stack([run_parents, run_parents + 1]))
        targets = self.words.at(begin)[run_idx] + word_ids[valid_idx]
        positions, found = self.words.successor(
            targets, begin[run_idx] + 1, end[run_idx] + 1
        )
        nodes[valid_idx[found]] = positions[found] - 1
        return nodes


class Trie:
    """Zero-copy reader for a shard's serialised trie."""

    _N_SECTIONS = 9

    def __init__(self, data: np.ndarray):
        header, body = np.split(data, [8 * (self._N_SECTIONS + 1)])
        *sequences, self._bigram, self._back_off, self._prior_share = np.split(
            body, header.view("<i8")[1:-1]
        )
        self._levels = [
            _Level(*map(EliasFano, sequences[n : n + 2])) for n in (0, 2, 4)
        ]

    def costs(
        self, trigrams: Trigrams, word_counts: WordCounts, smoothing: Smoothing
    ) -> np.ndarray:
        """Return each token's contribution to its text's -log10 probability, in `QUANTISATION_UNIT`s."""
        order = _argsort_pairs(trigrams.word, trigrams.before)
        word = trigrams.word[order]
        prev_word = trigrams.before[order]
        is_run_start = arrays.run_start_mask(word, prev_word)
        word = word[is_run_start]
        prev_word = prev_word[is_run_start]
        run_idx = np.cumsum(is_run_start) - 1
        unigram_level, bigram_level, trigram_level = self._levels
        bigram_nodes = bigram_level.children(
            unigram_level.children(np.zeros_like(word), word), prev_word
        )
        trigram_nodes = trigram_level.children(
            bigram_nodes[run_idx], trigrams.earlier[order]
        )

        costs = np.zeros(len(word), np.int64)
        is_seen = bigram_nodes >= 0
        a = smoothing.bigram_prior
        seen_nodes = bigram_nodes[is_seen]
        back_off_probs = (
            a
            * word_counts.probability(word[~is_seen])
            / (word_counts.count(prev_word[~is_seen]) + a)
        )
        costs[~is_seen] = np.rint(-np.log10(back_off_probs) / QUANTISATION_UNIT)
        costs[is_seen] = _dequantise(self._bigram[seen_nodes]) + _dequantise(
            self._back_off[seen_nodes]
        )
        costs = costs[run_idx]
        costs[trigram_nodes >= 0] -= _dequantise(
            self._prior_share[trigram_nodes[trigram_nodes >= 0]]
        )
        costs_in_input_order = np.empty_like(costs)
        costs_in_input_order[order] = costs
        return costs_in_input_order


def _dequantise(codes: np.ndarray) -> np.ndarray:
    return codes.astype(np.int64) ** 2
