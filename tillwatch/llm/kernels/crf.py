"""Linear-chain conditional random field (CRF) for word-level language identification."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillwatch.llm.kernels.words import (
    GOLDEN_GAMMA,
    Words,
    code_points,
    split_letter_runs,
    concat_ranges,
)

_FEATURE_BITS = 18
# Maximum lengths of character n-grams and of prefixes/suffixes (including the boundary marker).
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 5
_MIN_LEXICON_COUNT = 3
# Each training step uses a batch of chains, each built from a few runs of words in random languages.
_CHAINS_PER_STEP = 48
_RUNS_PER_CHAIN = 3
_MEAN_RUN_WORDS = 12
_LEARNING_RATE = 0.15


@dataclass(frozen=True, eq=False)
class WordTagger:
    """CRF model with per-label hashed feature ``weights``, label ``transitions`` and a lexicon.

    ``lexicon`` holds word hashes; ``lexicon_levels`` holds each word's log-scaled frequency per label.
    """

    weights: np.ndarray
    transitions: np.ndarray
    lexicon: pd.Index
    lexicon_levels: np.ndarray

    def posteriors(self, words: Words) -> np.ndarray:
        """Return each word's label probabilities, conditioned on the full text that contains it."""
        word_ids, hashes = pd.factorize(words.hashes())
        word_idx = np.empty(len(hashes), np.int64)
        word_idx[word_ids] = np.arange(len(word_ids))
        rows, features = self.features(
            words.units, words.starts[word_idx], words.ends[word_idx], hashes
        )
        potentials = _compute_potentials(self.scores(rows, features, len(hashes)))
        return forward_backward(
            potentials.take(word_ids, axis=0), np.diff(words.bounds), self.transitions
        )[0]

    def features(
        self,
        letters: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        hashes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extract n-gram, affix and lexicon features as parallel arrays of word and feature indices."""
        # Zeros on either side of a word are boundary markers; index -1 is the zero after the last text.
        widths = ends - starts + 2
        symbols = letters[concat_ranges(starts - 1, widths)].astype(
            np.uint64
        ) + np.uint64(1)
        word_idx = np.repeat(np.arange(len(starts)), widths)
        offsets = concat_ranges(np.zeros_like(widths), widths)
        remaining = np.repeat(widths, widths) - offsets
        rows = []
        features = []
        ngrams = np.zeros_like(symbols)
        for length in range(1, _LONGEST_AFFIX + 1):
            ngrams = (ngrams + np.roll(symbols, 1 - length)) * GOLDEN_GAMMA
            mask = remaining >= length
            if length > _LONGEST_GRAM:
                mask &= (offsets == 0) | (remaining == length)
            rows.append(word_idx[mask])
            features.append(ngrams[mask])

        lexicon_idx = self.lexicon.get_indexer(hashes)
        known_idx = np.flatnonzero(lexicon_idx >= 0)
        n_labels = len(self.transitions)
        levels = self.lexicon_levels[lexicon_idx[known_idx]].astype(
            np.int64
        ) * n_labels + np.arange(n_labels)
        rows.append(np.repeat(known_idx, n_labels))
        features.append(~levels.ravel().astype(np.uint64) * GOLDEN_GAMMA)
        buckets = np.concatenate(features) >> np.uint64(64 - _FEATURE_BITS)
        return np.concatenate(rows), buckets.view(np.int64)

    def scores(
        self, rows: np.ndarray, features: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Sum the feature weights for each word and label."""
        return np.column_stack(
            [
                np.bincount(rows, weights.take(features), n_words)
                for weights in self.weights
            ]
        )


def tokenise_words(texts: list[bytes]) -> Words:
    """Split texts into lowercase runs of letters for tagging."""
    return split_letter_runs(*code_points(texts), digits=False)


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's smoothed (full chain) and filtered (chain prefix) label probabilities.

    Chains are concatenated in ``potentials`` and processed as a batch, one time step at a time.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = (np.cumsum(lengths) - lengths)[longest_first]
    order = offsets[concat_ranges(np.zeros_like(n_active), n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )
    starts = np.cumsum(n_active) - n_active
    steps = list(zip(starts[:-1].tolist(), starts[1:].tolist(), n_active[1:].tolist()))

    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones_like(exp_transitions)
    emissions = potentials.take(order, axis=0)
    forward = emissions / emissions.dot(ones)
    backward = np.ones_like(emissions)
    for prev, curr, count in steps:
        message = (
            forward[prev : prev + count].dot(exp_transitions)
            * emissions[curr : curr + count]
        )
        np.divide(message, message.dot(ones), out=forward[curr : curr + count])
    for prev, curr, count in reversed(steps):
        message = (backward[curr : curr + count] * emissions[curr : curr + count]).dot(
            exp_transitions.T
        )
        np.divide(message, message.dot(ones), out=backward[prev : prev + count])

    backward *= forward
    backward /= backward.dot(ones)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return backward.take(inverse_order, axis=0), forward.take(inverse_order, axis=0)


def train_tagger(corpora: list[bytes], steps: int, seed: int) -> WordTagger:
    """Train a tagger on one corpus per label. Each corpus must contain at least one word.

    Synthetic code-switched chains are built from runs of those corpora, with labels sampled uniformly.
    AdaGrad maximises their conditional log-likelihood.
    """
    # Hash one corpus at a time, since hashing needs many times the input size in memory.
    hashes = np.concatenate([tokenise_words([corpus]).hashes() for corpus in corpora])
    words = tokenise_words(corpora)
    n_labels = len(corpora)
    sizes = np.diff(words.bounds)
    weights = np.zeros((n_labels, 1 << _FEATURE_BITS), np.float32)
    transitions = np.zeros((n_labels, n_labels))
    tagger = WordTagger(weights, transitions, *_build_lexicon(hashes, sizes))
    weight_sq_grads = np.full_like(weights, 0.1)
    transition_sq_grads = np.full_like(transitions, 0.1)
    rng = np.random.default_rng(seed)
    for _ in range(steps):
        batch, truth, lengths = _sample_code_switched_chains(words.bounds, rng)
        rows, features = tagger.features(
            words.units, words.starts[batch], words.ends[batch], hashes[batch]
        )
        potentials = _compute_potentials(tagger.scores(rows, features, len(batch)))
        word_grads, transition_grads = compute_gradients(
            potentials, lengths, transitions, truth
        )

        feature_codes, active_features = pd.factorize(features)
        feature_grads = np.array(
            [np.bincount(feature_codes, grads[rows]) for grads in word_grads.T]
        )
        weight_sq_grads[:, active_features] += feature_grads**2
        weights[:, active_features] += (
            _LEARNING_RATE
            * feature_grads
            / np.sqrt(weight_sq_grads[:, active_features])
        )
        transition_sq_grads += transition_grads**2
        transitions += _LEARNING_RATE * transition_grads / np.sqrt(transition_sq_grads)
    return tagger


def compute_gradients(
    potentials: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    truth: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihood gradients for word scores and transitions (observed minus expected counts)."""
    posterior, forward = forward_backward(potentials, lengths, transitions)
    observed = np.eye(len(transitions))[truth]
    exp_transitions = np.exp(transitions)
    curr = np.flatnonzero(concat_ranges(np.zeros_like(lengths), lengths))
    prev_forward = forward[curr - 1]
    expected = exp_transitions * prev_forward.T.dot(
        posterior[curr] / prev_forward.dot(exp_transitions)
    )
    return observed - posterior, observed[curr - 1].T.dot(observed[curr]) - expected


def _compute_potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def _build_lexicon(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    word_ids, unique_hashes = pd.factorize(hashes)
    counts = np.zeros((len(unique_hashes), len(sizes)), np.int32)
    np.add.at(counts, (word_ids, np.repeat(np.arange(len(sizes)), sizes)), 1)
    is_frequent = counts.sum(axis=1) >= _MIN_LEXICON_COUNT
    return pd.Index(unique_hashes[is_frequent]), np.ceil(
        np.log2(1 + counts[is_frequent])
    ).astype(np.uint8)


def _sample_code_switched_chains(
    bounds: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Sample synthetic code-switched chains and return their word indices, labels and lengths."""
    sizes = np.diff(bounds)
    n_runs = _CHAINS_PER_STEP * _RUNS_PER_CHAIN
    labels = rng.integers(len(sizes), size=n_runs)
    counts = np.minimum(rng.geometric(1 / _MEAN_RUN_WORDS, n_runs), sizes[labels])
    starts = bounds[labels] + rng.integers(sizes[labels] - counts + 1)
    return (
        concat_ranges(starts, counts),
        np.repeat(labels, counts),
        counts.reshape(-1, _RUNS_PER_CHAIN).sum(axis=1),
    )
