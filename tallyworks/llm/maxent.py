"""Training and scoring for a hashed maximum-entropy model with a class-factored softmax.

A symbol is predicted by two ``WIDTH``-way decisions: first its class, then its index within that class.
Each (context feature, decision) pair hashes to a row of weights that is added to the decision's logits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyworks.llm.batches import expand_counts, splitmix64

WIDTH = 32
NUM_SYMBOLS = WIDTH * WIDTH
BUCKETS = 1 << 17

# Lookback offsets for the bigram, trigram and skip-gram features.
CONTEXT_OFFSETS = ((1,), (1, 2), (2,))

_TOKENS_PER_BATCH = 512
_LEARNING_RATE = 2.0
_WARM_UP_USES = 40
_MAX_LOGIT = 60
_ROW_DTYPE = np.dtype((np.void, WIDTH * np.float32().nbytes))


@dataclass(frozen=True)
class Weights:
    """Model parameters.

    Row 0 of ``bias`` predicts the class, and row 1 + c the index within class c. ``uses`` counts the updates to each
    weight row in ``rows``.
    """

    bias: np.ndarray
    rows: np.ndarray
    uses: np.ndarray


def init_unigram_weights(frequencies: np.ndarray) -> Weights:
    """Return a unigram model that predicts symbols in proportion to their ``frequencies``, which must be positive."""
    by_class = frequencies.reshape(WIDTH, WIDTH)
    choice_freqs = np.vstack([by_class.sum(axis=1), by_class])
    bias = np.log(choice_freqs / choice_freqs.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return Weights(bias, np.zeros((BUCKETS, WIDTH), np.float32), np.zeros(BUCKETS))


def log10_probabilities(
    weights: Weights, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each symbol's log10 probability given the preceding ones, for concatenated sequences of ``lengths``."""
    log_probs = []
    for decisions, buckets, targets in _iter_minibatches(
        symbols, _hash_contexts(symbols, lengths)
    ):
        exp_logits, normalisers = _unnormalised_softmax(
            weights.bias.take(decisions, axis=0), weights.rows.take(buckets, axis=0)
        )
        log_probs.append(
            np.log10(exp_logits.take(targets).astype(float) / normalisers)
            .reshape(2, -1)
            .sum(axis=0)
        )
    return np.concatenate(log_probs)


def train_epoch(weights: Weights, symbols: np.ndarray, lengths: np.ndarray) -> None:
    """Update ``weights`` in place with one epoch of minibatch SGD over the shuffled tokens.

    Each row's learning rate decays with its update count. As in Hogwild! (Niu et al., 2011), the last write wins when
    a batch updates the same row more than once, so the most frequent contexts cannot overshoot.
    """
    order = np.random.default_rng(0).permutation(len(symbols))
    for decisions, buckets, targets in _iter_minibatches(
        symbols[order], _hash_contexts(symbols, lengths).take(order, axis=1)
    ):
        active_weights = weights.rows.take(buckets, axis=0)
        update_counts = weights.uses.take(buckets) + 1
        gradients, normalisers = _unnormalised_softmax(
            weights.bias.take(decisions, axis=0), active_weights
        )
        gradients.reshape(-1)[targets] -= normalisers
        step_sizes = (
            _LEARNING_RATE
            / np.sqrt(update_counts.astype(np.float32) + _WARM_UP_USES)
            / normalisers
        )
        for feature_weights, step_size in zip(active_weights, step_sizes):
            feature_weights -= np.einsum("ij,i->ij", gradients, step_size)
        weights.rows.view(_ROW_DTYPE).put(buckets, active_weights.view(_ROW_DTYPE))
        weights.uses.put(buckets, update_counts)


def _unnormalised_softmax(
    logits: np.ndarray, active_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add ``active_weights`` to ``logits`` in place and return each decision's exponentiated logits and their sum."""
    for feature_weights in active_weights:
        logits += feature_weights
    exp_logits = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
    return exp_logits, np.einsum("ij->i", exp_logits)


def _hash_contexts(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a context hash per feature and token. Sequences are left-padded with a dedicated start symbol."""
    _, positions = expand_counts(lengths)
    lagged_symbols = {
        lag: np.where(positions >= lag, np.roll(symbols, lag), NUM_SYMBOLS)
        for lag in set().union(*CONTEXT_OFFSETS)
    }
    contexts = np.empty((len(CONTEXT_OFFSETS), len(symbols)), np.int32)
    for feature_id, lags in enumerate(CONTEXT_OFFSETS):
        context_keys = (
            sum(lagged_symbols[lag] * (NUM_SYMBOLS + 1) ** lag for lag in lags)
            + feature_id
        )
        contexts[feature_id] = splitmix64(context_keys.view(np.uint64)) & np.uint64(
            BUCKETS - 1
        )
    return contexts


def _iter_minibatches(
    symbols: np.ndarray, contexts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield minibatches of decisions, with class decisions before within-class decisions.

    Each holds the bias row indices, the weight row indices per feature, and the target indices in the flattened logits.
    """
    for start in range(0, len(symbols), _TOKENS_PER_BATCH):
        batch = slice(start, start + _TOKENS_PER_BATCH)
        classes, indices_in_class = np.divmod(symbols[batch], WIDTH)
        decisions = np.concatenate([np.zeros_like(classes), classes + 1])
        buckets = (np.hstack([contexts[:, batch]] * 2) + decisions) & (BUCKETS - 1)
        yield decisions, buckets, np.arange(len(decisions)) * WIDTH + np.concatenate(
            [classes, indices_in_class]
        )
