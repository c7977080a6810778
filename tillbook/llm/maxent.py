"""A hashed maximum-entropy next-token model with a class-factored softmax.

The most frequent tokens get a dedicated output class, and the rest share classes by suffix. Two
small softmaxes predict the class, and further softmaxes below a shared class predict the token.
Each n-gram or skip-gram context feature hashes to one weight row per softmax.

The vocabulary need not fit in one process: a model can predict a token group and delegate the
prediction within that group to a per-group model. The two probabilities are multiplied.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    group_columns_by_value,
    mix64,
    scatter_rows,
    concat_ranges,
    sum_row_groups,
    top_bits,
)
from tillbook.llm.softmax_tree import BRANCHING_FACTOR, SoftmaxTree
from tillbook.llm.words import Symbols, Texts

ENDING_BITS = 9
SHARED_OUTPUTS = 1 << ENDING_BITS
OWN_OUTPUTS = BRANCHING_FACTOR**2 - SHARED_OUTPUTS
END = np.uint64(0)

_CHOICES_PER_BATCH = 8192
# Process each batch in blocks of this many rows so that they stay in the CPU cache.
_CACHE_BLOCK_ROWS = 1024
_LEARNING_RATE = 0.3
_ADAGRAD_FLOOR = 2.0
_MAX_LOGIT = 40


def tokenize(column: pa.Array) -> Symbols:
    """Tokenize each text into lowercase words followed by ``END``.

    Each word is encoded as a 64-bit hash whose low bits depend only on its last two bytes.
    """
    texts = Texts.of(column).lower()
    starts, ends = texts.runs(texts.in_word())
    penultimate_bytes = texts.data[np.maximum(ends - 2, starts)].astype(np.uint64)
    suffixes = penultimate_bytes << 8 | texts.data[ends - 1]
    words = (
        texts.hash_slices(starts, ends) << ENDING_BITS
        | mix64(suffixes) >> 64 - ENDING_BITS
    )
    bounds = np.searchsorted(starts, texts.bounds)
    return Symbols(
        np.insert(words, bounds[1:], END), lengths_to_offsets(np.diff(bounds) + 1)
    )


def trigrams(tokens: Symbols) -> np.ndarray:
    """Return three rows: the tokens at lags 0, 1 and 2, padded with ``END`` at each text start."""
    position = concat_ranges(0, tokens.counts)
    lagged = (
        np.where(position >= lag, np.roll(tokens.hashes, lag), END) for lag in (1, 2)
    )
    return np.stack([tokens.hashes, *lagged])


@dataclass(frozen=True)
class MaxEnt:
    """The vocabulary, softmax tree and weights of a maximum-entropy model.

    Attributes:
        known: The vocabulary of tokens that this model predicts individually.
        groups: The number of groups, a power of two, into which out-of-vocabulary tokens are
            bucketed by their low bits.
        tree: The hierarchical softmax. Its outcomes are the groups followed by the known tokens.
        weights: The hashed weight rows. With all-zero weights, this is the unigram model.
    """

    known: pd.Index
    groups: int
    tree: SoftmaxTree
    weights: np.ndarray

    @classmethod
    def unigram(
        cls, token_counts: pd.Series, group_masses: np.ndarray, bits: int
    ) -> "MaxEnt":
        """Build an untrained model with ``2 ** bits`` rows from descending smoothed counts."""
        num_groups = len(group_masses)
        outputs = np.append(
            np.arange(num_groups), token_counts.index.to_numpy().view(np.int64)
        )
        outputs &= SHARED_OUTPUTS - 1
        top_ranks = np.arange(min(len(token_counts), OWN_OUTPUTS))
        outputs[num_groups + top_ranks] = SHARED_OUTPUTS + top_ranks
        tree = SoftmaxTree.of(np.append(group_masses, token_counts), outputs)
        return cls(
            token_counts.index,
            num_groups,
            tree,
            np.zeros((1 << bits, BRANCHING_FACTOR), np.float32),
        )

    @classmethod
    def of_group(
        cls, token_counts: pd.Series, unseen_mass: float, weights: np.ndarray
    ) -> "MaxEnt":
        """Build a model over one group's tokens plus an outcome for unseen tokens."""
        masses = np.append(unseen_mass, token_counts)
        return cls(
            token_counts.index,
            1,
            SoftmaxTree.of(masses, np.zeros(len(masses), np.int64)),
            weights,
        )

    def log10_lift(self, tokens: Symbols) -> np.ndarray:
        """Return the log10 ratio of each token's conditional to its unigram probability."""
        return self.trigram_lifts(trigrams(tokens))

    def trigram_lifts(self, ngrams: np.ndarray) -> np.ndarray:
        """Compute ``log10_lift`` for tokens and contexts in the format returned by ``trigrams``."""
        token_indices, rows, softmaxes, targets = self._choices(ngrams)
        target_probs = np.empty(len(targets))
        for start in range(0, len(targets), _CHOICES_PER_BATCH):
            batch = slice(start, start + _CHOICES_PER_BATCH)
            exp_logits, normalizers = self._odds(rows[:, batch], softmaxes[batch])
            target_probs[batch] = (
                exp_logits[np.arange(len(exp_logits)), targets[batch]] / normalizers
            )
        lifts = np.log(target_probs) - self.tree.biases[softmaxes, targets]
        return np.bincount(token_indices, lifts, ngrams.shape[1]) / np.log(10)

    def learn(self, trigram_chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Train a copy of the weights with AdaGrad on the trigrams of one shard.

        Returns:
            For each weight row, its delta multiplied by its usage count, followed by that count.
            Sum these across shards and pass the result to ``updated``.
        """
        local_model = replace(self, weights=_aligned_copy(self.weights))
        grad_squares = np.full(len(self.weights), _ADAGRAD_FLOOR, np.float32)
        usage_counts = np.zeros(len(self.weights))
        rng = np.random.default_rng(0)
        for _, rows, softmaxes, targets in map(self._choices, trigram_chunks):
            # Batch decisions by softmax, since those at the same softmax share many weight rows.
            order = rng.permutation(len(targets))
            order = order[np.argsort(softmaxes.astype(np.uint16)[order], kind="stable")]
            for batch in np.array_split(order, -(-len(order) // _CHOICES_PER_BATCH)):
                active_rows, counts, step = local_model._gradient(
                    rows.take(batch, axis=1), softmaxes[batch], targets[batch]
                )
                accumulated = (
                    grad_squares[active_rows]
                    + np.einsum("ij,ij->i", step, step) / BRANCHING_FACTOR
                )
                step *= (-_LEARNING_RATE / np.sqrt(accumulated))[:, np.newaxis]
                step += local_model.weights.take(active_rows, axis=0)
                scatter_rows(local_model.weights, active_rows, step)
                grad_squares[active_rows] = accumulated
                usage_counts[active_rows] += counts

        shard_update = np.ones((len(usage_counts), BRANCHING_FACTOR + 1), np.float32)
        np.subtract(
            local_model.weights, self.weights, out=shard_update[:, :BRANCHING_FACTOR]
        )
        shard_update *= usage_counts.astype(np.float32)[:, np.newaxis]
        return shard_update

    def updated(self, summed_updates: np.ndarray) -> "MaxEnt":
        """Return a model with the usage-weighted mean of the shard deltas added to each row."""
        new_weights = summed_updates[:, :BRANCHING_FACTOR] / np.maximum(
            summed_updates[:, BRANCHING_FACTOR:], 1
        )
        new_weights += self.weights
        return replace(self, weights=new_weights)

    def _choices(self, ngrams: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the token index, weight rows, softmax and target of each decision in the tree.

        The features are the previous token, the previous bigram and the token two positions back.
        The previous token's suffix is a fourth feature, used to back off after a rare or unseen
        word.
        """
        tokens, prev_tokens, skip_tokens = ngrams
        contexts = (
            prev_tokens,
            mix64(prev_tokens) + skip_tokens,
            skip_tokens,
            prev_tokens & SHARED_OUTPUTS - 1,
        )
        bits = len(self.weights).bit_length() - 1
        features = [
            top_bits(mix64(GOLDEN_GAMMA * context + i), bits)
            for i, context in enumerate(contexts)
        ]

        vocab_indices = self.known.get_indexer(tokens)
        group_ids = (tokens & self.groups - 1).view(np.int64)
        token_indices, branches = self.tree.paths(
            np.where(vocab_indices < 0, group_ids, self.groups + vocab_indices)
        )
        softmaxes = branches // BRANCHING_FACTOR
        targets = branches & BRANCHING_FACTOR - 1
        rows = np.take(features, token_indices, axis=1)
        rows += softmaxes
        rows &= len(self.weights) - 1
        return token_indices, rows, softmaxes, targets

    def _odds(
        self, rows: np.ndarray, softmaxes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = self.tree.biases.take(softmaxes, axis=0)
        for start in range(0, len(scores), _CACHE_BLOCK_ROWS):
            logits = scores[start : start + _CACHE_BLOCK_ROWS]
            for feature_rows in rows[:, start : start + _CACHE_BLOCK_ROWS]:
                logits += self.weights.take(feature_rows, axis=0)
            np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
        return scores, np.einsum("ij->i", scores)

    def _gradient(
        self, rows: np.ndarray, softmaxes: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the weight rows a batch uses, their usage counts and their log-loss gradients."""
        errors, normalizers = self._odds(rows, softmaxes)
        errors *= (1 / normalizers)[:, np.newaxis]
        errors[np.arange(len(targets)), targets] -= 1
        active_rows, counts, decision_indices = group_columns_by_value(rows)
        return active_rows, counts, sum_row_groups(errors, decision_indices, counts)


def _aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that each row spans two cache lines instead of three."""
    buffer = np.empty(weights.size + BRANCHING_FACTOR, weights.dtype)
    offset = -buffer.ctypes.data // buffer.itemsize % BRANCHING_FACTOR
    aligned = buffer[offset : offset + weights.size].reshape(weights.shape)
    aligned[...] = weights
    return aligned
