"""A linear-chain conditional random field, with training and decoding vectorised across sequences.

Sequences are concatenated into one token array, and ``offsets`` marks their boundaries. Label 0 is
the implicit start state of every sequence. ``features`` has one row per feature template, holding
each token's row index into the weight matrix.
"""

from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges

_BATCH_TOKENS = 2048
_LEARNING_RATE = 0.4
_WEIGHT_DECAY = 0.001
# Initial score bias towards label 0, since nearly all tokens have that label.
_HEAD_START = 5.0
# Subtracted from true label scores in training to enforce a margin (softmax-margin loss).
_MARGIN = 1.0


@dataclass(frozen=True)
class ChainModel:
    """The parameters of a linear-chain CRF.

    Attributes:
        weights: Emission weights, indexed by ``[feature, label]``.
        transitions: Transition scores, indexed by ``[previous, label]``, with -inf where forbidden.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        n_features: int,
        allowed_transitions: np.ndarray,
        epochs: int,
    ) -> "ChainModel":
        """Fit a model by maximising the conditional likelihood of the labels with AdaGrad."""
        model = cls(
            np.zeros((n_features, len(allowed_transitions)), np.float32),
            np.where(allowed_transitions, 0, -np.inf).astype(np.float32),
        )
        weight_sq_grads = np.full_like(model.weights, 0.1)
        transition_sq_grads = np.ones(allowed_transitions.shape)
        model.weights[:, 0] = _HEAD_START / len(features)
        lengths = np.diff(offsets)
        rng = np.random.default_rng(0)
        n_batches = -(-len(labels) // _BATCH_TOKENS)
        for _ in range(epochs if n_batches else 0):
            for seq_ids in np.array_split(rng.permutation(len(lengths)), n_batches):
                tokens = concat_ranges(offsets[seq_ids], lengths[seq_ids])
                batch = features[:, tokens]
                scores = model.emissions(batch)
                scores[np.arange(len(tokens)), labels[tokens]] -= _MARGIN
                token_grad, transition_grad = model.errors(
                    scores, labels[tokens], lengths_to_offsets(lengths[seq_ids])
                )
                transition_sq_grads += transition_grad**2
                model.transitions[...] -= (
                    _LEARNING_RATE * transition_grad / np.sqrt(transition_sq_grads)
                )

                feature_ids, inverse = np.unique(batch.ravel(), return_inverse=True)
                label_grads = [
                    np.bincount(inverse, np.tile(grad, len(batch)))
                    for grad in token_grad.T
                ]
                weight_grad = (
                    np.column_stack(label_grads)
                    + _WEIGHT_DECAY * model.weights[feature_ids]
                )
                weight_sq_grads[feature_ids] += weight_grad**2
                model.weights[feature_ids] -= (
                    _LEARNING_RATE * weight_grad / np.sqrt(weight_sq_grads[feature_ids])
                )
        return model

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each token for each label."""
        scores = self.weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels of each sequence using Viterbi. Ties go to the lower label."""
        timesteps = _indices_by_timestep(offsets)
        trellis = []
        for tokens in timesteps:
            incoming_scores = self.transitions[0][:, np.newaxis]
            if trellis:
                prev_scores = trellis[-1][:, np.newaxis, : len(tokens)]
                incoming_scores = (
                    prev_scores + self.transitions[:, :, np.newaxis]
                ).max(axis=0)
            trellis.append(
                np.add(incoming_scores, emissions.take(tokens, axis=0).T, order="C")
            )

        labels = np.zeros(len(emissions), np.int64)
        next_labels = labels[:0]
        for tokens, scores in zip(reversed(timesteps), reversed(trellis)):
            scores[:, : len(next_labels)] += self.transitions.take(next_labels, axis=1)
            labels[tokens] = next_labels = scores.argmax(axis=0)
        return labels

    def errors(
        self, emissions: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradients for the per-token emissions and for the transitions.

        Each gradient is the expected counts, computed by forward-backward, minus the observed counts.
        """
        emissions = emissions.astype(np.float64)
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions.astype(np.float64))
        timesteps = _indices_by_timestep(offsets)

        alpha = np.empty_like(exp_emissions)
        prev_alpha = np.zeros_like(exp_emissions)
        prev_alpha[:, 0] = 1
        for step, tokens in enumerate(timesteps):
            if step:
                prev_alpha[tokens] = alpha[tokens - 1]
            alpha[tokens] = _normalise_rows(
                prev_alpha[tokens] @ exp_transitions * exp_emissions[tokens]
            )
        beta = np.ones_like(exp_emissions)
        for tokens in reversed(timesteps[1:]):
            beta[tokens - 1] = _normalise_rows(
                (beta[tokens] * exp_emissions[tokens]) @ exp_transitions.T
            )

        weighted_beta = beta * exp_emissions
        weighted_beta /= (prev_alpha @ exp_transitions * weighted_beta).sum(
            axis=1, keepdims=True
        )
        token_grad = prev_alpha @ exp_transitions * weighted_beta
        transition_grad = prev_alpha.T @ weighted_beta * exp_transitions
        prev_labels = np.roll(labels, 1)
        prev_labels[timesteps[0]] = 0
        token_grad[np.arange(len(labels)), labels] -= 1
        np.subtract.at(transition_grad, (prev_labels, labels), 1)
        return token_grad, transition_grad


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep, ordered by descending sequence length."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [starts[:batch_size] + step for step, batch_size in enumerate(batch_sizes)]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
