"""A linear-chain conditional random field (CRF) with batched training and decoding.

Sequences are concatenated into a single token array. Label 0 is the background label, which also
implicitly precedes and follows every sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from boxwatch.llm.optimizing import minimize
from boxwatch.llm.words import sizes_to_offsets

# Regularize transitions more strongly than feature weights, so that a span can't extend without evidence.
_TRANSITION_REGULARIZATION = 100


@dataclass(frozen=True)
class Crf:
    """CRF parameters: `weights` is indexed by [feature, label] and `transitions` by [from_label, to_label]."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute per-label emission scores, given one row of feature indices per token."""
        return sum(self.weights.take(column, axis=0) for column in features.T)

    def decode(
        self, emissions: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the most likely labels. `tokens` are row indices into `emissions`; `offsets` delimit the sequences.

        If a token's background score leads by more than any two transitions could offset, the best path must
        label it as background. Viterbi runs only on the spans between such tokens, which gives the same result.
        """
        max_entry_gain = (self.transitions - self.transitions[:, :1]).max(axis=0)
        max_exit_gain = (self.transitions - self.transitions[:1]).max(axis=1)
        is_ambiguous = (emissions + max_entry_gain + max_exit_gain).max(
            axis=1
        ) > emissions[:, 0]
        indices = np.flatnonzero(is_ambiguous[tokens])
        labels = np.zeros(len(tokens), np.int64)
        if len(indices):
            starts = np.flatnonzero(
                (np.diff(indices, prepend=-2) > 1) | np.isin(indices, offsets)
            )
            labels[indices] = viterbi(
                emissions[tokens[indices]],
                self.transitions,
                np.append(starts, len(indices)),
            )
        return labels


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring label path for each sequence, vectorizing each timestep across sequences."""
    scores = emissions.astype(float)
    timesteps = list(_iter_timestep_indices(offsets))
    for step, indices in enumerate(timesteps):
        scores[indices] += (
            (scores[indices - 1, :, None] + transitions).max(axis=1)
            if step
            else transitions[0]
        )
    labels = np.zeros(len(scores) + 1, np.int64)
    is_last = _is_last(offsets)
    for indices in reversed(timesteps):
        next_labels = np.where(is_last[indices], 0, labels[indices + 1])
        labels[indices] = (scores[indices] + transitions.T[next_labels]).argmax(axis=1)
    return labels[:-1]


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    n_labels: int,
    l2: float = 0.1,
) -> Crf:
    """Fit a CRF by maximizing the conditional log-likelihood, with L2 regularization of strength `l2`."""
    n_weights = n_features * n_labels
    penalties = l2 * np.repeat(
        [1, _TRANSITION_REGULARIZATION], [n_weights, n_labels**2]
    )
    # Many tokens share the same features, so deduplicate the rows and score each once.
    unique_features, tokens = np.unique(features, axis=0, return_inverse=True)
    weight_indices = (
        unique_features[:, :, None] * n_labels + np.arange(n_labels)
    ).ravel()
    emission_indices = (tokens[:, None] * n_labels + np.arange(n_labels)).ravel()
    one_hot = np.eye(n_labels)[labels]
    offsets = sizes_to_offsets(np.diff(offsets)[np.diff(offsets) > 0])
    padded = np.insert(labels, offsets, 0)
    observed_transitions = np.bincount(
        padded[:-1] * n_labels + padded[1:], minlength=n_labels**2
    ).reshape(n_labels, -1)
    # Precondition by taking smaller steps for frequent features, which speeds up convergence severalfold.
    counts = np.append(
        np.repeat(np.bincount(features.ravel(), minlength=n_features), n_labels),
        observed_transitions,
    )
    scales = 1 / np.sqrt(counts / 100 + penalties)

    def build_crf(params: np.ndarray) -> Crf:
        return Crf(
            params[:n_weights].reshape(-1, n_labels),
            params[n_weights:].reshape(n_labels, n_labels),
        )

    def objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        params = scaled_params * scales
        crf = build_crf(params)
        emissions = crf.emissions(unique_features)[tokens]
        log_partition, marginals, expected_transitions = _forward_backward(
            emissions, crf.transitions, offsets
        )
        loss = (
            log_partition
            - np.sum(emissions * one_hot)
            - np.sum(crf.transitions * observed_transitions)
        )
        emission_grad = np.bincount(
            emission_indices, (marginals - one_hot).ravel()
        ).reshape(-1, n_labels)
        weight_grad = np.bincount(
            weight_indices,
            np.tile(emission_grad, unique_features.shape[1]).ravel(),
            n_weights,
        )
        gradient = (
            np.append(weight_grad, expected_transitions - observed_transitions)
            + penalties * params
        )
        return loss + penalties * params @ params / 2, gradient * scales

    initial_params = np.zeros(len(scales))
    return build_crf(
        scales * minimize(objective, initial_params, max_steps=100)
        if len(labels)
        else initial_params
    )


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition functions, per-token label marginals and expected transition counts."""
    max_scores = emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions - max_scores)
    exp_transitions = np.exp(transitions)
    timesteps = list(_iter_timestep_indices(offsets))
    is_last = _is_last(offsets)
    exp_emissions[is_last] *= exp_transitions[:, 0]
    prev_alpha = np.zeros_like(exp_emissions)
    alpha = np.empty_like(exp_emissions)
    scales = np.empty_like(max_scores)
    prev_alpha[timesteps[0], 0] = 1
    for step, indices in enumerate(timesteps):
        if step:
            prev_alpha[indices] = alpha[indices - 1]
        unscaled_alpha = prev_alpha[indices] @ exp_transitions * exp_emissions[indices]
        scales[indices] = unscaled_alpha.sum(axis=1, keepdims=True)
        alpha[indices] = unscaled_alpha / scales[indices]
    exp_emissions, beta = exp_emissions / scales, np.ones_like(exp_emissions)
    for indices in reversed(timesteps[1:]):
        beta[indices - 1] = (beta[indices] * exp_emissions[indices]) @ exp_transitions.T
    return (
        np.log(scales).sum() + max_scores.sum(),
        alpha * beta,
        exp_transitions * (prev_alpha.T @ (beta * exp_emissions)),
    )


def _iter_timestep_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the token indices at each timestep, across all sequences that have not yet ended."""
    indices, ends = offsets[:-1], offsets[1:]
    while (is_active := indices < ends).any():
        indices = indices[is_active]
        ends = ends[is_active]
        yield indices
        indices = indices + 1


def _is_last(offsets: np.ndarray) -> np.ndarray:
    return np.isin(np.arange(offsets[-1]) + 1, offsets)
