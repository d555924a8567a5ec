"""Document quality classifier: a two-layer network over pooled random-indexing vectors, with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from boxwatch.llm.batches import (
    Columns,
    flatten_list_column,
    matrix_to_list_array,
    with_text_results,
)
from boxwatch.llm.optimizing import minimize, sigmoid
from boxwatch.llm.random_indexing import WordVectors, fit_word_vectors
from boxwatch.llm.rows import sample_labelled_docs

# Every Nth example is held out from training to calibrate the temperature.
_CALIBRATE_EVERY = 5
_WEIGHT_DECAY = 0.5
_MAX_INPUT = 6


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one tanh hidden layer and a logit output. Each layer's last row is its bias."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return (
            _add_bias_column(np.tanh(self.standardised(inputs) @ self.hidden))
            @ self.output
        )

    def standardised(self, inputs: np.ndarray) -> np.ndarray:
        return _add_bias_column(
            np.clip((inputs - self.centre) / self.spread, -_MAX_INPUT, _MAX_INPUT)
        )


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `quality_score`, the probability that the whole text would be labelled high quality.

        Null texts are scored as empty strings. All rows are preserved, including duplicates. An existing
        `quality_score` column is overwritten.
        """
        return with_text_results(docs, text_col, "quality_score double", self._results)

    def _results(self, texts: list[bytes]) -> Columns:
        return [self.network.probabilities(self.vectors.pooled(texts))]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    n_hidden: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit word vectors on all texts, then train the classifier on up to `max_examples` labelled documents.

    A label above 0 means high quality. Null labels are ignored, and conflicting labels resolve to the maximum.
    If there are no labels, every score is 0.5.
    """
    vectors = fit_word_vectors(docs, text_col=text_col)
    n_inputs = vectors.pooled([b""]).shape[1]

    def extract_features(texts: list[bytes]) -> Columns:
        return [matrix_to_list_array(vectors.pooled(texts))]

    sample = sample_labelled_docs(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    examples = (
        with_text_results(sample, "text", "pool array<float>", extract_features)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    inputs = (
        flatten_list_column(examples["pool"])[0].reshape(-1, n_inputs).astype(float)
    )
    return QualityModel(
        vectors, fit_network(inputs, examples["label"].to_numpy() > 0, n_hidden)
    )


def fit_network(inputs: np.ndarray, labels: np.ndarray, n_hidden: int) -> Network:
    """Train the network on 80% of the examples and calibrate its temperature on the held-out 20%."""
    if not len(labels):
        n_inputs = inputs.shape[1]
        return Network(
            np.zeros(n_inputs),
            np.ones(n_inputs),
            np.zeros((n_inputs + 1, 1)),
            np.zeros(2),
        )
    held_out = np.arange(len(labels)) % _CALIBRATE_EVERY == _CALIBRATE_EVERY - 1
    network = _train_network(inputs[~held_out], labels[~held_out], n_hidden)
    return replace(
        network,
        temperature=fit_temperature(network.logits(inputs[held_out]), labels[held_out]),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of the scaled logits.

    Targets are smoothed as in Platt (1999) to avoid overconfidence on small calibration sets.
    """
    n_positive = np.count_nonzero(labels)
    n_negative = np.count_nonzero(~labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def objective(log_temperature: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_logits = logits * np.exp(-log_temperature)
        return _log_loss(scaled_logits, targets), np.array(
            [(targets - sigmoid(scaled_logits)) @ scaled_logits]
        )

    return float(np.exp(minimize(objective, np.zeros(1))[0]))


def _train_network(inputs: np.ndarray, labels: np.ndarray, n_hidden: int) -> Network:
    mean = inputs.mean(axis=0)
    std = inputs.std(axis=0) + 1e-6

    def build_network(weights: np.ndarray) -> Network:
        return Network(
            mean,
            std,
            weights[n_hidden + 1 :].reshape(-1, n_hidden),
            weights[: n_hidden + 1],
        )

    fan_in = np.repeat(
        [n_hidden, inputs.shape[1]], [n_hidden + 1, (inputs.shape[1] + 1) * n_hidden]
    )
    initial_weights = np.random.default_rng(0).normal(0, fan_in**-0.5)
    standardised = build_network(initial_weights).standardised(inputs)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        network = build_network(weights)
        activations = np.tanh(standardised @ network.hidden)
        logits = activations @ network.output[:-1] + network.output[-1]
        errors = sigmoid(logits) - labels
        hidden_gradient = standardised.T @ (
            np.outer(errors, network.output[:-1]) * (1 - activations**2)
        )
        gradient = np.concatenate(
            [errors @ activations, [errors.sum()], hidden_gradient.ravel()]
        )
        return (
            _log_loss(logits, labels) + _WEIGHT_DECAY * weights @ weights / 2,
            gradient + _WEIGHT_DECAY * weights,
        )

    return build_network(minimize(objective, initial_weights, max_steps=100))


def _log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    return float(np.sum(np.logaddexp(0, logits) - targets * logits))


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])
