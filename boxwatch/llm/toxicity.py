"""Ordinal toxicity classification using cumulative-link regression on sparse word features.

A single weight vector gives each text a latent score, and ordered thresholds map scores to grades:
P(grade > k) = sigmoid(score - threshold[k]). Features are square roots of relative term frequencies,
so scores are independent of text length. An L1 penalty keeps the weights sparse.

Training uses an active-set method. The full feature matrix stays in Spark, which finds the inactive
words with the largest gradients. Only those columns are collected to the driver and fitted, and the
new residuals select the next words. This repeats until no inactive word's gradient exceeds the penalty.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    expr,
    inline,
    sqrt,
    struct,
)

from boxwatch.llm.batches import (
    Columns,
    flatten_list_column,
    lists,
    matrix_to_list_array,
    with_text_results,
)
from boxwatch.llm.optimizing import minimize, sigmoid
from boxwatch.llm.rows import sample_labelled_docs
from boxwatch.llm.words import (
    NO_PUNCTUATION,
    KeyIndex,
    Words,
    owners,
    sums,
    segmented_value_counts,
)
from boxwatch.sources.scratch import Workspace

_RESULTS = (
    "severity double, toxic_probability double, grade_probabilities array<double>"
)

_WORDS_PER_PASS = 600
_MIN_EXAMPLES_PER_WORD = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the training `grades` in ascending order, the `thresholds` between them, and word weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    words: KeyIndex
    weights: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `severity` (the expected grade), `grade_probabilities` and `toxic_probability` (P(grade > 0)).

        Null or empty texts are scored as having no weighted words. All rows, including duplicates, are
        preserved. Existing columns with the same names as the output columns are replaced.
        """
        return with_text_results(docs, text_col, _RESULTS, self._results)

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows whose `toxic_probability` is below `threshold`, with their columns unchanged."""
        rows = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
        return (
            self.score(rows)
            .filter(col("toxic_probability") < threshold)
            .select("row.*")
        )

    def _results(self, texts: list[bytes]) -> Columns:
        words = Words(texts, NO_PUNCTUATION)
        word_ids = self.words.of(words.hashes().view(np.int64))
        in_vocab_idx = np.flatnonzero(word_ids >= 0)
        feature_ids, counts, offsets = segmented_value_counts(
            word_ids[in_vocab_idx], np.searchsorted(in_vocab_idx, words.bounds)
        )
        scores = sums(self.weights[feature_ids] * np.sqrt(counts), offsets) / np.sqrt(
            np.maximum(words.counts, 1)
        )
        probs = -np.diff(_exceedance_probabilities(scores, self.thresholds))
        return (
            probs @ self.grades,
            probs @ (self.grades > 0),
            matrix_to_list_array(probs),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    max_examples: int = 10_000,
    sparsity: float = 0.2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on the full text of up to `max_examples` labelled documents, where grade 0 is non-toxic.

    The grades are inferred from `labels`. Each is sampled about equally and then reweighted to its true
    frequency. Higher `sparsity` gives fewer nonzero weights. Null labels are ignored, and conflicting
    labels resolve to the highest. With a single grade the model always predicts it; with no labels it predicts 0.
    """
    sample = sample_labelled_docs(
        docs, labels, grade_col, max_examples, id_col, text_col, balanced=True
    )
    term_freqs = with_text_results(
        sample, "text", "words array<long>, shares array<float>", _term_frequencies
    )
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        examples = workspace.step(term_freqs.drop("text"))
        label_table = (
            examples.select("doc_id", "label", "n_labelled").toArrow().sort_by("doc_id")
        )
        grades, levels = np.unique(label_table["label"].to_numpy(), return_inverse=True)
        if len(grades) < 2:
            constant_grade = grades if len(grades) else np.zeros(1)
            return ToxicityModel(
                constant_grade,
                np.empty(0),
                KeyIndex(np.empty(0, np.int64)),
                np.empty(0),
            )
        sample_weights = (
            label_table["n_labelled"].to_numpy() / np.bincount(levels)[levels]
        )
        features = _Features(examples, label_table["doc_id"])
        thresholds, weights = _fit(
            features, _Grades(levels, sample_weights / sample_weights.mean()), sparsity
        )
    return ToxicityModel(
        grades,
        thresholds,
        KeyIndex(features.words[weights != 0]),
        weights[weights != 0],
    )


class _Features:
    """A sparse feature matrix with one row per sorted document ID and one column per active word in `words`.

    Each column's penalty is proportional to its entry in `lengths`: its L2 norm, with a floor to penalise rare words.
    """

    def __init__(self, examples: DataFrame, doc_ids: pa.ChunkedArray):
        self._examples = examples.select(
            "doc_id", arrays_zip("words", "shares").alias("entries")
        )
        self._doc_ids = doc_ids
        self.words = self._dropped = self._rows = self._columns = np.empty(0, np.int64)
        self.lengths = self._values = np.empty(0)

    def fetch(self, residuals: np.ndarray, least_pull: float) -> int:
        """Add the inactive columns with the largest normalised gradients above `least_pull`, and return their count."""
        spark = self._examples.sparkSession
        doc_residuals = spark.createDataFrame(
            pa.table({"doc_id": self._doc_ids, "error": residuals})
        )
        active_words = spark.createDataFrame(pa.table({"word": self.words}))
        norm = sqrt(F.sum("share") + 0.1)
        # Partial sums are merged in arbitrary order, so round to keep the model deterministic.
        abs_gradient = F.round(F.abs(F.sum(sqrt("share") * col("error"))) / norm, 6)
        new_words = (
            self._examples.join(broadcast(doc_residuals), "doc_id")
            .select("error", inline("entries").alias("word", "share"))
            .groupBy("word")
            .agg(
                count("*").alias("n"),
                F.round(norm, 6).alias("length"),
                abs_gradient.alias("pull"),
            )
            .filter((col("n") >= _MIN_EXAMPLES_PER_WORD) & (col("pull") > least_pull))
            .join(broadcast(active_words), "word", "left_anti")
            .orderBy(desc("pull"), "word")
            .limit(_WORDS_PER_PASS)
            .toArrow()
        )
        if len(new_words):
            self._add(new_words)
        return len(new_words)

    def drop_unused(self, weights: np.ndarray) -> np.ndarray:
        """Drop zero-weight columns and return the weights of the remaining ones.

        A dropped word can be fetched again but is never dropped twice, which prevents cycling.
        """
        keep_mask = (weights != 0) | np.isin(self.words, self._dropped)
        self._dropped = np.append(self._dropped, self.words[~keep_mask])
        self.words, self.lengths, entry_mask = (
            self.words[keep_mask],
            self.lengths[keep_mask],
            keep_mask[self._columns],
        )
        self._rows, self._values = self._rows[entry_mask], self._values[entry_mask]
        self._columns = (np.cumsum(keep_mask) - 1)[self._columns[entry_mask]]
        return weights[keep_mask]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * weights[self._columns], len(self._doc_ids)
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, self._values * residuals[self._rows], len(self.words)
        )

    def _add(self, new_words: pa.Table) -> None:
        new_entries = expr(
            f"filter(entries, entry -> entry.words IN ({', '.join(map(str, new_words['word'].to_pylist()))}))"
        )
        filtered = self._examples.withColumn("entries", new_entries).select(
            "doc_id", "entries.words", "entries.shares"
        )
        table = filtered.toArrow().sort_by("doc_id")
        (words, offsets), (term_freqs, _) = flatten_list_column(
            table["words"]
        ), flatten_list_column(table["shares"])
        self.words, self.lengths = np.append(self.words, new_words["word"]), np.append(
            self.lengths, new_words["length"]
        )
        self._rows = np.append(self._rows, owners(np.diff(offsets)))
        self._columns = np.append(self._columns, KeyIndex(self.words).of(words))
        self._values = np.append(self._values, np.sqrt(term_freqs, dtype=float))


@dataclass(frozen=True)
class _Grades:
    """Training targets: each example's zero-based grade index (`levels`) and sample weight (`importance`)."""

    levels: np.ndarray
    importance: np.ndarray

    def loss(
        self, scores: np.ndarray, thresholds: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood and its gradients with respect to the scores and thresholds."""
        exceedance = _exceedance_probabilities(scores, thresholds)
        row_idx = np.arange(len(self.levels))
        lower = exceedance[row_idx, self.levels]
        upper = exceedance[row_idx, self.levels + 1]
        likelihood = np.maximum(lower - upper, 1e-300)
        grad_lower, grad_upper = (
            np.bincount(self.levels, self.importance * p * (1 - p) / likelihood)
            for p in (lower, upper)
        )
        return (
            -self.importance @ np.log(likelihood),
            self.importance * (lower + upper - 1),
            grad_lower[1:] - grad_upper[:-1],
        )


def _fit(
    features: _Features, grades: _Grades, sparsity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the thresholds and weights that minimise the penalised loss, growing the active set as needed."""
    cdf = np.cumsum(np.bincount(grades.levels, grades.importance))[:-1] / len(
        grades.levels
    )
    thresholds = np.log(cdf / (1 - cdf))
    weights = np.empty(0)
    residuals = grades.loss(features.times(weights), thresholds)[1]
    penalty = sparsity * float(residuals.std())
    while n_new := features.fetch(residuals, least_pull=penalty):
        thresholds, weights = _refit(
            features, grades, thresholds, np.pad(weights, (0, n_new)), penalty
        )
        weights = features.drop_unused(weights)
        residuals = grades.loss(features.times(weights), thresholds)[1]
    return thresholds, weights


def _refit(
    features: _Features,
    grades: _Grades,
    thresholds: np.ndarray,
    weights: np.ndarray,
    l1: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Refit on the active set. Thresholds are parameterised as the first value and log gaps to keep them ordered."""
    n_thresholds = len(thresholds)
    norms = features.lengths

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.cumsum([params[0], *np.exp(params[1:n_thresholds])]),
            params[n_thresholds:] / norms,
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        cutpoints, word_weights = unpack_params(params)
        loss, grad_scores, grad_thresholds = grades.loss(
            features.times(word_weights), cutpoints
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.diff(cutpoints)
        )
        return loss, np.concatenate(
            [grad_gaps, features.transposed_times(grad_scores) / norms]
        )

    initial_params = np.concatenate(
        [thresholds[:1], np.log(np.diff(thresholds)), weights * norms]
    )
    return unpack_params(
        minimize(
            objective,
            initial_params,
            l1=np.repeat([0, l1], [n_thresholds, len(weights)]),
        )
    )


def _exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of exceeding each threshold, padded with a first column of ones and a last of zeros."""
    return sigmoid(scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]]))


def _term_frequencies(texts: list[bytes]) -> Columns:
    words = Words(texts, NO_PUNCTUATION)
    hashes, counts, offsets = segmented_value_counts(
        words.hashes().view(np.int64), words.bounds
    )
    term_freqs = counts / np.repeat(words.counts, np.diff(offsets))
    return lists(hashes, offsets), lists(term_freqs.astype(np.float32), offsets)
