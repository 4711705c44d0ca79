"""Calibrated logistic regression on one feature view: a struct column of ``numbers`` and hashed ``tokens``."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pedalgrid.llm.words import counts_to_offsets, reduce_lists

_NEWTON_STEPS = 50
_MAX_DEVIATIONS = 8


@dataclass(frozen=True)
class Classifier:
    """Binary classifier. ``tokens`` holds the informative tokens and ``evidence`` their log-likelihood ratios."""

    tokens: np.ndarray
    evidence: np.ndarray
    centre: np.ndarray | float = 0.0
    scale: np.ndarray | float = 1.0
    weights: np.ndarray | float = 0.0
    bias: float = 0.0

    def measures(self, view: pa.Array) -> np.ndarray:
        """Build the feature matrix: numeric features, then log1p of the sum and max of token evidence per class."""
        numbers = pc.struct_field(view, "numbers")
        tokens = pc.struct_field(view, "tokens")
        vocab_indices = pc.index_in(
            pc.list_flatten(tokens), pa.array(self.tokens, pa.int32())
        )
        matched_positions = np.flatnonzero(
            vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        evidence = self.evidence[vocab_indices.drop_null().to_numpy()]
        offsets = np.searchsorted(
            matched_positions,
            counts_to_offsets(pc.list_value_length(tokens).to_numpy()),
        )
        class_evidence = np.maximum(evidence, 0), np.maximum(-evidence, 0)
        token_features = [
            np.log1p(reduce_lists(op, values, offsets))
            for values in class_evidence
            for op in (np.add, np.maximum)
        ]
        return np.column_stack(
            [
                pc.list_flatten(numbers).to_numpy().reshape(len(view), -1),
                *token_features,
            ]
        )

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.centre) / self.scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )

    def logits(self, view: pa.Array) -> np.ndarray:
        if not len(view):
            return np.zeros(0)
        return (self.standardised(self.measures(view)) * self.weights).sum(
            axis=1
        ) + self.bias


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def prior_logit(examples: pa.Table) -> float:
    """Return the smoothed log odds of ``label``."""
    positives = examples["label"].to_numpy().sum()
    return float(np.log((positives + 1) / (len(examples) - positives + 1)))


def log_loss(classifier: Classifier, examples: pa.Table, view: str) -> float:
    return _total_loss(
        classifier.logits(examples[view]), examples["label"].to_numpy()
    ) / max(len(examples), 1)


def fit_classifier(training: pa.Table, validation: pa.Table, view: str) -> Classifier:
    """Fit L2-regularised logistic regression of ``label`` on a view, then calibrate on ``validation`` (Platt, 1999)."""
    if not len(training):
        return Classifier(
            np.zeros(0, np.int32), np.zeros(0), bias=prior_logit(validation)
        )
    labels = training["label"].to_numpy()
    classifier = Classifier(
        *_select_informative_tokens(pc.struct_field(training[view], "tokens"), labels)
    )
    features = classifier.measures(training[view])
    classifier = replace(
        classifier, centre=features.mean(axis=0), scale=features.std(axis=0) + 0.01
    )
    initial_weights = np.append(np.zeros(features.shape[1]), prior_logit(training))
    *weights, bias = _fit_logistic_regression(
        classifier.standardised(features), labels, initial_weights
    )
    classifier = replace(classifier, weights=np.array(weights), bias=bias)
    logits = classifier.logits(validation[view])
    slope, intercept = _fit_logistic_regression(
        logits[:, None], validation["label"].to_numpy(), np.array([1.0, 0.0])
    )
    return replace(
        classifier, weights=slope * classifier.weights, bias=slope * bias + intercept
    )


def _select_informative_tokens(
    tokens: pa.ChunkedArray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select tokens by a G-test, corrected for multiple comparisons, and return them with their log-likelihood ratios."""
    flat_tokens = pc.list_flatten(tokens).to_numpy()
    vocab, total_counts = np.unique(flat_tokens, return_counts=True)
    positive_tokens = np.sort(
        flat_tokens[np.repeat(labels > 0, pc.list_value_length(tokens).to_numpy())]
    )
    positive_counts = np.searchsorted(
        positive_tokens, vocab, "right"
    ) - np.searchsorted(positive_tokens, vocab)
    class_sizes = np.array([[(labels > 0).sum()], [(labels <= 0).sum()]])
    doc_freqs = np.minimum(
        np.stack([positive_counts, total_counts - positive_counts]), class_sizes
    )
    observed = np.stack([doc_freqs, class_sizes - doc_freqs]) + 1e-9
    expected = observed.sum(axis=0) * observed.sum(axis=1, keepdims=True) / len(labels)
    is_significant = (observed * np.log(observed / expected)).sum(
        axis=(0, 1)
    ) >= np.log(20 * len(vocab) + 1)
    rates = (doc_freqs[:, is_significant] + 0.5) / (class_sizes + 1)
    return vocab[is_significant], np.log(rates[0] / rates[1])


def _total_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float((np.logaddexp(0, logits) - labels * logits).sum())


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit ``[*weights, bias]`` by Newton's method with step halving and an L2 penalty centred on ``initial_weights``."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    weights = initial_weights

    def penalised_loss(candidate: np.ndarray) -> float:
        return (
            _total_loss(design_matrix @ candidate, labels)
            + ((candidate - initial_weights) ** 2).sum() / 2
        )

    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ weights)
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix + np.eye(
            len(initial_weights)
        )
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) + initial_weights - weights
        )
        while penalised_loss(weights + step) > penalised_loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights
