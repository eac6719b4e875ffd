"""Gated-attention multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each passage is encoded as ``h = tanh(x W + b)`` and weighted by the per-document softmax of
``dot(w, tanh(h V) * sigmoid(h U))``. A logistic output unit scores the weighted sum. Labels are document-level
only; passage importance is learned through the attention weights.
"""

import math
from dataclasses import dataclass

import numpy as np

from playcast.llm.passage_features import Bags

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Training:
    """Layer sizes and optimizer settings: ``steps`` Adam updates of ``batch`` documents with decoupled weight ``decay``."""

    hidden: int = 32
    gates: int = 16
    steps: int = 1000
    batch: int = 96
    learning_rate: float = 0.01
    decay: float = 0.3
    seed: int = 0


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A forward pass over a batch of documents, exposing per-passage ``attention`` and per-document ``score``."""

    def __init__(self, weights: Weights, bags: Bags):
        self.weights, self.bags = weights, bags
        self.encoded = np.tanh(
            bags.features @ weights["encoder"] + weights["encoder_bias"]
        )
        self.content, self.gate = np.tanh(self.encoded @ weights["content"]), _sigmoid(
            self.encoded @ weights["gate"]
        )
        logits = (self.content * self.gate) @ weights["relevance"]
        exp_logits = np.exp(
            logits - self._per_passage(np.maximum.reduceat(logits, bags.starts))
        )
        self.attention = exp_logits / self._per_passage(
            np.add.reduceat(exp_logits, bags.starts)
        )
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, bags.starts
        )
        self.score = _sigmoid(self.pooled @ weights["output"] + weights["output_bias"])

    def _per_passage(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, self.bags.sizes, axis=0)

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean document log loss with respect to each weight."""
        weights, encoded = self.weights, self.encoded
        error = (self.score - labels) / len(labels)
        passage_error = self._per_passage(error) * self.attention
        d_logits = passage_error * (
            (encoded - self._per_passage(self.pooled)) @ weights["output"]
        )
        d_tanh = np.outer(d_logits, weights["relevance"]) * self.gate
        d_content = d_tanh * (1 - self.content**2)
        d_gate = d_tanh * self.content * (1 - self.gate)
        d_hidden = (
            np.outer(passage_error, weights["output"])
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_hidden *= 1 - encoded**2
        return {
            "encoder": self.bags.features.T @ d_hidden,
            "encoder_bias": d_hidden.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "relevance": d_logits @ (self.content * self.gate),
            "output": error @ self.pooled,
            "output_bias": error.sum(keepdims=True),
        }


def initialize_weights(num_features: int, prior: float, config: Training) -> Weights:
    """Return random initial weights for which every document's score equals ``prior``."""
    rng = np.random.default_rng(config.seed)

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    return {
        "encoder": sample_normal(num_features, config.hidden),
        "encoder_bias": np.zeros(config.hidden, np.float32),
        "content": sample_normal(config.hidden, config.gates),
        "gate": sample_normal(config.hidden, config.gates),
        "relevance": sample_normal(config.gates),
        "output": np.zeros(config.hidden, np.float32),
        "output_bias": np.array([math.log(prior / (1 - prior))], np.float32),
    }


def fit(bags: Bags, labels: np.ndarray, config: Training) -> Weights:
    """Train on binary labels. If either class is missing, the model always predicts the smoothed positive rate."""
    weights = initialize_weights(
        bags.features.shape[1], (labels.sum() + 1) / (len(labels) + 2), config
    )
    if len(np.unique(labels)) < 2:
        return weights
    rng = np.random.default_rng(config.seed)
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(len(labels), size=config.batch)
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for name, gradient in (
            ForwardPass(weights, bags.take(batch_indices))
            .gradients(labels[batch_indices])
            .items()
        ):
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (
                update + (0 if name.endswith("bias") else config.decay) * weights[name]
            )
    return weights
