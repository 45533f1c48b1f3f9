"""Shared training utilities for the small models: labelled example sampling and an optimiser."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import sanitize_text


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``(doc_id, label)`` per id, dropping null ids and non-binary labels. Conflicts resolve to 1."""
    return (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Deterministically sample at most ``max_examples`` rows of ``(doc_id, label, text)`` by hashing the id.

    The limit makes the sampled ids safe to broadcast, so only the sampled texts are shuffled. If an id has several
    texts, the lexicographically largest is kept.
    """
    sampled_labels = (
        clean_labels(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(
        F.max(sanitize_text("text")).alias("text")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015) whose learning rate decays linearly to 0 over ``steps``."""

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int):
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one gradient update to each parameter."""
        step_size = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        step_size *= (1 - 0.95**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        for parameter, mean, mean_sq, gradient in zip(
            self.parameters, self.means, self.squares, gradients, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.05 * (gradient**2 - mean_sq)
            parameter -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)
