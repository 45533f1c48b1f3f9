"""A byte-level quality classifier: a small convolutional network implemented in NumPy.

Each text is split into overlapping chunks that cover all of it. Learned filters are convolved over each chunk's byte
embeddings and max-pooled, and a hidden layer encodes the chunk. The hidden activations are mean- and max-pooled over
all chunks and combined into one probability.

A null text is treated as empty, which gives one chunk of padding. Each score depends only on the row's full text, so
duplicate rows and null ids are preserved, identical texts get identical scores, and an empty table stays empty. Without
labelled examples every score is 0.5. Other columns pass through unless they are named ``score``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillroll.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    to_utf8_buffers,
    with_fields,
)
from tillroll.llm.training import Adam, sample_labelled_docs, sigmoid

CHUNK_BYTES, CHUNK_STRIDE = 128, 120
EMBEDDING_SIZE = 8
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_SIZE = 16
PADDING = 256

_CHUNK_BATCH_SIZE = 32
_SCORE_SCHEMA = pa.schema({"score": pa.float64()})


class Chunks(NamedTuple):
    """Chunks of a batch of texts as rows of byte values. Text ``i`` spans rows ``offsets[i]:offsets[i + 1]``."""

    values: np.ndarray
    offsets: np.ndarray


def chunk_texts(texts: pa.Array) -> Chunks:
    """Split each text into evenly spaced, overlapping chunks that cover every byte."""
    data, offsets = to_utf8_buffers(texts)
    max_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0).astype(np.int64)
    counts = 1 - (-max_starts // CHUNK_STRIDE)
    row_idx, chunk_idx = expand_ranges(np.zeros_like(counts), counts)
    starts = offsets[row_idx] + chunk_idx * max_starts[row_idx] // np.maximum(
        counts[row_idx] - 1, 1
    )
    values = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts
    ].astype(np.int16)
    values[np.arange(CHUNK_BYTES) >= (offsets[row_idx + 1] - starts)[:, None]] = PADDING
    return Chunks(values, lengths_to_offsets(counts))


class QualityNetwork(NamedTuple):
    """The weights of the network, or their gradients."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        chunks = chunk_texts(texts)
        _, pooled = self._pool(chunks.values)
        return sigmoid(self._combine(pooled, chunks.offsets)[-1].astype(np.float64))

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> "QualityNetwork":
        """Compute the gradients of the mean cross-entropy loss. They flow only through each filter's argmax window."""
        max_indices, pooled = self._pool(chunks.values)
        activations, doc_features, logits = self._combine(pooled, chunks.offsets)
        counts = np.diff(chunks.offsets)
        row_idx = np.repeat(np.arange(len(counts)), counts)

        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_mean, d_max = np.split(np.outer(d_logits, self.output), 2, axis=1)
        is_max = activations == doc_features[row_idx, HIDDEN_SIZE:]
        n_ties = np.add.reduceat(is_max, chunks.offsets[:-1], dtype=np.int64)
        d_hidden = (
            (d_mean / counts[:, None])[row_idx] + (d_max / n_ties)[row_idx] * is_max
        ) * (activations > 0)
        d_pooled = (d_hidden @ self.hidden.T).astype(self.filters.dtype)

        byte_ids = sliding_window_view(chunks.values, FILTER_BYTES, axis=1)[
            np.arange(len(row_idx))[:, None], max_indices
        ]
        windows = self.embeddings.take(byte_ids, axis=0).reshape(
            len(row_idx), FILTERS, -1
        )
        filter_taps = np.arange(FILTERS * FILTER_BYTES).reshape(FILTERS, FILTER_BYTES)
        flat_indices = (
            byte_ids.astype(np.int64) * filter_taps.size + filter_taps
        ).ravel()
        d_taps = np.bincount(
            flat_indices,
            np.repeat(d_pooled, FILTER_BYTES),
            (PADDING + 1) * filter_taps.size,
        )
        return QualityNetwork(
            embeddings=d_taps.reshape(PADDING + 1, -1)
            @ self.filters.reshape(-1, EMBEDDING_SIZE),
            filters=np.einsum("cf,cfw->fw", d_pooled, windows),
            filter_bias=d_pooled.sum(axis=0),
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_logits @ doc_features,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _pool(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's argmax and maximum activation per chunk, using small batches to fit the CPU cache."""
        max_indices, pooled = [], []
        for start in range(0, len(values), _CHUNK_BATCH_SIZE):
            batch = values[start : start + _CHUNK_BATCH_SIZE]
            embedded = self.embeddings.take(batch, axis=0).reshape(len(batch), -1)
            windows = sliding_window_view(embedded, self.filters.shape[1], axis=1)[
                :, ::EMBEDDING_SIZE
            ].copy()
            feature_maps = self.filters @ windows.transpose(0, 2, 1)
            max_indices.append(feature_maps.argmax(axis=2))
            pooled.append(
                np.take_along_axis(feature_maps, max_indices[-1][..., None], axis=2)[
                    ..., 0
                ]
            )
        return np.concatenate(max_indices), np.concatenate(pooled) + self.filter_bias

    def _combine(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden activations per chunk, their mean and maximum per text, and each text's logit."""
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        means = np.add.reduceat(activations, offsets[:-1]) / np.diff(offsets)[:, None]
        doc_features = np.hstack(
            [means, np.maximum.reduceat(activations, offsets[:-1])]
        )
        return activations, doc_features, doc_features @ self.output + self.output_bias


def init_network(rng: np.random.Generator) -> QualityNetwork:
    """Initialize random weights with centred pooled activations, and a zero output layer that always predicts 0.5."""

    def init_weights(shape: tuple[int, int], fan_in: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

    filter_size = FILTER_BYTES * EMBEDDING_SIZE
    return QualityNetwork(
        embeddings=init_weights((PADDING + 1, EMBEDDING_SIZE), 1),
        filters=init_weights((FILTERS, filter_size), filter_size),
        filter_bias=np.full(FILTERS, -2, np.float32),
        hidden=init_weights((FILTERS, HIDDEN_SIZE), FILTERS),
        hidden_bias=np.full(HIDDEN_SIZE, 0.1, np.float32),
        output=np.zeros(2 * HIDDEN_SIZE, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    steps: int = 500,
    batch_size: int = 32,
    seed: int = 0,
) -> QualityNetwork:
    """Train on ``labels`` (``doc_id``, and ``label`` 1 for good) by mini-batch gradient descent.

    Samples at most ``max_examples`` documents and, as in scoring, does not truncate them. Their texts are collected to
    the driver and chunked one batch at a time.
    """
    examples = (
        sample_labelled_docs(docs, labels, max_examples).toArrow().sort_by("doc_id")
    )
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    if not len(examples):
        return network

    texts = examples["text"].combine_chunks()
    targets = examples["label"].to_numpy()
    optimizer = Adam(list(network), rate=0.02, steps=steps)
    for batch_indices in rng.integers(len(examples), size=(steps, batch_size)):
        chunks = chunk_texts(texts.take(batch_indices).cast(pa.string()))
        optimizer.step(list(network.gradients(chunks, targets[batch_indices])))
    return network


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """Add a ``score`` column between 0 and 1, replacing any existing column of that name. Requires no shuffle."""
    return with_fields(docs, lambda texts: [network.score(texts)], _SCORE_SCHEMA)
