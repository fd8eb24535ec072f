"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D convolution and
global max pooling. A hidden layer maps the pooled features to the chunk's logit, and the text's logit is the
mean over its chunks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfrank.llm.words import offsets, concat_ranges

CHUNK_BYTES = 128  # bytes
KERNEL_WIDTH = 6  # receptive field of a filter, in bytes
CHUNK_STRIDE = (
    CHUNK_BYTES - KERNEL_WIDTH + 1
)  # ensures every window of KERNEL_WIDTH bytes fits within a chunk
PADDING_ID = 256  # pads texts that are shorter than a chunk
EMBEDDING, FILTERS, HIDDEN = 6, 32, 16
CHUNK_BATCH_SIZE = 32

BATCH_TEXTS, BATCH_CHUNKS = (
    64,
    4,
)  # texts per training step, and chunks sampled per text
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.1


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks covering the texts and the count per text. The last chunk is aligned to the text's end."""
    encoded = texts.cast(pa.binary()).to_pylist()
    sizes = np.array([len(text) for text in encoded], np.int64)
    last_start = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = -(-last_start // CHUNK_STRIDE) + 1
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE,
        np.repeat(last_start, counts),
    )
    data = np.frombuffer(b"".join([*encoded, bytes(CHUNK_BYTES)]), np.uint8)
    chunks = sliding_window_view(data, CHUNK_BYTES)[
        starts + np.repeat(offsets(sizes)[:-1], counts)
    ].astype(np.int16)
    short_texts = np.flatnonzero(sizes < CHUNK_BYTES)
    padded_rows = offsets(counts)[short_texts]
    chunks[padded_rows] = np.where(
        np.arange(CHUNK_BYTES) < sizes[short_texts, None],
        chunks[padded_rows],
        PADDING_ID,
    )
    return chunks, counts


@dataclass
class Network:
    """Model parameters. Gradients are stored in the same structure."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, log_odds: float) -> "Network":
        """Initialize a random network with zero output weights, so it predicts ``log_odds`` for every text."""

        def init_weights(n_in: int, n_out: int) -> np.ndarray:
            return rng.normal(0, n_in**-0.5, (n_in, n_out))

        embedding = rng.normal(0, 0.5, (PADDING_ID + 1, EMBEDDING))
        convolution = init_weights(KERNEL_WIDTH * EMBEDDING, FILTERS), np.full(
            FILTERS, -1.0
        )  # bias roughly centers the maxima
        head = (
            init_weights(FILTERS, HIDDEN),
            np.zeros(HIDDEN),
            np.zeros(HIDDEN),
            np.array([log_odds]),
        )
        return cls(
            *(array.astype(np.float32) for array in (embedding, *convolution, *head))
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, counts = split_into_chunks(texts)
        batches = (
            chunks[start : start + CHUNK_BATCH_SIZE]
            for start in range(0, len(chunks), CHUNK_BATCH_SIZE)
        )
        maxima = np.concatenate(
            [self._convolve(batch)[1].max(axis=0) for batch in batches]
        )
        logits = self._head(maxima)[2].astype(np.float64)
        return _sigmoid(np.add.reduceat(logits, offsets(counts)[:-1]) / counts)

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the mean cross-entropy gradient. Each label must have the same number of consecutive chunks."""
        patches, feature_maps = self._convolve(chunks)
        max_positions = feature_maps.argmax(axis=0)
        pooled, activations, logits = self._head(
            np.take_along_axis(feature_maps, max_positions[None], 0)[0]
        )
        errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        d_logits = np.repeat(errors, len(chunks) // len(labels)).astype(
            logits.dtype
        ) / len(chunks)
        d_hidden = d_logits[:, None] * self.output * (activations > 0)
        d_pooled = d_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to the patch with each filter's maximum response.
        chunk_indices = np.arange(len(chunks))[:, None]
        d_filters = np.einsum(
            "cfk,cf->kf", patches[max_positions, chunk_indices], d_pooled
        )
        byte_ids = chunks[
            chunk_indices[..., None], max_positions[..., None] + np.arange(KERNEL_WIDTH)
        ].ravel()
        d_patches = (d_pooled[..., None] * self.filters.T).reshape(-1, EMBEDDING)
        d_embedding = np.stack(
            [np.bincount(byte_ids, column, PADDING_ID + 1) for column in d_patches.T],
            axis=1,
        )
        d_head = (
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ activations,
            d_logits.sum(keepdims=True),
        )
        return Network(d_embedding, d_filters, d_pooled.sum(axis=0), *d_head)

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and the feature maps, both indexed by position and then by chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        patches = (
            sliding_window_view(embedded, KERNEL_WIDTH * EMBEDDING, axis=1)[
                :, ::EMBEDDING
            ]
            .swapaxes(0, 1)
            .copy()
        )
        feature_maps = patches.reshape(-1, KERNEL_WIDTH * EMBEDDING) @ self.filters
        return patches, feature_maps.reshape(CHUNK_STRIDE, len(chunks), FILTERS)

    def _head(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pooled = maxima + self.filter_bias
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return pooled, activations, activations @ self.output + self.output_bias


def train(
    chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Network:
    """Train with AdamW. If either class is missing, the model predicts the smoothed positive rate for every text."""
    rng = np.random.default_rng(seed)
    n_positive = int(labels.sum())
    network = Network.untrained(
        rng, np.log((n_positive + 1) / (len(labels) - n_positive + 1))
    )
    if n_positive in (0, len(labels)):
        return network
    chunk_offsets = offsets(counts)
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights))
        for weights in vars(network).values()
    ]
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(labels), size=BATCH_TEXTS)
        chunk_indices = chunk_offsets[text_indices, None] + rng.integers(
            counts[text_indices, None], size=(BATCH_TEXTS, BATCH_CHUNKS)
        )
        gradients = network.gradient(
            chunks[chunk_indices.ravel()], labels[text_indices]
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for weights, grad, (exp_avg, exp_avg_sq) in zip(
            vars(network).values(), vars(gradients).values(), moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (
                update + WEIGHT_DECAY * weights * (weights.ndim > 1)
            )
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
