"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. Every chunk passes through a convolution, max pooling
and a hidden layer, and the chunk logits are averaged to produce one probability. Pooling per chunk
lets the network capture local diversity in the text, and keeps scores comparable between long and
short texts.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np

from tallyhouse.llm.arrays import RaggedArray, concat_ranges

FILTER_WIDTH = 4
CHUNK_WINDOWS = 96
CHUNK_BYTES = CHUNK_WINDOWS + FILTER_WIDTH - 1

# This byte never occurs in UTF-8, so it can safely pad texts shorter than a chunk.
_PADDING_BYTE = 0xFF
# Inference batch size, small enough for the activations to stay in the CPU cache.
_CHUNKS_PER_BLOCK = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the network size and for Adam with decoupled weight decay (AdamW)."""

    filters: int = 24
    hidden: int = 16
    steps: int = 600
    batch_texts: int = 32
    batch_chunks: int = 4
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class ByteCnn:
    """Model parameters. ``filters[k, b]`` holds the weights of byte ``b`` at window offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks = split_into_chunks(texts)
        logits = np.empty(len(chunks.values))
        for start in range(0, len(logits), _CHUNKS_PER_BLOCK):
            block = slice(start, start + _CHUNKS_PER_BLOCK)
            logits[block] = (
                self._describe(self._pool(chunks.values[block])) @ self.output
            )
        mean_logits = np.add.reduceat(logits, chunks.starts) / chunks.lengths
        return _sigmoid(mean_logits + self.output_bias)

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> ByteCnn:
        """Compute the gradient of the mean log loss for a batch of shape (texts, chunks, bytes)."""
        num_texts, chunks_per_text, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        feature_maps = sum(
            weights.take(chunks[:, offset : offset + CHUNK_WINDOWS], axis=0)
            for offset, weights in enumerate(self.filters)
        )
        max_indices = feature_maps.argmax(axis=1)
        pooled = np.take_along_axis(feature_maps, max_indices[:, None], axis=1)[:, 0]
        activations = self._describe(pooled)
        logits = (
            (activations @ self.output).reshape(num_texts, chunks_per_text).mean(axis=1)
        )

        grad_text_logits = (_sigmoid(logits + self.output_bias) - labels) / num_texts
        grad_chunk_logits = np.repeat(
            grad_text_logits / chunks_per_text, chunks_per_text
        )
        grad_hidden = np.outer(grad_chunk_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        num_filters = pooled.shape[1]
        grad_filters = np.empty(self.filters.shape)
        for offset, grad_weights in enumerate(grad_filters):
            bytes_at_max = np.take_along_axis(
                chunks, max_indices + offset, axis=1
            ).astype(np.int64)
            flat_indices = (bytes_at_max * num_filters + np.arange(num_filters)).ravel()
            grad_weights.flat = np.bincount(
                flat_indices, grad_pooled.ravel(), grad_weights.size
            )
        return ByteCnn(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_chunk_logits @ activations,
            grad_text_logits.sum(keepdims=True),
        )

    def _pool(self, chunks: np.ndarray) -> np.ndarray:
        """Apply the convolution and max-pool each filter's response over each chunk."""
        columns = np.ascontiguousarray(chunks.T, np.intp)
        pooled = np.full(
            (len(chunks), self.filters.shape[2]), -np.inf, self.filters.dtype
        )
        for window in range(CHUNK_WINDOWS):
            response = self.filters[0].take(columns[window], axis=0)
            for offset in range(1, FILTER_WIDTH):
                response += self.filters[offset].take(columns[window + offset], axis=0)
            np.maximum(pooled, response, out=pooled)
        return pooled

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def split_into_chunks(texts: RaggedArray, max_chunks: int | None = None) -> RaggedArray:
    """Split each text into evenly spaced chunks covering every window, capped at ``max_chunks``."""
    max_starts = np.maximum(texts.lengths - CHUNK_BYTES, 0)
    chunk_counts = (1 - (-max_starts // CHUNK_WINDOWS)).clip(max=max_chunks)
    text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
    starts = (
        concat_ranges(0, chunk_counts)
        * max_starts[text_indices]
        // np.maximum(chunk_counts - 1, 1)[text_indices]
    )
    padded = np.concatenate([texts.values, np.zeros(CHUNK_BYTES, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)
    chunks = windows[texts.starts[text_indices] + starts]
    chunks[np.arange(CHUNK_BYTES) >= texts.lengths[text_indices, None]] = _PADDING_BYTE
    return RaggedArray.of_lengths(chunks, chunk_counts)


def fit(
    chunks: RaggedArray, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ByteCnn:
    """Train a network on labelled texts, sampling a few random chunks per text in each mini-batch.

    Unless both classes are present, training is skipped and the model predicts the smoothed prior.
    """
    rng = np.random.default_rng(config.seed)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    model = ByteCnn(
        rng.normal(0, 0.1, (FILTER_WIDTH, 256, config.filters)).astype(np.float32),
        rng.normal(0, config.filters**-0.5, (config.filters, config.hidden)),
        np.zeros(config.hidden),
        np.zeros(config.hidden),
        np.log([prior / (1 - prior)]),
    )
    if len(np.unique(labels)) < 2:
        return model

    params = list(vars(model).values())
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, config.steps + 1):
        text_indices = rng.integers(len(labels), size=(config.batch_texts, 1))
        chunk_indices = rng.integers(
            chunks.lengths[text_indices], size=(len(text_indices), config.batch_chunks)
        )
        grads = model.gradient(
            chunks.values[chunks.starts[text_indices] + chunk_indices],
            labels[text_indices[:, 0]],
        )
        learning_rate = config.learning_rate * min(2 * (1 - step / config.steps), 1)
        for param, (exp_avg, exp_avg_sq), grad in zip(
            params, moments, astuple(grads), strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
            param -= learning_rate * (update + config.weight_decay * param)
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
