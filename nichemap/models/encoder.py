"""Inference-only implementation of the `transformer` network, without its classification head.

Since no gradients are needed, the biases, residual connections and linear parts of the layer norms are fused into the
adjacent weight matrices. Sequences are batched by length, so attention needs neither padding nor a loop.
All computation is in double precision.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

# Maximum tokens per batch, unless a single sequence is longer. This keeps the activations in the CPU cache.
_BLOCK_TOKENS = 600

# Attention scores up to this magnitude can be exponentiated without overflow or underflow.
_MAX_SAFE_SCORE = 500


class Encoder:
    """An encoder with fused weights. Activations have one column per token, and a row of ones applies the biases."""

    def __init__(self, tensors: Mapping[str, np.ndarray], heads: int, epsilon: float):
        tensors = {name: tensor.astype(np.float64) for name, tensor in tensors.items()}
        width = len(tensors["norm0.bias"])
        centring_matrix = np.eye(width) - 1 / width

        def build_norm_affine(norm: str) -> np.ndarray:
            return np.column_stack(
                [np.diag(tensors[f"{norm}.weight"]), tensors[f"{norm}.bias"]]
            )

        def fuse_norm_linear(norm: str, layer: str) -> np.ndarray:
            fused = tensors[f"{layer}.weight"].T @ build_norm_affine(norm)
            fused[:, width] += tensors[f"{layer}.bias"]
            return fused

        def fuse_centred_residual(norm: str, layer: str) -> np.ndarray:
            fused = np.hstack([build_norm_affine(norm), tensors[f"{layer}.weight"].T])
            fused[:, width] += tensors[f"{layer}.bias"]
            return centring_matrix @ fused

        queries = fuse_norm_linear("norm0", "query") / math.sqrt(width // heads)
        keys = fuse_norm_linear("norm0", "key")
        # Append a constant 1 to each head's values. Its weighted sum is the softmax denominator.
        ones = np.tile(np.eye(width + 1)[width], (heads, 1, 1))
        values = np.hstack(
            [fuse_norm_linear("norm0", "value").reshape(heads, -1, width + 1), ones]
        )
        # A standardised vector with its appended 1 has a squared norm of at most width + 1, which bounds all scores.
        bilinear_forms = keys.reshape(heads, -1, width + 1).mT @ queries.reshape(
            heads, -1, width + 1
        )
        self._may_overflow = (
            np.linalg.norm(bilinear_forms, axis=(1, 2)).max() * (width + 1)
            > _MAX_SAFE_SCORE
        )
        self._width = width
        self._heads = heads
        self._epsilon = epsilon
        self._tokens, self._places = (
            _centre_rows(tensors[f"{name}.weight"]) for name in ("token", "position")
        )
        self._queries = queries
        self._keys = np.ascontiguousarray(keys.T)
        self._values = np.vstack(values)
        self._mix = fuse_centred_residual("norm0", "mix")
        self._up = fuse_norm_linear("norm1", "up")
        self._down = fuse_centred_residual("norm1", "down")
        self._gain = tensors["norm2.weight"]
        self._shift = tensors["norm2.bias"]

    def vectors(self, sequences: pa.ListArray) -> np.ndarray:
        """Return the mean-pooled embedding of each token id sequence. Sequences must be non-empty."""
        ids = sequences.flatten().to_numpy()
        lengths = sequences.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        pooled = np.empty((len(lengths), self._width))
        for indices in _batch_by_length(lengths):
            pooled[indices] = self._standard_means(
                ids[offsets[indices, None] + np.arange(lengths[indices[0]])]
            )
        return pooled * self._gain + self._shift

    def _standard_means(self, ids: np.ndarray) -> np.ndarray:
        """Return the mean-pooled embedding of each row of ids, before the final layer norm's scale and shift."""
        width, (batch_size, seq_len) = self._width, ids.shape
        buffer = np.empty((width + 1 + max(width, len(self._up)), ids.size))
        standardised = buffer[:width]
        with_ones = buffer[: width + 1]
        sublayer_output = buffer[width + 1 :]
        buffer[width] = 1

        embeddings = self._tokens.take(ids, axis=0)
        embeddings += self._places[:seq_len]
        self._standardise(
            np.ascontiguousarray(embeddings.reshape(-1, width).T), standardised
        )
        self._attend(with_ones, seq_len, sublayer_output[:width])
        self._standardise(self._mix @ buffer[: self._mix.shape[1]], standardised)
        np.maximum(self._up @ with_ones, 0, out=sublayer_output[: len(self._up)])
        centred = self._down @ buffer[: self._down.shape[1]]
        pooling_weights = (self._scales(centred) / seq_len).reshape(
            batch_size, seq_len, 1
        )
        return (
            centred.reshape(width, batch_size, seq_len).swapaxes(0, 1) @ pooling_weights
        )[..., 0]

    def _standardise(self, centred: np.ndarray, out: np.ndarray) -> None:
        np.multiply(centred, self._scales(centred), out=out)

    def _scales(self, centred: np.ndarray) -> np.ndarray:
        return 1 / np.sqrt(
            np.einsum("ij,ij->j", centred, centred) / self._width + self._epsilon
        )

    def _attend(self, inputs: np.ndarray, seq_len: int, out: np.ndarray) -> None:
        batch_size = inputs.shape[1] // seq_len

        def split_heads(matrix: np.ndarray) -> np.ndarray:
            return matrix.reshape(self._heads, -1, batch_size, seq_len).swapaxes(1, 2)

        # Lay out the keys as rows, since small matrix products are slow when the left operand is transposed.
        keys = (
            (inputs.T @ self._keys)
            .reshape(batch_size, seq_len, self._heads, -1)
            .transpose(2, 0, 1, 3)
        )
        scores = keys @ split_heads(self._queries @ inputs)
        if self._may_overflow and max(scores.max(), -scores.min()) > _MAX_SAFE_SCORE:
            scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        weighted_sums = np.empty(
            (self._heads, self._width // self._heads + 1, inputs.shape[1])
        )
        np.matmul(
            split_heads(self._values @ inputs), scores, out=split_heads(weighted_sums)
        )
        np.multiply(
            weighted_sums[:, :-1],
            1 / weighted_sums[:, -1:],
            out=out.reshape(self._heads, -1, out.shape[1]),
        )


def _centre_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix - matrix.mean(axis=1, keepdims=True)


def _batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of all sequences, in batches that share one sequence length."""
    order = np.argsort(lengths, kind="stable")
    unique_lengths, group_starts = np.unique(lengths[order], return_index=True)
    for seq_len, indices in zip(unique_lengths, np.split(order, group_starts[1:])):
        batch_size = max(_BLOCK_TOKENS // seq_len, 1)
        yield from (
            indices[start : start + batch_size]
            for start in range(0, len(indices), batch_size)
        )
