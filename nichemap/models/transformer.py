"""A single-block transformer text classifier, with backpropagation for all of its weights.

x = norm0(token[token_id] + position[position_id])
x = norm1(x + mix(attention(query(x), key(x), value(x))))
x = norm2(x + down(relu(up(x))))
logits = head(mean of x over the sequence)
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from itertools import accumulate, pairwise
from operator import iadd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from nichemap.functions.columns import ColumnOrName
from nichemap.models.adamw import ParameterMasks
from nichemap.models.encoder import Encoder
from nichemap.models.workers import broadcast_loader, matrix_to_list_array

Shapes = dict[str, tuple[int, ...]]

_ATTENTION_INPUTS = ("query", "key", "value")


@dataclass(frozen=True)
class Architecture:
    """The dimensions of a transformer model."""

    vocabulary: int
    positions: int
    width: int
    heads: int
    inner_width: int
    labels: int
    epsilon: float = 1e-5

    @classmethod
    def of_config(cls, config: Mapping, labels: int) -> "Architecture":
        """Read the dimensions from a parsed `config.json`. Raises `ValueError` for an unsupported architecture."""
        if (config.get("num_hidden_layers"), config.get("hidden_act")) != (1, "relu"):
            raise ValueError(
                "Only a network of one block with ReLU runs from its weights; export others to ONNX"
            )
        size_keys = (
            "vocab_size",
            "max_position_embeddings",
            "hidden_size",
            "num_attention_heads",
            "intermediate_size",
        )
        return cls(
            *(config[key] for key in size_keys),
            labels,
            config.get("layer_norm_eps", cls.epsilon),
        )

    @cached_property
    def layer_shapes(self) -> Shapes:
        """The shapes of the non-embedding tensors, which are used for every input."""
        linear = dict.fromkeys((*_ATTENTION_INPUTS, "mix"), (self.width, self.width))
        linear |= {
            "up": (self.width, self.inner_width),
            "down": (self.inner_width, self.width),
        }
        norms = dict.fromkeys(("norm0", "norm1", "norm2"), (self.width,))
        shapes = {}
        for layer, shape in (
            linear | norms | {"head": (self.width, self.labels)}
        ).items():
            shapes |= {f"{layer}.weight": shape, f"{layer}.bias": shape[-1:]}
        return shapes

    @cached_property
    def shapes(self) -> Shapes:
        """The shapes of all tensors, starting with the embeddings."""
        embeddings = {
            "token.weight": (self.vocabulary, self.width),
            "position.weight": (self.positions, self.width),
        }
        return embeddings | self.layer_shapes

    @cached_property
    def layout(self) -> dict[str, tuple[slice, tuple[int, ...]]]:
        """Each tensor's slice of the flattened weights, and its shape."""
        spans, start = {}, 0
        for name, shape in self.shapes.items():
            spans[name] = slice(start, start + math.prod(shape)), shape
            start += math.ceil(math.prod(shape) / self.width) * self.width
        return spans


@dataclass(frozen=True, eq=False)
class Transformer:
    """A model whose tensors are packed consecutively into one matrix with the width of an embedding.

    Each token has its own row, so training updates and exchanges only the rows it has used.
    """

    architecture: Architecture
    weights: np.ndarray

    @classmethod
    def of_tensors(
        cls, architecture: Architecture, tensors: Mapping[str, np.ndarray]
    ) -> "Transformer":
        """Build a model from named tensors. Raises `ValueError` unless they match the architecture exactly."""
        actual_shapes = {name: tensor.shape for name, tensor in tensors.items()}
        if mismatched := sorted(
            {name for name, _ in actual_shapes.items() ^ architecture.shapes.items()}
        ):
            raise ValueError(
                f"These tensors are missing, unknown or of another shape: {', '.join(mismatched)}"
            )
        return cls(
            architecture, _stack(tensors, architecture.shapes, architecture.width)
        )

    def tensors(self) -> dict[str, np.ndarray]:
        """Return views of the weights, keyed by tensor name."""
        flat = self.weights.ravel()
        return {
            name: flat[span].reshape(shape)
            for name, (span, shape) in self.architecture.layout.items()
        }

    def row_roles(self) -> ParameterMasks:
        """Return per-row masks for weight decay and shared parameters.

        Biases and layer norms are exempt from weight decay. All but the token embeddings and the head are shared.
        """
        shapes = self.architecture.shapes
        flags = [
            (len(shape) == 2, not name.startswith(("token.", "head.")))
            for name, shape in shapes.items()
        ]
        return ParameterMasks(
            *np.repeat(
                flags, [self._height(shape) for shape in shapes.values()], axis=0
            ).T
        )

    def logits(self, sequences: pa.ListArray) -> np.ndarray:
        """Return one row of logits per token id sequence. Sequences must not be empty.

        Logits are computed in float64 and then rounded, so they do not depend on the other sequences in the batch.
        """
        tensors = self.tensors()
        logits = self.vectors(sequences) @ tensors["head.weight"] + tensors["head.bias"]
        return logits.astype(np.float32).astype(np.float64)

    def vectors(self, sequences: pa.ListArray) -> np.ndarray:
        """Return the pooled float64 embeddings that feed the head, for a non-empty batch of token id sequences."""
        return Encoder(
            self.tensors(), self.architecture.heads, self.architecture.epsilon
        ).vectors(sequences)

    def score(
        self, df: DataFrame, sequences: ColumnOrName, output: str = "logits"
    ) -> DataFrame:
        """Add a logits column computed from a column of token ids."""
        get_model = broadcast_loader(lambda: self)

        @arrow_udf("array<double>")
        def transformer_logits(batch: pa.Array) -> pa.Array:
            return matrix_to_list_array(get_model().logits(batch))

        return df.withColumn(output, transformer_logits(sequences))

    def _height(self, shape: tuple[int, ...]) -> int:
        return math.ceil(math.prod(shape) / self.architecture.width)


class ForwardPass:
    """A batch's `hidden` states, `pooled` means and `logits`, with the activations saved for the backward pass.

    The tokens of all sequences are packed into the rows of one matrix, so no padding or masking is needed.
    """

    def __init__(self, model: Transformer, sequences: pa.ListArray):
        self._sizes = model.architecture
        self._tensors = model.tensors()
        self._saved, self._gradients = {}, {}
        offsets = sequences.offsets.to_numpy().astype(np.intp)
        self._lengths = offsets[1:] - offsets[:-1]
        self._offsets = offsets - offsets[0]
        self._shares = (1 / self._lengths[:, None]).astype(model.weights.dtype)
        self._texts = [
            (slice(None), slice(*span)) for span in pairwise(self._offsets.tolist())
        ]
        self._row_lengths = self._lengths.repeat(self._lengths * self._sizes.heads)
        self._row_starts = self._row_lengths.cumsum() - self._row_lengths
        position_ids = np.arange(self._offsets[-1]) - np.repeat(
            self._offsets[:-1], self._lengths
        )
        token_ids = sequences.values.to_numpy()[offsets[0] : offsets[-1]]
        self._embedding_rows = np.array(
            [token_ids, self._sizes.vocabulary + position_ids]
        )

        x = self._norm("norm0", *model.weights.take(self._embedding_rows, axis=0))
        x = self._norm("norm1", self._linear("mix", self._attend(x)), x)
        inner = self._linear("up", x)
        self.hidden = self._norm(
            "norm2",
            self._linear("down", np.maximum(inner, np.zeros_like(inner), out=inner)),
            x,
        )
        self.pooled = np.add.reduceat(self.hidden, self._offsets[:-1]) * self._shares
        self.logits = self._linear("head", self.pooled)

    def backward(self, grad_logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate `grad_logits` and return the indices and gradients of the weight rows the batch used."""
        grad = np.repeat(
            self._linear_back("head", grad_logits) * self._shares, self._lengths, axis=0
        )
        grad = self._norm_back("norm2", grad)
        grad_inner = self._linear_back("down", grad)
        grad_inner *= self._saved["down"] > 0
        grad = self._norm_back("norm1", grad + self._linear_back("up", grad_inner))
        grad = self._norm_back(
            "norm0", grad + self._attend_back(self._linear_back("mix", grad))
        )

        embedding_rows, grad_embeddings = self._embed_back(grad)
        grad_layers = _stack(
            self._gradients, self._sizes.layer_shapes, self._sizes.width
        )
        layer_rows = (
            self._sizes.vocabulary + self._sizes.positions + np.arange(len(grad_layers))
        )
        return np.concatenate([embedding_rows, layer_rows]), np.concatenate(
            [grad_embeddings, grad_layers]
        )

    def _embed_back(self, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding rows the batch used, in ascending order, and the summed gradient of each."""
        index_dtype = np.min_scalar_type(
            self._sizes.vocabulary + self._sizes.positions
        )  # Smaller dtypes sort faster.
        order = self._embedding_rows.astype(index_dtype).argsort(
            axis=None, kind="stable"
        )
        rows = self._embedding_rows.take(order)
        tokens = order % len(grad)
        is_boundary = np.concatenate([[True], rows[1:] != rows[:-1], [True]])
        is_first = is_boundary[:-1]
        is_dup = ~(is_boundary[:-1] & is_boundary[1:])
        sums = grad.take(tokens[is_first], axis=0)
        sums[is_dup[is_first]] = np.add.reduceat(
            grad.take(tokens[is_dup], axis=0), np.flatnonzero(is_first[is_dup])
        )
        return rows[is_first], sums

    def _linear(self, layer: str, x: np.ndarray) -> np.ndarray:
        self._saved[layer] = x
        result = x @ self._tensors[f"{layer}.weight"]
        result += self._tensors[f"{layer}.bias"]
        return result

    def _linear_back(self, layer: str, grad: np.ndarray) -> np.ndarray:
        self._gradients |= {
            f"{layer}.weight": self._saved[layer].T @ grad,
            f"{layer}.bias": _column_sums(grad),
        }
        return grad @ self._tensors[f"{layer}.weight"].T

    def _norm(self, layer: str, x: np.ndarray, residual: np.ndarray) -> np.ndarray:
        """Apply layer normalization to `x + residual`. Overwrites `x`."""
        x += residual
        x -= _row_means(x)
        result = x * x
        std = np.sqrt(_row_means(result) + self._sizes.epsilon).repeat(
            x.shape[1], axis=1
        )
        x /= std
        self._saved[layer] = x, std
        np.multiply(x, self._tensors[f"{layer}.weight"], out=result)
        result += self._tensors[f"{layer}.bias"]
        return result

    def _norm_back(self, layer: str, grad: np.ndarray) -> np.ndarray:
        """Backpropagate through layer normalization, modifying `grad` in place."""
        normalized, std = self._saved[layer]
        product = grad * normalized
        self._gradients |= {
            f"{layer}.weight": _column_sums(product),
            f"{layer}.bias": _column_sums(grad),
        }
        grad *= self._tensors[f"{layer}.weight"]
        projection = _row_means(np.multiply(grad, normalized, out=product))
        grad -= _row_means(grad)
        grad -= np.multiply(normalized, projection, out=product)
        grad /= std
        return grad

    def _attend(self, x: np.ndarray) -> np.ndarray:
        queries, keys, values = (
            self._by_head(self._linear(layer, x)) for layer in _ATTENTION_INPUTS
        )
        queries /= math.sqrt(queries.shape[2])
        attention, blocks = self._pair_products(queries, keys)
        attention -= np.maximum.reduceat(attention, self._row_starts).repeat(
            self._row_lengths
        )
        np.exp(attention, out=attention)
        attention /= self._row_totals(blocks)

        merged_heads = np.empty_like(x)
        head_outputs = self._by_head(merged_heads)
        for seq_slice, block in zip(self._texts, blocks):
            np.matmul(block, values[seq_slice], out=head_outputs[seq_slice])
        self._saved["attention"] = queries, keys, values, attention, blocks
        return merged_heads

    def _attend_back(self, grad: np.ndarray) -> np.ndarray:
        queries, keys, values, attention, blocks = self._saved["attention"]
        qkv_grads = {layer: np.empty_like(grad) for layer in _ATTENTION_INPUTS}
        grad_queries, grad_keys, grad_values, grad_output = map(
            self._by_head, (*qkv_grads.values(), grad)
        )
        for seq_slice, block in zip(self._texts, blocks):
            np.matmul(block.mT, grad_output[seq_slice], out=grad_values[seq_slice])
        grad_scores, grad_blocks = self._pair_products(grad_output, values)
        grad_scores *= attention
        row_sums = self._row_totals(grad_blocks)
        grad_scores -= np.multiply(attention, row_sums, out=row_sums)
        for seq_slice, grad_block in zip(self._texts, grad_blocks):
            np.matmul(grad_block, keys[seq_slice], out=grad_queries[seq_slice])
            np.matmul(grad_block.mT, queries[seq_slice], out=grad_keys[seq_slice])
        grad_queries /= math.sqrt(queries.shape[2])
        return reduce(
            iadd,
            (self._linear_back(layer, qkv_grads[layer]) for layer in _ATTENTION_INPUTS),
        )

    def _pair_products(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return per-head dot products of each sequence's token pairs, as a flat array and as per-sequence views."""
        num_heads = self._sizes.heads
        lengths = self._lengths.tolist()
        offsets = [0, *accumulate(num_heads * length**2 for length in lengths)]
        flat = np.empty(offsets[-1], left.dtype)
        right_transposed = np.ascontiguousarray(right.mT)
        blocks = [
            flat[start:end].reshape(num_heads, n, n)
            for (start, end), n in zip(pairwise(offsets), lengths)
        ]
        for (_, token_slice), block in zip(self._texts, blocks):
            np.matmul(
                left[:, token_slice], right_transposed[..., token_slice], out=block
            )
        return flat, blocks

    def _row_totals(self, blocks: list[np.ndarray]) -> np.ndarray:
        """Return the row sums of the `_pair_products` blocks, repeated for each element of the row."""
        return np.concatenate(
            [np.add.reduce(block, axis=2) for block in blocks], axis=None
        ).repeat(self._row_lengths)

    def _by_head(self, x: np.ndarray) -> np.ndarray:
        """Return a view of `x` with shape (heads, tokens, head_dim)."""
        return x.reshape(len(x), self._sizes.heads, -1).swapaxes(0, 1)


def _row_means(x: np.ndarray) -> np.ndarray:
    """Compute row means with a matrix product, which is several times faster than `mean` on short rows."""
    return x @ _uniform_weights(x.shape[1], x.dtype)


@cache
def _uniform_weights(count: int, dtype: np.dtype) -> np.ndarray:
    return np.full((count, 1), 1 / count, dtype)


def _column_sums(x: np.ndarray) -> np.ndarray:
    """Compute column sums with `einsum`, which is faster than `sum` on short rows."""
    return np.einsum("ij->j", x)


def _stack(tensors: Mapping[str, np.ndarray], shapes: Shapes, width: int) -> np.ndarray:
    """Pack tensors into a matrix with `width` columns. Each starts on a new row, and its last row is zero-padded."""
    flat = (tensors[name].ravel() for name in shapes)
    padded = [
        part
        for values in flat
        for part in (values, np.zeros(-len(values) % width, values.dtype))
    ]
    return np.concatenate(padded).reshape(-1, width)
