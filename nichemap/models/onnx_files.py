"""Export the `transformer` model to ONNX for inference on accelerators and in other runtimes."""

import struct

import numpy as np

from nichemap.models.transformer import Transformer

# Constants from the ONNX specification: IR and opset versions, tensor data types and attribute types.
_FORMAT_VERSION, _OPERATOR_SET = 8, 17
_FLOAT32, _INT64 = 1, 7
_FLOAT_ATTRIBUTE = 1
_INTEGER_ATTRIBUTE = 2
_INTEGERS_ATTRIBUTE = 7

# Subtracted from the attention scores of padding tokens so that their softmax weight is exactly 0.
_PADDING_PENALTY = 1e9

_Field = tuple[int, int | float | str | bytes]


def to_onnx(model: Transformer) -> bytes:
    """Serialize an ONNX graph that maps right-padded [batch, length] `input_ids` and `attention_mask` to `logits`."""
    arch = model.architecture
    graph = _Graph(model.tensors())
    node = graph.node

    def linear(layer: str, x: str) -> str:
        return node("Add", node("MatMul", x, f"{layer}.weight"), f"{layer}.bias")

    def add_and_norm(layer: str, x: str, y: str) -> str:
        return node(
            "LayerNormalization",
            node("Add", x, y),
            f"{layer}.weight",
            f"{layer}.bias",
            epsilon=arch.epsilon,
        )

    def split_heads(x: str, axes: tuple[int, ...] = (0, 2, 1, 3)) -> str:
        return node("Transpose", node("Reshape", x, [0, 0, arch.heads, -1]), perm=axes)

    mask = node("Cast", "attention_mask", to=_FLOAT32)
    position_embeddings = node(
        "Slice", "position.weight", [0], node("Shape", "input_ids", start=1)
    )
    x = add_and_norm(
        "norm0", node("Gather", "token.weight", "input_ids"), position_embeddings
    )

    queries = node("Mul", linear("query", x), (arch.width / arch.heads) ** -0.5)
    scores = node(
        "MatMul", split_heads(queries), split_heads(linear("key", x), (0, 2, 3, 1))
    )
    penalties = node(
        "Unsqueeze", node("Mul", node("Sub", 1.0, mask), _PADDING_PENALTY), [1, 2]
    )
    context = node(
        "MatMul",
        node("Softmax", node("Sub", scores, penalties)),
        split_heads(linear("value", x)),
    )
    merged_heads = node(
        "Reshape", node("Transpose", context, perm=(0, 2, 1, 3)), [0, 0, arch.width]
    )
    x = add_and_norm("norm1", x, linear("mix", merged_heads))
    x = add_and_norm("norm2", x, linear("down", node("Relu", linear("up", x))))

    masked_sums = node("Squeeze", node("MatMul", node("Unsqueeze", mask, [1]), x), [1])
    return graph.to_bytes(
        linear("head", node("Div", masked_sums, node("ReduceSum", mask, [1]))),
        arch.labels,
    )


class _Graph:
    """An ONNX graph builder that holds the initializers and the nodes in execution order."""

    def __init__(self, tensors: dict[str, np.ndarray]):
        self._arrays, self._nodes = dict(tensors), []

    def node(
        self,
        op_type: str,
        *inputs: str | float | list[int],
        output: str = "",
        **attributes: object,
    ) -> str:
        """Add a node whose inputs are value names or constants, and return its output name."""
        output = output or f"{op_type}_{len(self._nodes)}"
        input_fields = [
            (1, operand if isinstance(operand, str) else self._constant(operand))
            for operand in inputs
        ]
        attribute_fields = [
            (5, _encode_attribute(name, value)) for name, value in attributes.items()
        ]
        self._nodes.append(
            _encode_message(*input_fields, (2, output), (4, op_type), *attribute_fields)
        )
        return output

    def to_bytes(self, logits_name: str, label_count: int) -> bytes:
        """Serialize the model, using the value named `logits_name` as the graph output."""
        self.node("Identity", logits_name, output="logits")
        graph = _encode_message(
            *((1, node) for node in self._nodes),
            (2, "classifier"),
            *((5, _encode_tensor(name, array)) for name, array in self._arrays.items()),
            *(
                (11, _encode_value_info(name, _INT64, "batch", "length"))
                for name in ("input_ids", "attention_mask")
            ),
            (12, _encode_value_info("logits", _FLOAT32, "batch", label_count)),
        )
        return _encode_message(
            (1, _FORMAT_VERSION), (7, graph), (8, _encode_message((2, _OPERATOR_SET)))
        )

    def _constant(self, value: float | list[int]) -> str:
        name = f"constant_{len(self._arrays)}"
        self._arrays[name] = np.array(value)
        return name


def _encode_tensor(name: str, array: np.ndarray) -> bytes:
    elem_type, dtype = (_FLOAT32, "<f4") if array.dtype.kind == "f" else (_INT64, "<i8")
    return _encode_message(
        *((1, dim) for dim in array.shape),
        (2, elem_type),
        (8, name),
        (9, array.astype(dtype).tobytes()),
    )


def _encode_attribute(name: str, value: float | int | tuple[int, ...]) -> bytes:
    if isinstance(value, tuple):
        return _encode_message(
            (1, name), *((8, item) for item in value), (20, _INTEGERS_ATTRIBUTE)
        )
    field_number, attribute_type = (
        (2, _FLOAT_ATTRIBUTE) if isinstance(value, float) else (3, _INTEGER_ATTRIBUTE)
    )
    return _encode_message((1, name), (field_number, value), (20, attribute_type))


def _encode_value_info(name: str, elem_type: int, *dims: int | str) -> bytes:
    """Encode a graph input or output. Dimensions given as strings are dynamic."""
    shape = _encode_message(
        *((1, _encode_message((2 if isinstance(dim, str) else 1, dim))) for dim in dims)
    )
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, elem_type), (2, shape))))),
    )


def _encode_message(*fields: _Field) -> bytes:
    """Encode (field number, value) pairs as a protobuf message. Field numbers come from `onnx.proto`."""
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )
