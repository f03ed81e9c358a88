"""Read and write the safetensors format: a header length, a JSON header, and the tensor data it describes."""

import json
import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_LENGTH_BYTES = 8
_METADATA_KEY = "__metadata__"

# NumPy has no BF16 dtype. A BF16 value is the upper 16 bits of a float32, so it is read as an integer and shifted.
_DTYPES = {"F64": "<f8", "F32": "<f4", "F16": "<f2", "BF16": "<u2"}


class TensorFile(NamedTuple):
    """The named tensors and string metadata of a safetensors file."""

    tensors: Mapping[str, np.ndarray]
    metadata: Mapping[str, str] = {}

    @classmethod
    def parse(cls, content: bytes) -> "TensorFile":
        """Parse a file, converting floats of any precision to float32. Raises `ValueError` if it is corrupt."""
        data_start = _LENGTH_BYTES + int.from_bytes(content[:_LENGTH_BYTES], "little")
        if data_start > len(content):
            raise ValueError("This is no safetensors file, or its header is cut short")
        header = json.loads(content[_LENGTH_BYTES:data_start])
        data = memoryview(content)[data_start:]
        metadata = header.pop(_METADATA_KEY, {})
        return cls(
            {name: _read_tensor(name, entry, data) for name, entry in header.items()},
            metadata,
        )

    def to_bytes(self) -> bytes:
        """Serialize the file, storing all tensors as float32."""
        header = {_METADATA_KEY: dict(self.metadata)} if self.metadata else {}
        offset = 0
        for name, tensor in self.tensors.items():
            header[name] = {
                "dtype": "F32",
                "shape": tensor.shape,
                "data_offsets": [offset, offset + 4 * tensor.size],
            }
            offset += 4 * tensor.size
        header_bytes = json.dumps(header).encode()
        header_bytes += b" " * (
            -len(header_bytes) % 8
        )  # Align the data for readers that memory-map the file.
        buffers = (tensor.astype("<f4").tobytes() for tensor in self.tensors.values())
        return b"".join(
            [
                len(header_bytes).to_bytes(_LENGTH_BYTES, "little"),
                header_bytes,
                *buffers,
            ]
        )


def _read_tensor(name: str, entry: dict, data: memoryview) -> np.ndarray:
    if entry["dtype"] not in _DTYPES:
        raise ValueError(f"The tensor {name} holds {entry['dtype']} instead of floats")
    dtype = np.dtype(_DTYPES[entry["dtype"]])
    buffer = data[slice(*entry["data_offsets"])]
    if len(buffer) != math.prod(entry["shape"]) * dtype.itemsize:
        raise ValueError(f"The tensor {name} is cut short or does not have its shape")
    tensor = np.frombuffer(buffer, dtype).reshape(entry["shape"])
    return (
        (tensor.astype(np.uint32) << 16).view(np.float32)
        if entry["dtype"] == "BF16"
        else tensor.astype(np.float32)
    )
