"""Pack integer columns into compressed blocks, for data too fine-grained to shuffle row by row."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_HEADER_BYTES = 4


def pack_block(columns: Sequence) -> bytes:
    """Compress equal-length columns of 64-bit integers into one block.

    Bytes of the same significance are stored together, so that unused high bytes compress away.
    """
    matrix = np.ascontiguousarray(columns, "<i8")
    byte_planes = matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1)
    compressed = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
    return matrix.shape[1].to_bytes(_HEADER_BYTES) + compressed


def unpack_block(block: bytes, num_columns: int) -> np.ndarray:
    """Decompress a block into a matrix with one row per packed column."""
    num_rows = int.from_bytes(block[:_HEADER_BYTES])
    data = pa.decompress(
        block[_HEADER_BYTES:], 8 * num_rows * num_columns, "zstd", asbytes=True
    )
    byte_planes = np.frombuffer(data, np.uint8).reshape(num_columns, 8, num_rows)
    return (
        byte_planes.transpose(0, 2, 1).copy().view("<i8").reshape(num_columns, num_rows)
    )
