"""Fixed-width bit packing of unsigned integers, least significant bit first."""

from __future__ import annotations

import numpy as np


def required_bit_width(max_id: int) -> int:
    """Return the minimum number of bits needed to represent every id from 0 to `max_id`."""
    return max(max_id.bit_length(), 1)


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack the ids into `bit_width` bits each (at most 32), zero-padded to a byte boundary."""
    if len(ids) and not 0 <= ids.min() <= int(ids.max()) < 1 << bit_width:
        raise ValueError(f"An id does not fit in {bit_width} bits")
    all_bits = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(all_bits[:, :bit_width].ravel(), bitorder="little").tobytes()


def unpack(data: bytes, bit_width: int, count: int, skip_bits: int = 0) -> np.ndarray:
    """Unpack `count` ids from bit offset `skip_bits`. Each is read from the 8-byte window at its first byte."""
    windows = np.ndarray(len(data) + 1, "<i8", data + bytes(8), strides=1)
    bit_offsets = np.arange(skip_bits, skip_bits + count * bit_width, bit_width)
    return (
        windows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << bit_width) - 1
    ).astype("<u4")
