"""Bit packing for unsigned integers with a fixed width of 1 to 32 bits.

Value ``i`` starts at bit ``i * width``, least significant bit first, which allows random access.
"""

import numpy as np

from panelcast.llm.arrays import unaligned_uint64_view


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack the values into ``width`` bits each, zero-padding the last byte."""
    if len(values) and int(values.max()) >> width:
        raise ValueError(f"{values.max()} does not fit in {width} bits")
    bits = np.unpackbits(values.astype("<u4").view(np.uint8), bitorder="little")
    return np.packbits(bits.reshape(-1, 32)[:, :width], bitorder="little").tobytes()


def unpack_bits(payload: bytes, width: int, start: int, count: int) -> np.ndarray:
    """Unpack ``count`` values from index ``start``, reading only the bytes that contain them."""
    start_bit = start * width
    end_bit = (start + count) * width
    words = unaligned_uint64_view(
        np.frombuffer(payload, np.uint8)[start_bit // 8 : (end_bit + 7) // 8]
    )
    bit_offsets = np.arange(start_bit % 8, start_bit % 8 + count * width, width)
    shifted = words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
    return shifted.astype("<u4") & np.uint32((1 << width) - 1)
