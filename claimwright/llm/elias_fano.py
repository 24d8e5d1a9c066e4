"""Elias-Fano encoding of sorted integers in about 2 + log2(max_value / count) bits each (Elias, 1974; Fano, 1971).

The low bits of each value are stored verbatim. The high parts increase by about one per value and are stored in
unary: the number of zero bits before the i-th set bit equals the i-th high part.
"""

import struct

import numpy as np

# The value count and the number of low bits per value.
HEADER = "<IB"
HEADER_BYTES = struct.calcsize(HEADER)


def encode_ascending(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of unsigned 64-bit integers."""
    values, count, max_value = (
        np.ascontiguousarray(values, "<u8"),
        len(values),
        int(values[-1]),
    )
    n_low_bits = max(0, (max_value // count).bit_length() - 1)
    low_bits = np.unpackbits(
        values.view(np.uint8).reshape(count, 8),
        axis=1,
        count=n_low_bits,
        bitorder="little",
    )
    high_bits = np.zeros(count + (max_value >> n_low_bits), np.uint8)
    high_bits[(values >> n_low_bits).view(np.int64) + np.arange(count)] = 1
    bits = np.packbits(np.concatenate([low_bits.ravel(), high_bits]), bitorder="little")
    return struct.pack(HEADER, count, n_low_bits) + bits.tobytes()


def decode_ascending(encoded: bytes) -> np.ndarray:
    count, n_low_bits = struct.unpack_from(HEADER, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=HEADER_BYTES), bitorder="little"
    )
    high_parts = (
        np.flatnonzero(bits[count * n_low_bits :].view(bool)) - np.arange(count)
    ).view(np.uint64)
    if not n_low_bits:
        return high_parts
    low_bits = np.zeros((count, 64), np.uint8)
    low_bits[:, :n_low_bits] = bits[: count * n_low_bits].reshape(count, n_low_bits)
    return high_parts << n_low_bits | np.packbits(low_bits, bitorder="little").view(
        "<u8"
    )


def encode_counts(counts: np.ndarray) -> bytes:
    """Encode positive counts, in any order, using prefix sums. Takes about one bit per count when most are 1."""
    return encode_ascending(np.cumsum(counts.astype(np.uint64) - 1))


def decode_counts(encoded: bytes) -> np.ndarray:
    return np.diff(decode_ascending(encoded), prepend=np.uint64(0)) + 1
