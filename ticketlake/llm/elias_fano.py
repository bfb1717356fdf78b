"""Elias-Fano encoding of sorted 64-bit integers, with random access (Elias, 1974; Fano, 1971).

Each value takes about 2 + log2(range / count) bits. The low bits are stored verbatim. The high bits of value `i`, plus
`i`, give the position of a set bit in a bit vector, so decoding a value is a select query for the i-th set bit. A rank
index of 32 bits per 512-bit block stores the number of set bits before each block, which reduces a lookup to a binary
search and a scan of one block.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_BLOCK_BYTES = 64

# Header fields: base value, value count, block count and number of low bits.
_HEADER = struct.Struct("<qIIB")

# Lookup table: row b starts with the positions of the set bits in byte b, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence, which may be empty or contain duplicates."""

    base: int
    count: int
    low_bits: int
    lower: np.ndarray
    upper: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, "<i8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not fall")
        count = len(values)
        base, last = (int(values[0]), int(values[-1])) if count else (0, 0)
        low_bits = max(0, ((last - base) // max(count, 1)).bit_length() - 1)
        offsets = (values - base).view("<u8")

        bits = np.unpackbits(offsets.view(np.uint8), bitorder="little").reshape(
            count, 64
        )
        lower = np.packbits(bits[:, :low_bits], bitorder="little")
        num_blocks = (((last - base) >> low_bits) + count) // (8 * _BLOCK_BYTES) + 1
        bitmap = np.zeros((num_blocks, 8 * _BLOCK_BYTES), bool)
        bitmap.flat[(offsets >> low_bits).astype(np.int64) + np.arange(count)] = True
        ones_before = np.cumulative_sum(bitmap.sum(axis=1), include_initial=True)[
            :-1
        ].astype("<u4")
        return cls(
            base,
            count,
            low_bits,
            lower,
            np.packbits(bitmap, axis=1, bitorder="little"),
            ones_before,
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given indices without decoding the rest of the sequence."""
        ranks = np.asarray(ranks, np.int64)
        if ((ranks < 0) | (ranks >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} values")
        rows = np.arange(len(ranks))
        block = np.searchsorted(self.ones_before, ranks, side="right") - 1
        rank_in_block = ranks - self.ones_before[block]
        block_data = self.upper[block]
        byte_ranks = np.cumulative_sum(
            np.bitwise_count(block_data), axis=1, dtype=np.int16, include_initial=True
        )
        byte = (byte_ranks[:, 1:] <= rank_in_block[:, None]).sum(axis=1)
        bit = _SET_BIT_POSITIONS[
            block_data[rows, byte], rank_in_block - byte_ranks[rows, byte]
        ]
        high = (block * _BLOCK_BYTES + byte) * 8 + bit - ranks

        positions = ranks[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (
            (self.lower[positions >> 3] >> (positions & 7) & 1)
            << np.arange(self.low_bits)
        ).sum(axis=1)
        return (high << self.low_bits | low) + self.base

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.base, self.count, len(self.upper), self.low_bits)
        return (
            header
            + self.lower.tobytes()
            + self.upper.tobytes()
            + self.ones_before.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialize the output of `to_bytes`, leaving the stream positioned just after it."""

        def read_array(length: int, dtype: str) -> np.ndarray:
            return np.frombuffer(
                stream.read(length * np.dtype(dtype).itemsize), dtype, length
            )

        base, count, num_blocks, low_bits = _HEADER.unpack(stream.read(_HEADER.size))
        lower = read_array(-(-count * low_bits // 8), "u1")
        upper = read_array(num_blocks * _BLOCK_BYTES, "u1")
        return cls(
            base,
            count,
            low_bits,
            lower,
            upper.reshape(num_blocks, -1),
            read_array(num_blocks, "<u4"),
        )
