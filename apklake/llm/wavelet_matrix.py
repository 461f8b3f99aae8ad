"""Wavelet matrix (Claude, Navarro and Ordóñez): a symbol sequence stored as bit planes with rank and select."""

from collections.abc import Sequence

import numpy as np

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


class RankBitVector:
    """Packed bit vector with a precomputed rank for each 512-bit block. Methods are vectorized over arrays."""

    def __init__(self, packed: bytes, length: int):
        padded = packed.ljust((length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0")
        self.packed, self.length = packed, length
        self._blocks = np.frombuffer(padded, "<u8").reshape(-1, _WORDS_PER_BLOCK)
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = popcounts.cumsum() - popcounts
        self.zeros = length - int(popcounts.sum())

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_indices, offsets = np.divmod(positions, _BLOCK_BITS)
        excess_bits = 64 - np.clip(
            offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64
        )
        prefix_words = self._blocks[block_indices] << excess_bits.astype(np.uint64)
        return self._ones_before[block_indices] + np.bitwise_count(prefix_words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._blocks)) - self._ones_before
        )
        block_indices = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(block_indices, return_inverse=True)
        is_match = (
            np.unpackbits(
                self._blocks[unique_blocks].view(np.uint8), axis=1, bitorder="little"
            )
            == bit
        )
        counts = is_match.sum(axis=1)
        offsets = np.flatnonzero(is_match) % _BLOCK_BITS
        return (
            block_indices * _BLOCK_BITS
            + offsets[
                (counts.cumsum() - counts)[inverse] + ranks - block_ranks[block_indices]
            ]
        )

    def follow(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, which is stably partitioned by this plane's bits: zeros first, then ones."""
        ones_before = self.rank(positions)
        return np.where(bits, self.zeros + ones_before, positions - ones_before)


class WaveletMatrix:
    """Bit planes of a symbol sequence, most significant bit first, each stably sorted by the previous plane's bits."""

    def __init__(self, planes: Sequence[RankBitVector]):
        self.planes = planes

    @classmethod
    def build(cls, symbols: np.ndarray) -> "WaveletMatrix":
        planes = []
        for level in reversed(range(int(symbols.max(initial=1)).bit_length())):
            bits = symbols & (1 << level) != 0
            planes.append(
                RankBitVector(np.packbits(bits, bitorder="little").tobytes(), len(bits))
            )
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            symbols = symbols << 1 | bits
            positions = plane.follow(bits, positions)
        return symbols

    def rank(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of ``symbol`` before each position."""
        leaf_positions = self._descend(symbol, np.append(positions, 0))
        return leaf_positions[:-1] - leaf_positions[-1]

    def select(self, symbol: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``symbol`` for each zero-based k in ``ranks``."""
        positions = self._descend(symbol, np.zeros(1, np.int64)) + ranks
        for level, plane in enumerate(reversed(self.planes)):
            bit = symbol >> level & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def symbols(self) -> np.ndarray:
        """Decode the full sequence. Inverting each plane's sort is much faster than an ``access`` per position."""
        symbols = np.zeros(
            self.planes[0].length, np.min_scalar_type(2 ** len(self.planes) - 1)
        )
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            unsorted = np.empty_like(symbols)
            unsorted[np.flatnonzero(~bits)] = symbols[: plane.zeros]
            unsorted[np.flatnonzero(bits)] = symbols[plane.zeros :] | 1 << level
            symbols = unsorted
        return symbols

    def _descend(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = plane.follow(symbol >> level & 1, positions)
        return positions
