"""Binary file format for a shard of token ids.

A file consists of the magic bytes followed by sections, each an 8-byte length prefix and a checksummed Zstandard
frame. The sections are the document ids, their validity mask, the document lengths, the alphabet, and the bit-planes
of a wavelet matrix. The matrix stores indices into the alphabet, which lists the shard's token ids by descending
frequency, so it needs few planes and the high-order ones compress well. All numbers are little-endian.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from apklake.llm.vocabularies import TOKEN_ID_DTYPE
from apklake.llm.wavelet_matrix import RankBitVector, WaveletMatrix

MAGIC = b"TOKENWM1"
_LOOKUP_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class TokenShard:
    doc_ids: pa.Int64Array
    lengths: np.ndarray
    alphabet: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def build(
        cls, doc_ids: Sequence[int | None], documents: Sequence[np.ndarray]
    ) -> "TokenShard":
        tokens = np.concatenate(documents)
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        lengths = np.fromiter(map(len, documents), "<i8")
        matrix = WaveletMatrix.build(token_to_symbol[tokens])
        return cls(
            pa.array(doc_ids, pa.int64()),
            lengths,
            alphabet.astype(TOKEN_ID_DTYPE),
            matrix,
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "TokenShard":
        if not content.startswith(MAGIC):
            raise ValueError("this is not a token shard")
        sections, offset = [], len(MAGIC)
        while offset < len(content):
            end = offset + 8 + int.from_bytes(content[offset : offset + 8], "little")
            sections.append(zstandard.decompress(content[offset + 8 : end]))
            offset = end
        ids, validity_mask, lengths, alphabet, *planes = sections
        lengths, alphabet = np.frombuffer(lengths, "<i8"), np.frombuffer(
            alphabet, TOKEN_ID_DTYPE
        )
        if len(planes) != max(len(alphabet) - 1, 1).bit_length():
            raise ValueError("this token shard is cut short")
        doc_ids = pa.array(
            np.frombuffer(ids, "<i8"), mask=~np.frombuffer(validity_mask, bool)
        )
        return cls(
            doc_ids,
            lengths,
            alphabet,
            WaveletMatrix(
                [RankBitVector(plane, int(lengths.sum())) for plane in planes]
            ),
        )

    def to_bytes(self) -> bytes:
        ids = self.doc_ids.fill_null(0).to_numpy().astype("<i8")
        validity_mask = np.asarray(self.doc_ids.is_valid())
        metadata_sections = [
            array.tobytes()
            for array in (ids, validity_mask, self.lengths, self.alphabet)
        ]
        compress = zstandard.ZstdCompressor(write_checksum=True).compress
        frames = map(
            compress,
            [*metadata_sections, *(plane.packed for plane in self.matrix.planes)],
        )
        return MAGIC + b"".join(
            len(frame).to_bytes(8, "little") + frame for frame in frames
        )

    @property
    def starts(self) -> np.ndarray:
        return self.lengths.cumsum() - self.lengths

    @property
    def n_tokens(self) -> int:
        return int(self.lengths.sum())

    def tokens(self) -> np.ndarray:
        return self.alphabet[self.matrix.symbols()]

    def tokens_in(
        self, start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of positions and token ids for the range ``[start, stop)``, clipped to the shard's bounds."""
        for positions in _batched_range(max(start, 0), min(stop, self.n_tokens)):
            yield positions, self.alphabet[self.matrix.access(positions)]

    def count(self, token_id: int) -> int:
        return sum(
            int(self.matrix.rank(symbol, np.array([self.n_tokens]))[0])
            for symbol in self._places(token_id)
        )

    def occurrences(self, token_id: int) -> Iterator[np.ndarray]:
        """Yield the positions of ``token_id`` in batches."""
        for symbol in self._places(token_id):
            yield from (
                self.matrix.select(symbol, ranks)
                for ranks in _batched_range(0, self.count(token_id))
            )

    def _places(self, token_id: int) -> list[int]:
        return np.flatnonzero(self.alphabet == token_id).tolist()


def _batched_range(start: int, stop: int) -> Iterator[np.ndarray]:
    return (
        np.arange(batch_start, min(batch_start + _LOOKUP_BATCH_SIZE, stop))
        for batch_start in range(start, stop, _LOOKUP_BATCH_SIZE)
    )
