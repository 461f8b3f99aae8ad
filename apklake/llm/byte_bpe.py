"""Byte-level BPE encoding and decoding with tiktoken and a local merge rank file."""

import base64
from collections.abc import Iterator

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame

from apklake.llm.batches import make_row_udf
from apklake.llm.rows import sanitized_text, with_struct_fields
from apklake.llm.vocabularies import TOKEN_ID_DTYPE, read_vocabulary

# Pre-tokenization pattern of the 50k byte-level vocabularies. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARS = 2**15

# Positions where a match of the split pattern ends regardless of context: before the whitespace that follows a word,
# and at the end of a run of letters or digits.
_SAFE_BOUNDARY_REGEX = regex.compile(
    r"\P{White_Space}(?=[ \t\r\n])|[A-Za-z](?=[!-@])|[0-9](?=[!-/:-~])"
)
_SPLIT_REGEX = regex.compile(
    SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
)
_NO_SPLIT_PATTERN = r"(?s).+"


class BytePairCodec:
    """Encodes text to ``token_ids`` and decodes it back. Special token strings are treated as ordinary text.

    Each method is a single pass with no shuffle. Null text is encoded as an empty string, text is never truncated,
    duplicate rows get identical results, and empty input produces empty output.
    """

    def __init__(self, rank_file: str, segment_chars: int = SEGMENT_CHARS):
        self._rank_lines = read_vocabulary(rank_file)
        self._segment_chars = segment_chars
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``."""
        return with_struct_fields(
            docs,
            make_row_udf(self._encoded, "token_ids binary, n_tokens long")(
                sanitized_text()
            ),
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``decoded``, the bytes that ``token_ids`` decodes to. They are invalid UTF-8 if the ids end mid-character.

        The column is null if the ids are null, truncated or include an out-of-vocabulary id.
        """
        return encoded_df.withColumn(
            "decoded", make_row_udf(self._decoded, "binary")("token_ids")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` with one transfer to Python instead of two."""

        def encode_and_decode(text: str) -> tuple[bytes, int, bytes]:
            token_ids, n_tokens = self._encoded(text)
            return token_ids, n_tokens, self._decoded(token_ids)

        round_trip_udf = make_row_udf(
            encode_and_decode, "token_ids binary, n_tokens long, decoded binary"
        )
        return with_struct_fields(docs, round_trip_udf(sanitized_text()))

    def _encoded(self, text: str) -> tuple[bytes, int]:
        token_ids = b"".join(
            np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in self._id_runs(text)
        )
        return token_ids, len(token_ids) // TOKEN_ID_DTYPE.itemsize

    def _id_runs(self, text: str) -> Iterator[list[int]]:
        for segment in split_at_safe_boundaries(text, self._segment_chars):
            if len(segment) <= 2 * self._segment_chars:
                yield self._encoding(SPLIT_PATTERN).encode_ordinary(segment)
            else:
                # Pre-tokenize in Python: a very long match would overflow the stack in tiktoken's own splitter.
                yield from (
                    self._encoding(_NO_SPLIT_PATTERN).encode_ordinary(match[0])
                    for match in _SPLIT_REGEX.finditer(segment)
                )

    def _decoded(self, token_ids: bytes | None) -> bytes | None:
        if token_ids is None or len(token_ids) % TOKEN_ID_DTYPE.itemsize:
            return None
        ids = np.frombuffer(token_ids, TOKEN_ID_DTYPE)
        step = self._segment_chars
        decode = self._encoding(SPLIT_PATTERN).decode_bytes
        try:
            return b"".join(
                decode(ids[start : start + step].tolist())
                for start in range(0, len(ids), step)
            )
        except KeyError:
            return None

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            entries = filter(None, map(bytes.split, self._rank_lines.splitlines()))
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            encoding = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            self._encodings[pattern] = encoding
        return self._encodings[pattern]


def split_at_safe_boundaries(text: str, segment_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``segment_chars`` characters, preserving its tokenization."""
    start = 0
    while start < len(text):
        boundary = (
            _SAFE_BOUNDARY_REGEX.search(text, start + segment_chars - 1)
            if len(text) - start > segment_chars
            else None
        )
        end = boundary.end() if boundary else len(text)
        yield text[start:end]
        start = end
