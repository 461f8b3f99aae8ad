"""A caching encoder that runs the tokenizers library at nearly the speed of a table lookup.

The library spends microseconds on every word, even though most words in a corpus are repeats. A byte-level tokenizer
never merges across word boundaries, so texts are split at those boundaries and each distinct piece is encoded once.
"""

import json
import string
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from apklake.llm.vocabularies import TOKEN_ID_DTYPE

MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_BYTES = 32

_SPACE, _SIGN = 1, 2
_PIECES_PER_TEXT = 512
_BYTE_LEVEL_SPACE = "Ġ"
_PIECE_IDS_SCHEMA = pa.schema({"piece": pa.large_string(), "ids": pa.large_binary()})


class PiecewiseEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Falls back to encoding whole texts if the tokenizer has a normalizer or uses a different pre-tokenizer.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = _PIECE_IDS_SCHEMA.empty_table()
        config = json.loads(definition)
        self._may_cut = _uses_byte_level_pretokenizer(config)
        if self._may_cut:
            self._kind_of_byte, self._kinds_cut_after = _build_boundary_tables(
                config["added_tokens"]
            )
            vocabulary = config["model"]["vocab"].items()
            self._word_starts = np.array(
                [
                    id_
                    for token, id_ in vocabulary
                    if token.startswith(_BYTE_LEVEL_SPACE)
                ]
            )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if not self._may_cut:
            return self._by_library([text.decode() for text in texts])
        joined = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        piece_offsets = self._piece_edges(joined, text_offsets)
        pieces = _array_from_offsets(
            joined, piece_offsets, pa.large_string()
        ).dictionary_encode()
        _, offsets, values = (
            self._ids_of(pieces.dictionary).take(pieces.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(offsets, np.int64)[
                np.searchsorted(piece_offsets, text_offsets)
            ]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.split(
            np.frombuffer(values, TOKEN_ID_DTYPE, token_offsets[-1]),
            token_offsets[1:-1],
        )

    def _piece_edges(self, joined: bytes, text_offsets: np.ndarray) -> np.ndarray:
        data = np.frombuffer(joined, np.uint8)
        byte_classes = np.frombuffer(joined.translate(self._kind_of_byte), np.uint8)[2:]
        candidates = np.flatnonzero(byte_classes != 0)
        preceding_pairs = data[candidates].astype(np.uint16) << 8 | data[candidates + 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates + 2] = (
            self._kinds_cut_after[preceding_pairs] & byte_classes[candidates]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids, encoding any cache misses.

        The cache keeps the first pieces seen and never evicts. Its Arrow arrays use a tenth of the memory of a dict.
        """
        cache = self._remembered
        hits = cache.filter(pc.is_in(cache["piece"], pieces))
        misses = self._encode_new(
            pieces.filter(pc.invert(pc.is_in(pieces, hits["piece"])))
        )
        if free_slots := MAX_CACHED_PIECES - len(cache):
            cacheable = misses.filter(
                pc.less_equal(pc.binary_length(misses["piece"]), MAX_CACHED_PIECE_BYTES)
            )
            self._remembered = pa.concat_tables(
                [cache, cacheable[:free_slots]]
            ).combine_chunks()
        lookup = pa.concat_tables([hits, misses])
        return lookup["ids"].combine_chunks().take(pc.index_in(pieces, lookup["piece"]))

    def _encode_new(self, pieces: pa.Array) -> pa.Table:
        """Encode uncached pieces.

        Space-prefixed alphabetic words are concatenated before encoding, which halves the tokenizer's run time. The
        resulting ids are split back into words at the tokens that start with a space.
        """
        batches = []
        for start in range(0, len(pieces), 16 * _PIECES_PER_TEXT):
            words, non_words = [], []
            for piece in pieces.slice(start, 16 * _PIECES_PER_TEXT).to_pylist():
                (
                    words if piece[0] == " " and piece[1:].isalpha() else non_words
                ).append(piece)
            ids = np.concatenate(
                self._by_library(["", *map("".join, batched(words, _PIECES_PER_TEXT))])
            )
            offsets = (
                np.append(np.flatnonzero(np.isin(ids, self._word_starts)), len(ids))
                * TOKEN_ID_DTYPE.itemsize
            )
            batches.append(
                pa.record_batch(
                    [
                        words,
                        _array_from_offsets(ids.tobytes(), offsets, pa.large_binary()),
                    ],
                    schema=_PIECE_IDS_SCHEMA,
                )
            )
            batches.append(
                pa.record_batch(
                    [non_words, list(map(bytes, self._by_library(non_words)))],
                    schema=_PIECE_IDS_SCHEMA,
                )
            )
        return pa.Table.from_batches(batches, _PIECE_IDS_SCHEMA)

    def _by_library(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]


def _array_from_offsets(
    data: bytes, offsets: np.ndarray, value_type: pa.DataType
) -> pa.Array:
    return pa.Array.from_buffers(
        value_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    def is_context_independent(token: dict) -> bool:
        has_no_whitespace = token["content"].split() == [token["content"]]
        return has_no_whitespace and not any(
            map(token.get, ("lstrip", "rstrip", "single_word"))
        )

    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and (model.get("type"), model.get("dropout"), config.get("normalizer"))
        == ("BPE", None, None)
        and all(map(is_context_independent, config["added_tokens"]))
    )


def _build_boundary_tables(added_tokens: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's class and, for each byte pair, a bitmask of the classes that always start a word after it.

    Whitespace starts a word after non-whitespace, and punctuation after a letter. Ambiguous positions are not split.
    """
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(b" \t\r\n")] = _SPACE
    punctuation = set(".,;:!?").difference(
        *(token["content"] for token in added_tokens)
    )
    byte_classes[list(map(ord, punctuation))] = _SIGN
    boundary_masks = np.full((256, 256), _SPACE, np.uint8)
    boundary_masks[:, list(string.ascii_letters.encode())] |= _SIGN
    boundary_masks[:, : ord(" ") + 1] = 0
    for character in map(chr, range(0x80, 0x3001)):
        if character.isspace():
            boundary_masks[tuple(character.encode()[-2:])] = 0
        elif character.isalpha() and character < "Ԁ":
            boundary_masks[tuple(character.encode())] |= _SIGN
    return byte_classes, boundary_masks.ravel()
