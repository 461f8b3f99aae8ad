import itertools
import struct
import zlib

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from apklake.llm import plans
from apklake.llm.piecewise_encoder import PiecewiseEncoder
from apklake.llm.token_shards import TokenShard
from apklake.llm.token_store import TokenStore
from apklake.llm.vocabularies import read_vocabulary, resolve_vocabulary_path
from apklake.llm.wavelet_matrix import WaveletMatrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, table

TOKENIZER_FILE = resolve_vocabulary_path(plans.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
ENCODER = PiecewiseEncoder(read_vocabulary(TOKENIZER_FILE))
TEXT_FRAGMENTS = [
    *"s'  \n\t.,!1éàß日😀²   　\x1c\x85\x0b́",
    "the",
    "ll",
    "<|endoftext|>",
]


def library_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 1), (511, 2), (512, 5), (513, 256), (5000, 70_000)]
)
def test_access_rank_and_select_match_linear_scan(length, alphabet):
    symbols = (np.random.default_rng(1).zipf(1.2, length) % alphabet).astype(np.uint32)
    matrix = WaveletMatrix.build(symbols)
    assert (
        matrix.symbols().tolist()
        == matrix.access(np.arange(length)).tolist()
        == symbols.tolist()
    )
    for symbol in {0, *symbols[:20].tolist(), int(symbols.max())}:
        positions = np.flatnonzero(symbols == symbol)
        assert matrix.rank(symbol, np.arange(length + 1)).tolist() == [
            0,
            *np.cumsum(symbols == symbol),
        ]
        assert (
            matrix.select(symbol, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(texts):
    encoded = ENCODER.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == list(map(library_ids, texts))


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = resolve_vocabulary_path("word_bpe_49k.json")
    text = "Two  Words, it's"
    (ids,) = PiecewiseEncoder(read_vocabulary(path)).encode([text.encode()])
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_rejects_corrupt_shard():
    content = TokenShard.build([1], [np.arange(3000)]).to_bytes()
    for corrupted in (
        content[1:],
        content[:-40],
        content[:-9] + bytes([content[-9] ^ 1]) + content[-8:],
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            TokenShard.from_bytes(corrupted)


@pytest.mark.usefixtures("nothing_is_small")
def test_store_reads_and_searches_edge_case_rows(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "# the end id # within a text",
        "the long and the short " * 5000,
    ]
    records = [*zip([-(2**63), *range(10), 2**63 - 1], texts), (None, "no id")]
    records.insert(4, records[4])
    docs_df = documents(
        spark,
        [text for _, text in records[::-1]],
        [doc_id for doc_id, _ in records[::-1]],
    )
    store = TokenStore(spark, str(tmp_path))
    store.write(
        with_conflicting_columns(docs_df, "tie", "start"),
        TOKENIZER_FILE,
        end_id=2,
        shard_tokens=20,
    )
    (tmp_path / "shards" / "left-by-a-lost-task.wm").write_bytes(b"")

    tokens_per_doc = [[*library_ids(text), 2] for _, text in records]
    sequence = list(itertools.chain(*tokens_per_doc))
    starts = [0, *itertools.accumulate(map(len, tokens_per_doc))]
    indexed_docs = [
        (doc_id, start, tokens)
        for (doc_id, _), start, tokens in zip(records, starts, tokens_per_doc)
    ]
    assert store.manifest.count() > 5
    expected = [
        (doc_id, start, len(tokens), struct.pack(f"<{len(tokens)}I", *tokens))
        for doc_id, start, tokens in indexed_docs
    ]
    assert_same_rows(store.documents(), expected)
    assert_same_rows(store.tokens(5, 20_000), list(enumerate(sequence))[5:20_000])
    assert_same_rows(
        store.counts([2, 262, 10**6]),
        [(token, sequence.count(token)) for token in (2, 262, 10**6)],
    )
    for target in (2, 262):
        occurrences = [
            (start + offset, doc_id, offset)
            for doc_id, start, tokens in indexed_docs
            for offset, token in enumerate(tokens)
            if token == target
        ]
        assert_same_rows(store.occurrences(target), occurrences)
    with pytest.raises(FileExistsError):
        store.write(docs_df, TOKENIZER_FILE, end_id=2)


def test_empty_store_has_no_documents_or_tokens(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), TOKENIZER_FILE, end_id=2)
    assert store.documents().count() == 0
    assert_same_rows(store.counts([2]), [(2, 0)])


def test_report_matches_reference_on_sample_data(spark, sample_dir, tmp_path):
    rows = collect_sorted_by_id(plans.token_shards(spark, sample_dir, str(tmp_path)))
    start = 0
    for row, doc in zip(rows, table(sample_dir, "documents"), strict=True):
        ids = [*library_ids(doc["text"]), 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert row == {
            "doc_id": doc["doc_id"],
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": checksum,
        }
        start += len(ids)
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("shards/*.wm")) < 1.5 * start
    )
