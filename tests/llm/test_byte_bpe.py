import base64
import hashlib
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from apklake.llm import plans
from apklake.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, split_at_safe_boundaries
from apklake.llm.vocabularies import unpack_token_ids, resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support.results import table

RANK_FILE = resolve_vocabulary_path(plans.RANK_FILE)
RANKS = {
    base64.b64decode(token): int(rank)
    for token, rank in map(str.split, Path(RANK_FILE).read_text().splitlines())
}
REFERENCE_ENCODING = tiktoken.Encoding(
    "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
TEXT_FRAGMENTS = [
    "the",
    "s",
    "ll",
    "'",
    " ",
    " ",
    "\n",
    "\t",
    "12",
    ".",
    "é",
    "日本",
    "😀",
    " ",
    " ",
    "\x1c",
    "\x85",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), st.integers(1, 6))
def test_segmented_encoding_matches_full_text_encoding(text, segment_chars):
    segments = list(split_at_safe_boundaries(text, segment_chars))
    assert "".join(segments) == text
    assert [
        token
        for segment in segments
        for token in REFERENCE_ENCODING.encode_ordinary(segment)
    ] == REFERENCE_ENCODING.encode_ordinary(text)


@pytest.mark.parametrize("segment_chars", [2, 2**15])
def test_round_trips_edge_case_rows(spark, segment_chars):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(TEXT_FRAGMENTS) * 9,
        "日本語" * 30_000,
        "It's a long story. " * 20_000,
    ]
    docs = documents(spark, texts * 2, ids=[None, *range(1, len(texts))] * 2)
    codec = BytePairCodec(RANK_FILE, segment_chars)
    decoded_df = codec.decode(
        codec.encode(with_conflicting_columns(docs, "token_ids", "decoded"))
    )
    rows = collect_sorted_by_id(
        decoded_df.withColumn("ids", unpack_token_ids("token_ids"))
    )
    assert len(rows) == 2 * len(texts)
    assert_preserves_other_columns(rows)
    for row in rows:
        assert row["ids"] == REFERENCE_ENCODING.encode_ordinary(row["text"] or "")
        assert (row["n_tokens"], row["decoded"]) == (
            len(row["ids"]),
            (row["text"] or "").encode(),
        )
    assert collect_sorted_by_id(codec.round_trip(documents(spark, []))) == []


def test_round_trips_very_long_regex_match(spark):
    text = " " * 2_000_000 + "x"
    (row,) = collect_sorted_by_id(
        BytePairCodec(RANK_FILE).round_trip(documents(spark, [text]))
    )
    assert row["decoded"] == text.encode()


def test_decode_returns_raw_bytes_and_null_for_invalid_ids(spark):
    partial_char_token = struct.pack("<I", REFERENCE_ENCODING.encode_ordinary("😀")[0])
    rows = list(enumerate([partial_char_token, None, b"\1", struct.pack("<I", 10**6)]))
    decoded_df = BytePairCodec(RANK_FILE).decode(
        spark.createDataFrame(rows, "doc_id long, token_ids binary")
    )
    assert [row["decoded"] for row in collect_sorted_by_id(decoded_df)] == [
        "😀".encode()[:3],
        None,
        None,
        None,
    ]


def test_sample_report_matches_reference(spark, sample_dir):
    rows = collect_sorted_by_id(plans.byte_bpe_round_trip(spark, sample_dir))
    for row, doc in zip(rows, table(sample_dir, "documents"), strict=True):
        ids = REFERENCE_ENCODING.encode_ordinary(doc["text"])
        assert row == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
