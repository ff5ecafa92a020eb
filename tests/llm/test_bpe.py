import os
import random
import tracemalloc
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetcells.llm import bpe, queries
from fleetcells.runtime import create_local_df
from tests.llm.support import (
    make_invalid_utf8_document,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    collect_rows,
    sha256,
)
from tests.support.compare import assert_same_rows

SINGLE_BYTE_TOKENS = tuple(bytes([byte]) for byte in range(256))
EDGE_CASE_DOCUMENTS = [*make_edge_case_documents(), (20, "a<|endoftext|>")]


def build_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.read_vocabulary(spark)


@pytest.fixture(scope="module", params=[bpe.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def both_encoders(spark, request):
    vocabulary = bpe.read_vocabulary(
        spark, Path(os.environ[bpe.FOLDER_VARIABLE], request.param).as_uri()
    )
    return bpe.Encoder(vocabulary).encode, build_reference_encoder(vocabulary)


@settings(max_examples=400, deadline=None, database=None)
@given(st.text() | st.text("aeinst -=.'\n0", max_size=80))
def test_arbitrary_text_matches_tiktoken(both_encoders, text):
    encode, reference_encode = both_encoders
    assert encode(text).tolist() == reference_encode(text)


def test_long_repeated_sequences_match_tiktoken(both_encoders):
    encode, reference_encode = both_encoders
    for unit in ("a", " ", "-", "=", "\n", "0", "ab", "ÃÂ", "文", "😀"):
        for n_repeats in (*range(1, 70), 5001):
            assert encode(unit * n_repeats).tolist() == reference_encode(
                unit * n_repeats
            )


def test_unicode_code_points_match_tiktoken(vocabulary):
    encode = bpe.Encoder(vocabulary).encode
    reference_encode = build_reference_encoder(vocabulary)
    for start in [*range(0, 0xD800, 0x800), *range(0xE000, 0x34000, 0x800)]:
        text = "".join(
            f"{chr(code_point)}'s " for code_point in range(start, start + 0x800)
        )
        assert encode(text).tolist() == reference_encode(text), hex(start)


def test_token_unreachable_by_merges_only_matches_whole_pretoken():
    vocabulary = bpe.Vocabulary(
        (*SINGLE_BYTE_TOKENS, b"bc", b"ab", b"cd", b"abcd", b"aa", b"aaa", b"dad")
    )
    encode = bpe.Encoder(vocabulary).encode
    reference_encode = build_reference_encoder(vocabulary)
    rng = random.Random(1)
    for text in ("".join(rng.choices("abcd", k=rng.randrange(9))) for _ in range(3000)):
        assert encode(text).tolist() == reference_encode(text)


def test_cache_size_limit_does_not_change_token_ids(vocabulary, monkeypatch):
    encoder = bpe.Encoder(vocabulary)
    text = generate_text(1, 3000)
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 100)
    assert encoder.encode(text).tolist() == build_reference_encoder(vocabulary)(text)
    assert len(encoder._encoded) <= 100 and len(encoder._fits) <= 100


def test_long_repeated_sequence_uses_bounded_memory_and_is_not_cached(vocabulary):
    encoder = bpe.Encoder(vocabulary)
    text = "-" * 20_000
    tracemalloc.start()
    try:
        token_ids = encoder.encode(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert token_ids.tolist() == build_reference_encoder(vocabulary)(text)
    assert peak_bytes < 40 * len(text) and text not in encoder._encoded


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="256 single bytes"):
        bpe.Vocabulary(SINGLE_BYTE_TOKENS[1:])


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS, [(1, None)], []], ids=["odd", "null", "none"]
)
def test_edge_cases_round_trip(spark, vocabulary, rows):
    reference_encode = build_reference_encoder(vocabulary)
    result_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert_same_rows(
        result_df,
        [
            (doc_id, reference_encode(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary):
    assert (
        bpe.round_trip(make_invalid_utf8_document(spark), vocabulary).first().decoded
        == "a\ufffd".encode()
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [
        (1, None),
        (2, [64, 65]),
        (3, [64, -1]),
        (4, [len(vocabulary.tokens)]),
        (5, [None]),
    ]
    result_df = bpe.decode(
        create_local_df(spark, rows, "doc_id bigint, ids array<int>"), vocabulary
    )
    assert_same_rows(
        result_df.drop("ids"), [(1, b""), (2, b"ab"), (3, None), (4, None), (5, None)]
    )


def test_query_matches_tiktoken_without_shuffle(spark, vocabulary, corpus_dir):
    reference_encode = build_reference_encoder(vocabulary)
    expected = []
    for doc_id, text in collect_rows(spark, corpus_dir):
        token_ids = reference_encode(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(text),
            )
        )
    result_df = queries.token_round_trip(spark, corpus_dir)
    assert_same_rows(result_df, expected)
    assert "Exchange" not in get_executed_plan(result_df)
