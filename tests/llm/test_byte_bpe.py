"""Test tree-reduction BPE against a sequential reference implementation and tiktoken."""

import base64
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hopscope.llm import bpe_tree
from hopscope.llm.bpe_tree import BoundedCache, TreeCodec
from hopscope.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    load_codec,
    split_texts,
)
from hopscope.llm.tokenizing import vocabulary_file
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_rows, generate_text
from tests.support.comparing import collect_sorted_rows

BYTES = [bytes([byte]) for byte in range(256)]
LETTERS = st.text("abc", max_size=40).map(str.encode)
# Rank tokens arbitrarily to trigger merge cascades that no trained vocabulary would produce.
RANKS = st.lists(
    st.text("abc", min_size=2, max_size=5).map(str.encode), unique=True
).map(lambda tokens: {token: rank for rank, token in enumerate([*tokens, *BYTES])})


def load_tiktoken_encoding(
    path: str, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(ranks: dict[bytes, int], data: bytes) -> tuple[int, ...]:
    parts = [bytes([byte]) for byte in data]
    while ranks.keys() & (pairs := [left + right for left, right in pairwise(parts)]):
        index = pairs.index(min(ranks.keys() & pairs, key=ranks.get))
        parts[index : index + 2] = [pairs[index]]
    return tuple(ranks[part] for part in parts)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(RANKS, LETTERS, LETTERS, LETTERS)
def test_join_is_associative_and_matches_reference(ranks, first, second, third):
    codec = TreeCodec(ranks)
    data = first + second + third
    a, b, c = map(codec.reduce, (first, second, third))
    expected = reference_bpe_encode(ranks, data)
    assert (
        codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c)) == expected
    )
    assert codec.decode(np.array(expected, int)) == data


@pytest.mark.parametrize("order", [1, -1], ids=["rightwards", "leftwards"])
def test_join_window_expands_to_cover_cascading_merges(order):
    data = bytes(range(101))
    pairs = [data[index : index + 2] for index in range(100)][::order]
    ranks = {token: rank for rank, token in enumerate([*pairs, *BYTES])}
    codec = TreeCodec(ranks)
    left = codec.reduce(data[:order])
    right = codec.reduce(data[order:])
    assert codec.join(left, right) == reference_bpe_encode(ranks, data)
    assert not set(codec.join(left, right)) & {*left, *right}


@pytest.mark.parametrize(
    "unit", ["x", " ", "ab", "é", generate_text(1, 300).replace(" ", "")], ids=len
)
def test_very_long_word_is_encoded_without_splitting(unit):
    path = vocabulary_file("byte_bpe_50k.tiktoken")
    word = (unit * 50_001)[:50_001]
    expected = load_tiktoken_encoding(path, r"(?s).+").encode_ordinary(word)
    assert list(load_codec(path).encode(word.encode())) == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_documents_match_tiktoken_and_round_trip(odd_docs, name):
    path = vocabulary_file(name)
    encode = load_tiktoken_encoding(vocabulary_file(name)).encode_ordinary
    clashing_df = odd_docs.selectExpr("*", "1 as token_ids", "2 as decoded")
    result = decode_ids(encode_texts(clashing_df, path), path)
    assert result.columns == clashing_df.drop("text").columns
    assert collect_sorted_rows(
        result, "doc_id", "decoded", "token_ids", "row"
    ) == sort_rows(
        (doc_id, (text or "").encode(), encode(text or ""), "extra")
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_unicode_character_classes_match_tiktoken(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {byte: rank for rank, byte in enumerate(BYTES)}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    (matches,) = split_texts(pa.array([all_chars]), pattern)
    assert not set("".join(matches)) ^ set(
        bytes(encoding.encode_ordinary(all_chars)).decode()
    )


def test_splitting_of_recent_unicode_characters_matches_tiktoken(spark):
    path = vocabulary_file("byte_bpe_50k.tiktoken")
    texts = ["it\u088f's", "plain's", "7\U00011de0'll do \uffff\U000323b0't", ""]
    result = encode_texts(
        spark.createDataFrame(enumerate(texts), "n int, text string"), path
    )
    assert collect_sorted_rows(result) == list(
        enumerate(load_tiktoken_encoding(path).encode_ordinary_batch(texts))
    )


def test_invalid_token_ids_decode_to_null(spark):
    arrays = [
        [],
        [127],
        None,
        [64, None],
        [64] * 3000 + [50_256],
        [-1],
        [2**31 - 1],
        [2**40],
    ]
    df = spark.createDataFrame(enumerate(arrays), "number int, token_ids array<bigint>")
    decoded = collect_sorted_rows(
        decode_ids(df, vocabulary_file("byte_bpe_50k.tiktoken"))
    )
    assert [row[-1] for row in decoded] == [b"", b"\xc3", *[None] * 6]


def test_cache_stays_bounded_and_retains_earliest_entries(monkeypatch):
    monkeypatch.setattr(bpe_tree, "_MEMO_ENTRIES", 10)
    cache = BoundedCache(str.upper)
    keys = ["long" * 99, *(f"key {number}" for number in range(100))]
    assert [cache[key] for key in keys] == [key.upper() for key in keys]
    assert len(cache) <= 10 and "key 0" in cache and keys[0] not in cache


def test_rejects_invalid_vocabularies_and_patterns(no_docs):
    with pytest.raises(ValueError, match="each of the 256 bytes"):
        TreeCodec({b"a": 0})
    with pytest.raises(ValueError, match="capturing groups"):
        encode_texts(no_docs, "unused", r"(a)|b")
