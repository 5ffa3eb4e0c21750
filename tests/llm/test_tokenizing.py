"""Compare token IDs and prefix counts with the tokenizer libraries' output on unsplit texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from hopscope.llm import prefix_counts
from hopscope.llm.tasks import to_byte_buffers
from hopscope.llm.tokenizing import ID_TYPE, Encoder, FragmentCache, vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_documents,
    generate_text,
)
from tests.support.comparing import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\x85\u2003\u3000\u180e\u0301▁\x1c.,'!1sAéΣ漢😀",
    " ",
    "  ",
    "'s",
    "the",
    "ing",
]
TEXT_LISTS = st.lists(
    st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=2),
        max_size=25,
    ).map("".join),
    min_size=1,
    max_size=5,
)
thorough_settings = settings(
    max_examples=500, deadline=None, derandomize=True, database=None
)


def encode_to_ids(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    path = vocabulary_file(request.param)
    return Encoder(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def model_path() -> str:
    return vocabulary_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def counter(model_path) -> prefix_counts.PrefixCounter:
    return prefix_counts.PrefixCounter(model_path)


@thorough_settings
@given(texts=TEXT_LISTS | st.just([*EDGE_CASE_TEXTS[1:]]))
def test_fragment_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_to_ids(encoder, texts) == expected


def test_falls_back_to_full_text_when_splitting_is_unsafe(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(path := str(tmp_path / "prepending.json"))
    assert encode_to_ids(Encoder(path), ["one two"]) == [
        tokenizer.encode("one two").ids
    ]


def test_cache_eviction_preserves_results():
    computed = []

    def to_uppercase(fragments: list[str]) -> pa.Array:
        computed.extend(fragments)
        return pa.array([fragment.upper() for fragment in fragments], pa.large_binary())

    def assert_cache_output(cache: FragmentCache, text: str) -> None:
        data, offsets = to_byte_buffers(pa.array([text, ""]))
        assert cache.apply(data, offsets, data == 32).to_pylist() == [
            text.upper().encode(),
            b"",
        ]

    texts = [generate_text(seed % 5) for seed in range(15)]
    for max_bytes, expect_recompute in ((1 << 20, False), (3000, True)):
        cache = FragmentCache(to_uppercase, max_bytes)
        computed.clear()
        for text in texts:
            assert_cache_output(cache, text)
        assert (len(computed) > len(set(computed))) == expect_recompute


@thorough_settings
@given(
    texts=TEXT_LISTS
    | st.just([text[:300] for text in (*EDGE_CASE_TEXTS[1:], generate_text(1))])
)
def test_prefix_counts_match_encoding_each_prefix(counter, model, texts):
    expected = [
        [len(model.encode(text[:n])) for n in range(len(text) + 1)] for text in texts
    ]
    assert counter(pa.array(texts)).to_pylist() == expected


def test_with_prefix_counts_handles_edge_cases_and_preserves_columns(
    odd_docs, model, model_path
):
    counts_df = prefix_counts.with_prefix_counts(odd_docs, model_path)
    assert counts_df.columns == odd_docs.columns
    expected = [
        (doc_id, len(model.encode(text or "")), "extra")
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    totals_df = counts_df.select("doc_id", prefix_counts.token_count(), "row")
    assert collect_sorted_rows(totals_df) == sort_rows(expected)


def test_stored_counts_support_truncation_without_tokenizer(
    spark, model, model_path, tmp_path
):
    text = "The international understanding 😀 of " + generate_text(1, 6)
    budgets = range(0, 30, 2)
    counts = [len(model.encode(text[:n])) for n in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = prefix_counts.with_prefix_counts(
        documents(spark, make_documents(text)), model_path
    )
    counts_df.write.parquet(path := str(tmp_path / "counted"))
    select_exprs = [
        *map(prefix_counts.truncated, budgets),
        *map(prefix_counts.token_count, (0, 9, 999)),
    ]
    max_lengths = [
        max(n for n, count in enumerate(counts) if count <= budget)
        for budget in budgets
    ]
    actual = spark.read.parquet(path).select(*select_exprs).first()
    assert list(actual) == [*(text[:n] for n in max_lengths), 0, counts[9], counts[-1]]
