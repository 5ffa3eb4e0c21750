"""Test the queries on full tables and the corpus pipeline end to end."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from hopscope.llm import queries, queries_sql
from hopscope.llm.tokenizing import ID_TYPE, vocabulary_file
from hopscope.session import materialize_as_parquet
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.llm.test_byte_bpe import load_tiktoken_encoding
from tests.support.comparing import assert_same_rows, collect_sorted_rows, run_sql

QUERIES_WITH_SQL = (
    "archived_pages",
    "exact_duplicate_groups",
    "near_duplicate_groups",
    "quality_verdicts",
)
QUERIES_WITHOUT_SQL = (
    "language_model_scores",
    "packed_pieces",
    "token_counts",
    "token_records",
    "document_shards",
    "source_mix",
    "bpe_round_trip",
)


@pytest.fixture(scope="module")
def sample(small_dir) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )


@pytest.fixture(scope="module")
def empty_dir(no_docs, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    no_docs.write.parquet(f"{data_dir}/documents.parquet")
    no_docs.selectExpr("doc_id page_id", "source url", "text html").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_dir, name):
    expected = run_sql(getattr(queries_sql, name.upper()), medium_dir)
    assert_same_rows(getattr(queries, name)(spark, medium_dir), expected)


@pytest.mark.parametrize("name", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []


def test_token_counts_match_sentencepiece(spark, small_dir, sample):
    tokenizer = SentencePieceProcessor(
        model_file=vocabulary_file("piece_bpe_32k.model")
    )
    expected_counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in sample
    ]
    limit = expected_counts[0][2]
    counts_df = queries.token_counts(spark, small_dir, limit).drop("chars_within_limit")
    assert collect_sorted_rows(counts_df) == [
        (*row, row[2] > limit) for row in expected_counts
    ]


def test_token_record_checksums_match_reference_tokenizer(spark, small_dir, sample):
    tokenizer = Tokenizer.from_file(vocabulary_file("word_bpe_49k.json"))
    expected = []
    offset = 0
    for doc_id, text in sample:
        ids = np.array([*tokenizer.encode(text).ids, 2], ID_TYPE)
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_rows(queries.token_records(spark, small_dir)) == expected


def test_bpe_round_trip_digests_match_tiktoken_and_original_text(
    spark, small_dir, sample
):
    encode = load_tiktoken_encoding(
        vocabulary_file("byte_bpe_50k.tiktoken")
    ).encode_ordinary
    expected = []
    for doc_id, text in sample:
        ids = [str(token_id) for token_id in encode(text)]
        digests = (
            sha256(content.encode()).hexdigest() for content in (" ".join(ids), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.bpe_round_trip(spark, small_dir)) == expected


def test_shards_have_correct_document_metadata_and_are_balanced(
    spark, small_dir, sample
):
    shards = queries.document_shards(spark, small_dir).toArrow()
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode())) for n, text in sample
    ]
    assert collect_sorted_rows(shards, "doc_id", "size", "text_crc32") == expected
    docs_per_shard = Counter(shards["shard"].to_pylist())
    assert (
        sorted(docs_per_shard) == list(range(16))
        and max(docs_per_shard.values()) - min(docs_per_shard.values()) <= 1
    )


@pytest.mark.parametrize(
    "query", [queries.document_shards, queries.quality_verdicts, queries.source_mix]
)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_each_pipeline_stage_produces_expected_output(spark):
    text = generate_text(50, 200)
    synthetic_rows = [
        *(
            (100 + n, f"{generate_text(100 + n)}\nA made-up footer", "c")
            for n in range(8)
        ),
        (110, generate_text(100), "d"),
        *(
            (111, text, "c"),
            (112, text.replace(" ", "\t"), "d"),
            (113, f"{text} more", "d"),
        ),
    ]
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, *synthetic_rows]).selectExpr(
        "*", "bigint(length(text)) n_chars"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize_as_parquet(
            stage(spark, [docs, *results.values()][-1], "unused")
        )
    *filtered_dfs, pieces = results.values()
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    assert (
        filtered_dfs[0]
        .where("n_chars != length(text) or text like '%footer'")
        .isEmpty()
    )

    after_quality, after_exact_dedup, after_near_dedup, after_mixing = (
        Counter(row.doc_id for row in df.collect()) for df in filtered_dfs
    )
    assert not after_quality.keys() & range(12)
    assert after_quality - after_exact_dedup == Counter([22, 22, 23, 110, 112])
    assert after_exact_dedup - after_near_dedup == Counter([113])
    assert after_mixing.keys() <= after_near_dedup.keys() and after_mixing[111] == 3
    assert (
        Counter(row.doc_id for row in pieces.where("start = 0").collect())
        == after_mixing
    )


def test_pipeline_runs_on_empty_table(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
