"""Queries that run each operator on a full table in ``data_dir`` and return summary rows."""

import math
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from hopscope import defaults
from hopscope.llm.byte_bpe import encode_texts
from hopscope.llm.columns import text
from hopscope.llm.exact_duplicates import find_exact_duplicates
from hopscope.llm.language_model import TABLE_BYTES, train_language_model
from hopscope.llm.mixing import Source, mix_sources
from hopscope.llm.near_duplicates import find_near_duplicates
from hopscope.llm.odd_sketches import SimilarityConfig
from hopscope.llm.packing import pack_documents
from hopscope.llm.prefix_counts import longest_prefix, token_count, with_prefix_counts
from hopscope.llm.quality import METRIC_COLUMNS, VERDICT_COLUMNS, assess_quality
from hopscope.llm.records import read_records, write_records
from hopscope.llm.sharding import assign_shards
from hopscope.llm.tokenizing import vocabulary_file
from hopscope.llm.warc import read_archives, write_archives
from hopscope.session import create_scratch_folder

__all__ = [
    "archived_pages",
    "bpe_round_trip",
    "document_shards",
    "exact_duplicate_groups",
    "language_model_scores",
    "near_duplicate_groups",
    "packed_pieces",
    "quality_verdicts",
    "source_mix",
    "token_counts",
    "token_records",
]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 10% holdout set, which includes null ids."""
    return (
        crc32(coalesce(col("doc_id").cast("string"), lit("")).cast("binary")) % 10 == 0
    )


def rotating_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return list(islice(cycle((1, 2, 3)), len(sources)))


def language_model_scores(
    spark: SparkSession, data_dir: str, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Return each text's log10 probability under a context-mixing model and a unigram baseline.

    Both models are trained on all documents outside the holdout set, and score every row.
    """
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~is_held_out()), table_bytes=table_bytes)
    return model.score(docs).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.words.total).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        "bits_per_byte",
        "blended_bits_per_byte",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the position of each piece."""
    pieces = pack_for_training(read_documents(spark, data_dir))
    return pieces.drop("token_ids")


def pack_for_training(docs: DataFrame, in_order: bool = False) -> DataFrame:
    """Pack ``docs`` using byte-level BPE and return each piece with its token ids and checksum."""
    tokenizer_path = vocabulary_file("byte_bpe_50k.json")
    pieces = pack_documents(
        docs, tokenizer_path, end_id=1, window=2048, in_order=in_order
    )
    return pieces.selectExpr(
        *("doc_id", "start", "length", "crc32(token_ids) as ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "token_ids"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each record's metadata."""
    folder = folder or f"{create_scratch_folder(spark, 'pages')}/archives"
    write_archives(
        spark.read.parquet(f"{data_dir}/pages.parquet"), folder, defaults.AS_OF
    )
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Return each text's token count and the number of characters that fit in ``limit`` tokens."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_prefix_counts(docs, vocabulary_file("piece_bpe_32k.model")).select(
        "doc_id",
        octet_length(text()).cast("bigint").alias("n_bytes"),
        token_count().alias("n_tokens"),
        (token_count() > limit).alias("over_limit"),
        longest_prefix(limit).alias("chars_within_limit"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicates into connected components and mark the first of each as kept."""
    groups = find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(threshold)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def token_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents' token ids as binary records, read them back and summarize each one."""
    folder = folder or f"{create_scratch_folder(spark, 'tokens')}/records"
    docs = read_documents(spark, data_dir)
    write_records(docs, folder, vocabulary_file("word_bpe_49k.json"), end_id=2)
    return read_records(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) as ids_crc32"
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign the documents to shards whose row counts differ by at most one."""
    doc_metadata = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text()).cast("bigint") + 1).alias("size"),
        crc32(text().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, shards).selectExpr(
        *doc_metadata.columns,
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after normalizing whitespace and mark the first of each as kept."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources using :func:`rotating_weights` and return the amount sampled per document.

    ``shard_words`` breaks that amount down as ``shard:words`` pairs, such as ``3:120 9:45``.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    shares = mix_sources(docs, rotating_weights).shares_by_shard()
    return shares.selectExpr(
        *(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "get(shards, 0).shard first_shard",
        ),
        "array_join(transform(shards, span -> span.shard || ':' || span.words), ' ') shard_words",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and whether enough text remains after removing source boilerplate."""
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id", *METRIC_COLUMNS, *VERDICT_COLUMNS
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text with byte-level BPE and return digests of both results."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_texts(
        docs, vocabulary_file("byte_bpe_50k.tiktoken"), decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) as n_tokens",
        "sha2(array_join(cast(token_ids as array<string>), ' '), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )
