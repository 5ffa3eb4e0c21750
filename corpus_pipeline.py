"""Pipeline from raw documents to packed training sequences. Part of ``hopscope.llm``.

Each stage takes the session, the previous stage's output, and the input table directory. Every
stage except the last preserves its input columns, including extra columns and conflicting names.
See each stage's underlying operator for how it handles nulls, duplicate rows and other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hopscope.llm.exact_duplicates import drop_exact_duplicates
from hopscope.llm.mixing import mix_sources
from hopscope.llm.near_duplicates import drop_near_duplicates
from hopscope.llm.odd_sketches import SimilarityConfig
from hopscope.llm.quality import apply_quality_rules
from hopscope.llm.queries import pack_for_training, read_documents, rotating_weights
from hopscope.session import materialize_as_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive and boilerplate-heavy documents.

    Null and empty texts are dropped. ``n_chars``, if present, is updated to the new length.
    All other columns are preserved, regardless of their names.
    """
    filtered_df = apply_quality_rules(docs)
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and keeping one row with the smallest id.

    Null and empty texts are treated as equal. All columns are preserved, regardless of their names.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts with no words are always kept. All columns are preserved, regardless of their names.
    """
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting each document zero to three times.

    Rows are returned by shard, in seeded order, with all columns preserved.
    """
    return mix_sources(docs, rotating_weights).in_training_order()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack them in order into 2048-token sequences."""
    return pack_for_training(docs, in_order=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
