"""Whitespace tokenization and exact unigram counts for a corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from hopscope.llm.columns import text
from hopscope.llm.tasks import Batches, map_batches
from hopscope.session import materialize_as_parquet

_MAX_COMMON_BYTES = 64
_COUNT_SCHEMA = pa.schema({"token": pa.string(), "count": pa.int64()})


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased words, followed by an empty string as the end token."""
    padded = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    return pc.ascii_split_whitespace(pc.ascii_lower(padded))


def token_byte_lengths(tokens: pa.Array) -> np.ndarray:
    """Return each token's length in bytes, including a one-byte terminator."""
    return pc.binary_length(tokens).to_numpy().astype(np.int64) + 1


@dataclass(frozen=True)
class UnigramModel:
    """Token ``counts`` for a corpus with ``distinct`` unique tokens and ``total`` occurrences.

    The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most ``common``
    tokens are broadcast to the executors. ``smoothing`` is added to each count in unigram scoring.
    """

    counts: DataFrame
    common: Broadcast
    total: int
    distinct: int
    smoothing: float


def train_unigram_model(
    docs: DataFrame, smoothing: float = 0.1, max_common: int = 500_000
) -> UnigramModel:
    """Count all tokens in ``docs`` and broadcast the most frequent ones.

    The broadcast holds at most ``max_common`` tokens, each up to 64 bytes long.
    """

    def count_tokens(batches: Batches) -> Batches:
        for batch in batches:
            batch_counts = pc.value_counts(split_tokens(batch["text"]).flatten())
            yield pa.record_batch(batch_counts.flatten(), _COUNT_SCHEMA)

    partial_counts = map_batches(
        docs.select(text().alias("text")), count_tokens, _COUNT_SCHEMA
    )
    counts = materialize_as_parquet(
        partial_counts.groupBy("token").agg(expr("sum(count) as count"))
    )

    # Safe to collect: counts that sum to n have fewer than sqrt(2n) distinct values.
    histogram = sorted(counts.groupBy("count").agg(count("*")).collect(), reverse=True)
    total, distinct, cutoff = 0, 0, 0
    for frequency, n_tokens in histogram:
        total = total + frequency * n_tokens
        distinct = distinct + n_tokens
        if distinct > max_common:
            cutoff = max(cutoff, frequency)
    common_df = counts.filter(
        f"count > {cutoff} and octet_length(token) <= {_MAX_COMMON_BYTES}"
    )
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        common_df.toArrow().combine_chunks()
    )
    return UnigramModel(counts, common_broadcast, total, distinct, smoothing)
