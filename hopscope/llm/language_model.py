"""Text scoring with a context-mixing model, plus an exact unigram model for comparison.

Context mixing encodes every bit of a text. Its hash tables grow with the vocabulary but are capped,
because each worker holds a copy. Beyond the cap, hash collisions degrade predictions for rare
words. The unigram count table has no such cap, so interpolating the two models shows the cost of
the collisions. Common words are broadcast and the rest are looked up with a join, which keeps the
common words from skewing it. Texts are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from hopscope.llm.columns import text
from hopscope.llm.context_mixing import ContextModel, Predictors, train_context_model
from hopscope.llm.tasks import Batches, map_batches, require_worker_memory
from hopscope.llm.unigrams import (
    UnigramModel,
    split_tokens,
    token_byte_lengths,
    train_unigram_model,
)
from hopscope.session import materialize_as_parquet

TABLE_BYTES = 256 << 20

# Per-document sums, plus the tokens outside the common vocabulary and their context-mixing bits.
_PARTIAL_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_bytes": pa.int64(),
        "mixing_bits": pa.float64(),
        "n_known": pa.int64(),
        "unigram_gain": pa.float64(),
        "saved_bits": pa.float64(),
        "token": pa.list_(pa.string()),
        "bits": pa.list_(pa.float32()),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A context-mixing model (``contexts``) paired with a unigram model (``words``).

    ``word_share`` is the unigram model's weight when interpolating token probabilities.
    """

    contexts: ContextModel
    words: UnigramModel
    word_share: float = 0.5

    def __post_init__(self):
        if not 0 < self.word_share < 1:
            raise ValueError("word_share must lie between 0 and 1")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` with its context-mixing ``bits`` and ``bits_per_byte``.

        For comparison, ``blended_bits_per_byte`` is the rate under the interpolated model, and
        ``unigram_score`` is the log10 probability under the smoothed unigram model alone.
        ``n_known`` is how many of the ``n_tokens`` occur in the training data.

        A null or wordless text is scored as just the end token, and long texts are not truncated.
        Null ids and duplicate rows are scored normally, empty input gives empty output, and other
        columns are ignored. With no training data, the vocabulary is empty and a byte costs 8 bits.
        """
        partial_scores = self._score_common(docs).withColumn(
            "number", monotonically_increasing_id()
        )
        partial_scores = materialize_as_parquet(partial_scores)
        unigrams, n_tokens = self.words, col("n_tokens")
        unseen_score = -math.log10(
            unigrams.total / unigrams.smoothing + unigrams.distinct + 1
        )
        unseen_bits = -math.log2(1 - self.word_share) if unigrams.total else 0
        gain = expr("unigram_gain + coalesce(rare_gain, 0)")
        blended = n_tokens * unseen_bits + expr(
            "mixing_bits - saved_bits - nvl(rare_saved, 0)"
        )
        return partial_scores.join(
            self._score_rare(partial_scores), "number", "left"
        ).select(
            "doc_id",
            "n_tokens",
            expr("n_known + coalesce(n_rare, 0) as n_known"),
            (n_tokens * unseen_score + gain).alias("unigram_score"),
            expr("mixing_bits as bits"),
            expr("mixing_bits / n_bytes as bits_per_byte"),
            (blended / col("n_bytes")).alias("blended_bits_per_byte"),
        )

    @property
    def _count_weight(self) -> float:
        """The probability added per token occurrence, relative to the context model's weight."""
        return self.word_share / (1 - self.word_share) / max(self.words.total, 1)

    def _score_common(self, docs: DataFrame) -> DataFrame:
        """Score all tokens by context mixing and sum the common tokens' gains over unseen ones."""
        context_model = self.contexts
        common_counts = self.words.common
        smoothing = self.words.smoothing
        count_weight = self._count_weight

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                token_lists = split_tokens(batch["text"])
                tokens, offsets = token_lists.flatten(), token_lists.offsets.to_numpy()
                bits = context_model.token_bits(token_lists)
                counts = _look_up_counts(tokens, common_counts.value)
                with np.errstate(divide="ignore"):
                    saved_bits = np.logaddexp2(0, bits + np.log2(counts * count_weight))
                gains = np.log10(1 + counts / smoothing)
                per_token = (
                    token_byte_lengths(tokens),
                    bits,
                    np.sign(counts),
                    gains,
                    saved_bits,
                )
                sums = [np.add.reduceat(values, offsets[:-1]) for values in per_token]

                rare_indices = np.flatnonzero(counts == 0)
                rare_offsets = np.searchsorted(rare_indices, offsets).astype(np.int32)
                rare_cols = tokens.take(rare_indices), bits[rare_indices].astype(
                    np.float32
                )
                rare_lists = [
                    pa.ListArray.from_arrays(rare_offsets, values)
                    for values in rare_cols
                ]
                columns = [batch["doc_id"], np.diff(offsets), *sums, *rare_lists]
                yield pa.record_batch(columns, _PARTIAL_SCORE_SCHEMA)

        texts = docs.select(col("doc_id").cast("bigint"), text().alias("text"))
        return map_batches(texts, score_batches, _PARTIAL_SCORE_SCHEMA)

    def _score_rare(self, partial_scores: DataFrame) -> DataFrame:
        """Compute the same gains as :meth:`_score_common` for rare in-vocabulary tokens."""
        # Numerically stable log2(1 + 2 ** log_ratio), which avoids overflow on long words.
        log_ratio = col("bits") + log2(col("count") * self._count_weight)
        saved_bits = greatest(log_ratio, lit(0)) + log2(1 + F.pow(2, -F.abs(log_ratio)))
        return (
            partial_scores.selectExpr("number", "inline(arrays_zip(token, bits))")
            .join(self.words.counts, "token")
            .groupBy("number")
            .agg(
                expr("count(*) as n_rare"),
                F.sum(log10(1 + col("count") / self.words.smoothing)).alias(
                    "rare_gain"
                ),
                F.sum(saved_bits).alias("rare_saved"),
            )
        )


def train_language_model(
    docs: DataFrame,
    predictors: Predictors | None = None,
    table_bytes: int = TABLE_BYTES,
) -> LanguageModel:
    """Train the unigram and context-mixing models on the full text of every row in ``docs``.

    If ``predictors`` is omitted, it is sized for the vocabulary, up to ``table_bytes`` at 4 bytes
    per cell. A worker stores the table in half of that budget (five eighths while fitting the
    mixer), leaving the rest as working memory. The model does not depend on the cluster, and
    training fails if the Python worker memory limit is below the budget.
    """
    unigrams = train_unigram_model(docs)
    if predictors is None:
        vocab_bytes = (
            unigrams.counts.selectExpr("sum(octet_length(token) + 1)").first()[0] or 0
        )
        predictors = Predictors().grown_for(vocab_bytes, table_bytes)
    require_worker_memory(docs.sparkSession, 4 * predictors.cells, "lower table_bytes")
    return LanguageModel(train_context_model(docs, predictors), unigrams)


def _look_up_counts(tokens: pa.Array, vocab: pa.Table) -> np.ndarray:
    """Return each token's count in ``vocab``, or 0. Builds the hash table on the smaller side."""
    encoded = pc.dictionary_encode(tokens)
    indices = pc.index_in(vocab["token"], encoded.dictionary)
    counts = np.zeros(len(encoded.dictionary), np.int64)
    counts[indices.drop_null().to_numpy()] = (
        vocab["count"].filter(indices.is_valid()).to_numpy()
    )
    return counts[encoded.indices.to_numpy()]
