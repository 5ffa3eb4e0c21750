"""Exact token counts for every prefix of a text, for truncating to a budget without re-encoding.

Truncating an encoding is not equivalent to encoding the truncated text, and a longer prefix can
even have fewer tokens. However, a token sequence is a valid BPE encoding if and only if each
adjacent pair is the encoding of its own text (Berglund and van der Merwe, 2023). Exactly one token
ending at each position can therefore follow the last token of the preceding prefix, which gives::

    count[end] = count[end - len(token)] + 1
"""

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    least,
    left,
    lit,
    make_valid_utf8,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from hopscope.llm.columns import pack_row, unpack_row, text
from hopscope.llm.tasks import Batches, map_batches, to_byte_buffers
from hopscope.llm.tokenizing import PROBE_TEXT, FragmentCache

# SentencePiece's whitespace marker.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# An out-of-vocabulary character. It never merges, so it is safe to prepend to any text.
_NONCHARACTER = chr(0xFFFF)
# Sentinel token id for the start of a text or a character encoded with byte fallback.
_NO_TOKEN = -1


def with_prefix_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``prefix_counts``, where element n is the token count of the text's first n characters.

    ``model_path`` must be a SentencePiece BPE model with byte fallback and no text normalisation;
    other models are rejected. A null or empty text produces ``[0]``, and long texts are counted in
    full. Rows are processed independently without a shuffle, so nulls, duplicates and empty input
    pass through. An existing ``prefix_counts`` column is overwritten.
    """

    def count_prefix_tokens(batches: Batches) -> Batches:
        counter = _load_counter(model_path)
        for batch in batches:
            yield pa.record_batch(
                {"row": batch["row"], "prefix_counts": counter(batch["text"])}
            )

    packed_df = pack_row(docs, make_valid_utf8(text()).alias("text"))
    counts_field = StructField("prefix_counts", ArrayType(IntegerType()))
    counts_df = map_batches(
        packed_df,
        count_prefix_tokens,
        StructType([packed_df.schema["row"], counts_field]),
    )
    return unpack_row(counts_df, ["prefix_counts"])


def token_count(characters: Column | int | None = None) -> Column:
    """Return the token count of the full text, or of its prefix of length ``characters``."""
    counts = col("prefix_counts")
    text_length = size(counts) - 1
    prefix_length = (
        text_length if characters is None else least(lit(characters), text_length)
    )
    return get(counts, prefix_length).cast("bigint")


def longest_prefix(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    counts = col("prefix_counts")
    valid_lengths = transform(
        counts, lambda count, length: when(count <= budget, length)
    )
    full_length = when(token_count() <= budget, size(counts) - 1)
    return full_length.otherwise(array_max(valid_lengths)).cast("bigint")


def truncated(budget: Column | int) -> Column:
    """Truncate the text to its :func:`longest_prefix` within the token budget."""
    return left(text(), longest_prefix(budget))


class PrefixCounter:
    """Prefix token counter for one model, using dynamic programming cached per distinct word."""

    def __init__(self, model_path: str):
        self._model = model = SentencePieceProcessor(model_file=model_path)
        self._lead_tokens = len(model.encode(_NONCHARACTER))
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._tokens = {
            token_id: model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_token_checks)
        }
        self._matcher = ahocorasick.Automaton()
        for token_id, token in self._tokens.items():
            self._matcher.add_word(token, (token_id, len(token)))
        self._matcher.make_automaton()
        self._can_follow = lru_cache(maxsize=1 << 18)(self._is_own_encoding)
        self._cache = FragmentCache(
            lambda words: pa.array(map(self._steps, words), pa.large_binary())
        )

        expected = [
            len(model.encode(PROBE_TEXT[:end])) for end in range(len(PROBE_TEXT) + 1)
        ]
        has_multiword_tokens = any(
            " " in token.lstrip(" ") for token in self._tokens.values()
        )
        if has_multiword_tokens or self(pa.array([PROBE_TEXT])).to_pylist() != [
            expected
        ]:
            raise ValueError(
                f"{model_path} is not a plain BPE model with byte fallback"
            )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token counts for all prefixes of each text."""
        data, offsets = to_byte_buffers(pc.replace_substring(texts, _SPACE_MARK, " "))
        # The model prepends a space to each text. Its output position is used for the empty prefix.
        data = np.insert(data, offsets[:-1], ord(" "))
        is_word_start = data == ord(" ")
        is_word_start[1:] &= data[:-1] != ord(" ")
        deltas = self._cache.apply(
            data, offsets + np.arange(len(offsets)), is_word_start
        )

        deltas, offsets = to_byte_buffers(deltas)
        counts = deltas.view(np.int8).astype(np.int32)
        counts[offsets[1:-1]] -= np.add.reduceat(counts, offsets[:-1], dtype=np.int32)[
            :-1
        ]
        np.cumsum(counts, out=counts)
        counts[offsets[:-1]] = 0
        return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)

    def _steps(self, word: str) -> bytes:
        """Return the token count delta for each character of ``word``, as signed bytes."""
        last_tokens = [_NO_TOKEN]
        counts = [0]
        can_follow = self._can_follow
        n_processed = 0
        for end_idx, (token_id, length) in self._matcher.iter(word):
            if end_idx < n_processed:
                continue
            if end_idx > n_processed:
                _append_byte_fallback(word[n_processed:end_idx], last_tokens, counts)
                n_processed = end_idx
            if can_follow(last_tokens[-length], token_id):
                last_tokens.append(token_id)
                counts.append(counts[-length] + 1)
                n_processed += 1
        _append_byte_fallback(word[n_processed:], last_tokens, counts)
        return bytes([(curr - prev) & 0xFF for prev, curr in zip(counts, counts[1:])])

    def _is_own_encoding(self, left_id: int, right_id: int) -> bool:
        pair = [right_id] if left_id == _NO_TOKEN else [left_id, right_id]
        pair_text = "".join(self._tokens[token_id] for token_id in pair)
        return (
            self._model.encode(_NONCHARACTER + pair_text)[self._lead_tokens :] == pair
        )


def _append_byte_fallback(
    characters: str, last_tokens: list[int], counts: list[int]
) -> None:
    for character in characters:
        last_tokens.append(_NO_TOKEN)
        counts.append(counts[-1] + len(character.encode()))


@lru_cache(maxsize=1)
def _load_counter(model_path: str) -> PrefixCounter:
    return PrefixCounter(model_path)
