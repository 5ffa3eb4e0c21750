"""Encode and decode text using a byte-level BPE vocabulary in ``.tiktoken`` format.

No tokenizer library is required: tasks run the tree reduction in :mod:`hopscope.llm.bpe_tree` with
bounded memory and no shuffle. The vocabulary file must be readable from every executor.
"""

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from hopscope.llm.bpe_tree import BoundedCache, TreeCodec
from hopscope.llm.columns import pack_row, unpack_row, text
from hopscope.llm.tasks import Batches, map_batches

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and digits added after Unicode 16.0, as hexadecimal code points. The regex module
# recognizes them, whereas tiktoken treats them as unassigned.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_AFTER_UNICODE_16_PATTERN = "[{}]".format(
    regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16)
)
_NONCHARACTER = "\uffff"

_TOKEN_IDS_FIELD = StructField("token_ids", ArrayType(IntegerType()))
_DECODED_FIELD = StructField("decoded", BinaryType())


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    *,
    decode: bool = False
) -> DataFrame:
    """Replace ``text`` with a ``token_ids`` array, encoding each match of ``pattern`` separately.

    If ``decode`` is set, also apply :func:`decode_ids` in the same worker, avoiding a second one.

    Special tokens are treated as ordinary text. Null or empty text produces an empty array, and
    texts and words are never truncated. Merges of equal rank are applied leftmost first. Duplicate
    rows and rows with a null id pass through, and empty input produces an empty result. Other
    columns are preserved, except that an existing ``token_ids`` column is overwritten.
    """
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern can't have capturing groups")

    def encode_batches(batches: Batches) -> Batches:
        get_ids = _get_piece_cache(ranks_path).__getitem__
        for batch in batches:
            packed = [
                b"".join(map(get_ids, doc))
                for doc in split_texts(batch["text"], pattern)
            ]
            offsets = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(packed), np.int32)
            )
            encoded = pa.record_batch({"row": batch["row"], "token_ids": ids})
            yield _with_decoded(ranks_path, encoded) if decode else encoded

    packed_df = pack_row(docs, text().alias("text"), without="text")
    fields = [_TOKEN_IDS_FIELD, _DECODED_FIELD] if decode else [_TOKEN_IDS_FIELD]
    result = map_batches(
        packed_df, encode_batches, StructType([packed_df.schema["row"], *fields])
    )
    return unpack_row(result, [field.name for field in fields]).drop("text")


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, overwriting it if it already exists.

    The output is binary because an arbitrary slice of ids may end mid-character. An empty array
    decodes to empty bytes. The result is null if the array is null or contains a null or unknown
    id. Arrays are never truncated, and all rows and other columns are preserved.
    """

    def decode_batches(batches: Batches) -> Batches:
        return (_with_decoded(ranks_path, batch) for batch in batches)

    packed_df = pack_row(df, col("token_ids"), without="token_ids")
    result = map_batches(
        packed_df, decode_batches, StructType([*packed_df.schema, _DECODED_FIELD])
    )
    return unpack_row(result, ["token_ids", "decoded"])


def split_texts(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` in each text, using Unicode 16.0 letter and digit classes.

    Letters and digits from later versions are masked with an unassigned character during matching.
    """
    splitter = regex.compile(pattern)
    needs_masking = pc.match_substring_regex(texts, _AFTER_UNICODE_16_PATTERN)
    for doc_text, should_mask in zip(texts.to_pylist(), needs_masking.to_pylist()):
        if should_mask:
            matches = splitter.finditer(
                regex.sub(_AFTER_UNICODE_16_PATTERN, _NONCHARACTER, doc_text)
            )
            yield [doc_text[match.start() : match.end()] for match in matches]
        else:
            yield splitter.findall(doc_text)


@lru_cache(maxsize=1)
def load_codec(ranks_path: str) -> TreeCodec:
    """Load a codec from a file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(ranks_path).read_bytes().splitlines()))
    return TreeCodec({base64.b64decode(token): int(rank) for token, rank in lines})


@lru_cache(maxsize=1)
def _get_piece_cache(ranks_path: str) -> BoundedCache:
    """Return the per-worker cache mapping pieces to packed int32 token ids, reused across tasks."""
    encode = load_codec(ranks_path).encode
    return BoundedCache(lambda piece: array("i", encode(piece.encode())).tobytes())


def _with_decoded(ranks_path: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    codec = load_codec(ranks_path)
    id_lists = batch["token_ids"]
    ids = id_lists.values.fill_null(-1).to_numpy()
    offsets = id_lists.offsets.to_pylist()
    spans = zip(offsets, offsets[1:], id_lists.is_valid().to_pylist())
    texts = [
        codec.decode(ids[start:end]) if is_valid else None
        for start, end, is_valid in spans
    ]
    return batch.append_column("decoded", pa.array(texts, pa.binary()))
