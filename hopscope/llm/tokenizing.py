"""Cached tokenization that only encodes previously unseen words.

A tokenizer never merges across the start of a word, so a text's encoding is the concatenation of
its fragments' encodings. Most fragments recur, so each worker caches the ones it has encoded.
"""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hopscope.llm.tasks import from_byte_buffers, to_byte_buffers

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Synthetic text covering whitespace, scripts and punctuation that tokenizers handle differently.
PROBE_TEXT = (
    "  It's 12.50, isn't it?  No.\n\n Σίσυφος ﬁne e\u0301 \xa0 x\t y, 漢字 😀 a.b,c "
)

_CALL_FRAGMENTS = 2048


def _byte_class(*members: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(chain(*members)))


# UTF-8 leading bytes of characters that can't be ASCII or Unicode whitespace.
_STARTS_WORD = _byte_class(range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5))
_LETTER = _byte_class(range(0x41, 0x5B), range(0x61, 0x7B))


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class FragmentCache:
    """Applies ``compute`` to each distinct text fragment, caching up to ``max_bytes``."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 64 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._fragments = self._results = pa.array([], pa.large_binary())

    def apply(
        self, data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
    ) -> pa.Array:
        """Concatenate the fragment results for each text. ``is_boundary`` marks fragment starts."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = pc.dictionary_encode(from_byte_buffers(data, boundaries))
        results, result_offsets = to_byte_buffers(
            self._look_up(fragments.dictionary).take(fragments.indices)
        )
        return from_byte_buffers(
            results, result_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, distinct_fragments: pa.Array) -> pa.Array:
        # Build the hash table over the batch, which is far smaller than the cache.
        hit_indices = pc.index_in(self._fragments, value_set=distinct_fragments)
        cached = self._results.filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_fragments)), hit_indices)
        new_fragments = distinct_fragments.take(miss_indices)
        computed = [
            self._compute(_decode(new_fragments.slice(start, _CALL_FRAGMENTS)))
            for start in range(0, len(new_fragments), _CALL_FRAGMENTS)
        ]

        self._fragments = pa.concat_arrays([self._fragments, new_fragments])
        self._results = pa.concat_arrays([self._results, *computed])
        while (
            self._results
            and self._fragments.nbytes + self._results.nbytes > self._max_bytes
        ):
            # Evict the newest entries, since the most frequent fragments tend to be cached first.
            n_retained = len(self._results) // 2
            self._fragments, self._results = (
                self._fragments[:n_retained],
                self._results[:n_retained],
            )
        return pa.concat_arrays([cached, *computed]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )


class Encoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens, truncation or padding.

    Falls back to whole-text encoding if splitting :data:`PROBE_TEXT` changes its token ids.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = FragmentCache(self._encode_each)
        self._cuts_safely = True
        self._cuts_safely = self.encode(pa.array([PROBE_TEXT])) == self._encode_each(
            [PROBE_TEXT]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as the bytes of an :data:`ID_TYPE` array."""
        if not self._cuts_safely:
            return self._encode_each(_decode(texts))
        data, offsets = to_byte_buffers(texts)
        is_boundary = (data == ord(",")) | (data == ord("."))
        is_boundary[1:] &= _LETTER[data[:-1]]
        is_boundary[:-1] |= (data[:-1] == ord(" ")) & _STARTS_WORD[data[1:]]
        # Don't split at a trailing space: the byte after it belongs to the next text.
        is_boundary[offsets[offsets > 0] - 1] = False
        return self._cache.apply(data, offsets, is_boundary)

    def _encode_each(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        offsets = np.cumsum([0, *map(len, ids)]) * ID_TYPE.itemsize
        return from_byte_buffers(
            np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets
        )


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Return this worker's encoder for ``path``, reusing its cache across tasks."""
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def encode_documents(texts: pa.Array, path: str, end_id: int) -> list[bytes]:
    """Return each text's token ids with ``end_id`` appended."""
    end_token = np.array(end_id, ID_TYPE).tobytes()
    return [ids + end_token for ids in load_encoder(path).encode(texts).to_pylist()]


def _decode(values: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace")
        for value in values.cast(pa.large_binary()).to_pylist()
    ]
