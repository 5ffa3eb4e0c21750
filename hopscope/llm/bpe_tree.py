"""Byte-pair encoding (BPE) as a monoid whose operation joins the encodings of adjacent texts.

BPE repeatedly merges the adjacent pair whose bytes have the lowest rank, leftmost first on ties.
Until a merge crosses the boundary between two tokens, the merges within them are the same as if
the pair were encoded in isolation. A token sequence is therefore the encoding of its bytes if and
only if every adjacent pair is the encoding of its own bytes.

A join thus only needs to re-encode a window around the boundary. If the window's outermost token on
one side is unchanged, so is the pair it forms with the next token outside the window, and nothing
on that side can change. Otherwise the window expands on that side. The result is the encoding of
the concatenated bytes, so joins are associative and a text can be encoded by binary tree reduction.
"""

from collections.abc import Callable, Mapping, Sized
from heapq import heapify, heappop, heappush

import numpy as np

TokenIds = tuple[int, ...]

_DECODED_AT_ONCE = 1024
_MEMO_ENTRIES, _MEMO_KEY_LENGTH = 400_000, 32


class BoundedCache(dict):
    """Size-limited cache that memoizes ``compute`` for short keys only."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Sized):
        result = self._compute(key)
        if len(key) <= _MEMO_KEY_LENGTH:
            if len(self) >= _MEMO_ENTRIES:
                # Frequent keys tend to be cached early, so evict the newer half.
                for _ in range(len(self) // 2):
                    self.popitem()
            self[key] = result
        return result


class TreeCodec:
    """BPE codec. ``ranks`` maps each token's bytes to its id, which is also its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        # Pad both ends of the lookup table so that out-of-range ids are clipped to a None entry.
        padded_ranks = range(-1, max(self._tokens) + 2)
        self._spellings = np.array(
            [self._tokens.get(rank) for rank in padded_ranks], object
        )
        self._subtrees, self._windows = BoundedCache(self.reduce), BoundedCache(
            self._encode_again
        )

    def encode(self, piece: bytes) -> TokenIds:
        """Encode one pre-tokenized piece. A piece in the vocabulary maps directly to its id."""
        return (self._ranks[piece],) if piece in self._ranks else self.reduce(piece)

    def reduce(self, data: bytes) -> TokenIds:
        """Encode ``data`` by recursively halving it to single bytes and joining the encodings."""
        if len(data) < 2:
            return (self._ranks[data],) if data else ()
        middle = len(data) // 2
        return self.join(self._subtrees[data[:middle]], self._subtrees[data[middle:]])

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Combine the encodings of two texts into the encoding of their concatenation."""
        if not (left and right):
            return left or right
        left_size = right_size = 1
        while True:
            window = self._windows[left[-left_size:] + right[:right_size]]
            is_left_stable = left_size >= len(left) or window[0] == left[-left_size]
            is_right_stable = (
                right_size >= len(right) or window[-1] == right[right_size - 1]
            )
            if is_left_stable and is_right_stable:
                return left[:-left_size] + window + right[right_size:]
            if not is_left_stable:
                left_size *= 2
            if not is_right_stable:
                right_size *= 2

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode ``ids`` to bytes, recursively halving long arrays; None if any id is unknown."""
        if len(ids) > _DECODED_AT_ONCE:
            parts = [
                self.decode(ids[: len(ids) // 2]),
                self.decode(ids[len(ids) // 2 :]),
            ]
        else:
            parts = self._spellings.take(ids + 1, mode="clip").tolist()
        return b"".join(parts) if all(parts) else None

    def _encode_again(self, window: TokenIds) -> TokenIds:
        """Re-encode a window from its bytes, using a heap to avoid quadratic time on long input."""
        data = b"".join([self._tokens[token_id] for token_id in window])
        get_rank = self._ranks.get
        size = len(data)
        # Per byte offset: end of the token starting there (0 if none), start of the previous token.
        ends = [*range(1, size + 1), 0]
        prev_starts = [*range(-1, size)]
        merge_heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            if not (middle := ends[start]) or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heappush(merge_heap, (rank, start, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        )
