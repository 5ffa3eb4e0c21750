"""Pack documents into training windows using sum-of-squares bin packing (Csirik et al., 2006).

The algorithm balances the number of open windows across fill levels, so the next piece is likely to
fill a window exactly, whatever its length. It requires no sorting or lookahead, so each partition
is packed in a single streaming pass without a shuffle.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    expr,
    lit,
    rpad,
    spark_partition_id,
)

from hopscope.llm.columns import text
from hopscope.llm.tasks import Batches, map_batches, to_batches
from hopscope.llm.tokenizing import ID_TYPE, encode_documents

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)

_SEQUENCE_BITS = 32


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens in the piece."""
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, begin: int, end: int) -> "Piece":
        """Return the slice of this piece from ``begin`` (inclusive) to ``end`` (exclusive)."""
        token_ids = self.ids[begin * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        return self._replace(start=self.start + begin, ids=token_ids)


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    min_cut: int = 16,
    max_open: int = 8192,
    in_order: bool = False,
) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``window`` tokens.

    Returns one row per piece, with its ``start`` and ``length`` within a document of ``doc_tokens``
    tokens, its ``token_ids`` as little-endian 32-bit integers, and its ``offset`` within
    ``sequence_id``. Every token belongs to exactly one piece.

    Documents are split into full windows plus a remainder. They are split further only when a
    partition ends or reaches ``max_open`` open windows: pieces from the emptiest windows then fill
    gaps of at least ``min_cut`` tokens in the others.

    A null or empty text encodes to just ``end_id``, null document ids pass through, and duplicate
    rows are packed separately. Empty input returns no pieces, and other columns are ignored.
    Partitions are sorted first and ties go to the fuller window, so task retries produce identical
    sequences. For documents read from files, ``in_order`` skips the sort and is still deterministic.
    """
    if window < 1 or min_cut < 1:
        raise ValueError("window and min_cut must be positive")

    def iter_pieces(batches: Batches) -> Iterator[tuple[int, Piece]]:
        for batch in batches:
            encoded = encode_documents(batch["text"], tokenizer_path, end_id)
            partition_ids = batch["lane"].to_pylist()
            doc_ids = batch["doc_id"].to_pylist()
            for partition_id, doc_id, token_ids in zip(partition_ids, doc_ids, encoded):
                document = Piece(
                    doc_id, len(token_ids) // ID_TYPE.itemsize, 0, token_ids
                )
                for start in range(0, document.length, window):
                    yield partition_id, document.part(start, start + window)

    def pack_batches(batches: Batches) -> Batches:
        for partition_id, group in groupby(iter_pieces(batches), itemgetter(0)):
            windows = SumOfSquaresPacker(window).pack(
                map(itemgetter(1), group), min_cut, max_open
            )
            yield from to_batches(
                _piece_rows(windows, partition_id << _SEQUENCE_BITS), PIECE_SCHEMA
            )

    texts = docs.select(col("doc_id").cast("bigint"), text().alias("text"))
    ordered = texts if in_order else texts.sortWithinPartitions("doc_id", "text")
    return map_batches(
        ordered.withColumn("lane", spark_partition_id()), pack_batches, PIECE_SCHEMA
    )


def to_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence with padded ``token_ids`` and its pieces' start ``offsets``."""
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr("sort_array(collect_list(struct(offset, token_ids))) as pieces"),
            expr("sum(length) as n_tokens"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            rpad(token_ids, window * ID_TYPE.itemsize, padding).alias("token_ids"),
        )
    )


class SumOfSquaresPacker:
    """Online bin packer that tracks one stream's open windows and their counts by fill level."""

    def __init__(self, window: int):
        self._window = window
        # Empty and full windows are not counted, so the first and last levels stay at 0.
        self.levels = np.zeros(window + 1, np.int64)
        self._open: dict[int, list[Window]] = defaultdict(list)

    def pack(
        self, pieces: Iterable[Piece], min_cut: int, max_open: int
    ) -> Iterator[Window]:
        """Pack all ``pieces``, yielding each window as it closes."""
        for piece in pieces:
            if full_window := self.place(piece):
                yield full_window
            elif self.levels.sum() >= max_open:
                yield from self.close(min_cut)
        yield from self.close(min_cut)

    def best_level(self, length: int) -> int:
        """Return the highest fill level where a new piece minimises the sum of squared counts."""
        source_counts = self.levels[: self._window - length + 1]
        target_counts = self.levels[length:]
        # Decrementing a count n changes the sum by 1 - 2n; incrementing it adds 1 + 2n.
        deltas = np.where(
            source_counts > 0, 1 - 2 * source_counts, np.iinfo(np.int32).max
        )
        deltas[0] = 0
        deltas[:-1] += 1 + 2 * target_counts[:-1]
        return len(deltas) - 1 - int(deltas[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add ``piece`` to a window at the best fill level, and return the window if it is full."""
        level = self.best_level(piece.length)
        window = [piece]
        if level:
            window = self._open[level].pop() + window
            self.levels[level] -= 1
        level += piece.length
        if level == self._window:
            return window
        self._open[level].append(window)
        self.levels[level] += 1
        return None

    def close(self, min_cut: int) -> Iterator[Window]:
        """Flush all open windows, filling gaps in the fullest with pieces from the emptiest."""
        windows = deque(
            window for level in sorted(self._open) for window in self._open[level]
        )
        self._open.clear()
        self.levels[:] = 0
        while windows:
            window = windows.pop()
            gap = self._window - sum(piece.length for piece in window)
            while windows and gap >= min_cut:
                piece = windows[0].pop()
                if piece.length > gap:
                    windows[0].append(piece.part(gap, piece.length))
                elif not windows[0]:
                    windows.popleft()
                window.append(piece.part(0, gap))
                gap -= window[-1].length
            yield window


def _piece_rows(windows: Iterable[Window], first_sequence_id: int) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_sequence_id):
        offset = 0
        for piece in window:
            doc_id, doc_tokens, start, token_ids = piece
            yield doc_id, start, piece.length, token_ids, doc_tokens, sequence_id, offset
            offset += piece.length
