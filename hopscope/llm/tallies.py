"""Exact counts of 64-bit values, grouped by kind and packed as many entries per row.

Tasks aggregate counts before and after the shuffle, flushing their buffers at a size limit. A value
may therefore have several entries, whose partial counts sum to its total.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopscope.llm.hashing import mix_bits
from hopscope.llm.tasks import Batches, map_batches, to_batches
from hopscope.session import materialize

# (kind, array) pairs, where the kind applies to every element of the array.
ArraysByKind = Iterable[tuple[int, np.ndarray]]

_ENTRY_DTYPE = np.dtype([("value", "<u8"), ("count", "<i8")])
_HELD_ENTRIES, _ROW_ENTRIES = 1 << 21, 2048
_PACKED_SCHEMA = pa.schema(
    {"kind": pa.int32(), "bucket": pa.int32(), "entries": pa.binary()}
)


def count_values(
    df: DataFrame,
    extract_values: Callable[[pa.RecordBatch], ArraysByKind],
    buckets: int,
) -> DataFrame:
    """Count the values extracted from ``df``, hash-partitioning each kind into ``buckets``."""

    def count_partition(batches: Batches) -> Batches:
        batch_counts = (
            (kind, _count_unique(values))
            for batch in batches
            for kind, values in extract_values(batch)
        )
        return to_batches(
            _pack_entries(_aggregate_by_kind(batch_counts), buckets), _PACKED_SCHEMA
        )

    def merge_bucket(batches: Batches) -> Batches:
        yield from to_batches(
            _pack_entries(_aggregate_by_kind(unpack_entries(batches)), buckets),
            _PACKED_SCHEMA,
        )

    partial_counts = map_batches(df, count_partition, _PACKED_SCHEMA)
    return materialize(
        partial_counts.groupBy("kind", "bucket").applyInArrow(
            merge_bucket, partial_counts.schema
        )
    )


def unpack_entries(batches: Batches) -> ArraysByKind:
    """Yield each packed row's kind and its array of (``value``, ``count``) entries."""
    for batch in batches:
        for kind, entries in zip(batch["kind"].to_pylist(), batch["entries"]):
            yield kind, np.frombuffer(entries.as_py(), _ENTRY_DTYPE)


def indices_by_label(labels: np.ndarray) -> ArraysByKind:
    """Return each distinct label with its indices. Labels must be small non-negative integers."""
    order = np.argsort(labels, kind="stable")
    sizes = np.bincount(labels)
    distinct_labels = np.flatnonzero(sizes)
    return zip(
        distinct_labels.tolist(), np.split(order, np.cumsum(sizes[distinct_labels]))
    )


def _count_unique(values: np.ndarray) -> np.ndarray:
    return _entries(*np.unique(values, return_counts=True))


def _entries(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    entries = np.empty(len(values), _ENTRY_DTYPE)
    entries["value"], entries["count"] = values, counts
    return entries


def _aggregate_by_kind(entries_by_kind: ArraysByKind) -> ArraysByKind:
    buffer, n_buffered = {}, 0
    for kind, entries in entries_by_kind:
        buffer.setdefault(kind, []).append(entries)
        n_buffered += len(entries)
        if n_buffered >= _HELD_ENTRIES:
            yield from ((kind, _merge_counts(parts)) for kind, parts in buffer.items())
            buffer, n_buffered = {}, 0
    yield from ((kind, _merge_counts(parts)) for kind, parts in buffer.items())


def _merge_counts(parts: list[np.ndarray]) -> np.ndarray:
    values, counts = (
        np.concatenate([part[name] for part in parts]) for name in _ENTRY_DTYPE.names
    )
    order = np.argsort(values, kind="stable")
    values = values[order]
    group_starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return _entries(values[group_starts], np.add.reduceat(counts[order], group_starts))


def _pack_entries(
    entries_by_kind: ArraysByKind, buckets: int
) -> Iterator[tuple[int, int, bytes]]:
    for kind, entries in entries_by_kind:
        bucket_ids = mix_bits(entries["value"]) % buckets
        for bucket, indices in indices_by_label(
            bucket_ids.astype(np.min_scalar_type(buckets))
        ):
            for start in range(0, len(indices), _ROW_ENTRIES):
                yield kind, bucket, entries.take(
                    indices[start : start + _ROW_ENTRIES]
                ).tobytes()
