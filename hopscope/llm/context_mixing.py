"""Text scoring with online logistic context mixing (Mahoney, 2005).

Each predictor estimates the odds of a text's next bit from a hashed context: the last few bytes,
or the current word prefix. Spark aggregates their counts over the full training corpus. A mixer
combines their log odds using a weight set selected by a gate, and an adaptive map refines the
result. For each document, both are reset to parameters fitted on the same corpus and then updated
online, so a score is independent of the other scored documents and of partitioning.
"""

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from hopscope.llm.cell_counts import CellCounts
from hopscope.llm.columns import ROW_KEY, row_key, text
from hopscope.llm.hashing import GOLDEN_GAMMA
from hopscope.llm.logistic import NewtonFit, log_likelihood_derivatives
from hopscope.llm.tallies import (
    ArraysByKind,
    unpack_entries,
    indices_by_label,
    count_values,
)
from hopscope.llm.tasks import Batches, map_batches
from hopscope.llm.unigrams import split_tokens, token_byte_lengths
from hopscope.session import materialize

# Chunk size in bytes. Each chunk is scored with the current weights, then used to update them.
CHUNK = 256
HISTORY = 8
# Weights are selected by the byte's offset in its word (the gate), then by the bit's position.
GATES = 8
# Breakpoints of the piecewise linear refinement map, in log odds.
KNOTS = (1.0, 3.0, 12.0)
MIXER_RATE = 0.01
REFINER_RATE = 0.0002
MAX_STEP = 0.1
# Additive smoothing for the counts of both bit values.
PRIOR_COUNT = 0.4
# Steps per unit of log odds in the squash (sigmoid) lookup tables.
SQUASH_STEPS = 1024

# Batch sizes for scoring (texts) and counting (chunks). Neither affects results.
_LANES, _COUNTED_CHUNKS = 96, 1024
_ODDS_UNIT = 1 / 12
_REACH = int(KNOTS[-1] * SQUASH_STEPS)
_LOG_ODDS = np.arange(-_REACH, _REACH + 1) / SQUASH_STEPS
_ERRORS = (1 / (1 + np.exp(_LOG_ODDS))).astype(np.float32)
_COSTS = np.log2(1 + np.exp(-_LOG_ODDS)).astype(np.float32)
# Sign multipliers that derive the four log odds of an even or odd cell from the even cell's.
_SIGNS = np.array([1, 1, 1, 1, 1, 1, 1, -1], np.int8).view(np.uint32)
_SLICE_CELLS = 1 << 16
_MERGE_FAN_IN = 1024
# Bytes of text per sort batch and per bucket. Neither affects results.
_SORTED_BYTES, _BUCKET_BYTES = 4 << 20, 256 << 20
# Convergence tolerance (remaining gain in nats per byte) and iteration limit for the fit.
_SETTLED, _MAX_PASSES = 1e-6, 50
_SUMS = pa.schema({"place": pa.int64(), "value": pa.float64()})
_SLICES = pa.schema({"slice": pa.int32(), "branch": pa.int32(), "cells": pa.binary()})
_BITS = pa.schema(
    {
        "doc_id": pa.int64(),
        "fingerprint": pa.int64(),
        "n_bytes": pa.int64(),
        "bits": pa.float64(),
    }
)


@dataclass(frozen=True)
class Predictors:
    """One predictor per context length in ``orders`` (up to 8 bytes), plus a word predictor.

    A context hashes to one of ``2 ** slot_bits`` slots per nibble. The slot's 16 cells count
    the values of that nibble, which determines the odds of each of its bits.
    """

    orders: tuple[int, ...] = (2, 3, 5)
    slot_bits: int = 18

    def __post_init__(self):
        if (
            not all(1 <= order <= HISTORY for order in self.orders)
            or self.slot_bits < 12
        ):
            raise ValueError("orders must be from 1 to 8, and slot_bits at least 12")
        if self.cells > 1 << 32:
            raise ValueError(
                "the predictors can't have more than 2 ** 32 cells together"
            )

    def __len__(self) -> int:
        return len(self.orders) + 1

    @property
    def cells(self) -> int:
        """The total number of cells across all predictor tables."""
        return len(self) << self.slot_bits + 4

    def grown_for(self, vocabulary_bytes: int, memory_limit: int) -> "Predictors":
        """Return a copy with at least two slots per byte of the corpus's distinct words.

        This is the most that the word contexts can occupy. If the table would exceed
        ``memory_limit`` bytes, warn and grow it only as far as the limit allows.
        """
        target_bits = max(self.slot_bits, (2 * vocabulary_bytes - 1).bit_length())
        max_bits = (
            min(memory_limit // 4, 1 << 32) // (16 * len(self))
        ).bit_length() - 1
        slot_bits = max(self.slot_bits, min(target_bits, max_bits))
        if slot_bits < target_bits:
            warnings.warn(
                f"memory allows 2 ** {slot_bits} slots a predictor, and the corpus may need "
                f"2 ** {target_bits}: more of its contexts will share their counts",
                stacklevel=2,
            )
        return replace(self, slot_bits=slot_bits)

    def locate(self, chunks: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Return each predictor's two cell indices per byte, given in-word offsets ``gates``."""
        history = np.ndarray(
            gates.shape, "<u8", chunks, strides=(chunks.strides[0], 1)
        ).copy()
        word_shift = (56 - 8 * gates).astype(np.uint64)
        nibble_offsets = _nibble_offsets().take(chunks[:, HISTORY:], mode="wrap")
        # Compute both cell indices of a byte at once, as the 32-bit halves of one uint64.
        cells = np.empty((len(self), *gates.shape), "<u8")
        for index, shift in enumerate(
            [*(64 - 8 * order for order in self.orders), word_shift]
        ):
            slot = np.right_shift(history, shift, out=cells[index])
            slot *= GOLDEN_GAMMA
            slot >>= 64 - self.slot_bits
            slot |= index << self.slot_bits
            slot *= 16 << 32 | 16
            slot ^= nibble_offsets
        return cells.view("<u4")


class Start(NamedTuple):
    """Initial mixer ``weights`` (by predictor, gate and bit) and refinement map ``slopes``."""

    weights: np.ndarray
    slopes: np.ndarray

    @classmethod
    def untrained(cls, num_predictors: int) -> "Start":
        """Return uniform weights and an identity refinement map."""
        return cls(
            np.full((num_predictors, GATES, 8), 1 / num_predictors),
            np.eye(len(KNOTS))[-1],
        )


@dataclass(frozen=True)
class ContextModel:
    """A trained model. Its full odds table is broadcast to each worker, at 2 bytes per cell."""

    predictors: Predictors
    table: Broadcast
    start: Start

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, ``n_bytes`` scored, code length ``bits`` and ``bits_per_byte``.

        Each word is lowercased and followed by a space, and a line feed terminates the text. A
        text that is null or has no words is just the terminator, and long texts are not truncated.
        Null ids and duplicate rows are scored normally, empty input gives empty output, and other
        columns are ignored.
        """
        predictors = self.predictors
        table = self.table
        start = self.start

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                texts = texts_to_bytes(batch["text"])
                bits = code_lengths(texts, predictors, table.value, start)
                keys = batch.select(ROW_KEY).columns
                yield pa.record_batch([*keys, list(map(len, texts)), bits], _BITS)

        scored_df = map_batches(
            docs.select(*row_key(), text().alias("text")), score_batches, _BITS
        )
        return scored_df.withColumn("bits_per_byte", col("bits") / col("n_bytes"))

    def token_bits(self, texts: pa.ListArray) -> np.ndarray:
        """Return each token's code length in bits, given the preceding text. Runs inside a task."""
        lengths = token_byte_lengths(texts.flatten())
        bits = byte_code_lengths(
            _to_terminated_bytes(texts), self.predictors, self.table.value, self.start
        )
        return _sum_bits_per_text(bits, lengths).astype(np.float64)


def train_context_model(docs: DataFrame, predictors: Predictors) -> ContextModel:
    """Train a model on every byte of ``docs``. With no training text, each bit costs one bit.

    Each nibble is counted in all of its contexts. The mixer's initial parameters are then fitted on
    every bit of every text, using leave-one-out counts to avoid overfitting to long contexts.
    """
    counts = _count_cells(docs, predictors)
    leave_one_out_table = _broadcast_odds_table(
        counts, predictors, build_leave_one_out_table
    )
    start = _fit_initial_params(docs, predictors, leave_one_out_table)
    leave_one_out_table.unpersist()
    return ContextModel(
        predictors, _broadcast_odds_table(counts, predictors, build_odds_table), start
    )


def _count_cells(docs: DataFrame, predictors: Predictors) -> DataFrame:
    """Aggregate cell counts over all texts, returning one row per table slice.

    Each task builds a local count table. The tables are summed per slice by tree aggregation, which
    bounds each task's input regardless of skew in context frequencies.
    """
    slice_ids = range(predictors.cells // _SLICE_CELLS)

    def count_partition(batches: Batches) -> Batches:
        counts, bytes_seen, branch = CellCounts(predictors.cells), 0, 0

        def flush() -> pa.RecordBatch:
            compressed = [
                _compress_counts(part) for part in counts.slices(_SLICE_CELLS)
            ]
            return pa.record_batch(
                [slice_ids, [branch] * len(slice_ids), compressed], _SLICES
            )

        for batch in batches:
            add_counts(texts_to_bytes(batch["text"]), predictors, counts)
            bytes_seen, branch = bytes_seen + batch.nbytes, batch["branch"][0].as_py()
            if bytes_seen > np.iinfo(np.int32).max:
                yield flush()
                counts, bytes_seen = CellCounts(predictors.cells), 0
        if bytes_seen:
            yield flush()

    def merge_counts(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        total = np.zeros(_SLICE_CELLS, np.uint64)
        for compressed in (
            cells.as_py() for batch in batches for cells in batch["cells"]
        ):
            total += _decompress_counts(compressed)
        yield pa.record_batch(
            [[key[0].as_py()], [0], [_compress_counts(total)]], _SLICES
        )

    branch = (spark_partition_id() / _MERGE_FAN_IN).cast("int").alias("branch")
    partial_df = map_batches(
        docs.select(text().alias("text"), branch), count_partition, _SLICES
    )
    merged_df = partial_df.groupBy("slice", "branch").applyInArrow(
        merge_counts, partial_df.schema
    )
    return materialize(
        merged_df.groupBy("slice").applyInArrow(merge_counts, partial_df.schema)
    )


def _broadcast_odds_table(
    counts: DataFrame,
    predictors: Predictors,
    odds_fn: Callable[[np.ndarray], np.ndarray],
) -> Broadcast:
    """Apply ``odds_fn`` to each slice of ``counts`` and broadcast the result as one array."""

    def to_odds(batches: Batches) -> Batches:
        for batch in batches:
            compressed = [
                _compress(odds_fn(_decompress_counts(cells.as_py())))
                for cells in batch["cells"]
            ]
            yield pa.record_batch(
                [batch["slice"], batch["branch"], compressed], _SLICES
            )

    by_slice = {
        row.slice: bytes(row.cells)
        for row in map_batches(counts, to_odds, _SLICES).collect()
    }
    default_odds = odds_fn(np.zeros(_SLICE_CELLS, np.uint64))
    slices = [
        by_slice.get(i) or _compress(default_odds)
        for i in range(predictors.cells // _SLICE_CELLS)
    ]
    return counts.sparkSession.sparkContext.broadcast(
        _CompressedTable(slices, default_odds)
    )


def _fit_initial_params(
    docs: DataFrame, predictors: Predictors, leave_one_out_table: Broadcast
) -> Start:
    """Fit initial parameters that minimize the code length of ``docs`` under leave-one-out odds.

    Identical bytes with identical contexts have the same cost, so they are aggregated into counts
    once. Each iteration of Newton's method is then one pass over those counts.
    """
    texts = docs.select(text().alias("text"))
    total_bytes = texts.selectExpr("sum(octet_length(text) + 1)").first()[0] or 0
    contexts = count_values(
        texts,
        lambda batch: _extract_histories(texts_to_bytes(batch["text"]), predictors),
        total_bytes // _BUCKET_BYTES + 1,
    )
    prior = Start.untrained(len(predictors))
    mixer = NewtonFit(np.moveaxis(prior.weights, 0, -1))
    refiner = NewtonFit(prior.slopes)
    for _ in range(_MAX_PASSES):
        mixer_derivs, refiner_derivs = _sum_derivatives(
            contexts, predictors, leave_one_out_table, mixer.weights, refiner.weights
        )
        if (
            mixer.advance(mixer_derivs) + refiner.advance(refiner_derivs)
            <= _SETTLED * total_bytes
        ):
            break
    else:
        warnings.warn(
            f"the mixer's start hasn't settled in {_MAX_PASSES} passes", stacklevel=3
        )
    return Start(np.moveaxis(mixer.rounded(), -1, 0).copy(), refiner.rounded())


def _sum_derivatives(
    contexts: DataFrame,
    predictors: Predictors,
    leave_one_out_table: Broadcast,
    weights: np.ndarray,
    slopes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the derivatives at ``weights`` (by gate and bit) and ``slopes`` over all ``contexts``."""
    num_mixer_terms = weights.size * (len(predictors) + 1)
    num_terms = num_mixer_terms + len(slopes) * (len(slopes) + 1)

    def split_derivatives(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixer_derivs, refiner_derivs = np.split(sums, [num_mixer_terms])
        return mixer_derivs.reshape(*weights.shape, -1), refiner_derivs.reshape(
            len(slopes), -1
        )

    def sum_partition(batches: Batches) -> Batches:
        mixer_derivs, refiner_derivs = split_derivatives(sums := np.zeros(num_terms))
        for kind, entries in unpack_entries(batches):
            (gate, byte), counts = divmod(kind, 256), entries["count"].astype(
                np.float64
            )
            inputs = _leave_one_out_odds(
                leave_one_out_table.value, predictors, entries["value"], gate, byte
            )
            mixed = (weights[gate, :, None] @ inputs)[:, 0]
            mixer_derivs[gate] += log_likelihood_derivatives(inputs, mixed, counts)
            segments = np.stack([mixed.clip(-knot, knot) for knot in KNOTS], axis=1)
            refiner_derivs += log_likelihood_derivatives(
                segments, slopes @ segments, counts
            ).sum(axis=0)
        yield pa.record_batch([np.arange(num_terms), sums], _SUMS)

    totals = dict(
        map_batches(contexts, sum_partition, _SUMS)
        .groupBy("place")
        .sum("value")
        .collect()
    )
    return split_derivatives(
        np.array([totals.get(index, 0.0) for index in range(num_terms)])
    )


def texts_to_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to the normalized byte string that the model scores."""
    return _to_terminated_bytes(split_tokens(texts))


def add_counts(texts: list[bytes], predictors: Predictors, counts: CellCounts) -> None:
    """Increment each predictor's cell count for every nibble of ``texts``."""
    windows, gates, starts, lengths = _build_chunk_views(texts)
    chunk_counts = -(-lengths // CHUNK)
    first_chunks = np.repeat(np.cumsum(chunk_counts) - chunk_counts, chunk_counts)
    offsets = (np.arange(len(first_chunks)) - first_chunks) * CHUNK
    positions = np.repeat(starts, chunk_counts) + offsets
    remaining = np.repeat(lengths, chunk_counts) - offsets
    for batch in _iter_batches(
        np.argsort(np.minimum(remaining, CHUNK), kind="stable"), _COUNTED_CHUNKS
    ):
        cells = predictors.locate(windows[positions[batch]], gates[positions[batch]])
        if remaining[batch].min() < CHUNK:
            valid_mask = np.repeat(np.arange(CHUNK) < remaining[batch, None], 2)
            cells = cells.reshape(len(predictors), -1).compress(valid_mask, axis=1)
        counts.add(cells.ravel())


def log_odds(counts: np.ndarray, own: int = 0) -> np.ndarray:
    """Return four signed bytes per cell: the log odds of each bit given the preceding bits.

    Each cell's odds are computed with ``own`` subtracted from its count.
    """
    odds = np.empty((len(counts), 4), np.int8)
    for bit in reversed(range(4)):
        branches = counts.reshape(-1, 2)
        log_counts = np.log(branches + PRIOR_COUNT)
        log_adjusted = (
            np.log(np.maximum(branches, own) - own + PRIOR_COUNT) if own else log_counts
        )
        quantized = np.rint((log_adjusted - log_counts[:, ::-1]) / _ODDS_UNIT).clip(
            -127, 127
        )
        odds[:, bit] = np.repeat(quantized.ravel(), 8 >> bit)
        counts = branches[:, 0] + branches[:, 1]
    return odds.view(np.uint32).ravel()


def build_odds_table(counts: np.ndarray) -> np.ndarray:
    """Return :func:`log_odds` for even cells. Odd cells differ only in the last bit's sign."""
    return log_odds(counts)[::2].copy()


def build_leave_one_out_table(counts: np.ndarray) -> np.ndarray:
    """Return the leave-one-out :func:`log_odds` of each nibble, in five bytes per cell pair.

    The bytes cover the three shared bits, the even cell's last bit and the odd cell's last bit.
    """
    return (
        log_odds(counts, own=1)
        .view(np.int8)
        .reshape(-1, 8)
        .take([0, 1, 2, 3, 7], axis=1)
    )


def look_up_odds(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the int8 log odds of ``cells``, which must cover the same nibbles per predictor."""
    return _gather(table, cells >> 1).view(np.int8) * _gather(
        _SIGNS, cells[0] & 1
    ).view(np.int8)


def code_lengths(
    texts: list[bytes], predictors: Predictors, table: np.ndarray, start: Start
) -> np.ndarray:
    """Return the code length of each text in bits."""
    bits = byte_code_lengths(texts, predictors, table, start).astype(np.float64)
    return _sum_bits_per_text(bits, np.array([len(text_bytes) for text_bytes in texts]))


def byte_code_lengths(
    texts: list[bytes], predictors: Predictors, table: np.ndarray, start: Start
) -> np.ndarray:
    """Return each byte's code length in bits. Texts are batched by length, one per vector lane."""
    windows, gates, starts, lengths = _build_chunk_views(texts)
    chunk_counts = -(-lengths // CHUNK)
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    bits = np.empty((chunk_counts.sum(), CHUNK), np.float32)
    for lanes in _iter_batches(np.argsort(-lengths), _LANES):
        mixer = _Mixer(start, len(lanes))
        for offset in range(0, lengths[lanes[0]], CHUNK):
            lanes = lanes[lengths[lanes] > offset]
            positions = starts[lanes] + offset
            chunk_gates = gates[positions]
            odds = look_up_odds(
                table, predictors.locate(windows[positions], chunk_gates)
            )
            num_unfinished = np.count_nonzero(lengths[lanes] > offset + CHUNK)
            bits[first_chunks[lanes] + offset // CHUNK] = mixer.code(
                odds, chunk_gates, num_unfinished
            )
    return np.concatenate(
        [bits[first:].ravel()[:end] for first, end in zip(first_chunks, lengths)]
    )


class _Mixer:
    """Gated weights and a refinement map for each lane (one text in a batch).

    Log odds refer to the observed bit. This does not leak the label, because the mixer and map are
    symmetric in the bit's value. Mixed log odds are measured in squash table steps.
    """

    def __init__(self, start: Start, num_lanes: int):
        weights = (SQUASH_STEPS * _ODDS_UNIT * start.weights).astype(np.float32)
        self._weights = np.repeat(weights[:, None], num_lanes, axis=1)
        self._slopes = np.repeat(
            start.slopes[None].astype(np.float32), num_lanes, axis=0
        )

    def code(
        self, odds: np.ndarray, gates: np.ndarray, num_unfinished: int
    ) -> np.ndarray:
        """Score each byte of one chunk per active lane, and update the first ``num_unfinished``."""
        num_lanes = len(gates)
        inputs = odds.astype(np.float32)
        weight_indices = (
            gates + np.arange(0, GATES * num_lanes, GATES, np.uint16)[:, None]
        )
        weights = self._weights.reshape(len(inputs), -1, 8).take(
            weight_indices, axis=1, mode="wrap"
        )
        mixed = np.einsum("p...,p...", weights.reshape(inputs.shape), inputs)

        segments = np.empty((len(KNOTS), *mixed.shape), np.float32)
        for knot, segment in zip(KNOTS, segments):
            mixed.clip(-knot * SQUASH_STEPS, knot * SQUASH_STEPS, out=segment)
        refined = np.einsum("lk,kln->ln", self._slopes[:num_lanes], segments, out=mixed)
        indices = _squash_indices(refined.clip(-_REACH, _REACH, out=refined))
        if num_unfinished:
            lanes = slice(num_unfinished)
            self._learn(
                inputs[:, lanes],
                gates[lanes],
                segments[:, lanes],
                _gather(_ERRORS, indices[lanes]),
            )
        return _gather(_COSTS, indices).reshape(num_lanes, CHUNK, 8) @ np.ones(
            8, np.float32
        )

    def _learn(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        segments: np.ndarray,
        errors: np.ndarray,
    ) -> None:
        """Take a gradient step for the map using ``errors``, and for the mixer using its own."""
        num_lanes = len(gates)
        gradient = (segments.swapaxes(0, 1) @ errors[..., None])[..., 0]
        self._slopes[:num_lanes] += (REFINER_RATE / SQUASH_STEPS * gradient).clip(
            -MAX_STEP, MAX_STEP
        )

        inputs *= _gather(_ERRORS, _squash_indices(segments[-1]))
        gate_mask = (gates[:, None] == np.arange(GATES, dtype=np.uint8)[:, None]).view(
            np.uint8
        )
        gradient = gate_mask.astype(np.float32) @ inputs.reshape(
            len(inputs), num_lanes, CHUNK, 8
        )
        steps = (MIXER_RATE * _ODDS_UNIT * gradient).clip(-MAX_STEP, MAX_STEP)
        self._weights[:, :num_lanes] += SQUASH_STEPS * _ODDS_UNIT * steps


def _squash_indices(mixed: np.ndarray) -> np.ndarray:
    """Return the nearest indices into the squash tables. Modifies ``mixed`` in place."""
    mixed += _REACH + 0.5
    return mixed.astype(np.int32)


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` using Arrow, which unlike NumPy doesn't upcast 32-bit indices."""
    return (
        pc.take(values, indices.ravel(), boundscheck=False)
        .to_numpy()
        .reshape(indices.shape)
    )


@lru_cache(maxsize=1)
def _nibble_offsets() -> np.ndarray:
    """Return each byte's two cell offsets. The high nibble picks a nearby slot for the low one."""
    high, low = np.divmod(np.arange(256, dtype=np.uint64), 16)
    return ((high + 1) << 4 | low) << 32 | high


def _to_terminated_bytes(texts: pa.ListArray) -> list[bytes]:
    joined = pc.binary_join(texts, " ").cast(pa.binary()).to_pylist()
    return [text_bytes + b"\n" for text_bytes in joined]


def _extract_histories(texts: list[bytes], predictors: Predictors) -> ArraysByKind:
    """Yield the context preceding each byte of ``texts``, grouped by kind (gate and byte value)."""
    windows, gates, starts, lengths = _build_chunk_views(texts)
    histories = windows[:, :HISTORY].view("<u8")[:, 0]
    end = starts[-1] + lengths[-1]
    kinds = gates[:end, 0].astype(np.uint16) << 8 | windows[:end, HISTORY]
    padding_kind = GATES << 8
    kinds[starts[1:, None] - np.arange(1, HISTORY + 1)] = padding_kind
    for offset in range(0, end, _SORTED_BYTES):
        for kind, indices in indices_by_label(kinds[offset : offset + _SORTED_BYTES]):
            if kind != padding_kind:
                unused_bits = 8 * (HISTORY - max([*predictors.orders, kind // 256 + 1]))
                yield kind, histories[offset:][indices] >> unused_bits << unused_bits


def _leave_one_out_odds(
    table: np.ndarray,
    predictors: Predictors,
    histories: np.ndarray,
    gate: int,
    byte: int,
) -> np.ndarray:
    """Look up the log odds of ``byte`` in a leave-one-out table, by bit, predictor and history."""
    chunks = np.full((len(histories), HISTORY + 1), byte, np.uint8)
    chunks[:, :HISTORY].view("<u8")[:, 0] = histories
    cells = predictors.locate(chunks, np.full((len(chunks), 1), gate, np.uint8))
    pairs = table.take(cells >> 1, axis=0).reshape(len(predictors), len(chunks), -1)
    bit_indices = [0, 1, 2, 3 + (byte >> 4 & 1), 5, 6, 7, 8 + (byte & 1)]
    return np.stack([pairs[..., index] for index in bit_indices]) * _ODDS_UNIT


def _sum_bits_per_text(bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(bits, np.cumsum(lengths) - lengths)


def _build_chunk_views(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return sliding views of chunks (with history) and gates, and each text's start and length.

    A byte's gate is its offset within its word, capped at ``GATES - 1``.
    """
    padding = b" " * HISTORY
    data = np.frombuffer(padding.join([b"", *texts, bytes(CHUNK)]), np.uint8)
    lengths = np.array([len(text_bytes) for text_bytes in texts], np.int64)
    starts = np.cumsum(lengths + HISTORY) - lengths - HISTORY
    in_word = data != ord(" ")
    gates = np.zeros(len(data) - HISTORY, np.uint8)
    same_word = True
    for lag in range(1, GATES):
        same_word &= in_word[HISTORY - lag : -lag]
        gates += same_word.view(np.uint8)
    chunks = sliding_window_view(data, HISTORY + CHUNK)
    return chunks, sliding_window_view(gates, CHUNK), starts, lengths


def _iter_batches(order: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        order[offset : offset + batch_size]
        for offset in range(0, len(order), batch_size)
    )


def _compress(cells: np.ndarray) -> bytes:
    return pa.compress(cells, "zstd", asbytes=True)


def _compress_counts(counts: np.ndarray) -> bytes:
    """Compress ``counts`` using the narrowest dtype that fits, prefixed with its width in bytes."""
    dtype = np.min_scalar_type(counts.max())
    return bytes([dtype.itemsize]) + _compress(counts.astype(dtype))


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return _decompress(compressed[1:], f"u{compressed[0]}", _SLICE_CELLS).astype(
        np.uint64
    )


def _decompress(compressed: bytes, kind: np.dtype | str, count: int) -> np.ndarray:
    size = count * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(compressed, size, "zstd"), kind)


@dataclass(frozen=True)
class _CompressedTable:
    """A table that is pickled as compressed ``slices`` and unpickled as a single cell array.

    Workers therefore don't retain both forms, and the array is freed when Spark drops the
    broadcast. Each slice has the dtype and shape of ``like``.
    """

    slices: list[bytes]
    like: np.ndarray

    def __reduce__(self):
        return _decompress_slices, (self.slices, self.like)


def _decompress_slices(slices: list[bytes], like: np.ndarray) -> np.ndarray:
    cells = np.empty((len(slices), like.size), like.dtype)
    for row, compressed in zip(cells, slices):
        row[:] = _decompress(compressed, like.dtype, like.size)
    return cells.reshape(-1, *like.shape[1:])
