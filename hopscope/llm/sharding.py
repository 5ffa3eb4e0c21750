"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A key is assigned to the first node clockwise
whose shard has spare capacity. All keys in an arc between two nodes share a probe sequence, so the
ring traversal needs only the key count per arc. Each row's arc and its rank within the arc are
computed with built-in Spark functions.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    from_json,
    get,
    lit,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hopscope.llm.columns import pack_row, unpack_row
from hopscope.operators.ordering import with_row_number
from hopscope.operators.skew import fits_one_task, with_join_hint


class SlotRange(NamedTuple):
    """Maps ``length`` keys of ``arc``, from offset ``first``, to ``shard`` at ``first_slot``."""

    arc: int
    first: int
    length: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    shards: int,
    key: Column | str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard holds up to
    ``1 + slack`` times the mean, and fewer rows are reassigned when rows or shards are added.

    The result is independent of input order and partitioning. Null keys are treated like any other
    key. Rows with equal keys are ranked consecutively and overflow like other rows. Text and all
    other columns pass through unchanged, except existing ``shard`` or ``slot`` columns, which are
    replaced. Empty input produces empty output.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    positions, owners = build_ring(shards, virtual_nodes)
    hashed_df = _with_arc(pack_row(df, xxhash64(key).alias("position")), positions)

    counts = dict(hashed_df.groupBy("arc").count().collect())
    slot_ranges = walk_ring(
        owners, counts, compute_capacities(sum(counts.values()), shards, slack)
    )
    ranges_array = _array_literal(
        [list(r) for r in slot_ranges], "array<array<bigint>>"
    )
    ranges_df = df.sparkSession.range(1).select(explode(ranges_array).alias("run"))
    ranges_df = ranges_df.select(
        *(col("run")[i].alias(name) for i, name in enumerate(SlotRange._fields))
    )

    hashed_df = hashed_df.withColumn("tiebreak", xxhash64(col("row").cast("string")))
    is_skewed = not fits_one_task(df, max(counts.values(), default=0))
    assigned_df = (
        with_row_number(
            hashed_df, ["arc"], ["position", "tiebreak"], "place", hot=is_skewed
        )
        .join(with_join_hint(ranges_df, len(slot_ranges)), "arc")
        .filter("place > first and place <= first + length")
        .selectExpr(
            "row", "int(shard) as shard", "first_slot + place - first - 1 as slot"
        )
    )
    return unpack_row(assigned_df, ["shard", "slot"])


def build_ring(shards: int, virtual_nodes: int) -> tuple[Sequence[int], Sequence[int]]:
    """Return sorted node positions and their shards. Adding a shard never moves existing nodes."""
    nodes = sorted(
        (xxh64_intdigest(f"{shard}/{node}".encode()) - (1 << 63), shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )
    return tuple(zip(*nodes))


def compute_capacities(total_rows: int, shards: int, slack: float) -> list[int]:
    """Return the maximum row count for each shard."""
    if slack:
        return [math.ceil(total_rows * (1 + slack) / shards)] * shards
    return [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]


def walk_ring(
    owners: Sequence[int], counts: dict[int, int], room: Sequence[int]
) -> list[SlotRange]:
    """Assign each arc's keys to shards, up to the capacities in ``room``.

    Arcs advance in lockstep, so overflow never displaces a key from its primary shard.
    """
    loads, slot_ranges = [0] * len(room), []
    pending = dict(sorted(counts.items()))
    for distance in range(len(owners)):
        for arc, remaining in pending.items():
            shard = owners[(arc + distance) % len(owners)]
            if n_assigned := min(remaining, room[shard] - loads[shard]):
                slot_ranges.append(
                    SlotRange(
                        arc, counts[arc] - remaining, n_assigned, shard, loads[shard]
                    )
                )
                loads[shard] += n_assigned
                pending[arc] -= n_assigned
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}
    return slot_ranges


def _with_arc(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Add ``arc``, the index of the first node at or after ``position``, using binary search."""
    nodes = _array_literal(positions, "array<bigint>")
    strides = array(
        *(lit(1 << bit) for bit in reversed(range(len(positions).bit_length())))
    )

    def advance(index: Column, stride: Column) -> Column:
        precedes_key = get(nodes, index + stride - 1) < col("position")
        return when(precedes_key, index + stride).otherwise(index)

    return df.withColumn("arc", aggregate(strides, lit(0), advance) % len(positions))


def _array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal as a single expression instead of one per element."""
    return from_json(lit(json.dumps(values)), data_type)
