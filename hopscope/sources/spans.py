"""Data-skipping statistics for a write, compact enough to encode in its folder name.

A lookup computes spans for the rows it needs and opens only the writes whose span overlaps one of
them. The overlap check can give false positives, but never false negatives.
"""

import struct
from base64 import urlsafe_b64decode, urlsafe_b64encode
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, grouping_id

# Maximum number of per-key spans in a lookup. Above this, a single span covers all keys.
MAX_SPANS = 1000

_BLOOM_SEEDS = range(3)
_BLOOM_STRUCT = struct.Struct(f"<{2 * len(_BLOOM_SEEDS)}q")
_MATCH_ALL_MASK = -1
_NULL_BIGINT = "bigint(null)"


class Span(NamedTuple):
    """The id and time ranges of a set of rows, where None means unbounded.

    A long-lived run widens the id range of every write, so ``marks`` holds a Bloom filter that can
    still distinguish small writes. Half of its masks hash the id and half hash the full key.
    """

    low: int | None = None
    high: int | None = None
    first_us: int | None = None
    last_us: int | None = None
    marks: Sequence[int] = (_MATCH_ALL_MASK,) * 2 * len(_BLOOM_SEEDS)

    @classmethod
    def of(cls, stats: Mapping[str, object]) -> "Span":
        """Build a span from a result of :func:`span_aggregates`."""
        return cls(*(stats[name] for name in cls._fields))

    @classmethod
    def parse(cls, text: str) -> "Span":
        """Parse a span from its ``str`` representation."""
        *encoded_bounds, encoded_masks = text.split("~")
        bounds = (int(bound) if bound else None for bound in encoded_bounds)
        return cls(*bounds, _BLOOM_STRUCT.unpack(urlsafe_b64decode(encoded_masks)))

    def __str__(self) -> str:
        bounds = ("" if bound is None else str(bound) for bound in self[:-1])
        return "~".join(
            [*bounds, urlsafe_b64encode(_BLOOM_STRUCT.pack(*self.marks)).decode()]
        )

    def meets(self, other: "Span") -> bool:
        """Return whether the spans overlap, meaning they may have a row in common."""
        return (
            _is_valid_range(self.low, other.high)
            and _is_valid_range(other.low, self.high)
            and _is_valid_range(self.first_us, other.last_us)
            and _is_valid_range(other.first_us, self.last_us)
            and all(
                mask & other_mask for mask, other_mask in zip(self.marks, other.marks)
            )
        )


def span_aggregates(
    id_expr: str | None, key_exprs: Sequence[str], micros_expr: str | None
) -> list[Column]:
    """Build the aggregates for a :class:`Span` and a ``rows`` count from optional SQL expressions."""
    id_or_null = id_expr or _NULL_BIGINT
    time_or_null = micros_expr or _NULL_BIGINT
    masks = (
        _bloom_mask_expr(hash_input, seed)
        for hash_input in (id_expr, ", ".join(key_exprs))
        for seed in _BLOOM_SEEDS
    )
    return [
        expr(f"min({id_or_null}) as low"),
        expr(f"max({id_or_null}) as high"),
        expr(f"min({time_or_null}) as first_us"),
        # Rows with a null timestamp never expire, so they leave the upper bound open.
        expr(
            f"if(every({time_or_null} is not null), max({time_or_null}), null) as last_us"
        ),
        expr(f"array({', '.join(masks)}) as marks"),
        expr("count(*) as rows"),
    ]


def compute_spans(
    df: DataFrame, group_columns: Sequence[str], aggregates: Sequence[Column]
) -> list[Span]:
    """Compute one span per group, or a single overall span if there are too many groups."""
    if group_columns:
        grouped = df.groupingSets([list(group_columns), []], *group_columns)
        stats_df = grouped.agg(*aggregates, grouping_id().alias("level")).orderBy(
            desc("level")
        )
        stats = stats_df.take(MAX_SPANS + 2)
    else:
        stats = df.agg(*aggregates).filter("rows > 0").collect()
    overall, per_group = stats[:1], stats[1:]
    return [
        Span.of(row)
        for row in (per_group if 0 < len(per_group) <= MAX_SPANS else overall)
    ]


def merge_spans(spans: Sequence[Span]) -> Span:
    """Return a span whose id and time ranges cover all of ``spans``, which must not be empty."""
    bounds = zip((min, max, min, max), zip(*spans))
    return Span(
        *(None if None in values else agg_func(values) for agg_func, values in bounds)
    )


def _bloom_mask_expr(hash_input: str | None, seed: int) -> str:
    if not hash_input:
        return f"{_MATCH_ALL_MASK}L"
    return f"bit_or(shiftleft(1L, int(xxhash64({seed}, {hash_input}) & 63)))"


def _is_valid_range(low: int | None, high: int | None) -> bool:
    return low is None or high is None or low <= high
