"""Repair conversations into an optional system turn followed by complete user/assistant pairs.

Spark sorts the turns, detects faults and splits each conversation into parts of bounded length.
The search in :mod:`hopscope.llm.derivations` then operates on a one-letter code per turn, never on
the text. Multi-part conversations are solved by tree aggregation, with the root determining each
part's entry and exit states, so no single task has to hold all of their turns.
"""

import hashlib
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, right, rtrim, split

from hopscope.llm import derivations
from hopscope.llm.derivations import (
    OTHER,
    START,
    UNUSABLE,
    EditCosts,
    Derivation,
    Piece,
)
from hopscope.llm.tasks import (
    Batches,
    batched_udf,
    map_batches,
    ship_package,
    to_batches,
)
from hopscope.operators.ordering import with_previous_value, with_row_number
from hopscope.operators.skew import join_summary, apply_with_skew_handling
from hopscope.session import materialize_as_parquet

FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal")

_WHITESPACE = " \t\n\x0b\x0c\r"
_FAN_IN = 64
_DERIVATION_FIELD_TYPES = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.string()]
_DERIVATIONS_TYPE = pa.list_(
    pa.struct(zip(Derivation._fields, _DERIVATION_FIELD_TYPES))
)
_EDITED_TURN_TYPE = pa.struct(
    {"edit": pa.string(), "source": pa.int32(), "role": pa.string()}
)
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(_EDITED_TURN_TYPE)}
)
_DIGEST_SCHEMA = pa.schema({"conv_id": pa.int64(), "sha256": pa.string()})


@dataclass(frozen=True)
class Repairs:
    """The repaired ``turns`` of each conversation, with one row per bounded-length ``part``."""

    parts: DataFrame

    def report(self) -> DataFrame:
        """Return each conversation's :data:`FAULTS` counts, edit ``cost`` and ``audit`` string."""
        sums = (F.sum(name).alias(name) for name in (*FAULTS, "cost"))
        audit = expr(
            "array_join(sort_array(collect_list(struct(part, audit))).audit, '') audit"
        )
        return self.parts.groupBy("conv_id").agg(*sums, audit)

    def turns(self) -> DataFrame:
        """Return the repaired turns, with a zero-based ``turn``, ``edit`` and ``source_turn``."""
        turns_df = self.parts.selectExpr(
            "conv_id", "part", "posexplode(turns) as (place, repaired)"
        )
        numbered_df = with_row_number(
            turns_df, ["conv_id"], ["part", "place"], "number"
        )
        return numbered_df.selectExpr("conv_id", "number - 1 as turn", "repaired.*")

    def digests(self) -> DataFrame:
        """Return the ``sha256`` of each conversation's repaired turns as ``role:text`` lines.

        Hashing is sequential, so a long conversation's parts are streamed to the hasher in order.
        """

        def hash_conversations(batches: Batches) -> Batches:
            def hash_parts(parts) -> str:
                hasher, separator = hashlib.sha256(), b""
                for lines in filter(None, map(itemgetter("lines"), parts)):
                    hasher.update(separator + lines.encode())
                    separator = b"\n"
                return hasher.hexdigest()

            rows = (row for batch in batches for row in batch.to_pylist())
            grouped = groupby(rows, itemgetter("conv_id"))
            return to_batches(
                ((conv_id, hash_parts(parts)) for conv_id, parts in grouped),
                _DIGEST_SCHEMA,
            )

        lines_expr = "array_join(transform(turns, turn -> concat(turn.role, ':', turn.text)), '\\n')"
        lines_df = self.parts.selectExpr(
            "conv_id", "part", "is_whole", f"{lines_expr} as lines"
        )
        multi_part_df = lines_df.filter("not is_whole").repartition("conv_id")
        multi_part_digests = map_batches(
            multi_part_df.sortWithinPartitions("conv_id", "part"),
            hash_conversations,
            _DIGEST_SCHEMA,
        )
        single_part_digests = lines_df.filter("is_whole").selectExpr(
            "conv_id", "sha2(lines, 256) as sha256"
        )
        return single_part_digests.unionByName(multi_part_digests)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_size: int = 256
) -> Repairs:
    """Find the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A row's fault is the first that
    applies: ``blank``, ``duplicate`` (same role and text as an earlier row) or ``truncated`` (not
    ending in one of ``.!?``). ``gaps`` counts missing turn numbers, and ``illegal`` counts adjacent
    turns whose role initials aren't ``su``, ``ua`` or ``au``. A row is kept (K), reassigned to the
    user or assistant role (R), or deleted (D), and empty turns may be inserted (I). Blank and
    duplicate rows are always deleted. ``audit`` lists these edit codes in order; cost ties are
    broken by the lexicographically smallest audit.

    A null role or text is treated as a single space. Rows are sorted by turn (nulls first), role
    and text, so a repeated row counts as a duplicate. Rows with a null ``conv_id`` form one
    conversation. Texts and conversations may have any length. ``part_size`` is the number of turns
    a task processes together and does not affect results. Empty input gives empty output, and other
    columns are ignored.
    """
    if (
        min(costs.rerole, costs.delete, costs.insert, part_size) < 1
        or costs.truncated < 0
    ):
        raise ValueError("every edit must cost something, and a part must hold a turn")
    ship_package(turns.sparkSession)
    normalized_df = turns.selectExpr(
        "bigint(conv_id) as conv_id",
        "bigint(turn) as turn",
        *(f"nvl(string({name}), ' ') as {name}" for name in ("role", "text")),
    )
    parts_df = materialize_as_parquet(
        apply_with_skew_handling(
            normalized_df, ["conv_id"], partial(_split_into_parts, part_size)
        )
    )

    with_states_df = parts_df.filter("is_whole").selectExpr(
        "*", f"{START} as entry", "int(null) as exit"
    )
    multi_part_df = parts_df.filter("not is_whole")
    if (max_part := multi_part_df.agg(F.max("part")).first()[0]) is not None:
        with_states_df = with_states_df.unionByName(
            join_summary(
                multi_part_df,
                _find_boundary_states(multi_part_df, max_part, costs),
                ["conv_id", "part"],
            )
        )
    repair_udf = batched_udf(
        lambda codes, *states: derivations.repair(codes, costs, *states), _REPAIR_TYPE
    )
    turns_expr = """transform(repair.turns, new -> struct(
        nvl(new.role, turns[new.source].role) as role, nvl(turns[new.source].text, '') as text,
        new.edit as edit, turns[new.source].turn as source_turn)) as turns"""
    return Repairs(
        with_states_df.withColumn(
            "repair", repair_udf("codes", "entry", "exit")
        ).selectExpr(
            "conv_id",
            "part",
            "is_whole",
            *FAULTS,
            "repair.cost",
            "repair.audit",
            turns_expr,
        )
    )


def _split_into_parts(part_size: int, rows: DataFrame, hot: bool) -> DataFrame:
    """Return each part's ``turns``, ``codes`` and fault counts. Only ``hot`` keys shuffle twice."""
    partition_cols = ["conv_id"]
    rows = with_row_number(
        rows, partition_cols, ["turn", "role", "text"], "place", hot=hot
    )
    rows = rows.selectExpr(
        "*",
        "struct(turn, left(role, 1) as initial) as own",
        "unhex(sha2(text, 256)) as digest",
    )
    rows = with_previous_value(rows, partition_cols, ["place"], "own", "last", hot=hot)
    rows = with_row_number(
        rows, [*partition_cols, "role", "digest"], ["place"], "copy", hot=hot
    )
    fault_expr = """case when ending = '' then 'blank' when copy > 1 then 'duplicate'
        when ending not in ('.', '!', '?') then 'truncated' end as fault"""
    initial_expr = f"if(own.initial in ('s', 'u', 'a'), own.initial, '{OTHER}')"
    code_expr = f"""case when fault is null then {initial_expr}
        when fault = 'truncated' then upper({initial_expr}) else '{UNUSABLE}' end as code"""
    return (
        rows.withColumn("ending", right(rtrim("text", lit(_WHITESPACE)), lit(1)))
        .selectExpr("*", fault_expr, f"(place - 1) div {part_size} as part")
        .groupBy("conv_id", "part")
        .agg(
            expr(
                f"sort_array(collect_list(struct(place, turn, role, text, {code_expr}))) as turns"
            ),
            expr("try_sum(greatest(try_subtract(turn, last.turn) - 1, 0)) as gaps"),
            *(expr(f"count_if(fault = '{name}') as {name}") for name in FAULTS[1:4]),
            expr(
                "count_if(last.initial || own.initial not in ('su', 'ua', 'au')) as illegal"
            ),
        )
        .selectExpr(
            "*",
            "array_join(turns.code, '') as codes",
            f"part = 0 and size(turns) < {part_size} as is_whole",
        )
    )


def _find_boundary_states(
    parts_df: DataFrame, max_part: int, costs: EditCosts
) -> DataFrame:
    """Return each part's entry and exit states in the optimal repair. The last exit is null."""

    def to_piece(records: list[dict]) -> Piece:
        return [Derivation(**record) for record in records]

    piece_udf = batched_udf(
        lambda codes: derivations.stretch(codes, costs), _DERIVATIONS_TYPE
    )
    compose_udf = batched_udf(
        lambda pieces: derivations.compose_pieces([*map(to_piece, pieces)]),
        _DERIVATIONS_TYPE,
    )
    route_udf = batched_udf(
        lambda records: derivations.find_best_route(to_piece(records), costs),
        pa.string(),
    )

    nodes_df = parts_df.select("conv_id", "part", piece_udf("codes").alias("piece"))
    while max_part:
        children = expr("sort_array(collect_list(struct(part, piece))).piece")
        by_parent = nodes_df.groupBy("conv_id", expr(f"part div {_FAN_IN} as parent"))
        nodes_df = by_parent.agg(
            compose_udf(children).alias("piece")
        ).withColumnRenamed("parent", "part")
        max_part //= _FAN_IN
    states_df = nodes_df.select(
        "conv_id", split(route_udf("piece"), "").cast("array<int>").alias("entry")
    )
    paired_df = states_df.selectExpr("*", "slice(entry, 2, size(entry)) as exit")
    boundaries_df = paired_df.selectExpr(
        "conv_id", "posexplode(arrays_zip(entry, exit)) as (part, ends)"
    )
    return boundaries_df.select("conv_id", "part", "ends.*")
