"""Test conversation repair against a brute-force reference. All conversations are synthetic."""

from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hopscope.llm import derivations
from hopscope.llm.conversations import repair_conversations
from hopscope.llm.derivations import EditCosts
from tests.llm import by_hand
from tests.llm.corpus import sort_rows, generate_text
from tests.support.comparing import collect_sorted_rows

CLASHING_NAMES = (
    "place",
    "part",
    "turns",
    "fault",
    "copy",
    "cost",
    "audit",
    "last",
    "digest",
)
ROLES = ["user", "assistant"] * 5 + ["system", "system", "tool", "User", "", None]
TEXTS = [
    "Again.",
    "cut off",
    "Sure! \n",
    "é?\xa0",
    "",
    " \t\r\n\x0b\x0c",
    None,
    generate_text(1, 9000),
]


def table(spark, conversations: dict[int | None, list[by_hand.Turn]]) -> DataFrame:
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def random_turns(rng: Random, count: int) -> list[by_hand.Turn]:
    turn_numbers = rng.choices([None, *range(-1, 2 * count)], k=count)
    texts = (
        f"Line {n}." if rng.random() < 0.7 else rng.choice(TEXTS) for n in range(count)
    )
    return list(zip(turn_numbers, rng.choices(ROLES, k=count), texts))


def test_short_conversations_get_min_cost_repair_with_lexicographic_tie_break():
    for codes in (
        codes for length in range(5) for codes in product("suaoUAx", repeat=length)
    ):
        turns = [
            (n, code.lower(), "" if code == "x" else f"{n}{'.' * code.islower()}")
            for n, code in enumerate(codes)
        ]
        assert (
            derivations.repair("".join(codes), EditCosts())[:2]
            == by_hand.repaired(turns)[5:7]
        )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("suaoSUAOx", min_size=1, max_size=4), min_size=2, max_size=8),
    st.builds(EditCosts, *[st.integers(1, 6)] * 4),
)
def test_composed_segment_repairs_match_unsplit_repair(segments, costs):
    first, *rest = (derivations.stretch(codes, costs) for codes in segments)
    route = derivations.find_best_route(
        derivations.compose_pieces([first, derivations.compose_pieces(rest)]), costs
    )
    states = [*map(int, route), None]
    segments_with_states = zip(segments, states, states[1:])
    audits = (
        derivations.repair(codes, costs, *boundaries).audit
        for codes, *boundaries in segments_with_states
    )
    assert "".join(audits) == derivations.repair("".join(segments), costs).audit


@pytest.mark.parametrize("split", [False, True], ids=["whole", "hot and in parts"])
def test_edge_case_repairs_match_reference(spark, request, split):
    if split:
        request.getfixturevalue("large_scale_plans")
    rng = Random(2)
    conversations = {
        n: random_turns(rng, rng.randint(1, 9)) for n in (None, *range(60))
    }
    conversations |= {
        -1: random_turns(rng, 140),
        -2: conversations[0] * 3,
        -3: [(None,) * 3] * 2,
    }
    repairs = repair_conversations(
        table(spark, conversations), part_size=2 if split else 256
    )
    digests = dict(collect_sorted_rows(repairs.digests()))
    assert [
        (*row, digests[row[0]]) for row in collect_sorted_rows(repairs.report())
    ] == sort_rows(
        (conv_id, *by_hand.repaired(turns)) for conv_id, turns in conversations.items()
    )


def test_repaired_turns_record_edit_and_source_turn(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello?"),
        (2, "assistant", "Hi."),
    ]
    turns += [(3, "assistant", "Hi."), (7, "user", "Still there?")]
    costs = EditCosts(rerole=4, delete=9)
    repairs = repair_conversations(table(spark, {5: turns}), costs, part_size=2)
    assert collect_sorted_rows(repairs.report()) == [(5, 3, 0, 1, 0, 3, 18, "KRKDKI")]
    assert collect_sorted_rows(repairs.turns()) == [
        (5, 0, "system", "Be brief.", "K", 0),
        (5, 1, "user", "Hello?", "R", 1),
        (5, 2, "assistant", "Hi.", "K", 2),
        (5, 3, "user", "Still there?", "K", 7),
        (5, 4, "assistant", "", "I", None),
    ]


def test_empty_input_returns_no_rows(spark):
    repairs = repair_conversations(table(spark, {}))
    assert (
        repairs.report().isEmpty()
        and repairs.turns().isEmpty()
        and repairs.digests().isEmpty()
    )
