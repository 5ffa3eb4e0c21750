"""Brute-force reference implementations of the embedding and conversation operators."""

import hashlib
import math
import re
from functools import cache
from itertools import pairwise

from tests.llm.corpus import split_words

Embedding = tuple[int | None, list[float | None] | None, int | None]
Turn = tuple[int | None, str | None, str | None]


def reference_hard_negatives(rows: list[Embedding], anchor_every: int) -> list[tuple]:
    quantized = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for anchor_id, (label, anchor) in quantized.items():
        if anchor_id % anchor_every:
            continue
        scores = {
            n: sum(x * y for x, y in zip(anchor, other))
            for n, (_, other) in quantized.items()
        }
        ranked = sorted(quantized.keys() - {anchor_id}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if quantized[n][0] == label][:5]:
            negatives, positive_score = (
                n for n in ranked if quantized[n][0] != label
            ), scores[positive]
            in_window = [
                n
                for n in negatives
                if 50 * positive_score <= 100 * scores[n] <= 95 * positive_score
            ]
            for rank, negative in enumerate(in_window[:3], start=1):
                results.append(
                    (
                        anchor_id,
                        positive,
                        rank,
                        negative,
                        positive_score,
                        scores[negative],
                    )
                )
    return sorted(results)


def repaired(rows: list[Turn]) -> tuple:
    """Return a conversation's gap and fault counts, and its repair's cost, audit and digest."""
    filled = [
        (turn, *(" " if field is None else field for field in fields))
        for turn, *fields in rows
    ]
    turns = [
        row[1:] for row in sorted(filled, key=lambda row: (row[0] is not None, row))
    ]
    faults = [_detect_fault(turn, turns[:index]) for index, turn in enumerate(turns)]
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, lines = _find_min_cost_repair(turns, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        *(cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()),
    )


def _detect_fault(
    turn: tuple[str, str], previous_turns: list[tuple[str, str]]
) -> str | None:
    if not (words := split_words(turn[1])):
        return "blank"
    return (
        "duplicate"
        if turn in previous_turns
        else None if words[-1][-1] in ".!?" else "truncated"
    )


def _find_min_cost_repair(
    turns: list[tuple[str, str]], faults: list[str | None]
) -> tuple[int, str, tuple]:
    """Search all edit sequences, memoizing on the role prefix with repeated exchanges collapsed."""

    @cache
    def repair_suffix(
        index: int, role_prefix: str, inserts: int
    ) -> tuple[float, str, tuple]:
        if not re.fullmatch("s?(ua)*u?", role_prefix):
            return math.inf, "", ()
        is_done = index == len(turns) and re.fullmatch("(s?(ua)+)?", role_prefix)
        edits = [("I", 5, role, "") for role in ("user", "assistant") if inserts < 3]
        candidates = [(0 if is_done else math.inf, "", ())]
        if index < len(turns):
            cost, audit, lines = repair_suffix(index + 1, role_prefix, 0)
            candidates.append((cost + 2, f"D{audit}", lines))
            if faults[index] in (None, "truncated"):
                (role, text), penalty = turns[index], 5 * bool(faults[index])
                edits += [("K", penalty, role, text)] * bool(role)
                edits += [
                    ("R", 1 + penalty, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, role, text in edits:
            next_prefix = (role_prefix + role[0]).replace("uaua", "ua")
            next_state = (
                (index, next_prefix, inserts + 1)
                if edit == "I"
                else (index + 1, next_prefix, 0)
            )
            cost, audit, lines = repair_suffix(*next_state)
            candidates.append(
                (cost + edit_cost, edit + audit, (f"{role}:{text}", *lines))
            )
        return min(candidates)

    return repair_suffix(0, "", 0)
