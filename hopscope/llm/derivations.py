"""Minimum-cost dialogue repair, solved as a lightest derivation problem (Knuth, 1977).

A valid dialogue's role initials match ``(s?(ua)+)?``. Each search item records that a prefix of a
conversation's pieces can lead from one state of that pattern's automaton to another. An item is
extended by a derivation of the next piece or by an insertion. Extending adds costs and concatenates
audit strings, so the weight ``(cost, audit)`` never decreases and is final the first time an item
is popped from the priority queue.

A piece represents a single turn, or a segment of turns whose minimum-cost derivations are already
known. A long conversation can therefore be solved as a tree of bounded-size segments.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

START, PRIMED, ASKED, ANSWERED = STATES = range(4)

# A turn's code is its role initial or OTHER (uppercase if the turn is truncated), or UNUSABLE.
OTHER, UNUSABLE = "o", "x"

_TRANSITIONS = {
    (START, "s"): PRIMED,
    (START, "u"): ASKED,
    (PRIMED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}


class EditCosts(NamedTuple):
    """Edit costs and the penalty per retained ``truncated`` turn. Keeping other turns is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Derivation(NamedTuple):
    """An edit path through a sequence of turns. ``route`` lists each segment's entry state."""

    cost: int
    audit: str
    entry: int
    exit: int
    route: str = ""


class Repair(NamedTuple):
    """An edit sequence, with the ``edit``, ``source`` and any new ``role`` of each output turn."""

    cost: int
    audit: str
    turns: tuple[tuple[str, int | None, str | None], ...]


Piece = Sequence[Derivation]

# Sentinel piece after the last turn. It can only be entered from an accepting state.
_GOAL = [Derivation(0, "", state, ANSWERED) for state in (START, ANSWERED)]


def find_min_cost_derivations(
    pieces: Sequence[Piece], entry_states: Iterable[int], insert_cost: int | None = None
) -> Iterator[Derivation]:
    """Yield the best derivation through ``pieces`` per entry and exit state, cheapest first.

    If ``insert_cost`` is given, a turn may be inserted before any piece at that cost.
    """
    heap = [(0, "", entry, 0, entry, "") for entry in sorted(entry_states)]
    visited = set()
    while heap:
        cost, audit, entry, position, state, route = heappop(heap)
        if (entry, position, state) in visited:
            continue
        visited.add((entry, position, state))
        if position == len(pieces):
            yield Derivation(cost, audit, entry, state, route)
            continue
        if insert_cost is not None:
            heappush(
                heap,
                (
                    cost + insert_cost,
                    audit + "I",
                    entry,
                    position,
                    _next_state(state),
                    route,
                ),
            )
        for path in pieces[position]:
            if path.entry == state:
                weight = cost + path.cost, audit + path.audit
                heappush(
                    heap, (*weight, entry, position + 1, path.exit, route + path.route)
                )


@lru_cache(maxsize=1 << 12)
def repair(
    codes: str, costs: EditCosts, entry: int = START, exit_: int | None = None
) -> Repair:
    """Return the minimum-cost repair from ``entry`` to ``exit_`` (default: an accepting state)."""
    pieces = [
        *(_turn_derivations(code, costs) for code in codes),
        *[_GOAL] * (exit_ is None),
    ]
    paths = find_min_cost_derivations(pieces, [entry], costs.insert)
    best_path = next(path for path in paths if exit_ in (None, path.exit))
    state = entry
    source_indices = iter(range(len(codes)))
    turns = []
    for edit in best_path.audit:
        source = None if edit == "I" else next(source_indices)
        if edit == "K":
            turns.append((edit, source, None))
            state = _TRANSITIONS[state, codes[source].lower()]
        elif edit != "D":
            turns.append((edit, source, _expected_role(state)))
            state = _next_state(state)
    return Repair(best_path.cost, best_path.audit, tuple(turns))


def stretch(codes: str, costs: EditCosts) -> Piece:
    """Build a piece from the minimum-cost derivations of a segment of turn codes."""
    paths = find_min_cost_derivations(
        [_turn_derivations(code, costs) for code in codes], STATES, costs.insert
    )
    return _compact_audits(path._replace(route=str(path.entry)) for path in paths)


def compose_pieces(pieces: Sequence[Piece]) -> Piece:
    """Combine the pieces of consecutive segments into a single piece."""
    return _compact_audits(find_min_cost_derivations(pieces, STATES))


def find_best_route(root_piece: Piece, costs: EditCosts) -> str:
    """Return the minimum-cost repair's ``route``, given the piece for an entire conversation."""
    goal_piece = list(find_min_cost_derivations([_GOAL], STATES, costs.insert))
    return next(find_min_cost_derivations([root_piece, goal_piece], [START])).route


@lru_cache(maxsize=1 << 8)
def _turn_derivations(code: str, costs: EditCosts) -> Piece:
    """Return a turn's valid edits from each state: delete, assign the expected role, or keep."""
    paths = [Derivation(costs.delete, "D", state, state) for state in STATES]
    if code != UNUSABLE:
        penalty = costs.truncated * code.isupper()
        paths += [
            Derivation(costs.rerole + penalty, "R", state, _next_state(state))
            for state in STATES
        ]
        transitions = (
            (state, target)
            for (state, initial), target in _TRANSITIONS.items()
            if initial == code.lower()
        )
        paths += [
            Derivation(penalty, "K", state, target) for state, target in transitions
        ]
    return paths


def _compact_audits(paths: Iterable[Derivation]) -> Piece:
    """Replace each audit string with a single letter, preserving sort order.

    Every audit of a segment ends with the edit of its last turn, so none is a prefix of another and
    appending further edits can't change their order.
    """
    paths = list(paths)
    audits = sorted({path.audit for path in paths})
    return [
        path._replace(audit=chr(ord("a") + audits.index(path.audit))) for path in paths
    ]


def _expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _next_state(state: int) -> int:
    return _TRANSITIONS[state, _expected_role(state)[0]]
