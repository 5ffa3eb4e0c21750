"""Weighted allocation of a total, as capped fractional shares or as integer seats."""

import heapq
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[int]
) -> list[float]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``caps``."""
    shares = [0.0] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(map(Fraction, weights))
    candidates = [(Fraction(weight), i) for i, weight in enumerate(weights) if weight]
    for weight, index in sorted(
        candidates, key=lambda entry: caps[entry[1]] / entry[0]
    ):
        share = min(remaining * weight / remaining_weight, caps[index])
        shares[index] = float(share)
        remaining = remaining - share
        remaining_weight = remaining_weight - weight
    return shares


def sainte_lague(seats: int, votes: Sequence[float], caps: Sequence[int]) -> list[int]:
    """Allocate seats by highest quotient ``votes / (2 * allocated + 1)``; lowest index wins ties.

    No party exceeds its cap, so seats may remain unallocated. Bisection finds a divisor above which
    every quotient is guaranteed a seat, so the cost doesn't grow with the number of seats.
    """
    votes = np.array(votes, np.float64)
    caps = np.where(votes > 0, np.array(caps, np.int64), 0)
    if seats >= caps.sum():
        return caps.tolist()

    def allocate_seats(seats_per_vote: float) -> np.ndarray:
        return np.minimum(np.floor(votes * seats_per_vote + 0.5), caps).astype(np.int64)

    low = 0.0
    high = float((caps[caps > 0] / votes[caps > 0]).max())
    for _ in range(64):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if allocate_seats(middle).sum() <= seats else (low, middle)
        )

    # Quotients within rounding error of the divisor are compared using exact arithmetic.
    allocated = allocate_seats(low * (1 - 1e-12)).tolist()

    def get_priority(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * allocated[party] + 1), party

    heap = [get_priority(i) for i in range(len(allocated)) if allocated[i] < caps[i]]
    heapq.heapify(heap)
    for _ in range(seats - sum(allocated)):
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, get_priority(party))
    return allocated
