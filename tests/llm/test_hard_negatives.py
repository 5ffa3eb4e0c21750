"""Test the threshold algorithm against brute-force scoring, and check its early termination."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from hopscope.llm.hard_negatives import mine_hard_negatives
from hopscope.llm.threshold_search import ScoreWindow, SortedLists
from tests.llm import by_hand
from tests.support.comparing import collect_sorted_rows

CLASHING_NAMES = (
    "score",
    "vector",
    "pool",
    "windows",
    "rank",
    "is_anchor",
    "row",
    "scaled",
)


def collect_hard_negatives(
    spark, rows: list[by_hand.Embedding], anchor_every: int, **options
) -> list[tuple]:
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    )
    df = df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))
    return collect_sorted_rows(
        mine_hard_negatives(df, col("vec_id") % anchor_every == 0, **options)
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 999), st.integers(1, 4), st.sampled_from([1, 3, 1000, 2**20, 2**29])
)
def test_finds_top_k_per_window_with_ties_broken_by_row(seed, dimensions, size):
    rng = np.random.default_rng(seed)
    vectors, anchor = (
        rng.integers(-size, size + 1, shape)
        for shape in ((200, dimensions), dimensions)
    )
    scores = vectors @ anchor
    eligible = rng.random(200) < 0.8
    ranges = [(-(2**62), 2**62), *np.sort(rng.choice(scores, (3, 2))).tolist(), (1, 0)]
    windows = [ScoreWindow(low, high, 3) for low, high in ranges]
    SortedLists(vectors, size).search(anchor, eligible, windows)
    ranked = sorted(np.flatnonzero(eligible), key=lambda row: -scores[row])
    for (low, high), window in zip(ranges, windows):
        expected = [row for row in ranked if low <= scores[row] <= high][:3]
        assert (list(window.rows), list(window.scores)) == (
            expected,
            list(scores[expected]),
        )


def test_search_stops_when_threshold_falls_below_kth_score():
    vectors = np.random.default_rng(1).integers(-10_000, 10_000, (50_000, 2))
    sorted_lists = SortedLists(vectors, 5)
    eligible = np.ones(len(vectors), bool)
    assert (
        sorted_lists.search(np.array([3, -5]), eligible, [ScoreWindow(0, 10**9, 5)])
        < 2500
    )


def test_search_continues_when_threshold_equals_kth_score():
    window = ScoreWindow(0, 10, 2)
    SortedLists(np.ones((100, 1), int), 1).search(
        np.array([1]), np.ones(100, bool), [window]
    )
    assert list(window.rows) == [0, 1]


def test_score_window_bounds_are_inclusive(spark):
    negatives = [
        (n, [score / 256], 1) for n, score in enumerate((96, 95, 50, 49), start=2)
    ]
    rows = [(0, [1 / 256], 0), (1, [100.9 / 256], 0), *negatives]
    assert collect_hard_negatives(spark, rows, 99) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
    ]


@pytest.mark.parametrize("block_size", [20, 1000])
def test_edge_cases_and_heavily_duplicated_vector_match_reference(spark, block_size):
    rng = Random(4)
    labels = rng.choices([0, 0, 1, 2], k=90)
    rows = [
        (n, [rng.gauss(0, 0.01) for _ in range(5)], label)
        for n, label in enumerate(labels)
    ]
    rows += [(n, rows[1][1], n % 2) for n in range(90, 135)]
    edge_cases = [
        None,
        [],
        [0.0] * 5,
        [0.02],
        [0.01] * 900,
        [None, 1.0],
        [float("nan")],
        [float("inf")],
    ]
    rows += [(300 + 3 * n, vector, 1) for n, vector in enumerate(edge_cases)]
    rows += [
        (None, [1.0], 1),
        (402, [1.0], None),
        (405, [0.01], 7),
        (-3, [4e6, -4e6], 2),
        rows[0],
    ]
    overflow_row = (408, [1e300], 1)
    expected = by_hand.reference_hard_negatives(rows, 3)
    assert len(expected) > 300
    assert (
        collect_hard_negatives(spark, [*rows, overflow_row], 3, block_size=block_size)
        == expected
    )


def test_empty_input_or_no_anchors_returns_no_rows(spark):
    assert (
        collect_hard_negatives(spark, [], 1)
        == collect_hard_negatives(spark, [(1, [1.0], 0), (3, [1.0], 1)], 2)
        == []
    )
