"""Top-k inner product search in score ranges, using the threshold algorithm (Fagin et al., 2001).

Candidates are sorted by value in each dimension. The search scans a list in descending order where
the anchor's component is positive and in ascending order where it is negative, scoring every
candidate it visits. The values at the current depth give an upper bound on the score of any unseen
candidate, so the search stops once that bound is strictly below every window's cutoff score.
"""

from collections.abc import Sequence

import numpy as np

_INITIAL_DEPTH = 8


class ScoreWindow:
    """Tracks the top ``count`` candidates with scores between ``low`` and ``high``, inclusive."""

    def __init__(self, low: int, high: int, count: int):
        self._low = low
        self._high = high
        self._count = count
        self.rows = self.scores = np.empty(0, np.int64)

    @property
    def bar(self) -> int:
        """The minimum score that can still qualify. An equal score can win on the tiebreak."""
        return int(self.scores[-1]) if len(self.scores) == self._count else self._low

    def is_settled(self, threshold: int) -> bool:
        """Return True if no score at or below ``threshold`` can still qualify."""
        return min(threshold, self._high) < self.bar

    def offer(self, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates into the top-k results, breaking ties by lowest row index."""
        if len(
            qualifying := np.flatnonzero((scores >= self.bar) & (scores <= self._high))
        ):
            rows = np.concatenate([self.rows, rows[qualifying]])
            scores = np.concatenate([self.scores, scores[qualifying]])
            top_k = np.lexsort((rows, -scores))[: self._count]
            self.rows, self.scores = rows[top_k], scores[top_k]


class SortedLists:
    """A per-dimension sorted index of integer ``vectors``.

    Anchor components must not exceed ``max_anchor_abs`` in absolute value. Inner products are
    exact, but must fit in 64 bits.
    """

    def __init__(self, vectors: np.ndarray, max_anchor_abs: int):
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.concatenate([ascending[:, ::-1], ascending])
        # Floating-point sums are faster, and are exact for integers that fit in the significand.
        max_score = vectors.shape[1] * int(np.abs(vectors).max()) * max_anchor_abs
        dtype = (
            np.float32
            if max_score < 2**24
            else np.float64 if max_score < 2**53 else object
        )
        self._vectors = vectors.astype(dtype)

    def search(
        self, anchor: np.ndarray, eligible: np.ndarray, windows: Sequence[ScoreWindow]
    ) -> int:
        """Populate ``windows`` from the ``eligible`` rows and return the number of rows scored."""
        # For a zero anchor, scanning any single list visits every candidate.
        dimensions = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, int)
        list_indices = dimensions + len(anchor) * (anchor[dimensions] < 0)
        anchor = anchor.astype(self._vectors.dtype)
        unseen = eligible.copy()
        depth = n_scored = 0
        while windows and unseen.any():
            visited = self._lists[
                list_indices, depth : (depth := max(2 * depth, _INITIAL_DEPTH))
            ]
            previously_unseen = unseen.copy()
            unseen[visited] = False
            rows = np.flatnonzero(previously_unseen != unseen)
            scores = (self._vectors.take(rows, axis=0) @ anchor).astype(np.int64)
            for window in windows:
                window.offer(rows, scores)
            n_scored += len(rows)
            threshold = int(
                self._vectors[visited[:, -1], dimensions] @ anchor[dimensions]
            )
            windows = [window for window in windows if not window.is_settled(threshold)]
        return n_scored
