"""Exact counters for a large array of cells, using two bytes per cell."""

from collections.abc import Iterator

import numpy as np

# Each counter is below this before a batch, and a batch adds at most this, so none can overflow.
_CARRY = 1 << 15


class CellCounts:
    """16-bit counters with a carry list for the few cells that reach the carry threshold.

    The carry list grows by at most one entry per 32,768 increments.
    """

    def __init__(self, cells: int):
        self._rest = np.zeros(cells, np.uint16)
        self._carries = [np.empty(0, np.intp)]

    def add(self, cells: np.ndarray) -> None:
        """Increment each cell's counter once per occurrence of its index in ``cells``."""
        for start in range(0, len(cells), _CARRY):
            batch = cells[start : start + _CARRY].astype(np.intp)
            np.add.at(self._rest, batch, np.uint16(1))
            if (counts := self._rest.take(batch)).max() >= _CARRY:
                carry_cells = np.unique(batch[counts >= _CARRY])
                self._rest[carry_cells] -= _CARRY
                self._carries.append(carry_cells)

    def slices(self, size: int) -> Iterator[np.ndarray]:
        """Yield counts in chunks of ``size`` cells, using a sufficiently wide unsigned dtype."""
        carries = np.sort(np.concatenate(self._carries))
        for start in range(0, len(self._rest), size):
            remainders = self._rest[start : start + size]
            if len(
                chunk_carries := carries[
                    slice(*carries.searchsorted([start, start + size]))
                ]
            ):
                carry_counts = np.bincount(
                    chunk_carries - start, minlength=len(remainders)
                )
                yield remainders + carry_counts.astype(np.uint64) * _CARRY
            else:
                yield remainders
