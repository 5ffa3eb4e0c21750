"""Binary fuse filters (Graf and Lemire, 2022): static sets of 64-bit keys at about 9 bits per key.

Each key maps to one cell in each of three consecutive segments, and the cells are assigned so that
their XOR equals the key's fingerprint. There are no false negatives, and the false positive rate
is 1/256.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from hopscope.llm.hashing import mix_bits

_MAX_SEGMENT_BITS = 18


class FuseFilter(NamedTuple):
    """A binary fuse filter in serialised form."""

    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from ``keys`` (duplicates allowed), reseeding until peeling succeeds."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), _MAX_SEGMENT_BITS)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(10**6, size))
        cells = np.zeros(
            max(math.ceil(capacity / segment_length), 3) * segment_length, np.uint8
        )
        for seed in count():
            cell_indices, fingerprints = _hash_keys(
                keys, seed, segment_length, len(cells)
            )
            layers = _peel(cell_indices, len(cells))
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                break
        for peeled, singleton_cells in reversed(layers):
            partial_xor = np.bitwise_xor.reduce(cells[cell_indices[peeled]], axis=1)
            cells[singleton_cells] = fingerprints[peeled] ^ partial_xor
        return cls(seed, segment_length, cells.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is False for keys that are definitely not in the set."""
        cells = np.frombuffer(self.cells, np.uint8)
        cell_indices, fingerprints = _hash_keys(
            keys, self.seed, self.segment_length, len(cells)
        )
        return np.bitwise_xor.reduce(cells[cell_indices], axis=1) == fingerprints


def _hash_keys(
    keys: np.ndarray, seed: int, segment_length: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three cell indices and the fingerprint of each key."""
    hash1 = mix_bits(keys.view(np.uint64) ^ mix_bits(np.array([seed + 1], np.uint64)))
    hash2 = mix_bits(hash1)
    steps = np.arange(3, dtype=np.uint64)
    segments = ((hash1 >> 32) * (n_cells // segment_length - 2) >> 32)[:, None] + steps
    offsets = hash2[:, None] >> steps * _MAX_SEGMENT_BITS & segment_length - 1
    return (segments * segment_length + offsets).astype(np.intp), hash1.astype(np.uint8)


def _peel(
    cell_indices: np.ndarray, n_cells: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys with a degree-1 cell. Return the key and cell indices per layer."""
    degrees = np.bincount(cell_indices.ravel(), minlength=n_cells)
    index_sums = np.zeros(n_cells, np.int64)
    np.add.at(
        index_sums, cell_indices.ravel(), np.repeat(np.arange(len(cell_indices)), 3)
    )
    layers, candidate_cells = [], np.arange(n_cells)
    while len(singleton_cells := candidate_cells[degrees[candidate_cells] == 1]):
        peeled, first_indices = np.unique(
            index_sums[singleton_cells], return_index=True
        )
        layers.append((peeled, singleton_cells[first_indices]))
        candidate_cells = cell_indices[peeled].ravel()
        np.subtract.at(degrees, candidate_cells, 1)
        np.subtract.at(index_sums, candidate_cells, np.repeat(peeled, 3))
    return layers
