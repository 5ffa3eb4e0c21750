"""MinHash signatures, LSH band keys and odd sketches for shingle sets.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared
by two documents cancel out in the XOR of their sketches, so it encodes only their symmetric
difference. Its popcount estimates high similarities almost as accurately as the full signatures.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from hopscope.llm.hashing import GOLDEN_GAMMA, mix_bits

_SHINGLE_BATCH_SIZE = 512
_MAX_BAND_MISS_RATE = 1e-5
_SCREEN_SIGMAS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``threshold``.

    The LSH bands and sketch prefilter are derived from the threshold. Each has a false negative
    rate below 1 in 100,000 for pairs exactly at the threshold, and far lower for pairs above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    samples: int = 256
    sketch_bits: int = 1024

    def __post_init__(self):
        if (
            not 0.1 <= self.threshold <= 1
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "needs a threshold from 0.1 to 1, words, and bits in multiples of 64"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of samples per LSH band that satisfies the false negative limit."""
        sizes = range(1, self.samples + 1)
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.samples // rows) for rows in sizes
        }
        return max(
            (rows for rows in sizes if miss_rates[rows] <= _MAX_BAND_MISS_RATE),
            default=1,
        )

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact comparison."""
        minhash_var = self.threshold * (1 - self.threshold) / self.samples
        sketch_var = 2 * (1 - self.threshold) ** 2 / self.sketch_bits
        return (
            self.threshold
            - _SCREEN_SIGMAS * math.sqrt(minhash_var + sketch_var)
            - 1 / self.samples
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of a text after ASCII lowercasing.

        A text shorter than ``shingle_words`` produces one shingle, or none if it has no words.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        n_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
        hashes = word_hashes[:n_shingles].copy()
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes *= GOLDEN_GAMMA
            hashes += word_hashes[offset : offset + n_shingles]
        hashes.sort()
        return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))

    def sample(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a set's MinHash signature: its minimum under each of ``samples`` permutations."""
        signature = np.full(self.samples, np.iinfo(np.uint32).max, np.uint32)
        values = (shingles >> 32).astype(np.uint32)[:, None] | 1
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE] * self._factors
            np.minimum(signature, permuted.min(axis=0), out=signature)
        return signature

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one 64-bit key per LSH band for each row of ``signatures``."""
        n_bands = self.samples // self.band_rows
        hashes = self._tagged(signatures)[:, : n_bands * self.band_rows]
        return (
            hashes.reshape(len(signatures), n_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def fold(self, signatures: np.ndarray) -> np.ndarray:
        """Compute the odd sketch for each row of ``signatures``, packed into bytes."""
        parity = np.zeros((len(signatures), self.sketch_bits), np.uint8)
        rows = np.arange(len(signatures))
        for bit_indices in (
            (self._tagged(signatures) % self.sketch_bits).astype(np.intp).T
        ):
            parity[rows, bit_indices] ^= 1
        return np.packbits(parity, axis=1)

    def estimate(
        self, left_sketches: np.ndarray, right_sketches: np.ndarray
    ) -> np.ndarray:
        """Estimate pairwise similarities between two arrays of sketches from Hamming distances."""
        distances = np.zeros((len(left_sketches), len(right_sketches)), np.uint16)
        for left, right in zip(
            left_sketches.view(np.uint64).T, right_sketches.view(np.uint64).T
        ):
            distances += np.bitwise_count(left[:, None] ^ right)
        return self._estimates[distances]

    def reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
        return (
            intersection_size * self._ratio.denominator
            >= union_size * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _factors(self) -> np.ndarray:
        return (
            mix_bits(np.arange(1, self.samples + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )

    @cached_property
    def _estimates(self) -> np.ndarray:
        parity_bias = 1 - 2 * np.arange(self.sketch_bits + 1) / self.sketch_bits
        mismatches = -self.sketch_bits / 4 * np.log(np.maximum(parity_bias, 1e-9))
        return np.maximum(1 - mismatches / self.samples, 0).astype(np.float32)

    def _tagged(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each MinHash sample together with its permutation index."""
        return mix_bits(signatures | np.arange(self.samples, dtype=np.uint64) << 32)
