"""Vectorised bit mixing for 64-bit integers."""

import numpy as np

# 2 ** 64 divided by the golden ratio. Multiplying by it propagates every bit into the high bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Hash unsigned integers bijectively, so that each output bit depends on all input bits."""
    for _ in range(3):
        values = (values ^ values >> 32) * GOLDEN_GAMMA
    return values ^ values >> 32
