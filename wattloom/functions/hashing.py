"""Deterministic, hash-based pseudorandom values that are reproducible across tasks and task retries."""

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values, so that any output bits can be used as a hash."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_to_uniform(keys: np.ndarray, *seeds: int) -> np.ndarray:
    """Hash each integer key to a uniform value in [0, 1) that depends only on the key and the seeds."""
    state = np.asarray(keys).astype(np.uint64)
    for seed in seeds:
        state = mix64(state * GOLDEN_GAMMA + np.uint64(seed))
    return (state >> 11) / 2.0**53
