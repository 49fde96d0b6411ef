"""Vectorized hash functions for deterministic pseudorandomness inside Spark tasks."""

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# The five XXH64 prime constants.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def xxhash64(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash bigint keys to match Spark's ``xxhash64``, where ``seed`` is the hash of the preceding columns."""
    lanes = keys.view(np.uint64) * _PRIMES[1]
    state = (lanes << 31 | lanes >> 33) * _PRIMES[0] ^ np.array([seed]).view(
        np.uint64
    ) + _PRIMES[4] + 8
    state = (state << 27 | state >> 37) * _PRIMES[0] + _PRIMES[3]
    state = (state ^ state >> 33) * _PRIMES[1]
    state = (state ^ state >> 29) * _PRIMES[2]
    return (state ^ state >> 32).view(np.int64)
