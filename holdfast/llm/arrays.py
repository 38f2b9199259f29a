"""Hashing and sliding windows on numpy arrays."""

import numpy as np

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def sliding_max(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the maximum of each sliding window, using O(log ``window_size``) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.maximum(values[:-step], values[step:])
        current_size += step
    return values


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], np.diff(boundaries)


def find_range_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the range containing each position, where ``offsets`` delimit the ranges."""
    return np.searchsorted(offsets, positions, "right") - 1


def window_start_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the start positions where ``window_size`` items fit within a single range."""
    lengths = np.diff(offsets)
    num_windows = np.maximum(lengths - window_size + 1, 0)
    counts = np.column_stack([num_windows, lengths - num_windows]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), counts)
