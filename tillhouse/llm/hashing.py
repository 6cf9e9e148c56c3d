"""Rolling hashes over slices of a sequence, and content-defined sampling based on them."""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Odd bases for two independent polynomial hashes, and the multiplier that mixes their output bits.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_MIN_TABLE_BITS = 19


class RollingHash:
    """Computes the 64-bit hash of any slice of a numeric sequence in constant time."""

    def __init__(self, values: np.ndarray, base: int = BASES[0]):
        table_size = 1 << max(len(values).bit_length(), _MIN_TABLE_BITS)
        powers, self._inverse_powers = _build_power_tables(base, table_size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of `values[start:end]` for each pair of bounds."""
        return _mix_bits(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def sliding(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of the given width, in order."""
        sums = self._sums[width:] - self._sums[:-width]
        return _mix_bits(sums * self._inverse_powers[: len(sums)])


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Each field has one entry per run."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    anchor_hashes: np.ndarray

    @property
    def recur(self) -> np.ndarray:
        """Whether the anchor repeats within each run. If not, all its windows are distinct."""
        return self.anchors < self.starts + self.windows - 1


def group_windows_by_anchor(
    hashes: np.ndarray, bounds: np.ndarray, window_size: int, anchor_size: int
) -> AnchorRuns:
    """Group all windows by their anchor, the slice within each window with the minimum hash.

    Identical windows have identical anchors regardless of position, and adjacent windows usually
    share one, so few runs cover all windows (minimizers; Roberts et al., 2004). A run contains at
    most `window_size` windows.

    Args:
        hashes: the hash of every slice of length `anchor_size`.
        bounds: the start offset of each text in the sequence, then the end offset of the last.
            No window crosses a boundary, and a text's runs do not depend on adjacent texts.
        window_size: the width of a window.
        anchor_size: the width of an anchor.
    """
    num_candidates = window_size - anchor_size + 1
    if len(hashes) < num_candidates:
        return AnchorRuns(*[np.empty(0, np.int64)] * 4, np.empty(0, np.uint64))
    min_hashes = _sliding_minimum(hashes, num_candidates)
    start_limits = np.maximum(bounds[1:] - window_size + 1, bounds[:-1])
    change_points = np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1
    split_points = np.sort(np.concatenate([change_points, bounds, start_limits]))
    # Periodic text has the same anchor throughout, so split it into multiple runs.
    segment_idx, run_idx = expand_group_indices(
        -(-np.diff(split_points) // window_size)
    )
    starts = split_points[segment_idx] + run_idx * window_size
    run_lengths = np.minimum(split_points[segment_idx + 1] - starts, window_size)
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    is_valid = starts < start_limits[text_idx]
    starts = starts[is_valid]
    anchors = starts + sliding_window_view(hashes, num_candidates)[starts].argmin(
        axis=1
    )
    return AnchorRuns(
        text_idx[is_valid], starts, run_lengths[is_valid], anchors, min_hashes[starts]
    )


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return values


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=len(BASES))
def _build_power_tables(base: int, size: int) -> tuple[np.ndarray, ...]:
    """Return the first `size` powers of `base` and of its inverse, modulo 2**64."""
    factors = (base, pow(base, -1, 1 << 64))
    return tuple(np.cumprod(np.full(size, factor, np.uint64)) for factor in factors)
