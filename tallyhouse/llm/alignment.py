"""Banded edit distance using a bit-parallel algorithm.

Each band column is stored as bit vectors, as in Myers, "A Fast Bit-Vector Algorithm for Approximate
String Matching" (1999). The band shifts down one row per column, as in Hyyrö (2003).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_BAND_MARGIN = 12
_MAX_CELLS_PER_BATCH = 1 << 22


def within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    The result is exact. Narrow bands are tried first, as near-duplicates align near the diagonal.
    """
    shorter, longer = sorted((left, right), key=len)
    # Any path more than this margin outside the start and end diagonals exceeds max_distance.
    max_margin = (max_distance - (len(longer) - len(shorter))) // 2
    if max_margin < 0:
        return False
    if (
        len(shorter) == len(longer)
        and np.count_nonzero(shorter != longer) <= max_distance
    ):
        return True
    margin = min(_INITIAL_BAND_MARGIN, max_margin)
    while banded_distance(shorter, longer, margin, max_distance) > max_distance:
        if margin == max_margin:
            return False
        margin = min(8 * margin, max_margin)
    return True


def banded_distance(
    shorter: np.ndarray, longer: np.ndarray, margin: int, max_distance: int
) -> int:
    """Return the minimum alignment cost in a band extending ``margin`` beyond the start and end
    diagonals, or ``max_distance + 1`` as soon as the cost is known to exceed ``max_distance``.
    """
    distance = len(longer) - len(shorter)
    width = distance + 2 * margin + 1
    band_mask = (1 << width) - 1
    end_diagonal_bit = 1 << (margin + distance)
    # Vertical deltas: bits mark cells one more (v_pos) or one less (v_neg) than the cell above.
    v_neg = (1 << margin) - 1
    v_pos = band_mask ^ v_neg
    for match_mask in _iter_match_masks(shorter, longer, margin, width):
        diag_zero = (
            (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        ) & band_mask
        h_pos = v_neg | (band_mask ^ (diag_zero | v_pos))
        h_neg = diag_zero & v_pos
        v_pos = h_neg | (band_mask ^ (diag_zero >> 1 | h_pos))
        v_neg = diag_zero >> 1 & h_pos
        if not diag_zero & end_diagonal_bit:
            distance += 1
            if distance > max_distance:
                break
    return distance


def _iter_match_masks(
    shorter: np.ndarray, longer: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """Yield a bitmask of the matching band rows for each symbol in ``shorter``."""
    if not len(shorter):
        return
    padding = np.zeros(margin, longer.dtype)
    windows = sliding_window_view(np.concatenate([padding, longer, padding]), width)
    batch_size = max(_MAX_CELLS_PER_BATCH // width, 1)
    bytes_per_mask = (width + 7) // 8
    for start in range(0, len(shorter), batch_size):
        matches = (
            windows[start : start + batch_size]
            == shorter[start : start + batch_size, None]
        )
        packed = np.packbits(matches, axis=1, bitorder="little").tobytes()
        for column, offset in enumerate(range(0, len(packed), bytes_per_mask), start):
            mask = int.from_bytes(packed[offset : offset + bytes_per_mask], "little")
            # Clear the bits for the padding above the first row so it never counts as a match.
            yield (
                mask
                if column >= margin
                else mask >> (margin - column) << (margin - column)
            )
