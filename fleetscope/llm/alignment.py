"""Smith-Waterman local alignment of many word sequences at once, in numpy."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, 1, 1


def local_scores(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """The best local alignment score of each item (row of word numbers) with its passage.

    Word 0 matches nothing and serves as padding. Rows of the alignment table are
    computed for all pairs together; gaps along a row come from a running maximum.
    """
    slope = GAP * np.arange(passages.shape[1] + 1, dtype=np.int32)
    above = np.zeros((len(items), len(slope)), np.int32)
    best = np.zeros(len(items), np.int32)
    for word in items.T:
        same = (passages == word[:, None]) & (word > 0)[:, None]
        row = np.maximum(above - GAP, 0)
        np.maximum(row[:, 1:], above[:, :-1] + np.where(same, MATCH, -MISMATCH), out=row[:, 1:])
        above = np.maximum.accumulate(row + slope, axis=1) - slope
        np.maximum(best, above.max(axis=1), out=best)
    return best
