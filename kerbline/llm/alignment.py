"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass(frozen=True)
class Alignment:
    """The best alignment's raw score and its word span ``start:end`` in the passage."""

    points: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment of ``item`` and ``passage`` using linear memory."""
    score, item_end, passage_end = _find_best_cell(item, passage)
    _, _, span_length = _find_best_cell(
        item[:item_end][::-1], passage[:passage_end][::-1]
    )
    return Alignment(score, passage_end - span_length, passage_end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum of the score matrix with its row and column indices.

    The gap penalty is linear, so gaps along a row can be computed with a running maximum.
    """
    gap_penalties = np.arange(len(passage) + 1) * GAP
    row = np.zeros(len(passage) + 1, np.int64)
    best_cell = (0, 0, 0)
    for row_idx, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best_cell[0]:
            best_cell = (int(row[col_idx]), row_idx, col_idx)
    return best_cell
