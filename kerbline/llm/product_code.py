"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A vector is rotated and split into blocks, each with its own small set of random directions. A
filter selects one direction per block, so there are exponentially many filters. A vector's
projection onto a filter (its height) is a sum of one term per block, so all filters above a given
height can be enumerated in time proportional to their number.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from kerbline.llm.words import enumerate_runs

_MAX_DIRECTIONS = 1024
_TRIAL_PAIRS = 2000
_TRIAL_FILTERS = 16
_TRIAL_DECODINGS = 256
# Approximate cost of one posting (sending a vector to a filter), measured in vector comparisons.
_COMPARISONS_PER_POSTING = 256
# Exceeds any difference between two heights, so the sort keys of different rows never overlap.
_ROW_GAP = 4.0


@dataclass(frozen=True)
class ProductCode:
    """``directions ** blocks`` filters, each matching unit vectors projecting above ``height``.

    A vector also passes every filter within ``leeway`` of its best one, so every vector has at
    least one filter in which it can collide with its near-duplicates.
    """

    dimension: int
    blocks: int
    directions: int
    seed: int
    height: float = 0.0
    leeway: float = 0.0

    def block_heights(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return, per block, each direction's contribution to the height of each unit vector."""
        rng = np.random.default_rng([self.seed, self.dimension])
        # Rotate with random sign flips and Hartley transforms to avoid a dense rotation matrix.
        for signs in rng.choice([-1.0, 1.0], (3, self.dimension)):
            spectrum = np.fft.fft(unit_vectors * signs, norm="ortho")
            unit_vectors = spectrum.real - spectrum.imag
        heights = []
        for block in np.array_split(unit_vectors, self.blocks, axis=1):
            directions = normalize_vectors(
                rng.standard_normal((self.directions, block.shape[1]))
            )
            heights.append(block @ directions.T / math.sqrt(self.blocks))
        return heights

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id for every filter a vector passes, ordered by row.

        Partial filters are extended block by block, using only directions whose shortfall from the
        block's maximum fits within the remaining slack, so every branch yields a matching filter.
        """
        heights = self.block_heights(unit_vectors)
        max_heights = sum(block.max(axis=1) for block in heights)
        max_shortfall = np.maximum(max_heights - self.height, self.leeway)
        rows = np.arange(len(unit_vectors))
        filters = np.zeros(len(unit_vectors), np.int64)
        slack = max_shortfall
        for block in heights:
            shortfalls = block.max(axis=1, keepdims=True) - block
            row, direction = np.nonzero(shortfalls <= max_shortfall[:, None])
            order = np.argsort(row * _ROW_GAP + shortfalls[row, direction])
            row, direction = row[order], direction[order]
            shortfall = shortfalls[row, direction]
            sort_keys = row * _ROW_GAP + shortfall
            row_starts = np.searchsorted(row, rows)
            branch_counts = (
                np.searchsorted(sort_keys, rows * _ROW_GAP + slack, side="right")
                - row_starts
            )
            parent, offset = enumerate_runs(branch_counts)
            selected = row_starts[parent] + offset
            rows = rows[parent]
            filters = filters[parent] * self.directions + direction[selected]
            slack = np.maximum(slack[parent] - shortfall[selected], 0)
        return rows, filters


def design_code(
    dimension: int, num_vectors: int, threshold: float, recall: float, seed: int
) -> ProductCode:
    """Return the lowest-cost code for ``num_vectors`` that achieves ``recall`` at ``threshold``.

    Recall is measured on random pairs at exactly that cosine similarity. The rotation makes them
    representative of any such pairs, and more similar pairs have higher recall.
    """
    if dimension == 1:
        # Spherical caps are degenerate in one dimension, so use a single filter for all vectors.
        return ProductCode(dimension, 1, 1, seed)
    pairs = _generate_trial_pairs(dimension, threshold, seed)
    costs: dict[ProductCode, float] = {}
    for bits in range(6, max(num_vectors.bit_length(), 4) + 3, 2):
        num_blocks = max(
            math.ceil(bits / math.log2(_MAX_DIRECTIONS)), min(dimension // 2, 2)
        )
        if 2 * num_blocks > dimension:
            break
        uncalibrated = ProductCode(
            dimension, num_blocks, math.ceil(2 ** (bits / num_blocks)), seed
        )
        code = _calibrate_code(uncalibrated, pairs, recall)
        postings_per_vector = (
            len(code.decode(pairs[0][:_TRIAL_DECODINGS])[0]) / _TRIAL_DECODINGS
        )
        vectors_per_filter = (
            num_vectors * postings_per_vector / code.directions**num_blocks
        )
        costs[code] = postings_per_vector * (
            1 + vectors_per_filter / _COMPARISONS_PER_POSTING
        )
        if costs[code] > 1.5 * min(costs.values()):
            break
    return min(costs, key=costs.get)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _generate_trial_pairs(
    dimension: int, cosine: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = np.random.default_rng(seed).standard_normal(
        (2, _TRIAL_PAIRS, dimension)
    )
    base = normalize_vectors(base)
    orthogonal = normalize_vectors(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def _calibrate_code(
    code: ProductCode, pairs: tuple[np.ndarray, np.ndarray], recall: float
) -> ProductCode:
    """Return the code with the smallest ``leeway`` at which ``recall`` of the pairs share a filter.

    ``height`` is set to the median best-filter height minus ``leeway``. Only the filters nearest
    each pair's midpoint are evaluated, so the estimate is conservative.
    """
    top_heights = np.zeros((2, _TRIAL_PAIRS, 1))
    max_heights = np.zeros((2, _TRIAL_PAIRS, 1))
    for block in map(np.stack, zip(*map(code.block_heights, pairs))):
        candidate_heights = (
            top_heights[..., None] + _top_filter_heights(block)[:, :, None]
        )
        top_heights = _top_filter_heights(
            candidate_heights.reshape(2, _TRIAL_PAIRS, -1)
        )
        max_heights += block.max(axis=2, keepdims=True)
    median_height = float(np.median(max_heights))
    required_leeway = (
        (np.minimum(max_heights, median_height) - top_heights).max(axis=0).min(axis=1)
    )
    leeway = max(float(np.quantile(required_leeway, recall)), 0.0)
    return replace(code, height=median_height - leeway, leeway=leeway)


def _top_filter_heights(heights: np.ndarray) -> np.ndarray:
    """Keep each pair's top filters by summed height, from an array shaped (side, pair, filter)."""
    top_k = min(_TRIAL_FILTERS, heights.shape[2])
    top_indices = np.argpartition(heights.sum(axis=0), -top_k)[:, -top_k:]
    return np.take_along_axis(heights, top_indices[None], axis=2)
