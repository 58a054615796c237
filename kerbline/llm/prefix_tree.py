"""Prefix tree used to look up similar sets within one task of the Jaccard join.

Each set is an array of tokens in ascending order. A token's weight is the number of shingles it
represents. A set's size also includes the shingles that appear in no other set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np


@dataclass(frozen=True)
class OrderedSet:
    """A sorted token set and its row index in the task's input."""

    row: int
    size: int
    tokens: np.ndarray


@dataclass
class _Node:
    """A run of tokens, the sets that end at this node, and pruning bounds for its subtree."""

    run: np.ndarray
    least_size: int
    most_surplus: int
    ending: list[OrderedSet] = field(default_factory=list)
    children: dict[int, _Node] = field(default_factory=dict)

    def split(self, length: int) -> None:
        """Keep the first ``length`` tokens and move everything else into a new child."""
        suffix = self.run[length:]
        child = _Node(
            suffix, self.least_size, self.most_surplus, self.ending, self.children
        )
        self.run, self.ending, self.children = (
            self.run[:length],
            [],
            {int(suffix[0]): child},
        )


class PrefixTree:
    """A compressed trie that shares overlap computations between sets with a common prefix.

    With a threshold of ``p / q``, two sets match if ``(p + q) * overlap >= p * (sum of sizes)``.
    """

    def __init__(self, weights: np.ndarray, threshold: Fraction):
        self._weights = weights
        self._gain = threshold.numerator + threshold.denominator
        self._cost = threshold.numerator
        self._roots: dict[int, _Node] = {}

    def add(self, token_set: OrderedSet) -> None:
        """Insert a set, which must have at least one token."""
        surplus = (
            self._gain * int(self._weights[token_set.tokens].sum())
            - self._cost * token_set.size
        )
        suffix, level = token_set.tokens, self._roots
        while len(suffix):
            node = level.setdefault(
                int(suffix[0]), _Node(suffix, token_set.size, surplus)
            )
            prefix_length = _common_prefix_length(node.run, suffix)
            if prefix_length < len(node.run):
                node.split(prefix_length)
            node.least_size = min(node.least_size, token_set.size)
            node.most_surplus = max(node.most_surplus, surplus)
            suffix = suffix[prefix_length:]
            level = node.children
        node.ending.append(token_set)

    def matches(self, probes: list[OrderedSet]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row index of each visited set and the row indices of its matching probes.

        All probes traverse the tree as a batch, each tracking its overlap with the current path.
        A probe is pruned from a subtree when the tokens remaining on either side cannot bring it
        up to the threshold.
        """
        batch = _ProbeBatch(probes, self._weights)
        probe_indices = np.arange(len(probes))
        stack = [
            (node, probe_indices, np.zeros_like(probe_indices), 0)
            for node in self._roots.values()
        ]
        while stack:
            node, active, overlap, path_weight = stack.pop()
            overlap = overlap + batch.overlap(node.run, active)
            path_weight += int(self._weights[node.run].sum())
            score = self._gain * overlap - self._cost * batch.sizes[active]
            for token_set in node.ending:
                yield token_set.row, batch.rows[
                    active[score >= self._cost * token_set.size]
                ]
            if not node.children:
                continue
            subtree_bound = node.most_surplus - self._gain * path_weight
            probe_bound = self._gain * batch.weight_after(node.run[-1], active)
            can_match = (
                score
                + np.minimum(subtree_bound, probe_bound - self._cost * node.least_size)
                >= 0
            )
            if can_match.any():
                state = (active[can_match], overlap[can_match], path_weight)
                stack.extend((child, *state) for child in node.children.values())


class _ProbeBatch:
    """Probe sets indexed for vectorized overlap and suffix weight lookups."""

    def __init__(self, sets: list[OrderedSet], weights: np.ndarray):
        self.rows = np.array([probe.row for probe in sets])
        self.sizes = np.array([probe.size for probe in sets])
        lengths = [len(probe.tokens) for probe in sets]
        tokens = np.concatenate([probe.tokens for probe in sets])
        set_indices = np.repeat(np.arange(len(sets)), lengths)
        self._weights = weights
        self._holds = np.zeros((len(weights), len(sets)), bool)
        self._holds[tokens, set_indices] = True
        self._entries = set_indices * len(weights) + tokens
        self._running = np.concatenate([[0], np.cumsum(weights[tokens])])
        self._ends = np.cumsum(lengths)

    def overlap(self, tokens: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
        """Return the weighted overlap of each selected set with ``tokens``."""
        return np.einsum(
            "t,ts->s", self._weights[tokens], self._holds[tokens][:, set_indices]
        )

    def weight_after(self, token: int, set_indices: np.ndarray) -> np.ndarray:
        """Return the total weight of the tokens greater than ``token`` in each selected set."""
        suffix_starts = np.searchsorted(
            self._entries, set_indices * len(self._weights) + token, side="right"
        )
        return self._running[self._ends[set_indices]] - self._running[suffix_starts]


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length
