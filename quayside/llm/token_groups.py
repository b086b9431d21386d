"""Grouping of token sets by Jaccard similarity, with overlap bounds to prune candidate groups."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from quayside.llm.arrays import sizes_to_offsets, segment_sums, segment_indices


@dataclass(frozen=True)
class TokenSet:
    """A set of ``size`` tokens, storing only those that may also occur in another set."""

    size: int
    shared: frozenset[int]
    doc_id: int | None = None


@dataclass(eq=False)
class TokenGroup:
    """Token sets and their union, which is the group's row of the token-group matrix."""

    members: list[TokenSet] = field(default_factory=list)
    union: set[int] = field(default_factory=set)

    def has_partner(self, query: TokenSet, threshold: Fraction) -> bool:
        """Return whether any member is similar to ``query``, stopping at the first match."""
        return any(self.partners(query, threshold))

    def partners(
        self, query: TokenSet, threshold: Fraction
    ) -> Iterator[tuple[TokenSet, float]]:
        """Yield (member, similarity) where Jaccard similarity to ``query`` is at least ``threshold``.

        Overlap with the union is an upper bound on overlap with any member, which prunes most groups.
        """
        numerator, denominator = threshold.as_integer_ratio()
        max_overlap = len(query.shared & self.union)
        if denominator * max_overlap < numerator * query.size:
            return
        for member in reversed(self.members):
            min_overlap = -(
                -numerator * (query.size + member.size) // (numerator + denominator)
            )
            if min(max_overlap, member.size) < min_overlap:
                continue
            if (overlap := len(query.shared & member.shared)) >= min_overlap:
                yield member, overlap / (query.size + member.size - overlap)


class RankedSets:
    """Candidate sets from a ragged array, each with its tokens sorted by ascending frequency.

    A token with ``frequency`` 1 is unique to its set, and sets with too many of these to match are
    pruned. ``rows`` indexes the remaining sets; ``shared(i)`` returns the i-th one's shared tokens.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        frequency: np.ndarray,
        threshold: Fraction,
    ):
        self._above, self._below = threshold.as_integer_ratio()
        sizes, is_shared = np.diff(offsets), frequency > 1
        n_shared = segment_sums(is_shared, offsets)
        is_candidate = (self._below * n_shared >= self._above * sizes) & (sizes > 0)
        self.rows = np.flatnonzero(is_candidate)
        self.sizes = sizes[is_candidate].tolist()
        shared_idx = np.flatnonzero(is_shared & np.repeat(is_candidate, sizes))
        # Each set's tokens are in ascending order and the sort is stable, so ties break consistently.
        order = np.argsort(
            segment_indices(n_shared[is_candidate])[0] << 32 | frequency[shared_idx],
            kind="stable",
        )
        self._tokens = tokens[shared_idx[order]]
        self._offsets = sizes_to_offsets(n_shared[is_candidate])

    def shared(self, index: int) -> np.ndarray:
        return self._tokens[self._offsets[index] : self._offsets[index + 1]]

    def prefix(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix-filter tokens of a set and the maximum match size for each.

        That is the size of the largest set that could match if the token is the rarest one shared.
        """
        shared = self.shared(index)
        size = self.sizes[index]
        min_overlap = -(-self._above * size // self._below)
        remaining = np.arange(len(shared), min_overlap - 1, -1)
        max_match_sizes = remaining * (self._above + self._below) // self._above - size
        return shared[: len(remaining)], max_match_sizes


def group_similar(
    tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set of a ragged array with the lowest index in its connected component of similar sets."""
    _, token, frequency = np.unique(tokens, return_inverse=True, return_counts=True)
    ranked = RankedSets(tokens, offsets, frequency[token], threshold)
    parent = list(range(len(offsets) - 1))
    groups: dict[int, TokenGroup] = {}
    inverted_index: dict[int, set[int]] = defaultdict(set)

    def find_root(row: int) -> int:
        while parent[row] != row:
            parent[row] = row = parent[parent[row]]
        return row

    for index, row in enumerate(ranked.rows.tolist()):
        query = TokenSet(ranked.sizes[index], frozenset(ranked.shared(index).tolist()))
        prefix = ranked.prefix(index)[0].tolist()
        candidates = {
            find_root(group_id)
            for group_id in set().union(*(inverted_index[token] for token in prefix))
        }
        matched_roots = sorted(
            key for key in candidates if groups[key].has_partner(query, threshold)
        )
        groups[row] = TokenGroup([query], set(query.shared))
        root, *other_roots = *matched_roots, row
        for other_root in other_roots:
            merged, parent[other_root] = groups.pop(other_root), root
            groups[root].members += merged.members
            groups[root].union |= merged.union
        for token in prefix:
            inverted_index[token].add(root)
    return np.array([find_root(row) for row in range(len(parent))], np.int64)
