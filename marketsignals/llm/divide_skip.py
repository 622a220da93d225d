"""T-occurrence search in one shard of an inverted index, using DivideSkip (Li, Lu and Lu, ICDE 2008)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np
import pyarrow as pa

from marketsignals.llm.arrays import from_lists, lengths_to_offsets

# Cost of one binary search step, relative to merging one more posting list.
_PROBE_COST = 0.0085
# Skipping saves too little once the lists have enough postings for this many matches.
_CROWD = 4


class InvertedIndex:
    """Maps each shingle to a sorted posting list of the sets containing it. Set ids follow input order."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray) -> None:
        self.n_sets = len(sizes)
        self.shingles, list_ids, self.lengths = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        self.starts = lengths_to_offsets(self.lengths)
        self.entries = np.sort(
            list_ids * self.n_sets + np.repeat(np.arange(self.n_sets), sizes)
        )
        self.members = memoryview(self.entries % self.n_sets)

    def _lists(self, shingles: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self.shingles, shingles).clip(
            max=len(self.shingles) - 1
        )
        return positions[self.shingles[positions] == shingles]

    def count_if_crowded(
        self, shingles: np.ndarray, min_overlap: int
    ) -> np.ndarray | None:
        """Return each set's overlap count, or None if so few can reach ``min_overlap`` that ``search`` is cheaper."""
        list_ids = self._lists(shingles)
        if (
            len(list_ids) < min_overlap
            or self.lengths[list_ids].sum() < _CROWD * min_overlap
        ):
            return None
        spans = zip(
            self.starts[list_ids].tolist(),
            self.starts[list_ids + 1].tolist(),
            strict=True,
        )
        postings = np.asarray(self.members)
        return np.bincount(
            np.concatenate([postings[start:end] for start, end in spans]),
            minlength=self.n_sets,
        )

    def search(
        self,
        shingles: np.ndarray,
        min_overlap: int,
        next_eligible: Callable[[int], int],
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for each set containing at least ``min_overlap`` of the shingles.

        Candidates come from merging the short posting lists; the longest lists are only probed by binary search.
        ``next_eligible`` returns the first eligible set id at or after the given id, or ``n_sets`` if there is none.
        """
        list_ids = self._lists(shingles)
        if len(list_ids) < min_overlap:
            return
        list_ids = list_ids[np.argsort(-self.lengths[list_ids], kind="stable")]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * log2(self.lengths[list_ids[0]]) + 1)),
        )
        long_list_keys = np.sort(list_ids[:n_long]) * self.n_sets
        for candidate, overlap in self._merge_skip(
            list_ids[n_long:], min_overlap - n_long, next_eligible
        ):
            keys = long_list_keys + candidate
            overlap += np.count_nonzero(
                self.entries.take(np.searchsorted(self.entries, keys), mode="clip")
                == keys
            )
            if overlap >= min_overlap:
                yield candidate, overlap

    def _merge_skip(
        self,
        list_ids: np.ndarray,
        min_overlap: int,
        next_eligible: Callable[[int], int],
    ) -> Iterator[tuple[int, int]]:
        """Merge posting lists with a heap, skipping sets that cannot reach ``min_overlap``."""
        postings = self.members
        spans = zip(
            self.starts[list_ids].tolist(),
            self.starts[list_ids + 1].tolist(),
            strict=True,
        )
        heap = [(postings[start], start, end) for start, end in spans]
        heapify(heap)
        while len(heap) >= min_overlap:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heappop(heap))
            if len(popped) < min_overlap:
                popped += [heappop(heap) for _ in range(min_overlap - 1 - len(popped))]
                target = next_eligible(heap[0][0])
            else:
                if next_eligible(min_id) == min_id:
                    yield min_id, len(popped)
                target = next_eligible(min_id + 1)
            if target == self.n_sets:
                return
            for _, cursor, end in popped:
                if (cursor := bisect_left(postings, target, cursor, end)) < end:
                    heappush(heap, (postings[cursor], cursor, end))


class _Shard:
    """Indexes one tile's sets, sorted by size, and tracks their connected components as links are found."""

    def __init__(self, indexed: pa.Table, percent: int, count_links: bool) -> None:
        indexed = indexed.sort_by([("size", "ascending"), ("node", "ascending")])
        shingles, self.sizes = from_lists(indexed["shingles"])
        self.index = InvertedIndex(shingles, self.sizes)
        self.nodes = np.asarray(indexed["node"])
        self.copies = np.asarray(indexed["copies"])
        self.groups = np.asarray(indexed["component"]).copy()
        self.merged_into: dict[int, int] = {}
        self.percent = percent
        self.count_links = count_links

    def links(
        self, node: int, component: int, shingles: np.ndarray
    ) -> tuple[list[int], int]:
        """Return one matching node per component merged with the query's, and the number of matching rows found."""
        while component in self.merged_into:
            component = self.merged_into[component]
        size = len(shingles)
        min_size = -(-size * self.percent // 100)
        max_size = size * 100 // self.percent
        low, high = np.searchsorted(self.sizes, [min_size, max_size + 1]).tolist()

        def find_eligible_sets() -> memoryview:
            is_eligible = (
                self.nodes[low:high] != node
                if self.count_links
                else self.groups[low:high] != component
            )
            return memoryview(
                np.append(low + np.flatnonzero(is_eligible), len(self.nodes))
            )

        eligible, linked_nodes, n_links = find_eligible_sets(), [], 0
        if len(eligible) == 1:
            return linked_nodes, n_links
        # The required overlap grows with candidate size, so the smallest eligible set gives a lower bound for all.
        min_overlap = -(
            -self.percent
            * (size + int(self.sizes[eligible[0]]))
            // (100 + self.percent)
        )

        def meets_threshold(
            set_id: int | np.ndarray, overlap: int | np.ndarray
        ) -> bool | np.ndarray:
            return 100 * overlap >= self.percent * (size + self.sizes[set_id] - overlap)

        if (
            self.count_links
            and (overlaps := self.index.count_if_crowded(shingles, min_overlap))
            is not None
        ):
            matches = np.asarray(eligible)[:-1]
            matches = matches[meets_threshold(matches, overlaps[matches])]
            # One representative per component is enough to merge it; the other matches are only counted.
            representatives = matches[
                np.unique(self.groups[matches], return_index=True)[1]
            ]
            n_links = int(
                self.copies[matches].sum() - self.copies[representatives].sum()
            )
            candidates = zip(representatives, overlaps[representatives], strict=True)
        else:
            candidates = self.index.search(
                shingles,
                min_overlap,
                lambda start: eligible[bisect_left(eligible, start)],
            )
        for set_id, overlap in candidates:
            if meets_threshold(set_id, overlap):
                n_links += int(self.copies[set_id])
                if (other_component := int(self.groups[set_id])) != component:
                    linked_nodes.append(int(self.nodes[set_id]))
                    component, old_component = sorted((component, other_component))
                    self.merged_into[old_component] = component
                    self.groups[self.groups == old_component] = component
                    eligible = find_eligible_sets()
        return linked_nodes, n_links


def match_sets(
    indexed: pa.Table, queries: pa.Table, percent: int, count_links: bool
) -> pa.Table:
    """Link each query to the indexed sets whose Jaccard similarity with it is at least ``percent`` / 100.

    Returns the edges of a spanning forest rather than all matching pairs. With ``count_links``, each matched query
    also gets a self-loop carrying its link count. Otherwise, sets already in the query's ``component`` are skipped,
    so a cluster of near-duplicates needs only one comparison per member.
    """
    edges = []
    if indexed.num_rows and queries.num_rows:
        shard = _Shard(indexed, percent, count_links)
        queries = queries.sort_by([("rarity", "ascending"), ("node", "ascending")])
        shingles, sizes = from_lists(queries["shingles"])
        query_sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        for node, component, query_set in zip(
            queries["node"].to_pylist(),
            queries["component"].to_pylist(),
            query_sets,
            strict=True,
        ):
            linked_nodes, n_links = shard.links(node, component, query_set)
            edges += [(node, other, 0) for other in linked_nodes]
            if count_links and n_links:
                edges.append((node, node, n_links))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 3).T),
        names=["node", "other", "n_links"],
    )
