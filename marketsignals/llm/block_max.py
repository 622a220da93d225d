"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, SIGIR 2011).

Most terms in a long query have negligible weight. As in MaxScore (Turtle and Flood, 1995), their posting lists are
skipped: their contribution to each row is bounded, and the remaining candidates are then rescored on all terms.

Queries are batched because NumPy call overhead would dominate the cost of a single query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marketsignals.llm.arrays import (
    SparseRows,
    lengths_to_offsets,
    row_sums,
    run_starts,
    positions_within_rows,
)

BLOCK_SIZE = 64

# Bounds and scores are summed in different orders, so rounding can leave a bound slightly below its score.
_ROUNDING_TOLERANCE = 1e-12
# Looking up a posting list costs about as much as reading this many postings.
_LIST_COST = 64
# Fractions of the query's squared norm that may be skipped, tried in order until few enough candidates remain. The
# norm excludes the highest-weight band, which is always read, and terms that are too rare to fill the top k.
_LOW_WEIGHT_FRACTIONS = (3e-4, 1e-6, 1e-9)
_FEW_CONTENDERS = 2_000
_BANDS = 8
_INITIAL_BATCH_SIZE = 32
# Approximate number of entries per chunk. Processing an entry takes many times more memory than storing it.
_PIECE_CELLS = 1 << 17
# Approximate number of postings and rows that a query batch would touch if no blocks were skipped.
_GROUP_CELLS = 1 << 21
# A posting list is long if it covers at least this fraction of the blocks.
_LONG_LIST_FRACTION = 1 / 3


class Weighting(NamedTuple):
    """Defines weights as ``damp(value) * terms[term] / norms[row]``, so the index can store small counts instead."""

    damp: Callable[[np.ndarray], np.ndarray]
    terms: np.ndarray
    norms: np.ndarray


class _Runs(NamedTuple):
    """Run indices, each with a weight and a flattened (query, block) index."""

    places: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray


def _member_indices(
    offsets: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat element indices and the sizes of the selected groups in a ragged array."""
    ends = offsets[groups + 1]
    lengths = ends - offsets[groups]
    shifts = (ends - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts)), lengths


def _allocate_posting_slots(next_free: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Allocate a posting list slot for each of the sorted ``terms``, advancing ``next_free`` in place."""
    starts = run_starts(terms)
    lengths = np.diff(starts, append=len(terms))
    slots = next_free[terms] + positions_within_rows(lengths)
    next_free[terms[starts]] += lengths
    return slots


def _integer_type(max_value: int) -> type:
    return np.int32 if max_value < 1 << 31 else np.int64


def _run_bounds(sorted_values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, end) bounds of each run of equal values."""
    return pairwise([*run_starts(sorted_values).tolist(), len(sorted_values)])


def _filter_query_terms(queries: SparseRows, mask: np.ndarray) -> SparseRows:
    lengths = np.diff(lengths_to_offsets(mask)[lengths_to_offsets(queries.lengths)])
    return SparseRows(queries.columns[mask], queries.values[mask], lengths)


def _update_top_k(top_k: np.ndarray, query_ids: np.ndarray, scores: np.ndarray) -> None:
    """Merge scores into each query's row of ``top_k``, keeping its minimum first. ``query_ids`` must be sorted."""
    for start, end in _run_bounds(query_ids):
        merged = np.concatenate([top_k[query_ids[start]], scores[start:end]])
        merged.partition(end - start)
        top_k[query_ids[start]] = merged[end - start :]


class BlockMaxIndex:
    """Inverted index of non-negative weights, split into blocks of consecutive rows with per-block maxima.

    A run is the part of a posting list within one block. Only long lists store empty runs, which gives them
    constant-time block lookup while keeping the index size proportional to the vectors, regardless of vocabulary size.
    Terms with similar mean weight form a band. For each row, the index stores its norm in each band and its weight for
    the base term, which is the term with the highest total weight across all rows.

    Values keep the dtype of ``vectors``. Without a ``weighting``, they are used directly as weights.
    """

    def __init__(
        self,
        vectors: SparseRows,
        n_terms: int,
        block_size: int = BLOCK_SIZE,
        weighting: Weighting | None = None,
    ) -> None:
        self.vectors = vectors
        self.first_cells = lengths_to_offsets(vectors.lengths)
        self.block_size = block_size
        n_rows = len(vectors.lengths)
        self.n_blocks = max(1, -(-n_rows // block_size))
        self.damp, self.term_weights, norms = weighting or Weighting(
            np.asarray, np.ones(n_terms), np.ones(n_rows)
        )
        self.norms = np.ones((self.n_blocks, block_size))
        self.norms.flat[:n_rows] = np.where(norms > 0, norms, 1)
        self._query = np.zeros(n_terms)
        self._size_lists(n_terms)
        self._fill_lists()

    def _weights(
        self, values: np.ndarray, terms: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        return self.damp(values) * self.term_weights.take(terms) / self.norms.take(rows)

    def _pieces(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (values, terms, rows, run starts) in posting list order for each chunk of whole blocks."""
        columns, values, lengths = self.vectors
        chunk_starts = (
            run_starts(self.first_cells[: -1 : self.block_size] // _PIECE_CELLS)
            * self.block_size
        )
        for start, end in pairwise([*chunk_starts.tolist(), len(lengths)]):
            cells = slice(self.first_cells[start], self.first_cells[end])
            # Sorting packed (term, position) keys is several times faster than a stable argsort.
            keys = np.sort(
                columns[cells].astype(np.int64) << 32
                | np.arange(cells.stop - cells.start)
            )
            terms, order = keys >> 32, keys & ((1 << 32) - 1)
            rows = np.arange(start, end).repeat(lengths[start:end])[order]
            yield values[cells][order], terms, rows, run_starts(
                terms * self.n_blocks + rows // self.block_size
            )

    def _size_lists(self, n_terms: int) -> None:
        """Count each term's postings and runs, and assign it to a band."""
        self.list_lengths, n_runs, sums = (
            np.zeros(n_terms, np.int64),
            np.zeros(n_terms, np.int64),
            np.zeros(n_terms),
        )
        for values, terms, rows, starts in self._pieces():
            np.add.at(self.list_lengths, terms, 1)
            np.add.at(n_runs, terms[starts], 1)
            np.add.at(sums, terms, self._weights(values, terms, rows))
        self.is_long, self.base_term = n_runs >= _LONG_LIST_FRACTION * self.n_blocks, (
            sums.argmax() if n_terms else -1
        )
        n_runs[self.is_long] = self.n_blocks
        self.first_runs, means = lengths_to_offsets(
            n_runs
        ), sums / self.list_lengths.clip(min=1)
        self.bands = np.searchsorted(
            means.max(initial=0) / 4.0 ** np.arange(_BANDS - 1, 0, -1), means
        )

    def _fill_lists(self) -> None:
        """Write the posting lists and their runs to contiguous arrays, and compute each row's per-band norms."""
        n_postings = self.first_cells[-1]
        n_runs = self.first_runs[-1]
        self.values = np.empty(n_postings, self.vectors.values.dtype)
        self.places = np.empty(n_postings, np.min_scalar_type(self.block_size))
        self.first_postings = np.full(n_runs + 1, n_postings, _integer_type(n_postings))
        self.blocks, self.maxima = np.zeros(
            n_runs, np.min_scalar_type(self.n_blocks)
        ), np.zeros(n_runs, np.float32)
        next_posting = lengths_to_offsets(self.list_lengths)
        next_run = self.first_runs.copy()
        squares, self.base = np.zeros(self.norms.size * _BANDS), np.zeros(
            self.norms.shape
        )
        for values, terms, rows, starts in self._pieces():
            postings = _allocate_posting_slots(next_posting, terms)
            list_ids = terms[starts]
            blocks = rows[starts] // self.block_size
            runs = np.where(
                self.is_long[list_ids],
                self.first_runs[list_ids] + blocks,
                _allocate_posting_slots(next_run, list_ids),
            )
            self.values[postings], self.places[postings] = (
                values,
                rows % self.block_size,
            )
            self.first_postings[runs], self.blocks[runs] = postings[starts], blocks
            # Term weights are applied at query time. Round maxima up so they remain upper bounds in float32.
            maxima = np.maximum.reduceat(
                self.damp(values) / self.norms.take(rows), starts
            )
            self.maxima[runs] = np.nextafter(
                maxima.astype(np.float32), np.float32(np.inf)
            )
            weights = self._weights(values, terms, rows)
            is_base = terms == self.base_term
            np.add.at(squares, rows * _BANDS + self.bands[terms], weights**2)
            self.base.flat[rows[is_base]] = weights[is_base]
        # An empty run shares the start offset of the next run.
        np.minimum.accumulate(self.first_postings[::-1], out=self.first_postings[::-1])
        self.base_maxima, self.base_ranking = (
            self.base.max(axis=1),
            np.sort(self.base, axis=None)[::-1],
        )
        self.band_lengths = np.sqrt(squares).reshape(-1, _BANDS)
        self.band_maxima = self.band_lengths.reshape(
            self.n_blocks, self.block_size, _BANDS
        ).max(axis=1)

    def _split(
        self, queries: SparseRows, k: int, skip_fraction: float
    ) -> tuple[np.ndarray, SparseRows, np.ndarray]:
        """Split each query into its base term weight, essential terms and per-band norms of the skipped terms."""
        terms, weights, lengths = queries
        query_ids = np.arange(len(lengths)).repeat(lengths)
        sizes = self.list_lengths[terms]
        bands = self.bands[terms]
        squares = np.square(weights, dtype=np.float64)
        is_base = terms == self.base_term
        is_optional = (bands < _BANDS - 1) & ~is_base
        budget = (
            skip_fraction
            * row_sums(squares * (is_optional & (sizes > k)), lengths)[query_ids]
        )
        (skipped,) = (is_optional & (squares < budget)).nonzero()
        # Skip the lists with the lowest squared weight per unit of read cost first.
        skipped = skipped[(squares[skipped] / (sizes[skipped] + _LIST_COST)).argsort()]
        skipped = skipped[
            query_ids[skipped]
            .astype(np.min_scalar_type(len(lengths)))
            .argsort(kind="stable")
        ]
        usage = np.append(0, (squares[skipped] / budget[skipped]).cumsum())
        skipped = skipped[
            usage[1:]
            - usage[
                lengths_to_offsets(np.bincount(query_ids[skipped]))[query_ids[skipped]]
            ]
            < 1
        ]
        skipped_squares = np.bincount(
            query_ids[skipped] * _BANDS + bands[skipped],
            squares[skipped],
            len(lengths) * _BANDS,
        )
        is_essential = ~is_base
        is_essential[skipped] = False
        return (
            row_sums(weights * is_base, lengths),
            _filter_query_terms(queries, is_essential),
            np.sqrt(skipped_squares).reshape(-1, _BANDS),
        )

    def _score(
        self,
        runs: np.ndarray,
        weights: np.ndarray,
        slots: np.ndarray,
        blocks: np.ndarray,
    ) -> np.ndarray:
        """Sum run scores per row. ``slots`` index into ``blocks``; ``weights`` are query weights times term weights."""
        sums = np.zeros((len(blocks), self.block_size))
        ends = self.first_postings.take(runs + 1)
        lengths = (ends - self.first_postings.take(runs)).astype(np.intp)
        offsets = lengths_to_offsets(lengths)
        for start, end in _run_bounds(offsets[1:] // _PIECE_CELLS):
            chunk = slice(start, end)
            sizes = lengths[start:end]
            postings = (ends[chunk] - offsets[1:][chunk]).repeat(sizes) + np.arange(
                offsets[start], offsets[end]
            )
            cells = (slots[chunk] * self.block_size).repeat(sizes) + self.places.take(
                postings
            )
            np.add.at(
                sums.ravel(),
                cells,
                weights[chunk].repeat(sizes) * self.damp(self.values.take(postings)),
            )
        return np.divide(sums, self.norms.take(blocks, axis=0), out=sums)

    def _lists(self, queries: SparseRows) -> tuple[SparseRows, _Runs, np.ndarray]:
        """Return the queries' long lists (by first run), the runs of their short lists, and per-block score bounds."""
        queries = queries._replace(
            values=queries.values * self.term_weights.take(queries.columns)
        )
        is_long = self.is_long.take(queries.columns)
        n_queries = len(queries.lengths)
        long, short = _filter_query_terms(queries, is_long), _filter_query_terms(
            queries, ~is_long
        )
        long = long._replace(columns=self.first_runs.take(long.columns))
        run_ids, lengths = _member_indices(self.first_runs, short.columns)
        pairs = (np.arange(n_queries) * self.n_blocks).repeat(short.lengths).repeat(
            lengths
        ) + self.blocks.take(run_ids)
        runs = _Runs(run_ids, short.values.repeat(lengths), pairs)
        bounds = np.zeros((n_queries, self.n_blocks))
        np.add.at(bounds.ravel(), pairs, runs.weights * self.maxima.take(run_ids))
        if is_long.any():
            maxima = sliding_window_view(self.maxima, self.n_blocks)
            bounds += [
                weights.dot(maxima[first_runs]) for first_runs, weights in long.each()
            ]
        return long, runs, bounds

    def _partial_scores(
        self, long: SparseRows, short: _Runs, pairs: np.ndarray
    ) -> np.ndarray:
        """Score every row of the given (query, block) pairs using only the posting lists from ``_lists``."""
        query_ids, blocks = np.divmod(pairs, self.n_blocks)
        slots = np.full(len(long.lengths) * self.n_blocks, -1, np.int32)
        slots[pairs] = np.arange(len(pairs))
        slots = slots.take(short.pairs)
        (selected,) = (slots >= 0).nonzero()
        list_indices, lengths = _member_indices(
            lengths_to_offsets(long.lengths), query_ids
        )
        runs = np.concatenate(
            [
                short.places.take(selected),
                long.columns.take(list_indices) + blocks.repeat(lengths),
            ]
        )
        weights = np.concatenate(
            [short.weights.take(selected), long.values.take(list_indices)]
        )
        slots = np.concatenate(
            [slots.take(selected), np.arange(len(pairs)).repeat(lengths)]
        )
        return self._score(runs, weights, slots, blocks)

    def _contenders(
        self,
        base: np.ndarray,
        essential: SparseRows,
        skipped_norms: np.ndarray,
        k: int,
        block_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (query, row) top-k candidates for a query batch prepared by ``_split``.

        By the Cauchy-Schwarz inequality, a band contributes at most the product of the query and row norms in it.
        Blocks are scored by descending upper bound, in growing batches, until no bound reaches the k-th score.
        The base term alone gives the initial lower bound on that score. Only blocks in ``block_mask`` are searched.
        """
        long, short, bounds = self._lists(essential)
        slack = skipped_norms @ self.band_maxima.T
        bounds = (bounds + slack + base[:, None] * self.base_maxima) * block_mask
        top_k = np.zeros((len(base), k))
        thresholds = base * self.base_ranking[k - 1] - _ROUNDING_TOLERANCE
        batch_size = _INITIAL_BATCH_SIZE
        candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        while (pending := (bounds >= thresholds[:, None]) & (bounds > 0)).any():
            if (over_limit := pending.sum(axis=1) > batch_size).any():
                pending[over_limit] = (
                    bounds[over_limit]
                    >= np.partition(bounds[over_limit], -batch_size)[
                        :, -batch_size, None
                    ]
                )
            pairs = np.flatnonzero(pending)
            batch_size = 4 * batch_size
            sizes = long.lengths.take(pairs // self.n_blocks) + self.block_size
            pairs = pairs[: 1 + sizes.cumsum().searchsorted(_PIECE_CELLS)]
            bounds.put(pairs, 0)
            query_ids, blocks = np.divmod(pairs, self.n_blocks)
            lower_bounds = self._partial_scores(long, short, pairs)
            lower_bounds += base[query_ids, None] * self.base.take(blocks, axis=0)
            cells = np.flatnonzero(
                lower_bounds >= (thresholds[query_ids] - slack.take(pairs))[:, None]
            )
            slots = cells // self.block_size
            lower_bounds = lower_bounds.take(cells)
            _update_top_k(top_k, query_ids.take(slots), lower_bounds)
            thresholds = np.maximum(thresholds, top_k[:, 0] - _ROUNDING_TOLERANCE)
            (eligible,) = (
                lower_bounds >= (thresholds[query_ids] - slack.take(pairs)).take(slots)
            ).nonzero()
            slots = slots.take(eligible)
            cells = cells.take(eligible)
            lower_bounds = lower_bounds.take(eligible)
            query_ids = query_ids.take(slots)
            rows = (blocks.take(slots) - slots) * self.block_size + cells
            row_slack = np.einsum(
                "ij,ij->i",
                self.band_lengths.take(rows, axis=0),
                skipped_norms.take(query_ids, axis=0),
            )
            candidates.append((query_ids, rows, lower_bounds + row_slack))
        query_ids, rows, upper_bounds = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        keys = np.sort(
            (query_ids << 32 | rows)[
                (upper_bounds >= thresholds[query_ids]) & (upper_bounds > 0)
            ]
        )
        return keys >> 32, keys & ((1 << 32) - 1)

    def _query_weights(
        self, terms: np.ndarray, weights: np.ndarray, lookup_terms: np.ndarray
    ) -> np.ndarray:
        """Return the query's weight for each of ``lookup_terms``, or zero for terms not in the query."""
        self._query[terms] = weights
        result = self._query.take(lookup_terms)
        self._query[terms] = 0
        return result

    def _products(
        self, queries: SparseRows, query_ids: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute the full dot product for each (query, row) pair. ``query_ids`` must be sorted."""
        products = np.zeros(len(rows))
        vectors = list(queries.each())
        for start, end in _run_bounds(
            self.vectors.lengths.take(rows).cumsum() // _PIECE_CELLS
        ):
            cells, lengths = _member_indices(self.first_cells, rows[start:end])
            columns, offsets = self.vectors.columns.take(cells), lengths_to_offsets(
                lengths
            )
            lookups = (
                (query_ids[start + a], columns[offsets[a] : offsets[b]])
                for a, b in _run_bounds(query_ids[start:end])
            )
            query_weights = np.concatenate(
                [
                    self._query_weights(*vectors[query_id], terms)
                    for query_id, terms in lookups
                ]
            )
            (shared,) = (query_weights > 0).nonzero()
            row_indices = np.arange(end - start).repeat(
                np.diff(shared.searchsorted(offsets))
            )
            values = self.vectors.values.take(cells.take(shared))
            row_weights = self._weights(
                values, columns.take(shared), rows[start:end].take(row_indices)
            )
            products[start:end] = np.bincount(
                row_indices, query_weights.take(shared) * row_weights, end - start
            )
        return products

    def _search(
        self,
        queries: SparseRows,
        k: int,
        skip_fractions: Sequence[float],
        block_mask: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search with the first skip fraction. If too many candidates remain, retry their blocks with the next one."""
        (base, essential, skipped_norms), kth = self._split(
            queries, k, skip_fractions[0]
        ), min(max(k, 1), self.norms.size)
        costs = (
            row_sums(self.list_lengths.take(essential.columns), essential.lengths)
            + self.norms.size
        )
        for span in _run_bounds(costs.cumsum() // _GROUP_CELLS):
            batch = np.arange(*span)
            query_ids, rows = self._contenders(
                base[batch],
                essential.take(batch),
                skipped_norms[batch],
                kth,
                block_mask,
            )
            counts = np.bincount(query_ids, minlength=len(batch))
            is_costly = row_sums(self.vectors.lengths.take(rows), counts) > _PIECE_CELLS
            needs_retry = (
                is_costly
                & (counts > k + _FEW_CONTENDERS)
                & skipped_norms[batch].any(axis=1)
                & (len(skip_fractions) > 1)
            )
            products = np.zeros(len(rows))
            is_final = ~needs_retry.take(query_ids)
            products[is_final] = self._products(
                queries.take(batch), query_ids[is_final], rows[is_final]
            )
            for query_id, (candidates, scores) in enumerate(
                SparseRows(rows, products, counts).each()
            ):
                if needs_retry[query_id]:
                    has_candidates = (
                        np.bincount(
                            candidates // self.block_size, minlength=self.n_blocks
                        )
                        > 0
                    )
                    yield from self._search(
                        queries.take(batch[[query_id]]),
                        k,
                        skip_fractions[1:],
                        has_candidates,
                    )
                else:
                    top_k = (-scores).argsort(kind="stable")[
                        : min(k, np.count_nonzero(scores))
                    ]
                    yield candidates[top_k], scores[top_k]

    def nearest_to_each(
        self, queries: SparseRows, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ``nearest`` result for each query in order. Much faster than one call per query."""
        queries = queries._replace(columns=queries.columns.astype(np.intp))
        return self._search(
            queries, k, _LOW_WEIGHT_FRACTIONS, np.ones(self.n_blocks, bool)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive dot product, and their scores. Ties are broken by lowest row index."""
        return next(
            self.nearest_to_each(SparseRows(terms, weights, np.array([len(terms)])), k)
        )
