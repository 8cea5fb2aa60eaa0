"""An inverted index that uses block-max WAND to find all items scoring at least 1.

Posting lists are partitioned into blocks by item id range, and each block stores its maximum
weight (Dimopoulos, Nepomnyachiy and Suel, 2013). Summing these upper bounds, for many queries at
once, prunes the ranges that cannot contain a match. In the few that remain, WAND traverses the
lists, skipping to the first item whose upper bound reaches the threshold.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from hirelake.llm.batches import run_starts, slice_by_size, spans

_BLOCK_ITEMS = 32
_BLOCKS_AT_ONCE = 1 << 20
# Slightly below 1, so that floating-point summation order cannot drop a match.
_THRESHOLD = 1 - 1e-9


class BlockMaxIndex:
    """An index of unsigned 64-bit terms, with one positive weight per (term, item id) pair."""

    def __init__(self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray):
        order = np.lexsort((items, terms))
        terms = terms[order]
        self.items = items[order]
        self.weights = weights[order]
        block_starts = run_starts(terms, self.items // _BLOCK_ITEMS)
        self.block_offsets = np.append(block_starts, len(terms))
        self.block_range = self.items[block_starts] // _BLOCK_ITEMS
        self.block_max = np.maximum.reduceat(self.weights, block_starts)

        list_starts = run_starts(terms[block_starts])
        self.terms = terms[block_starts[list_starts]]
        self.list_offsets = np.append(list_starts, len(block_starts))
        # Most query terms have no posting list. Prefilter on their high bits to avoid a search.
        self.shift = 60 - len(self.terms).bit_length()
        self.listed = np.zeros(1 << 64 - self.shift, bool)
        self.listed[self.terms >> self.shift] = True

    def lists_of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the terms that have a posting list, and those lists' ids."""
        candidates = np.flatnonzero(self.listed[terms >> self.shift])
        list_ids = self.terms.searchsorted(terms[candidates]).clip(
            max=len(self.terms) - 1
        )
        found = self.terms[list_ids] == terms[candidates]
        return candidates[found], list_ids[found]

    def search(
        self, queries: np.ndarray, list_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, item, score) scoring at least 1, given (query, posting list) pairs."""
        pairs = np.unique(queries << 32 | list_ids)
        queries = pairs >> 32
        list_ids = pairs & 0xFFFFFFFF
        n_blocks = self.list_offsets[list_ids + 1] - self.list_offsets[list_ids]
        query_offsets = np.append(run_starts(queries), len(queries))
        for batch in slice_by_size(
            np.add.reduceat(n_blocks, query_offsets[:-1]), _BLOCKS_AT_ONCE
        ):
            pair_slice = slice(query_offsets[batch.start], query_offsets[batch.stop])
            blocks = spans(
                self.list_offsets[list_ids[pair_slice]], n_blocks[pair_slice]
            )
            yield from self._search_blocks(
                np.repeat(queries[pair_slice], n_blocks[pair_slice]), blocks
            )

    def _search_blocks(
        self, queries: np.ndarray, blocks: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        order = np.lexsort((self.block_range[blocks], queries))
        queries, blocks = queries[order], blocks[order]
        starts = run_starts(queries, self.block_range[blocks])
        ends = np.append(starts[1:], len(blocks))
        is_candidate = np.add.reduceat(self.block_max[blocks], starts) >= _THRESHOLD
        for start, end in zip(starts[is_candidate], ends[is_candidate], strict=True):
            for item, score in self._wand(blocks[start:end]):
                yield int(queries[start]), item, score

    def _wand(self, blocks: np.ndarray) -> Iterator[tuple[int, float]]:
        """Run WAND over blocks. Each cursor is (current item, position, block end, upper bound)."""
        starts = self.block_offsets[blocks]
        columns = (
            self.items[starts],
            starts,
            self.block_offsets[blocks + 1],
            self.block_max[blocks],
        )
        cursors = sorted(zip(*(column.tolist() for column in columns), strict=True))
        while True:
            pivot_index = bisect_left(
                list(accumulate(bound for *_, bound in cursors)), _THRESHOLD
            )
            if pivot_index == len(cursors):
                return
            target = pivot = cursors[pivot_index][0]
            if cursors[0][0] == pivot:
                score = self.weights[
                    [pos for item, pos, *_ in cursors if item == pivot]
                ].sum()
                if score >= _THRESHOLD:
                    yield pivot, float(score)
                target += 1
            cursors = sorted(self._advance(cursors, target))

    def _advance(self, cursors: list[tuple], target: int) -> Iterator[tuple]:
        for item, pos, end, bound in cursors:
            if item >= target:
                yield item, pos, end, bound
            elif (pos := bisect_left(self.items, target, pos + 1, end)) < end:
                yield int(self.items[pos]), pos, end, bound
