"""An inverted index that uses block-max WAND to find all documents whose score meets a threshold.

Implements Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with a fixed
threshold. The search is vectorized across a batch of queries, so each step takes only a few array operations.
"""

from __future__ import annotations

import numpy as np

from sensorlake.llm.batches import run_bounds
from sensorlake.llm.words import distinct


class BlockMaxIndex:
    """Index of (64-bit term, doc id, integer impact) postings. A document's score sums its query term impacts."""

    def __init__(
        self,
        terms: np.ndarray,
        doc_ids: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 32,
    ) -> None:
        self._vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self._may_hold = np.zeros(16 << len(self._vocabulary).bit_length(), dtype=bool)
        self._may_hold[self._slots(self._vocabulary)] = True
        # Every posting list ends with the sentinel `_end`, which is greater than any doc id.
        self._end = int(doc_ids.max(initial=-1)) + 1
        all_term_ids = np.arange(len(self._vocabulary))
        keys = np.append(
            self._key(term_ids, doc_ids), self._key(all_term_ids, self._end)
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.append(impacts, np.zeros_like(all_term_ids))[order]
        term_ids, self._entries = np.divmod(self._keys, self._end + 1)
        self._list_starts = np.searchsorted(term_ids, all_term_ids)
        self._list_max = np.maximum.reduceat(self._impacts, self._list_starts)
        blocks = run_bounds(
            term_ids,
            (np.arange(len(term_ids)) - self._list_starts[term_ids]) // block_size,
        )
        self._block_max, self._block_last = (
            np.maximum.reduceat(self._impacts, blocks[:-1]),
            self._keys[blocks[1:] - 1],
        )

    def lookup(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the `terms` found in the index and their term ids (posting list indices)."""
        positions = np.flatnonzero(self._may_hold[self._slots(terms)])
        term_ids = np.searchsorted(self._vocabulary[:-1], terms[positions])
        is_indexed = self._vocabulary[term_ids] == terms[positions]
        return positions[is_indexed], term_ids[is_indexed]

    def impacts(self, term_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return the impact of each (term, document) pair, or 0 if the document does not contain the term."""
        postings = self._seek(term_ids, doc_ids)
        return self._impacts[postings] * (self._entries[postings] == doc_ids)

    def search(
        self, queries: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> list[tuple[int, int, int]]:
        """Given (query, term id) pairs, return every (query, doc id, score) that meets the positive `threshold`."""
        queries, term_ids = np.divmod(
            distinct(queries * len(self._vocabulary) + term_ids),
            max(len(self._vocabulary), 1),
        )
        cursors = self._entries[self._list_starts[term_ids]]
        results = []
        while len(queries):
            order = np.argsort(self._key(queries, cursors))
            queries = queries[order]
            term_ids = term_ids[order]
            cursors = cursors[order]
            pivots = self._pivots(queries, term_ids, cursors, threshold)
            active = (pivots < self._end) & (cursors < self._end)
            queries = queries[active]
            term_ids = term_ids[active]
            cursors = cursors[active]
            pivots = pivots[active]

            # Upper-bound the pivot's score with the block maxima of the lists whose cursor is at or before it.
            bounds = run_bounds(queries)
            up_to_pivot = cursors <= pivots
            blocks = np.searchsorted(self._block_last, self._key(term_ids, pivots))
            is_candidate = (
                _reduce_per_query(np.add, self._block_max[blocks] * up_to_pivot, bounds)
                >= threshold
            )
            to_score = is_candidate & up_to_pivot
            results += self._score(
                queries[to_score], term_ids[to_score], pivots[to_score], threshold
            )

            # If the bound is below the threshold, skip ahead: it cannot rise before a block end or the next cursor.
            skip_to = np.where(
                up_to_pivot, self._block_last[blocks] % (self._end + 1) + 1, cursors
            )
            targets = np.where(
                is_candidate, pivots + 1, _reduce_per_query(np.minimum, skip_to, bounds)
            )
            cursors[up_to_pivot] = self._entries[
                self._seek(term_ids[up_to_pivot], targets[up_to_pivot])
            ]
        return results

    def _pivots(
        self,
        queries: np.ndarray,
        term_ids: np.ndarray,
        cursors: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Find each query's pivot: the first doc id at which the cumulative maximum impacts reach the threshold."""
        bounds = run_bounds(queries)
        max_impacts = self._list_max[term_ids]
        max_scores = np.cumsum(max_impacts)
        max_scores -= _reduce_per_query(np.minimum, max_scores - max_impacts, bounds)
        return _reduce_per_query(
            np.minimum, np.where(max_scores >= threshold, cursors, self._end), bounds
        )

    def _score(
        self,
        queries: np.ndarray,
        term_ids: np.ndarray,
        pivots: np.ndarray,
        threshold: int,
    ) -> list[tuple]:
        starts = run_bounds(queries)[:-1]
        scores = np.add.reduceat(self.impacts(term_ids, pivots), starts)
        hits = starts[scores >= threshold]
        return list(
            zip(
                queries[hits].tolist(),
                pivots[hits].tolist(),
                scores[scores >= threshold].tolist(),
            )
        )

    def _seek(self, term_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            self._keys, self._key(term_ids, np.minimum(doc_ids, self._end))
        )

    def _key(self, groups: np.ndarray, doc_ids: np.ndarray | int) -> np.ndarray:
        return groups * (self._end + 1) + doc_ids

    def _slots(self, terms: np.ndarray) -> np.ndarray:
        return terms.view(np.int64) & (len(self._may_hold) - 1)


def _reduce_per_query(
    reduction: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce the values per query and repeat the result for each of the query's posting lists."""
    return np.repeat(reduction.reduceat(values, bounds[:-1]), np.diff(bounds))
