"""Hashed max-sketches (Bruch et al., "An Approximate Algorithm for Maximum Inner Product Search over Streaming
Sparse Vectors", 2023) and exact top-k search using their upper bounds for pruning.

Each term in a document is hashed to two cells of the document's sketch. A cell stores the maximum impact hashed to it,
quantized to one byte by rounding up. The minimum of a term's two cells is therefore an upper bound on its true impact.
"""

from collections.abc import Callable

import numpy as np

from pagekeep.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
)

# Impact represented by one quantization level. Impacts are always below one million.
QUANTIZATION_STEP = -(-1_000_000 // 255)

_HASH_SHIFTS = (np.uint64(0), np.uint64(32))


def build_sketches(
    hashes: np.ndarray, impacts: np.ndarray, offsets: np.ndarray, cells_per_term: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated sketches and their offsets for documents whose terms are delimited by `offsets`.

    Sketch width scales with the term count, rounded up to a power of two, so long documents don't get a higher load
    factor.
    """
    widths = 1 << np.ceil(
        np.log2(np.maximum(np.diff(offsets) * cells_per_term, 1))
    ).astype(np.int64)
    sketch_offsets = lengths_to_offsets(widths)
    doc_indices = offsets_to_segment_ids(offsets)
    cells = np.zeros(sketch_offsets[-1], np.uint8)
    levels = (-(-impacts // QUANTIZATION_STEP)).astype(np.uint8)
    for shift in _HASH_SHIFTS:
        np.maximum.at(
            cells,
            sketch_offsets[doc_indices]
            + ((hashes >> shift).view(np.int64) & (widths - 1)[doc_indices]),
            levels,
        )
    return cells, sketch_offsets


def lookup_upper_bounds(
    cells: np.ndarray, offsets: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the impact per (term, document), in units of `QUANTIZATION_STEP`."""
    widths = np.diff(offsets)
    width_order = np.argsort(widths, kind="stable")
    levels = []
    for width_group in np.split(width_order, find_run_starts(widths[width_order])[1:]):
        width = widths[width_group[0]]
        by_cell = np.ascontiguousarray(
            np.lib.stride_tricks.sliding_window_view(cells, width)[
                offsets[width_group]
            ].T
        )
        levels.append(
            np.minimum(
                *(
                    by_cell[(hashes >> shift).view(np.int64) & (width - 1)]
                    for shift in _HASH_SHIFTS
                )
            )
        )
    return np.hstack(levels).take(np.argsort(width_order), axis=1)


class TopKMatches:
    """Tracks the top `k` documents per query, ordered by descending score, then ascending id with nulls last.

    `least_scores` gives each query's minimum score. Documents that score below it are discarded.
    """

    _MATCH = np.dtype(
        [
            ("query", np.int64),
            ("score", np.int64),
            ("no_id", bool),
            ("doc_id", np.int64),
        ]
    )

    def __init__(self, least_scores: np.ndarray, k: int):
        self._k = k
        self._thresholds = np.array(least_scores, np.int64)
        self.matches = np.empty(0, self._MATCH)

    def search(
        self,
        bounds: np.ndarray,
        doc_ids: np.ma.MaskedArray,
        score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> None:
        """Update the top k from a batch of documents, given upper `bounds` per (query, document) and an exact scorer.

        For each query, `score_fn` rescores documents in descending order of bound, doubling the chunk size until a
        bound falls below the k-th score. A document whose bound equals that score is still rescored, because it may
        win the tie-break on id.
        """
        bound_order = np.argsort(-bounds, axis=1)
        start = 0
        chunk_size = self._k
        while True:
            candidates = bound_order[:, start : start + chunk_size]
            queries, positions = np.nonzero(
                np.take_along_axis(bounds, candidates, axis=1)
                >= self._thresholds[:, None]
            )
            if not len(queries):
                return
            documents = candidates[queries, positions]
            fields = [
                queries,
                score_fn(queries, documents),
                doc_ids.mask[documents],
                doc_ids.data[documents],
            ]
            self._offer(np.rec.fromarrays(fields, self._MATCH))
            start = start + chunk_size
            chunk_size = 2 * chunk_size

    def _offer(self, scored: np.ndarray) -> None:
        matches = np.concatenate(
            (self.matches, scored[scored["score"] >= self._thresholds[scored["query"]]])
        )
        matches = matches[
            np.lexsort(
                (
                    matches["doc_id"],
                    matches["no_id"],
                    -matches["score"],
                    matches["query"],
                )
            )
        ]
        query_starts = find_run_starts(matches["query"])
        ranks = concat_ranges(
            np.ones_like(query_starts), np.diff(query_starts, append=len(matches))
        )
        self.matches, kth_matches = matches[ranks <= self._k], matches[ranks == self._k]
        self._thresholds[kth_matches["query"]] = kth_matches["score"]
