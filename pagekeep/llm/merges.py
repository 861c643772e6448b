"""Vectorized byte-pair encoding (BPE) merges over contiguous arrays of token ids and adjacent-pair ranks."""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pagekeep.llm.batches import lengths_to_offsets

_NO_MERGE_RANK = np.iinfo(np.int32).max

# Scanning for the lowest rank is quadratic in word length, so words with more tokens than this use a heap.
_MAX_SHORT_WORD_LENGTH = 128


class MergeTable:
    """A vocabulary's BPE merge rules, as `(left id, right id, merged id)`. A rule's rank is its index in the list."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._ranks = np.array([*self._rank_of.values(), _NO_MERGE_RANK], np.int32)
        self._merged = np.array([merged for _, _, merged in merges], np.int32)

    def apply(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's leftmost lowest-rank pair until no rule applies, and return the token ids and offsets.

        Words with the same token count form the rows of a 2D array. Each step finds the minimum rank in each row,
        merges that pair and recomputes the adjacent ranks. The rows are then batched with the words one token shorter.
        """
        lengths = np.diff(offsets)
        finished = [
            (
                np.array([word]),
                np.array([self._merge_long(tokens[offsets[word] : offsets[word + 1]])]),
            )
            for word in np.flatnonzero(lengths > _MAX_SHORT_WORD_LENGTH)
        ]
        initial_ranks = np.append(
            self._rank(tokens[:-1], tokens[1:]), np.int32(_NO_MERGE_RANK)
        )
        initial_ranks[offsets[1:] - 1] = _NO_MERGE_RANK

        max_width = lengths[lengths <= _MAX_SHORT_WORD_LENGTH].max(initial=0)
        words = np.empty(0, int)
        rows = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            positions = offsets[new_words, None] + np.arange(width)
            words = np.concatenate((words, new_words))
            rows = np.concatenate((rows, tokens[positions]))
            ranks = np.concatenate((ranks, initial_ranks[positions]))

            boundaries = ranks.argmin(axis=1)
            min_ranks = ranks.take(boundaries + width * np.arange(len(words)))
            done = np.flatnonzero(min_ranks == _NO_MERGE_RANK)
            active = np.flatnonzero(min_ranks != _NO_MERGE_RANK)
            finished.append((words[done], rows[done]))
            words = words[active]
            rows, ranks = self._merge_at(
                rows.take(active, 0),
                ranks.take(active, 0),
                boundaries[active],
                min_ranks[active],
            )

        for words, rows in finished:
            lengths[words] = rows.shape[1]
        offsets = lengths_to_offsets(lengths)
        token_ids = np.empty(offsets[-1], np.int32)
        for words, rows in finished:
            token_ids[offsets[words, None] + np.arange(rows.shape[1])] = rows
        return token_ids, offsets

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def _merge_at(
        self,
        rows: np.ndarray,
        ranks: np.ndarray,
        boundaries: np.ndarray,
        min_ranks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per row. `ranks[w, i]` ranks tokens i and i + 1 of word w; the last token has no pair."""
        num_words, width = len(rows), rows.shape[1] - 1
        keep_mask = np.ones(rows.size, bool)
        keep_mask[boundaries + 1 + (width + 1) * np.arange(num_words)] = False
        tokens = rows.ravel()[keep_mask]
        ranks = ranks.ravel()[keep_mask]
        merge_positions = boundaries + width * np.arange(num_words)
        tokens[merge_positions], ranks[merge_positions] = (
            self._merged[min_ranks],
            _NO_MERGE_RANK,
        )
        stale_positions = np.concatenate(
            (
                merge_positions[boundaries > 0] - 1,
                merge_positions[boundaries < width - 1],
            )
        )
        ranks[stale_positions] = self._rank(
            tokens[stale_positions], tokens[stale_positions + 1]
        )
        return tokens.reshape(num_words, width), ranks.reshape(num_words, width)

    def _merge_long(self, word: np.ndarray) -> list[int]:
        tokens = word.tolist()
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def get_pair_rank(pos: int) -> int | None:
            has_pair = (
                pos >= 0 and tokens[pos] is not None and next_pos[pos] < len(tokens)
            )
            return (
                self._rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])
                if has_pair
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(tokens))
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for stale_pos in (prev_pos[pos], pos):
                    if (new_rank := get_pair_rank(stale_pos)) is not None:
                        heapq.heappush(heap, (new_rank, stale_pos))
        return [token for token in tokens if token is not None]
