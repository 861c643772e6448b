"""Task-level helpers for finding repeated windows: split texts into suffix runs and radix-sort suffixes by prefix."""

from typing import NamedTuple

import numpy as np

from pagekeep.llm.batches import find_run_starts

_DIGIT_BYTES = 8
_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_BLOCK = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)

# Periodic text has the same anchor hash throughout, so runs are split after roughly this many suffixes.
_MAX_RUN_LENGTH = 4096


class AnchorRuns(NamedTuple):
    """Runs of consecutive suffixes whose windows have equal anchors."""

    text: np.ndarray
    start: np.ndarray
    size: (
        np.ndarray
    )  # length in tokens, from the start of the first window to the end of the last
    bucket: np.ndarray  # anchor hash
    anchors: np.ndarray  # number of anchor positions selected within the run


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes using a stable MSD radix sort.

    Returns the sorted starts and a mask marking the first suffix in each group of equal windows. Each pass inspects
    only suffixes that are still tied, and reorders only the groups that the current digit splits.
    """
    padded = np.concatenate((data, np.zeros(_DIGIT_BYTES, np.uint8)))
    digit_at = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    sorted_starts = starts.copy()
    is_group_start = np.arange(len(starts)) == 0
    tied = np.arange(len(starts))
    suffixes = starts.copy()
    is_first = is_group_start.copy()
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_at[offset:].take(suffixes)
        if depth - offset < _DIGIT_BYTES:
            digits >>= np.uint64(8 * (offset + _DIGIT_BYTES - depth))
        differs = (digits[1:] != digits[:-1]) & ~is_first[1:]
        if not differs.any():
            continue
        group_ids = np.cumsum(is_first)
        is_split = np.zeros(group_ids[-1] + 1, bool)
        is_split[group_ids[1:][differs]] = True
        to_sort = np.flatnonzero(is_split.take(group_ids))
        order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
        suffixes[to_sort] = suffixes[order]
        is_first[to_sort[find_run_starts(digits[order])]] = True
        sorted_starts[tied[to_sort]], is_group_start[tied[to_sort]] = (
            suffixes[to_sort],
            is_first[to_sort],
        )
        still_tied = ~(is_first & np.append(is_first[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        is_first = is_first[still_tied]
    return sorted_starts, is_group_start


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int, anchor_size: int, seed: int
) -> AnchorRuns:
    """Assign every suffix with at least `depth` tokens remaining in its text to exactly one run.

    A window's anchor is its minimum-hash substring of length `anchor_size`, taking the leftmost on ties (winnowing:
    Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's content, so equal windows share a bucket.
    """
    changes, hashes = _find_anchor_changes(data, depth, anchor_size, seed)
    start_limits = offsets[1:] - (depth - 1)
    starts = np.union1d(changes, offsets[:-1][offsets[:-1] < start_limits])
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < start_limits[text_ids]
    starts = starts[in_bounds]
    text_ids = text_ids[in_bounds]
    buckets = hashes[np.searchsorted(changes, starts, "right") - 1].view(np.int64)

    run_starts = find_run_starts(
        text_ids, buckets, (starts - offsets[text_ids]) // _MAX_RUN_LENGTH
    )
    anchor_counts = np.diff(run_starts, append=len(starts))
    starts = starts[run_starts]
    text_ids = text_ids[run_starts]
    suffix_counts = np.minimum(
        np.diff(starts, append=len(data)), start_limits[text_ids] - starts
    )
    return AnchorRuns(
        text_ids,
        starts - offsets[text_ids],
        suffix_counts + (depth - 1),
        buckets[run_starts],
        anchor_counts,
    )


def _find_anchor_changes(
    data: np.ndarray, depth: int, anchor_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor hash of each window whose anchor position differs from the previous window's."""
    base = _HASH_BASE + 2 * seed
    span = min(len(data), _WINDOWS_PER_BLOCK + depth - 1)
    powers = np.cumprod(np.full(span + 1, base, np.uint64))[1:]
    inverse_powers = np.cumprod(np.full(span, pow(base, -1, 1 << 64), np.uint64))
    positions = np.arange(span, dtype=np.uint64)
    num_candidates = depth - anchor_size + 1
    block_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for block_start in range(0, len(data) - depth + 1, _WINDOWS_PER_BLOCK):
        block = data[block_start : block_start + span]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
        hashes = prefix_sums[anchor_size:] - prefix_sums[:-anchor_size]
        hashes *= inverse_powers[: len(hashes)]
        rolling_min = hashes & ~_POSITION_MASK | positions[: len(hashes)]
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        changes = find_run_starts(rolling_min)
        anchor_positions = (rolling_min[changes] & _POSITION_MASK).astype(np.int64)
        block_results.append(
            (
                block_start + changes,
                block_start + anchor_positions,
                hashes[anchor_positions],
            )
        )
    changes, anchor_positions, hashes = map(np.concatenate, zip(*block_results))
    run_starts = find_run_starts(anchor_positions)
    return changes[run_starts], hashes[run_starts]
