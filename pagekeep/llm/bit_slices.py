"""Cluster 64-bit fingerprints by Hamming distance within a task, using bit slicing to compare 64 pairs at a time."""

from collections.abc import Iterator

import numpy as np

from pagekeep.llm.batches import concat_ranges, slice_by_size

_ALL_LANES = np.uint64(0xFFFFFFFFFFFFFFFF)
_BLOCKS_PER_BATCH = 1 << 14
_EARLY_EXIT_INTERVAL = 8


def find_components_within_groups(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component.

    Two fingerprints share an edge if they are in the same group and within Hamming distance `radius`.
    """
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, offsets, radius):
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
    return roots


def find_close_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs that are in the same group and within Hamming distance `radius`."""
    planes = _to_bit_planes(fingerprints)
    group_ends = np.repeat(offsets[1:], np.diff(offsets))
    probes = np.flatnonzero(np.arange(1, len(fingerprints) + 1) < group_ends)
    first_blocks = (probes + 1) // 64
    block_counts = (group_ends[probes] - 1) // 64 - first_blocks + 1
    for batch in slice_by_size(block_counts, _BLOCKS_PER_BATCH):
        probe = np.repeat(probes[batch], block_counts[batch])
        block = concat_ranges(first_blocks[batch], block_counts[batch])
        skip_low_lanes = np.maximum(probe + 1 - 64 * block, 0).astype(np.uint64)
        skip_high_lanes = np.maximum(64 * (block + 1) - group_ends[probe], 0).astype(
            np.uint64
        )
        candidate_masks = _ALL_LANES << skip_low_lanes & _ALL_LANES >> skip_high_lanes
        match_indices, match_masks = _filter_within_radius(
            planes, fingerprints[probe], block, candidate_masks, radius
        )
        hit, lane = np.nonzero(_unpack_bits(match_masks))
        yield probe[match_indices[hit]], 64 * block[match_indices[hit]] + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit `lane` of `planes[bit, block]` is bit `bit` of fingerprint 64 * block + lane."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _filter_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the masked lanes of its block. Return the indices and lane masks of those with matches.

    The 64 Hamming distances of a comparison accumulate in vertical counters, one word per binary digit. The counters
    are initialized to overflow exactly when the distance exceeds `radius`, which permanently clears that lane.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES if initial_count >> digit & 1 else 0, np.uint64)
        for digit in range(counter_bits)
    ]
    indices = np.arange(len(probes))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[i].take(blocks) ^ -(probes >> np.uint64(i) & np.uint64(1))
            for i in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest digit, leaving a single carry to propagate.
        half_sum = diff_a ^ diff_b
        counters[0], carry = (
            counters[0] ^ half_sum,
            diff_a & diff_b | counters[0] & half_sum,
        )
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _EARLY_EXIT_INTERVAL == 0:
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks = (
                indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
            if not len(active):
                break
    return indices, lane_masks
