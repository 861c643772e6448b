"""Scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorized across sequences.

All sequences advance one position per step, so an unusually long sequence would run most of its steps unbatched.
Such sequences are split into segments that are processed in parallel. Results are unchanged: each segment's matrix
product propagates the forward vector to the next segment and the backward vector to the previous one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pagekeep.llm.batches import concat_ranges

# Below this batch size, stepping through the sequences costs more than computing their matrix products.
_MIN_BATCH_SEQUENCES = 64


class _SequenceSegments(NamedTuple):
    """Segments sorted by descending length. A sequence that is not split forms a single segment."""

    sequence: np.ndarray
    start: np.ndarray
    length: np.ndarray
    is_first: np.ndarray
    is_last: np.ndarray
    entry: (
        np.ndarray
    )  # state distribution at the first symbol, given all preceding symbols
    exit: (
        np.ndarray
    )  # scaled probability of the remaining symbols, per state after the segment; zero if none remain


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Discrete HMM. Methods take non-empty sequences as a flat `symbols` array plus their boundary `offsets`."""

    start: np.ndarray  # indexed by [state]
    transitions: np.ndarray  # indexed by [state, next state]
    emissions: np.ndarray  # indexed by [symbol, state]

    def log10_likelihoods(
        self, symbols: np.ndarray, offsets: np.ndarray, span: int = 256
    ) -> np.ndarray:
        """Return each sequence's log10 likelihood, marginalized over all state paths. `span` is the segment length."""
        segments = self._pieces(symbols, offsets, span)
        log_likelihoods = np.zeros(len(segments.start))
        for _, _, scale in self._forward(symbols, segments):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return np.bincount(segments.sequence, log_likelihoods, len(offsets) - 1)

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, span: int = 256
    ) -> np.ndarray:
        """Return Baum-Welch expected counts, one column per state: a start row, transition rows, then emission rows."""
        segments = self._pieces(symbols, offsets, span)
        steps = list(self._forward(symbols, segments))
        transition_sums = np.zeros(self.transitions.shape)
        next_backward = segments.exit
        num_continuing = 0
        for observed, forward, scale in reversed(steps):
            num_active = len(observed)
            transition_sums += forward.T @ next_backward[:num_active]
            backward = next_backward[:num_active] @ self.transitions.T
            if num_continuing < num_active:
                backward[num_continuing:] += segments.is_last[
                    num_continuing:num_active, None
                ]
            forward *= backward  # `forward` now holds the state posteriors
            backward *= self.emissions.take(observed, axis=0)
            np.divide(backward, scale[:, None], out=next_backward[:num_active])
            num_continuing = num_active
        observed = np.concatenate([step[0] for step in steps]).astype(np.intp)
        posteriors = np.concatenate(
            [np.ascontiguousarray(step[1].T) for step in steps], axis=1
        )
        emission_counts = np.stack(
            [
                np.bincount(observed, weights, len(self.emissions))
                for weights in posteriors
            ],
            axis=1,
        )
        return np.vstack(
            [
                steps[0][1][segments.is_first].sum(axis=0),
                transition_sums * self.transitions,
                emission_counts,
            ]
        )

    def in_single_precision(self) -> "HiddenMarkovModel":
        return HiddenMarkovModel(
            *(
                param.astype(np.float32)
                for param in (self.start, self.transitions, self.emissions)
            )
        )

    def _forward(
        self, symbols: np.ndarray, segments: _SequenceSegments
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the symbols, normalized forward probabilities and scale factors of the active segments at each step."""
        predicted = segments.entry
        ones = np.ones_like(self.start)
        for observed in _iter_symbols_by_position(
            symbols, segments.start, segments.length
        ):
            forward = self.emissions.take(observed, axis=0)
            forward *= predicted[: len(observed)]
            scale = forward @ ones
            forward /= scale[:, None]
            predicted = forward @ self.transitions
            yield observed, forward, scale

    def _pieces(
        self, symbols: np.ndarray, offsets: np.ndarray, span: int
    ) -> _SequenceSegments:
        seq_lengths = np.diff(offsets)
        max_batched_length = (
            np.sort(seq_lengths)[-_MIN_BATCH_SEQUENCES]
            if len(seq_lengths) >= _MIN_BATCH_SEQUENCES
            else 0
        )
        counts = np.where(
            seq_lengths > 2 * max(span, max_batched_length), -(-seq_lengths // span), 1
        )
        seq_ids = np.repeat(np.arange(len(seq_lengths)), counts)
        ordinals = concat_ranges(np.zeros_like(counts), counts)
        starts = offsets[seq_ids] + span * ordinals
        is_first = ordinals == 0
        is_last = ordinals == counts[seq_ids] - 1
        lengths = np.where(is_last, offsets[seq_ids + 1] - starts, span)
        longest_first = np.argsort(-lengths, kind="stable")

        split_indices = longest_first[~(is_first & is_last)[longest_first]]
        products = dict(
            zip(
                split_indices,
                self._products(symbols, starts[split_indices], lengths[split_indices]),
            )
        )
        entries = np.tile(self.start, (len(starts), 1))
        exits = np.zeros_like(entries)
        for segment in np.flatnonzero(~is_last):
            next_entry = entries[segment] @ products[segment]
            entries[segment + 1] = next_entry / next_entry.sum()
        for segment in np.flatnonzero(~is_first)[::-1]:
            backward = products[segment] @ (exits[segment] + is_last[segment])
            exits[segment - 1] = backward / (entries[segment] @ backward)
        return _SequenceSegments(
            *(
                field[longest_first]
                for field in (
                    seq_ids,
                    starts,
                    lengths,
                    is_first,
                    is_last,
                    entries,
                    exits,
                )
            )
        )

    def _products(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each segment's transfer matrix, P(symbols, next state | first state), up to a scale factor."""
        num_states = len(self.start)
        products = np.tile(
            np.eye(num_states, dtype=self.start.dtype), (len(starts), 1, 1)
        )
        ones = np.ones(num_states * num_states, self.start.dtype)
        for observed in _iter_symbols_by_position(symbols, starts, lengths):
            active = products[: len(observed)]
            scaled_emissions = (
                self.emissions.take(observed, axis=0)
                / (active.reshape(len(observed), -1) @ ones)[:, None]
            )
            weighted = active * scaled_emissions[:, None]
            np.matmul(
                weighted.reshape(-1, num_states),
                self.transitions,
                out=active.reshape(-1, num_states),
            )
        return products


def _iter_symbols_by_position(
    symbols: np.ndarray, starts: np.ndarray, descending_lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each position, the symbols of all segments long enough to reach it."""
    active_counts = np.searchsorted(
        -descending_lengths, -np.arange(descending_lengths.max(initial=0))
    )
    for position, num_active in enumerate(active_counts.tolist()):
        yield symbols[position:].take(starts[:num_active])
