"""Pack tokenized documents into training sequences with Sum-of-Squares bin packing (Csirik et al., 2006).

Each partition is packed online with its own fill-level index, so tokenizing and packing need no shuffle.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.llm.batches import (
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    share,
    slice_texts,
)
from pagekeep.llm.bpe import TEXT_BATCH_BYTES, Tokenizer
from pagekeep.llm.columns import valid_utf8_text

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_PIECES_PER_BATCH = 1024
_MAX_SEQUENCES_PER_STREAM = 1 << 32
_NO_WINDOW = 1 << 30


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class FillLevelIndex:
    """Index of partially filled windows (bins), keyed by fill level."""

    def __init__(self, capacity: int):
        self.capacity, self.free = capacity, 0
        self._numbers = count()
        self._windows: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squared window counts when a window leaves or reaches each level.
        self._leaving = np.array([0] + [_NO_WINDOW] * capacity, np.int32)
        self._reaching = np.array([1] * capacity + [0], np.int32)

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding `size` tokens minimizes the sum of squares.

        Level 0 means a new window. Ties go to the highest level.
        """
        deltas = self._leaving[: self.capacity - size + 1] + self._reaching[size:]
        return self.capacity - size - int(deltas[::-1].argmin())

    def fullest_level(self) -> int:
        return int(np.flatnonzero(self._leaving != _NO_WINDOW)[-1])

    def add(self, level: int, size: int) -> int:
        """Add `size` tokens to a window at `level` and return the window's id."""
        window_id = self._windows[level].pop() if level else next(self._numbers)
        self.free += (0 if level else self.capacity) - size
        if level + size < self.capacity:
            self._windows[level + size].append(window_id)
        for changed_level in {level, level + size} - {0, self.capacity}:
            n_windows = len(self._windows[changed_level])
            self._leaving[changed_level] = (
                1 - 2 * n_windows if n_windows else _NO_WINDOW
            )
            self._reaching[changed_level] = 1 + 2 * n_windows
        return window_id


def place(
    documents: Iterable[Piece], capacity: int, close_gaps: bool
) -> Iterator[tuple[Piece, int, int]]:
    """Pack a stream of documents into windows, yielding `(piece, window_id, offset)` tuples.

    With `close_gaps`, buffer just enough tokens to fill the open windows at the end of the stream.
    """
    fill_levels = FillLevelIndex(capacity)
    buffer = deque()
    buffered_tokens = 0

    def assign_window(piece: Piece, level: int) -> tuple[Piece, int, int]:
        return piece, fill_levels.add(level, len(piece.ids)), level

    for remainder in documents:
        while len(remainder.ids) > capacity:
            full_piece, remainder = remainder.cut(capacity)
            yield assign_window(full_piece, 0)
        buffer.append(remainder)
        buffered_tokens += len(remainder.ids)
        while buffer and (
            not close_gaps or buffered_tokens >= fill_levels.free + capacity
        ):
            piece = buffer.popleft()
            buffered_tokens -= len(piece.ids)
            yield assign_window(piece, fill_levels.best_level(len(piece.ids)))
    for remainder in buffer:
        while len(remainder.ids):
            level = fill_levels.fullest_level()
            head, remainder = remainder.cut(capacity - level)
            yield assign_window(head, level)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = 2048,
    close_gaps: bool = True,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack every token into exactly one sequence of at most `capacity` tokens.

    Documents longer than `capacity` fill whole sequences first. The remainder, like any shorter document, is placed
    unsplit at the fill level that minimizes the sum of squared counts of partially filled windows per level. With
    `close_gaps`, the last documents in each partition are split to fill the open windows, leaving at most one
    partially filled window per partition.

    Returns one row per piece: `doc_id`, the piece's `start` and `length` within the document's `doc_tokens` tokens,
    its `sequence_id` and `offset` in that sequence, and its `ids` as little-endian 32-bit integers. A null or empty
    text produces only `end_id`, and input rows are not deduplicated. Placement depends on the partitioning of `docs`
    but not on row order within a partition, so task retries are deterministic.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_bc = share(docs.sparkSession, tokenizer)
    sorted_docs = docs.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    pieces = map_batches(
        sorted_docs,
        partial(_pack_stream, tokenizer_bc, end_id, capacity, close_gaps),
        _PIECE_SCHEMA,
    )
    return pieces.withColumn(
        "sequence_id",
        F.spark_partition_id() * _MAX_SEQUENCES_PER_STREAM + F.col("sequence_id"),
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `ids`, unpadded `n_tokens`, and piece `offsets`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    chunks = F.concat(
        "pieces.ids", F.array_repeat(F.lit(pad_id.to_bytes(4, "little")), pad_length)
    )
    ids = F.array_join(chunks.cast("array<string>"), "").cast("binary")
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _documents(
    tokenizer: Tokenizer, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Piece]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"], TEXT_BATCH_BYTES):
            ids, offsets = tokenizer.encode(batch["text"][row_slice])
            for doc_id, (start, end) in zip(
                batch["doc_id"][row_slice].to_pylist(), pairwise(offsets.tolist())
            ):
                yield Piece(
                    doc_id,
                    end - start + 1,
                    0,
                    np.append(ids[start:end], np.int32(end_id)),
                )


def _pack_stream(
    tokenizer: Broadcast,
    end_id: int,
    capacity: int,
    close_gaps: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    placements = place(
        _documents(tokenizer.value, end_id, batches), capacity, close_gaps
    )
    while chunk := list(islice(placements, _PIECES_PER_BATCH)):
        pieces, window_ids, offsets = zip(*chunk)
        doc_ids, doc_tokens, starts, ids = zip(*pieces)
        lengths = np.array([len(piece_ids) for piece_ids in ids])
        columns = {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": starts,
            "length": lengths,
        }
        columns |= {
            "doc_tokens": doc_tokens,
            "sequence_id": window_ids,
            "offset": offsets,
        }
        yield pa.record_batch(
            columns
            | {
                "ids": to_binary_array(
                    np.concatenate(ids, dtype="<i4"), lengths_to_offsets(lengths)
                )
            }
        )
