"""Arrow and NumPy helpers for tasks that process their partition in batches of a few megabytes."""

import ctypes
import hashlib
import pickle
import platform
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

# Odd multipliers with good bit mixing: the golden ratio constant and a SplitMix64 constant.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any of `keys` differs from its previous value, including index 0."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices totalling about `target_size` each. Items are not split, so the last may overshoot."""
    slice_starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    return [
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(sizes)])
    ]


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about `target_bytes`. A 64-byte overhead per text also bounds the row count."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 64, target_bytes)


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the data buffer of non-null strings or binaries, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each segment of `data` delimited by `offsets`."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return the flattened words and the offset of each text's first word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), offsets - np.searchsorted(
        np.flatnonzero(~is_non_empty), offsets
    )


def hash_long_words(words: pa.Array, max_bytes: int = 64) -> pa.Array:
    """Bound word size by replacing each word over `max_bytes` with a space, its SHA-256 and its last two characters."""
    is_long = pc.greater(pc.binary_length(words), max_bytes)
    if not is_long.true_count:
        return words
    long_words = words.filter(is_long).cast(pa.large_binary()).to_pylist()
    replacements = [
        f" {hashlib.sha256(word).hexdigest()}{word.decode(errors='replace')[-2:]}"
        for word in long_words
    ]
    return pc.replace_with_mask(words, is_long, pa.array(replacements, words.type))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a fast 64-bit hash of each non-empty word. Suitable for bucketing, but not as a unique key."""
    data, offsets = get_byte_buffers(words)
    lengths = np.diff(offsets)
    powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_BASE))
    sums = np.add.reduceat(
        data * powers[concat_ranges(np.zeros_like(lengths), lengths)], offsets[:-1]
    )
    mixed = (sums ^ sums >> np.uint64(29)) * _HASH_MIXER
    return mixed ^ mixed >> np.uint64(32)


def chunk_at_spaces(texts: pa.Array, target_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the next space about every `target_bytes`. Return the chunks and their source text indices."""
    data, offsets = get_byte_buffers(texts)
    if len(data) <= 2 * target_bytes:
        return texts, np.arange(len(texts))
    raw_bytes = data.tobytes()
    boundaries = np.union1d(
        offsets,
        [
            max(raw_bytes.find(b" ", start), 0)
            for start in range(target_bytes, len(data), target_bytes)
        ],
    )
    return (
        to_binary_array(data, boundaries).view(pa.string()),
        np.searchsorted(offsets, boundaries[:-1], "right") - 1,
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model along with its class definitions, so executors do not need them installed."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to the non-null `text` column in slices of about `target_bytes`. Other columns stay in the JVM."""

    @F.arrow_udf(result_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_texts(texts, target_bytes):
                yield func(texts[batch_slice])
        _release_memory()

    return apply_in_slices(text)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `df.mapInArrow(func, schema)` and release memory after each partition. Use for memory-intensive functions."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
