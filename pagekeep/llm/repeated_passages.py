"""Exact substring deduplication: remove repeated passages from a corpus using a depth-limited suffix radix sort.

Tokens are either bytes or words. Each suffix is sorted only by its *window*, a prefix of the minimum passage length,
so a group that is still tied at that depth corresponds to exactly one repeated window. Three optimizations limit
cost and skew:

* Suffixes are partitioned by the leading radix digit, which is the hash of the window's *anchor*. Adjacent suffixes
  usually share an anchor, so they are shuffled together as one *run* with a single copy of their text.
* The initial bucketing shuffles no text. A bucket whose anchor was selected at only one position has no duplicates
  and is skipped. Text is fetched only for the other buckets, which tasks then sort by the remaining digits.
* Skewed buckets are salted into parts. Each part finds its own duplicates and forwards one suffix per distinct
  window to the next pass, which uses a longer anchor and therefore has smaller buckets.

Hashes are used only for partitioning. Window equality is checked on the tokens themselves.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagekeep.llm.batches import (
    to_binary_array,
    get_byte_buffers,
    hash_words,
    lists,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    slice_by_size,
    split_words,
    slice_texts,
)
from pagekeep.llm.columns import (
    document_key,
    let,
    alias_columns,
    disable_broadcast,
    split_by_key_membership,
    valid_utf8_text,
    text_or_empty,
    with_sparse_lookup,
    extract_words,
)
from pagekeep.llm.suffix_sort import AnchorRuns, find_anchor_runs, sort_suffixes
from pagekeep.operators.joins import skew_join
from pagekeep.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    temporary_table,
)

# Rows with a null bucket are confirmed duplicate spans; all other rows are runs that still need sorting.
_ROWS = "id long, check long, start long, size long, bucket long, anchors long, bytes binary"

_TOKENS_PER_SORT_BATCH = 1 << 19

# Each additional pass divides the number of candidate anchor positions per window by this factor.
_NARROWING_FACTOR = 8

_WORD_START_PATTERN = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"

# Matches a truncated UTF-8 character at either end of a slice, with the bytes decoded as Latin-1.
_PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    part_bytes: int = 1 << 17,
    *,
    keep_first: bool = False
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    By default all occurrences are removed, including the first. Matches are computed on the original input. They may
    overlap or fall within one document, but never cross document boundaries. Duplicate rows count as separate
    occurrences. `part_bytes` affects only partitioning, not the result.

    With `keep_first`, a substring is removed only if it also starts earlier in the same text or occurs under a lower
    `doc_id`. The first occurrence is kept, except where it overlaps a later occurrence of any repeated substring.
    Duplicate rows then count as one and get the same output. A null id is treated as -1, and different texts that
    share an id have an arbitrary but deterministic order.

    Adds `n_bytes`, `removed` (maximal spans, as `start` and exclusive `end` offsets) and `kept_bytes`. `text` is
    replaced by the kept bytes, minus any partial characters left at span boundaries; a null text stays null.
    """
    return remove_byte_spans(
        docs, find_repeated_bytes(docs, min_bytes, part_bytes, keep_first=keep_first)
    )


def remove_repeated_word_passages(
    docs: DataFrame,
    min_words: int = 50,
    part_words: int = 1 << 14,
    *,
    keep_first: bool = False
) -> DataFrame:
    """Like `remove_repeated_passages`, but match on words and ignore differences in whitespace.

    Words are delimited by ASCII whitespace. Removing a word also removes its trailing whitespace. Adds only
    `removed`, with offsets measured in words.
    """
    return remove_word_spans(
        docs, find_repeated_words(docs, min_words, part_words, keep_first=keep_first)
    )


def find_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    part_bytes: int = 1 << 17,
    *,
    keep_first: bool = False
) -> DataFrame:
    """Run the detection step of `remove_repeated_passages`, materializing the `removed` byte spans per document."""
    return _find_repeated_spans(
        docs, min_bytes, part_bytes, by_words=False, keep_first=keep_first
    )


def find_repeated_words(
    docs: DataFrame,
    min_words: int = 50,
    part_words: int = 1 << 14,
    *,
    keep_first: bool = False
) -> DataFrame:
    """Run the detection step of `remove_repeated_word_passages`."""
    return _find_repeated_spans(
        docs, min_words, part_words, by_words=True, keep_first=keep_first
    )


def remove_byte_spans(docs: DataFrame, repeated_spans: DataFrame) -> DataFrame:
    """Remove the spans found by `find_repeated_bytes` from rows with matching ids and texts."""

    def build_output_columns(match: Column) -> dict[str, Column]:
        removed = match["removed"]
        raw_bytes = text_or_empty().cast("binary")
        kept_slices = let(raw_bytes, lambda data: _slices_outside_spans(data, removed))
        trimmed_slices = F.transform(kept_slices, _trim_partial_utf8)
        return {
            "text": F.when(removed.isNull(), F.col("text")).otherwise(
                F.array_join(trimmed_slices, "")
            ),
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "removed": F.coalesce(removed, F.array()),
            "kept_bytes": F.when(removed.isNull(), raw_bytes).otherwise(
                F.array_join(kept_slices, "").cast("binary")
            ),
        }

    return with_sparse_lookup(
        docs, document_key(), repeated_spans, build_output_columns
    )


def remove_word_spans(docs: DataFrame, repeated_spans: DataFrame) -> DataFrame:
    """Remove the spans found by `find_repeated_words` from rows with matching ids and texts."""

    def rebuild_text(segments: Column, spans: Column) -> Column:
        """Concatenate the segments outside `spans`.

        The first segment is a sentinel space plus any leading whitespace. Each of the rest is a word plus its
        trailing whitespace.
        """
        starts = F.array_prepend(spans["end"], F.lit(-1).cast("long"))
        ends = F.array_append(spans["start"], F.size(segments).cast("long"))
        kept_slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(segments, start + 2, end - start)
        )
        return F.substr(F.array_join(F.flatten(kept_slices), ""), F.lit(2))

    def build_output_columns(match: Column) -> dict[str, Column]:
        removed = match["removed"]
        cleaned_text = let(
            F.split(F.concat(F.lit(" "), "text"), _WORD_START_PATTERN),
            lambda segments: rebuild_text(segments, removed),
        )
        return {
            "text": F.when(match.isNull(), F.col("text")).otherwise(cleaned_text),
            "removed": F.coalesce(removed, F.array()),
        }

    return with_sparse_lookup(
        docs, document_key(), repeated_spans, build_output_columns
    )


def _find_repeated_spans(
    docs: DataFrame, depth: int, part_size: int, by_words: bool, keep_first: bool
) -> DataFrame:
    """Return the key and `removed` spans of each document that contains a repeated window of `depth` tokens."""
    if depth < 1 or part_size < 4 * depth:
        raise ValueError("a passage can't be empty, and a part must hold four of them")

    def run_sort_pass(runs: DataFrame, pass_number: int) -> tuple[DataFrame, int]:
        salt = F.pmod(
            F.xxhash64("id", "check", "start", F.lit(pass_number)), F.col("parts")
        )
        partitioned = (
            runs.withColumn("part", salt)
            .repartition("bucket", "part")
            .sortWithinPartitions("bucket", "part")
        )
        sort_parts = partial(
            _sort_parts,
            depth=depth,
            by_words=by_words,
            keep_first=keep_first,
            next_pass=pass_number + 1,
        )
        result = map_batches(partitioned, sort_parts, _ROWS)
        result, metrics = materialize_with_metrics(
            result, "suffixes", unsorted=F.count("bucket")
        )
        return result, metrics["unsorted"]

    texts = docs.select(
        *alias_columns(document_key()),
        (valid_utf8_text() if by_words else text_or_empty()).alias("text")
    )
    run_metadata = map_batches(
        texts, partial(_list_runs, depth=depth, by_words=by_words), _ROWS
    ).drop("bytes")
    with temporary_table(run_metadata, "runs") as runs:
        doc_runs = F.collect_set(F.struct("start", "size", "bucket", "parts")).alias(
            "runs"
        )
        candidates = materialize(
            _filter_shared_buckets(runs, part_size)
            .groupBy("id", "check")
            .agg(doc_runs),
            "wanted",
        )
    result, n_unsorted = run_sort_pass(_fetch_run_bytes(candidates, texts, by_words), 0)
    pass_results = [result]
    while n_unsorted:
        pending_runs = _filter_shared_buckets(
            result.filter("bucket IS NOT NULL"), part_size
        )
        result, n_unsorted = run_sort_pass(
            pending_runs.withColumn("copies", F.lit(1)), len(pass_results)
        )
        pass_results.append(result)
    repeated_spans = materialize(
        _merge_spans(reduce(DataFrame.union, pass_results).filter("bucket IS NULL")),
        "repeats",
    )
    release(candidates, *pass_results)
    return repeated_spans


def _filter_shared_buckets(runs: DataFrame, part_size: int) -> DataFrame:
    """Keep runs whose anchor was selected at multiple positions, and add their bucket's salt count as `parts`."""
    bucket_stats = runs.groupBy("bucket").agg(
        F.sum("anchors").alias("places"),
        F.ceil(F.sum("size") / part_size).alias("parts"),
    )
    return skew_join(
        runs.drop("anchors"), bucket_stats.filter("places > 1").drop("places"), "bucket"
    )


def _fetch_run_bytes(
    candidates: DataFrame, texts: DataFrame, by_words: bool
) -> DataFrame:
    """Explode each candidate's `runs` and attach their `bytes`. Duplicate rows are merged and counted in `copies`."""
    matched_texts, _ = split_by_key_membership(
        texts, {"id": F.col("id"), "check": F.col("check")}, candidates
    )
    distinct_texts = matched_texts.groupBy("id", "check").agg(
        F.first("text").alias("text"), F.count("*").alias("copies")
    )

    def extract_bytes(doc_tokens: Column, run: Column) -> Column:
        if by_words:
            return F.array_join(
                F.slice(doc_tokens, run["start"] + 1, run["size"]), " "
            ).cast("binary")
        return _slice_bytes(doc_tokens, run["start"], run["size"])

    tokens = extract_words(F.col("text")) if by_words else F.col("text").cast("binary")
    runs_with_bytes = let(
        tokens,
        lambda doc_tokens: F.transform(
            "runs", lambda run: run.withField("bytes", extract_bytes(doc_tokens, run))
        ),
    )
    return distinct_texts.join(disable_broadcast(candidates), ["id", "check"]).select(
        "id", "check", "copies", F.inline(runs_with_bytes)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into one `removed` array per document."""
    doc_window = Window.partitionBy("id", "check").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.selectExpr("id", "check", "start", "start + size AS end")
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("id", "check", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("id", "check")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def _slice_bytes(data: Column, start: Column, size: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), size.cast("int"))


def _slices_outside_spans(data: Column, spans: Column) -> Column:
    """Return the byte slices outside `spans` as strings, which may start or end mid-character."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(data).cast("long"))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: _slice_bytes(data, start, end - start).cast("string"),
    )


def _trim_partial_utf8(piece: Column) -> Column:
    trimmed = F.regexp_replace(
        F.decode(piece.cast("binary"), "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""
    )
    return F.when(F.is_valid_utf8(piece), piece).otherwise(
        F.encode(trimmed, "ISO-8859-1").cast("string")
    )


class _TokenizedTexts(NamedTuple):
    """Texts encoded as `codes`, one code per distinct token: raw bytes, or indices into the `words` dictionary."""

    codes: np.ndarray
    offsets: np.ndarray
    words: pa.Array | None = None

    @classmethod
    def of(cls, texts: pa.Array, by_words: bool) -> Self:
        if not by_words:
            return cls(*get_byte_buffers(texts))
        words, offsets = split_words(texts.cast(pa.string()))
        words = words.dictionary_encode()
        return cls(words.indices.to_numpy(), offsets, words.dictionary)

    def runs(self, depth: int, pass_number: int) -> AnchorRuns:
        """Find the anchor runs for a pass. Anchors grow from a third of the window in pass 0 to the full window."""
        anchor_length = (
            depth + 1 - max(1, 2 * depth // 3 // _NARROWING_FACTOR**pass_number)
        )
        task_independent_codes = (
            self.codes if self.words is None else hash_words(self.words)[self.codes]
        )
        return find_anchor_runs(
            task_independent_codes, self.offsets, depth, anchor_length, seed=pass_number
        )

    def sorted_suffixes(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Run `sort_suffixes` on every suffix whose window fits within its text."""
        starts = concat_ranges(self.offsets[:-1], np.diff(self.offsets) - (depth - 1))
        itemsize = self.codes.itemsize
        ordered, opens = sort_suffixes(
            self.codes.view(np.uint8), starts * itemsize, depth * itemsize
        )
        return ordered // itemsize, opens

    def pieces(
        self, text_indices: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Self:
        return self._replace(
            codes=self.codes[concat_ranges(self.offsets[text_indices] + starts, sizes)],
            offsets=lengths_to_offsets(sizes),
        )

    def spelled(self) -> pa.Array:
        if self.words is None:
            return to_binary_array(self.codes, self.offsets)
        return pc.binary_join(
            lists(self.words.take(self.codes), self.offsets), " "
        ).cast(pa.binary())


def _build_record_batch(
    source: pa.RecordBatch, row_indices: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch with the `_ROWS` schema, taking document keys from `source` at `row_indices`."""
    null_columns = {
        name: pa.nulls(len(row_indices), pa.int64())
        for name in ("start", "size", "bucket", "anchors")
    }
    keys = {name: source[name].take(row_indices) for name in ("id", "check")}
    return pa.record_batch(
        keys
        | null_columns
        | {"bytes": pa.nulls(len(row_indices), pa.binary())}
        | columns
    )


def _list_runs(
    batches: Iterable[pa.RecordBatch], depth: int, by_words: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            runs = _TokenizedTexts.of(batch["text"][row_slice], by_words).runs(depth, 0)
            yield _build_record_batch(
                batch[row_slice],
                runs.text,
                start=runs.start,
                size=runs.size,
                bucket=runs.bucket,
                anchors=runs.anchors,
            )


def _rebatch_by_part(
    batches: Iterable[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `target_tokens` tokens without splitting any (bucket, part) group."""
    carryover = None
    for batch in batches:
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        part_starts = find_run_starts(
            batch["bucket"].to_numpy(), batch["part"].to_numpy()
        )
        part_sizes = np.add.reduceat(batch["size"].to_numpy(), part_starts)
        for part_slice in slice_by_size(part_sizes[:-1], target_tokens):
            yield batch[part_starts[part_slice.start] : part_starts[part_slice.stop]]
        carryover = batch[part_starts[-1] :]
    if carryover is not None:
        yield carryover


def _sort_parts(
    batches: Iterable[pa.RecordBatch],
    depth: int,
    by_words: bool,
    keep_first: bool,
    next_pass: int,
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of complete parts. Runs with identical bytes are sorted once and weighted by their count."""
    for runs in _rebatch_by_part(batches, _TOKENS_PER_SORT_BATCH):
        if keep_first:
            # The sort is stable, so each group's first suffix, which goes to the next pass, is its earliest occurrence.
            runs = runs.sort_by(
                [(name, "ascending") for name in ("id", "check", "start")]
            )
        encoded = runs["bytes"].dictionary_encode()
        kinds = encoded.indices.to_numpy()
        tokens = _TokenizedTexts.of(encoded.dictionary, by_words)
        offsets = tokens.offsets
        ordered, opens = tokens.sorted_suffixes(depth)
        yield (_later_occurrence_spans if keep_first else _all_occurrence_spans)(
            runs, kinds, offsets, ordered, opens, depth
        )

        is_salted = runs["parts"].to_numpy() > 1
        if is_salted.any():
            text_indices, starts, sizes = _suffixes_to_spans(
                ordered[opens], offsets, depth
            )
            row_indices = np.unique(kinds, return_index=True)[1][text_indices]
            text_indices, starts, sizes, row_indices = (
                values[is_salted[row_indices]]
                for values in (text_indices, starts, sizes, row_indices)
            )
            yield _build_next_pass_runs(
                runs,
                row_indices,
                starts,
                tokens.pieces(text_indices, starts, sizes),
                depth,
                next_pass,
            )


def _all_occurrence_spans(
    runs: pa.RecordBatch,
    kinds: np.ndarray,
    offsets: np.ndarray,
    ordered: np.ndarray,
    opens: np.ndarray,
    depth: int,
) -> pa.RecordBatch:
    """Return spans covering every occurrence of each repeated window.

    `kinds` maps each run to its deduplicated text, whose tokens start at the corresponding entry of `offsets`.
    `ordered` holds the sorted suffix positions, and `opens` flags the first suffix in each group of equal windows.
    """
    weights = np.repeat(np.bincount(kinds, runs["copies"].to_numpy()), np.diff(offsets))
    group_ids = np.cumsum(opens) - 1
    repeated_suffixes = ordered[np.bincount(group_ids, weights[ordered])[group_ids] > 1]

    text_indices, starts, sizes = _suffixes_to_spans(repeated_suffixes, offsets, depth)
    span_counts = np.bincount(text_indices, minlength=len(offsets) - 1)
    row_indices = np.repeat(np.arange(len(runs)), span_counts[kinds])
    span_indices = concat_ranges(
        lengths_to_offsets(span_counts)[kinds], span_counts[kinds]
    )
    return _build_record_batch(
        runs,
        row_indices,
        start=runs["start"].to_numpy()[row_indices] + starts[span_indices],
        size=sizes[span_indices],
    )


def _later_occurrence_spans(
    runs: pa.RecordBatch,
    kinds: np.ndarray,
    offsets: np.ndarray,
    ordered: np.ndarray,
    opens: np.ndarray,
    depth: int,
) -> pa.RecordBatch:
    """Return spans covering all but the first occurrence of each window.

    The first run with a given text contributes the windows that are not first in their group. Its duplicates are
    covered in full.
    """
    first_rows = np.unique(kinds, return_index=True)[1]
    run_starts = runs["start"].to_numpy()
    duplicate_rows = np.setdiff1d(np.arange(len(runs)), first_rows)
    text_indices, starts, sizes = _suffixes_to_spans(ordered[~opens], offsets, depth)
    return _build_record_batch(
        runs,
        np.concatenate((first_rows[text_indices], duplicate_rows)),
        start=np.concatenate(
            (run_starts[first_rows[text_indices]] + starts, run_starts[duplicate_rows])
        ),
        size=np.concatenate((sizes, runs["size"].to_numpy()[duplicate_rows])),
    )


def _suffixes_to_spans(
    suffixes: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the windows of consecutive `suffixes` into spans of (text index, start within the text, token count)."""
    suffixes = np.sort(suffixes)
    text_indices = np.searchsorted(offsets, suffixes, "right") - 1
    first_indices = find_run_starts(text_indices, suffixes - np.arange(len(suffixes)))
    sizes = np.diff(first_indices, append=len(suffixes)) + (depth - 1)
    return (
        text_indices[first_indices],
        suffixes[first_indices] - offsets[text_indices[first_indices]],
        sizes,
    )


def _build_next_pass_runs(
    source: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    spans: _TokenizedTexts,
    depth: int,
    pass_number: int,
) -> pa.RecordBatch:
    """Build the next pass's runs from `spans`, which begin at `starts` within the `source` rows at `row_indices`."""
    runs = spans.runs(depth, pass_number)
    return _build_record_batch(
        source,
        row_indices[runs.text],
        start=(source["start"].to_numpy()[row_indices] + starts)[runs.text]
        + runs.start,
        size=runs.size,
        bucket=runs.bucket,
        anchors=runs.anchors,
        bytes=spans.pieces(runs.text, runs.start, runs.size).spelled(),
    )
