"""Identify languages by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) by descending frequency, with ties broken by code
point. Text is lowercased, each run of non-letters collapses to one space, and words are space-padded at both ends.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagekeep.llm.batches import (
    chunk_at_spaces,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
    share,
    make_struct_array,
    slice_texts,
)
from pagekeep.llm.columns import valid_utf8_text, with_derived_columns

UNDETERMINED = "und"

# An n-gram is packed into one integer as three 16-bit codes, zero-padded. The top 16 bits hold its text or language ID.
_CODE_BITS, _GRAM_BITS = 16, 48
_SPACE = ord(" ")

# Letters above U+FFFF are hashed into the surrogate and private use ranges, which contain no letters.
_UNUSED_CODE_POINTS = range(0xD800, 0xF900)

_TEXT_BATCH_BYTES = 1 << 19
_MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's n-grams in ascending order, with their ranks."""

    size: int
    profiles: dict[str, tuple[np.ndarray, np.ndarray]]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the language with the smallest out-of-place distance to the full text, and its `score`.

        Each n-gram in the text's profile contributes its absolute rank difference, or the profile size if it is missing
        from the language's profile. Scores range from 0 (no overlap) to 1 (identical profiles). Ties go to the first
        language by name. The result is `und` and 0 if the text is null or has no letters, or no profiles were learned.
        """
        profiles_bc = share(docs.sparkSession, self)
        schema = "struct<language: string, score: double>"
        prediction = map_texts(
            valid_utf8_text(),
            partial(_predict_language, profiles_bc),
            schema,
            _TEXT_BATCH_BYTES,
        )
        return with_derived_columns(
            docs,
            prediction,
            lambda pred: {"lang_pred": pred["language"], "score": pred["score"]},
        )


def learn_language_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build profiles of the top `size` n-grams per language, using exact counts over texts with a non-null `lang`."""
    if size < 1:
        raise ValueError("size must be positive")
    labelled_docs = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    partial_counts = labelled_docs.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, count long"
    )
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    top_ngrams = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", F.row_number().over(rank_window).alias("place"))
        .where(F.col("place") <= size)
        .limit(size * _MAX_LANGUAGES + 1)
        .toArrow()
        .to_pandas()
    )
    if len(top_ngrams) > size * _MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has over {_MAX_LANGUAGES} values, more than there are languages"
        )
    by_language = top_ngrams.sort_values("gram").groupby("lang")
    return LanguageProfiles(
        size,
        {
            lang: (group.gram.to_numpy(), group.place.to_numpy() - 1)
            for lang, group in by_language
        },
    )


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode the concatenated texts as lowercase letters and single spaces. Return the codes and their text indices.

    The space before a word belongs to that word's text, so a text's trailing space is assigned to what follows it.
    """
    code_points = np.frombuffer(
        " ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), "<u4"
    )
    lookup = np.full(code_points.max() + 1, _SPACE, np.uint16)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if chr(code_point).isalpha():
            lower = ord(chr(code_point).lower()[0])
            lookup[code_point] = (
                lower
                if lower < 1 << _CODE_BITS
                else _UNUSED_CODE_POINTS[lower % len(_UNUSED_CODE_POINTS)]
            )
    codes = lookup.take(code_points)
    keep_mask = (codes[:-1] != _SPACE) | (codes[1:] != _SPACE)
    return (
        codes[:-1][keep_mask],
        offsets_to_segment_ids(
            lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        )[keep_mask],
    )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group IDs, n-grams and counts, sorted by (group ID, n-gram). Very long texts are counted in chunks."""
    chunks, text_ids = chunk_at_spaces(texts, _TEXT_BATCH_BYTES)
    partial_counts = []
    for batch_slice in slice_texts(chunks, _TEXT_BATCH_BYTES):
        codes, chunk_ids = _encode_letters(chunks[batch_slice])
        partial_counts.append(
            _count_ngram_keys(codes, group_ids[text_ids[batch_slice]][chunk_ids])
        )
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    run_starts = find_run_starts(keys[order])
    keys = keys[order[run_starts]]
    return (
        keys >> _GRAM_BITS,
        keys & (1 << _GRAM_BITS) - 1,
        np.add.reduceat(counts[order], run_starts),
    )


def _count_ngram_keys(
    codes: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count packed (group ID, n-gram) keys. Unigrams and bigrams are trigram prefixes, so one sort is enough."""
    codes = np.append(codes, [_SPACE, _SPACE]).astype(np.int64)
    trigram_keys = (
        group_ids << _GRAM_BITS
        | codes[:-2] << 2 * _CODE_BITS
        | codes[1:-1] << _CODE_BITS
        | codes[2:]
    )
    trigram_keys.sort()
    run_starts = find_run_starts(trigram_keys)
    distinct_keys = trigram_keys[run_starts]
    counts_by_length = []
    for n_dropped in range(3):
        ngrams = distinct_keys >> n_dropped * _CODE_BITS << n_dropped * _CODE_BITS
        prefix_starts = find_run_starts(ngrams)
        counts_by_length.append(
            (
                ngrams[prefix_starts],
                np.diff(run_starts[prefix_starts], append=len(trigram_keys)),
            )
        )
    keys, counts = map(np.concatenate, zip(*counts_by_length))
    ngrams = keys & (1 << _GRAM_BITS) - 1
    is_space_unigram = ngrams == _SPACE << 2 * _CODE_BITS
    spans_words = (ngrams >> _CODE_BITS & 0xFFFF == _SPACE) & (ngrams & 0xFFFF != 0)
    is_valid = ~is_space_unigram & ~spans_words
    return keys[is_valid], counts[is_valid]


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slice_texts(batch["text"], _TEXT_BATCH_BYTES):
            languages = batch["lang"][batch_slice].dictionary_encode()
            lang_ids, ngrams, counts = _count_ngrams(
                batch["text"][batch_slice],
                languages.indices.to_numpy().astype(np.int64),
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(lang_ids),
                    "gram": ngrams,
                    "count": counts,
                }
            )


def _predict_language(learned: Broadcast, texts: pa.Array) -> pa.Array:
    size = learned.value.size
    profiles = learned.value.profiles
    text_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    frequency_order = np.argsort((text_ids << 32) - counts, kind="stable")
    ranks = (
        np.arange(len(text_ids)) - lengths_to_offsets(np.bincount(text_ids))[text_ids]
    )
    in_profile = ranks < size
    text_ids = text_ids[in_profile]
    ranks = ranks[in_profile]
    ngrams = pa.array(ngrams[frequency_order[in_profile]]).dictionary_encode()
    distinct_ngrams = ngrams.dictionary.to_numpy()
    ngram_ids = ngrams.indices.to_numpy()

    max_distances = size * np.bincount(text_ids, minlength=len(texts))
    best_distances = np.where(max_distances > 0, max_distances + 1.0, 0.0)
    best_lang_ids = np.zeros(len(texts), int)
    for lang_id, (lang_ngrams, lang_ranks) in enumerate(profiles.values(), 1):
        positions = np.minimum(
            np.searchsorted(lang_ngrams, distinct_ngrams), len(lang_ngrams) - 1
        )
        matched_ranks = np.where(
            lang_ngrams[positions] == distinct_ngrams, lang_ranks[positions], 2 * size
        )
        distances = np.bincount(
            text_ids,
            np.minimum(np.abs(matched_ranks[ngram_ids] - ranks), size),
            len(texts),
        )
        best_lang_ids[distances < best_distances] = lang_id
        best_distances = np.minimum(best_distances, distances)
    scores = np.where(
        best_lang_ids > 0, 1 - best_distances / np.maximum(max_distances, 1), 0.0
    )
    return make_struct_array(
        language=pa.array([UNDETERMINED, *profiles]).take(best_lang_ids), score=scores
    )
