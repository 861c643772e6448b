"""Toxicity labeling functions (voters): predefined lexicons and patterns, plus lexicons learned from labelled rows.

A *term* is either a lower-case word or a stem, which is a word prefix followed by `*`.
"""

import logging
import math
import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.llm import batches
from pagekeep.llm.columns import (
    let,
    valid_utf8_text,
    map_sliding_windows,
    extract_words,
)
from pagekeep.scratch import temporary_table

logger = logging.getLogger(__name__)

# Common abusive English terms, used to bootstrap the label model when there are few or no labels.
PREDEFINED_LEXICONS = {
    "insults": "bastard buffoon cretin dimwit dumbass idiot idiots imbecile jerk loser moron morons nitwit scumbag",
    "contempt": "brainless despicable disgusting dumb filthy pathetic repulsive stupid ugly vile worthless",
    "profanity": "arse asshole bitch bullshit crap damn fuck* piss shit*",
}

# RE2 patterns for abuse that single-word matching cannot detect.
PREDEFINED_PATTERNS = {
    "told_off": r"(?i)\b(shut up|get lost|go to hell|screw you|nobody likes you|you suck|i hate you)\b",
    "threat": r"(?i)\b((kill|hurt|beat|punch|destroy) (you|yourself)|you (should|will|deserve to) die)\b",
    "masked_profanity": r"(?i)\b(f[*#@%]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
    "shouting": r"\b[A-Z]{3,}( [A-Z]{2,}){2,}!",
}

# An isolated match in a long text is weak evidence. These voters require at least one voting term per N words.
DENSITY_VOTERS = {"dense_terms": 100}

_STEM_LENGTHS = (4, 5, 6, 7)
_TYPOGRAPHIC_MARKS = "¡«»¿–—‘’‚“”„…"

# Minimum log-likelihood ratios for a term to become a classifier feature and to vote, respectively.
_EVIDENCE_TO_WEIGH, _EVIDENCE_TO_VOTE = 3, 6
_MIN_FEATURE_LIFT = 4

# Learned lexicons are graded by lift: how many times more likely a term is in toxic texts than in clean ones.
_MIN_LIFT_BY_GRADE = {"sure": 256, "likely": 64, "possible": 16}


class Evidence(NamedTuple):
    """Labeling function matches for a batch. The first three arrays have one entry per distinct (text, term) pair."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    words: np.ndarray  # word count per text
    occurrences: np.ndarray  # occurrences of voting terms per text
    hits: (
        np.ndarray
    )  # shape (texts, voters): distinct matched terms for a lexicon, or 1 for any other voter that fires


@dataclass(frozen=True)
class LabelingFunctions:
    names: list[str]
    terms: pa.Array
    lexicon_of: (
        np.ndarray
    )  # voter index per term, or -1 if the term is too weak to vote
    patterns: list[str]  # regexes for the last entries in `names`

    @classmethod
    def of(
        cls,
        lexicons: Mapping[str, Sequence[str]],
        patterns: Mapping[str, str],
        feature_terms: Sequence[str],
    ) -> Self:
        """Build the labeling functions. A term that appears in several lexicons is assigned to the last one."""
        voter_by_term = dict.fromkeys(feature_terms, -1)
        voter_by_term |= {
            term: voter_id
            for voter_id, terms in enumerate(lexicons.values())
            for term in terms
        }
        terms = pa.array(voter_by_term, pa.string())
        lexicon_of = np.array(list(voter_by_term.values()), int)
        return cls(
            [*lexicons, *DENSITY_VOTERS, *patterns],
            terms,
            lexicon_of,
            list(patterns.values()),
        )

    def examine(self, texts: pa.Array) -> Evidence:
        words, offsets = _tokenize(texts)
        word_ids, matches = words.indices.to_numpy(), []
        term_lookup = [
            pc.index_in(terms, value_set=self.terms).fill_null(-1)
            for terms in _words_and_stems(words.dictionary)
        ]
        term_lookup = np.stack([indices.to_numpy() for indices in term_lookup])
        match_positions = np.flatnonzero((term_lookup >= 0).any(axis=0).take(word_ids))
        text_ids = np.searchsorted(offsets, match_positions, "right") - 1
        for candidate_ids in term_lookup[:, word_ids[match_positions]]:
            matches.append((text_ids << 32 | candidate_ids)[candidate_ids >= 0])
        pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
        text_ids = pairs >> 32
        term_ids = pairs & 0xFFFFFFFF

        hits = np.zeros((len(texts), len(self.names)), int)
        is_voting = self.lexicon_of[term_ids] >= 0
        np.add.at(hits, (text_ids[is_voting], self.lexicon_of[term_ids[is_voting]]), 1)
        word_counts = np.diff(offsets)
        occurrences = np.bincount(text_ids[is_voting], counts[is_voting], len(texts))
        for name, words_per_match in DENSITY_VOTERS.items():
            hits[:, self.names.index(name)] = (
                occurrences * words_per_match >= np.maximum(word_counts, 1)
            )
        for voter_id, pattern in enumerate(
            self.patterns, len(self.names) - len(self.patterns)
        ):
            hits[:, voter_id] = pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )
        return Evidence(text_ids, term_ids, counts, word_counts, occurrences, hits)


def build_labeling_functions(
    labelled: DataFrame, max_terms: int | None
) -> LabelingFunctions:
    """Combine the predefined labeling functions with lexicons of terms that distinguish `toxic` rows from clean ones.

    Each grade has one stem lexicon and two word lexicons, filled round-robin. If `max_terms` is set, only that many
    top-ranked terms are kept, and a warning is logged if any are dropped.
    """
    # Deduplicate by MinHash, which catches exact and most near duplicates. They would otherwise inflate term scores.
    minhash = let(
        extract_words(F.col("text")),
        lambda words: F.array_min(
            map_sliding_windows(words, 3, lambda w, _: F.xxhash64(w))
        ),
    )
    texts = labelled.select("toxic", valid_utf8_text().alias("text"))
    deduplicated = texts.groupBy("toxic", F.coalesce(minhash, F.xxhash64("text"))).agg(
        F.min("text").alias("text")
    )
    with temporary_table(deduplicated.select("toxic", "text"), "labelled") as examples:
        num_toxic, num_clean = examples.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        counts = batches.map_batches(
            examples, _count_terms, "term string, toxic long, clean long"
        ).groupBy("term")
        counts = counts.agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        ).filter("toxic > 1")
        scored = counts.select(
            "term", *_term_association_scores(num_toxic + 1, num_clean + 1)
        )
        scored = scored.filter(
            (F.col("evidence") >= _EVIDENCE_TO_WEIGH)
            & (F.col("lift") >= _MIN_FEATURE_LIFT)
        )
        ranked = scored.orderBy(F.desc("evidence"), "term")
        candidates = (
            ranked.collect() if max_terms is None else ranked.take(max_terms + 1)
        )
    if max_terms is not None and len(candidates) > max_terms:
        logger.warning(
            "over %d terms tell toxic texts from others; the rest are left out",
            max_terms,
        )
        candidates.pop()

    lexicons, max_lift = {}, math.inf
    for grade, min_lift in _MIN_LIFT_BY_GRADE.items():
        terms = [
            row.term
            for row in candidates
            if row.evidence >= _EVIDENCE_TO_VOTE and min_lift <= row.lift < max_lift
        ]
        words, stems = (
            [term for term in terms if term.endswith("*") == is_stem]
            for is_stem in (False, True)
        )
        lexicons |= {
            f"{grade}_words": words[::2],
            f"more_{grade}_words": words[1::2],
            f"{grade}_stems": stems,
        }
        max_lift = min_lift
    lexicons |= {name: terms.split() for name, terms in PREDEFINED_LEXICONS.items()}
    return LabelingFunctions.of(
        lexicons, PREDEFINED_PATTERNS, [row.term for row in candidates]
    )


def _term_association_scores(num_toxic: int, num_clean: int) -> list[Column]:
    """Return the `evidence` (log-likelihood ratio against term-label independence) and `lift` columns."""
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_rate = num_toxic / (num_toxic + num_clean)
    log_ratios = (
        F.coalesce(count * F.log(count / (toxic + clean) / expected_rate), F.lit(0.0))
        for count, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    return [
        sum(log_ratios).alias("evidence"),
        (toxic / num_toxic / ((clean + 0.5) / num_clean)).alias("lift"),
    ]


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words, lowercasing ASCII letters and treating all other ASCII characters as delimiters."""
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[:128] = [
        ord(chr(byte).lower() if chr(byte) in string.ascii_letters else " ")
        for byte in range(128)
    ]
    data, offsets = batches.get_byte_buffers(texts)
    words, offsets = batches.split_words(
        batches.to_binary_array(byte_map.take(data), offsets).view(pa.string())
    )
    return words.dictionary_encode(), offsets


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the normalized words and one array per stem length, with nulls where a word is too short."""
    words = pc.utf8_lower(pc.utf8_trim(words, _TYPOGRAPHIC_MARKS))
    word_lengths = pc.utf8_length(words)
    null_string = pa.scalar(None, pa.string())
    terms = [batches.hash_long_words(words)]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "", "*"
        )
        terms.append(
            pc.if_else(pc.greater_equal(word_lengths, length), stems, null_string)
        )
    return terms


def _count_terms(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term in toxic and clean texts."""
    for batch in rows:
        for chunk in batches.slice_texts(batch["text"]):
            words, offsets = _tokenize(batch["text"][chunk])
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)
            word_text_ids, word_ids = _distinct_pairs(
                batches.offsets_to_segment_ids(offsets), words.indices.to_numpy()
            )
            for terms in map(pc.dictionary_encode, _words_and_stems(words.dictionary)):
                term_ids = terms.indices.fill_null(-1).to_numpy()[word_ids]
                text_ids, term_ids = _distinct_pairs(
                    word_text_ids[term_ids >= 0], term_ids[term_ids >= 0]
                )
                counts = np.bincount(
                    2 * term_ids + is_toxic[text_ids],
                    minlength=2 * len(terms.dictionary),
                )
                yield pa.record_batch(
                    {
                        "term": terms.dictionary,
                        "toxic": counts[1::2],
                        "clean": counts[::2],
                    }
                )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    pairs = pairs[batches.find_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
