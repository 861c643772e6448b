"""Score texts with a hidden Markov language model trained on the full corpus.

Texts are split on ASCII whitespace, ASCII-lowercased, and terminated with an end-of-sequence (EOS) token. Exact word
counts are stored in a table that grows with the corpus. Each state emits EOS, one of the most common words, or a
suffix-based class for any other word. Within a class, a word's probability is proportional to its smoothed count, so
every text has a nonzero probability.

Only a bounded vocabulary of frequent words is broadcast. Counts for out-of-vocabulary (OOV) words come from a join.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.llm import batches
from pagekeep.llm.columns import unique_column_name, text_or_empty, with_lookup
from pagekeep.llm.hmm import HiddenMarkovModel
from pagekeep.operators.joins import skew_join
from pagekeep.scratch import materialize, temporary_table

# Symbol IDs are assigned in order: EOS, word classes, common words.
_END, _FIRST_CLASS = range(2)

_TEXT_BATCH_BYTES = 12 << 20
_SYMBOLS_PER_BATCH = 1 << 18
_STATES_PER_GROUP = 2
_SCORE_SCHEMA = "struct<tokens: long, known: long, counted: double, modelled: double, unlisted: array<string>>"


@dataclass(frozen=True)
class Vocabulary:
    """Frequent training words, sorted by descending count. The first `own_symbols` have dedicated HMM symbols."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    class_masses: (
        np.ndarray
    )  # sum of add-one smoothed word counts per class, plus one for unseen words
    texts: int
    tokens: int
    distinct: int

    @property
    def smoothed_total(self) -> int:
        """The add-one smoothing denominator: total tokens, plus distinct tokens, plus one for unseen words."""
        return self.tokens + self.distinct + 1

    @property
    def symbol_masses(self) -> np.ndarray:
        return np.concatenate(
            ([self.texts + 1.0], self.class_masses, self.counts[: self.own_symbols] + 1)
        )

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or the vocabulary size for OOV words."""
        return (
            pc.index_in(words, value_set=self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )

    def symbols(
        self, words: pa.Array, ranks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol IDs, with EOS appended to each text, and the updated text offsets."""
        first_word_id = _FIRST_CLASS + len(self.class_masses)
        uncommon_indices = np.flatnonzero(ranks >= self.own_symbols)
        symbols = (ranks + first_word_id).astype(
            np.min_scalar_type(first_word_id + self.own_symbols)
        )
        symbols[uncommon_indices] = _FIRST_CLASS + _assign_word_classes(
            words.take(uncommon_indices), len(self.class_masses)
        )
        return np.insert(symbols, offsets[1:], _END), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    chain: HiddenMarkovModel
    word_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Add score columns to `docs` and drop `text`. Texts are scored in full, without truncation.

        `score` is the exact log10 probability under the model, and `base_score` is the add-one smoothed unigram
        baseline. `n_known` is how many of the text's `n_tokens` were seen in training, and `train_tokens` is the size
        of the training corpus. An empty text is a single EOS token.
        """
        vocabulary = self.vocabulary
        scores_col = unique_column_name(docs, "scored")
        row_id_col = unique_column_name(docs, "row")
        model_bc = batches.share(docs.sparkSession, (vocabulary, self.chain))
        scores = batches.map_texts(
            text_or_empty(), partial(_score, model_bc), _SCORE_SCHEMA, _TEXT_BATCH_BYTES
        )
        # Materialize the row IDs so they stay stable if a downstream task is retried.
        scored_docs = materialize(
            docs.withColumns(
                {scores_col: scores, row_id_col: F.monotonically_increasing_id()}
            ).drop("text"),
            "lm",
        )

        oov_words = scored_docs.select(
            F.col(row_id_col).alias("row"),
            F.explode(F.col(scores_col)["unlisted"]).alias("word"),
        )
        oov_stats = skew_join(oov_words, self.word_counts, "word").groupBy("row")
        oov_stats = oov_stats.agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("counted"),
        )

        def build_output_columns(match: Column) -> dict[str, Column]:
            partial_scores = F.col(scores_col)
            oov_correction = F.coalesce(match["counted"], F.lit(0.0))
            return {
                "n_tokens": partial_scores["tokens"],
                "n_known": partial_scores["known"]
                + F.coalesce(match["known"], F.lit(0)),
                "train_tokens": F.lit(vocabulary.tokens).cast("long"),
                "base_score": partial_scores["counted"]
                + oov_correction
                - partial_scores["tokens"] * math.log10(vocabulary.smoothed_total),
                "score": partial_scores["modelled"] + oov_correction,
            }

        scored_docs = scored_docs.withColumn(
            scores_col, F.col(scores_col).dropFields("unlisted")
        )
        return with_lookup(
            scored_docs, {"row": F.col(row_id_col)}, oov_stats, build_output_columns
        ).drop(scores_col, row_id_col)


def train_language_model(
    docs: DataFrame,
    states: int = 16,
    common_words: int = 8192,
    shards: int = 8,
    full_passes: int = 2,
    word_classes: int = 256,
    broadcast_words: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Train on every token of `docs` with Baum-Welch. Empty input gives a uniform model over EOS and the word classes.

    In each step, tasks compute expected counts and Spark sums them. The first pass over the corpus updates the model
    after each of the `shards` (stepwise EM: Liang and Klein, 2009), which converges much faster than one update per
    pass. The `full_passes` that follow are standard Baum-Welch. Counts are computed over full texts. `broadcast_words`
    only controls which counts are broadcast and which are joined; the `common_words` are always broadcast.
    """
    if min(states, shards, word_classes) < 1 or min(common_words, broadcast_words) < 0:
        raise ValueError(
            "states, shards and word_classes must be positive, and no number of words negative"
        )
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    partial_word_counts = batches.map_batches(
        texts, partial(_count_words, word_classes), "word string, class int, count long"
    )
    word_counts = materialize(
        partial_word_counts.groupBy("word", "class").agg(F.sum("count").alias("count")),
        "words",
    )
    vocabulary = _build_vocabulary(
        word_counts, common_words, word_classes, broadcast_words
    )
    hmm = _initialize_hmm(vocabulary.symbol_masses, states, seed)

    def compute_expected_counts(sequences: DataFrame) -> np.ndarray:
        columns = [f"state_{state}" for state in range(states)]
        hmm_bc = batches.share(spark, hmm.in_single_precision())
        schema = ", ".join(["slot long", *(f"{column} float" for column in columns)])
        partial_counts = batches.map_batches(
            sequences.select("symbols"), partial(_e_step, hmm_bc, columns), schema
        )
        row_indices, *sums = (
            partial_counts.groupBy("slot").sum(*columns).toArrow().columns
        )
        hmm_bc.destroy()
        counts = np.zeros((1 + states + len(hmm.emissions), states))
        counts[row_indices.to_numpy()] = np.column_stack(
            [column.to_numpy() for column in sums]
        )
        return counts

    symbols = batches.map_texts(
        F.col("text"), partial(_encode, batches.share(spark, vocabulary)), "binary"
    )
    encoded = texts.select(
        symbols.alias("symbols"),
        F.pmod(F.xxhash64("text"), F.lit(shards)).alias("shard"),
    )
    with temporary_table(encoded, "symbols", partition_by=["shard"]) as sequences:
        running_counts = 0.0
        for shard in range(shards):
            running_counts = (
                compute_expected_counts(sequences.where(F.col("shard") == shard))
                + running_counts / 4
            )
            hmm = _m_step(running_counts, vocabulary.symbol_masses)
        for _ in range(full_passes):
            hmm = _m_step(compute_expected_counts(sequences), vocabulary.symbol_masses)
    return LanguageModel(vocabulary, hmm, word_counts)


def _build_vocabulary(
    word_counts: DataFrame, common_words: int, classes: int, broadcast_words: int
) -> Vocabulary:
    """Collect frequent words, using a histogram of a few hundred buckets to pick the cutoff. A null word means EOS."""
    bucket = F.floor(8 * F.log2("count"))
    histogram = word_counts.groupBy(bucket.alias("level"), "class").agg(
        F.count("*").alias("distinct"), F.sum("count").alias("tokens")
    )
    token_stats = histogram.toArrow().to_pandas()
    word_stats = token_stats.dropna()
    cumulative_words = (
        word_stats.groupby("level")["distinct"]
        .sum()
        .sort_index(ascending=False)
        .cumsum()
    )
    cutoff_bucket = int(
        max(
            cumulative_words.index[
                cumulative_words > max(broadcast_words, common_words)
            ],
            default=-1,
        )
    )

    words = word_counts.where("word IS NOT NULL")
    frequent = words.where(bucket > cutoff_bucket).toArrow()
    if cutoff_bucket >= 0 and len(frequent) < common_words:
        extra_words = (
            words.where(bucket == cutoff_bucket)
            .orderBy(F.desc("count"), "word")
            .limit(common_words - len(frequent))
        )
        frequent = pa.concat_tables([frequent, extra_words.toArrow()])
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])

    common = frequent[:common_words]
    n_tokens = int(token_stats["tokens"].sum())
    class_totals = np.bincount(
        word_stats["class"].astype(int),
        word_stats["tokens"] + word_stats["distinct"],
        classes,
    )
    return Vocabulary(
        words=frequent["word"].combine_chunks(),
        counts=frequent["count"].to_numpy(),
        own_symbols=len(common),
        class_masses=1
        + class_totals
        - np.bincount(
            common["class"].to_numpy(), common["count"].to_numpy() + 1, classes
        ),
        texts=n_tokens - int(word_stats["tokens"].sum()),
        tokens=n_tokens,
        distinct=int(token_stats["distinct"].sum()),
    )


def _initialize_hmm(
    symbol_masses: np.ndarray, states: int, seed: int
) -> HiddenMarkovModel:
    """Initialize near-block-diagonal transitions, so state groups can learn topics and states word categories."""
    rng = np.random.default_rng(seed)
    groups = np.arange(states) // _STATES_PER_GROUP
    transitions = rng.uniform(0.5, 1.5, (states, states)) * np.where(
        groups[:, None] == groups, 1, 0.002
    )
    logits = rng.normal(0, 0.7, (len(symbol_masses), states))[:, groups] + rng.normal(
        0, 0.3, (len(symbol_masses), states)
    )
    emissions = symbol_masses[:, None] * _normalize(np.exp(logits), axis=1)
    return HiddenMarkovModel(
        np.full(states, 1 / states),
        _normalize(transitions, 1),
        _normalize(emissions, 0),
    )


def _m_step(counts: np.ndarray, symbol_masses: np.ndarray) -> HiddenMarkovModel:
    """Re-estimate the HMM from expected counts.

    Each symbol's mass is split across states in proportion to its emission counts, smoothed with one pseudocount
    distributed by overall state occupancy.
    """
    start_counts, transition_counts, emission_counts = np.split(
        counts, [1, 1 + counts.shape[1]]
    )
    emissions = symbol_masses[:, None] * _normalize(
        emission_counts + _normalize(emission_counts.sum(axis=0) + 1, 0), axis=1
    )
    return HiddenMarkovModel(
        _normalize(start_counts[0] + 1, 0),
        _normalize(transition_counts + 0.1, 1),
        _normalize(emissions, 0),
    )


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, offsets = batches.split_words(pc.ascii_lower(texts))
    return batches.hash_long_words(words), offsets


def _assign_word_classes(words: pa.Array, classes: int) -> np.ndarray:
    """Assign each word a class by hashing its last two bytes, a rough proxy for language and part of speech."""
    data, offsets = batches.get_byte_buffers(words)
    last_byte = data[offsets[1:] - 1]
    second_last_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (31 * last_byte.astype(np.int32) + second_last_byte) % classes


def _count_words(
    classes: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = ["word", "class", "count"]
    for batch in rows:
        yield pa.record_batch(
            [pa.nulls(1, pa.string()), pa.nulls(1, pa.int32()), [len(batch)]],
            column_names,
        )
        for batch_slice in batches.slice_texts(batch["text"], _TEXT_BATCH_BYTES):
            words, counts = pc.value_counts(
                _tokenize(batch["text"][batch_slice])[0]
            ).flatten()
            yield pa.record_batch(
                [words, _assign_word_classes(words, classes), counts], column_names
            )


def _encode(vocabulary: Broadcast, texts: pa.Array) -> pa.Array:
    words, offsets = _tokenize(texts)
    return batches.to_binary_array(
        *vocabulary.value.symbols(words, vocabulary.value.ranks(words), offsets)
    )


def _e_step(
    chain: Broadcast, columns: list[str], rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute expected counts for one partition. Texts of similar length are batched together to save time steps."""
    counts = np.zeros((1 + len(columns) + len(chain.value.emissions), len(columns)))
    symbol_dtype = np.min_scalar_type(len(chain.value.emissions))
    for batch in rows:
        length_order = pc.sort_indices(pc.binary_length(batch["symbols"]))
        data, byte_offsets = batches.get_byte_buffers(
            batch["symbols"].take(length_order)
        )
        symbols = data.view(symbol_dtype)
        offsets = byte_offsets // symbol_dtype.itemsize
        for batch_slice in batches.slice_by_size(np.diff(offsets), _SYMBOLS_PER_BATCH):
            counts += chain.value.expected_counts(
                symbols, offsets[batch_slice.start : batch_slice.stop + 1]
            )
    row_indices = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch(
        [row_indices, *np.ascontiguousarray(counts[row_indices].T, np.float32)],
        ["slot", *columns],
    )


def _score(model: Broadcast, texts: pa.Array) -> pa.Array:
    """Score texts treating OOV words as unseen, and return those words so their true counts can be joined in later."""
    vocabulary, hmm = model.value
    words, offsets = _tokenize(texts)
    ranks = vocabulary.ranks(words)
    oov_indices = np.flatnonzero(ranks == len(vocabulary.words))
    oov_offsets = np.searchsorted(oov_indices, offsets)
    symbols, symbol_offsets = vocabulary.symbols(words, ranks, offsets)

    def sum_per_text(token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, symbol_offsets[:-1])

    log_counts = np.log10(np.append(vocabulary.counts, 0) + 1).take(ranks)
    log_counts = np.insert(log_counts, offsets[1:], math.log10(vocabulary.texts + 1))
    # P(token | symbol) is the smoothed count divided by the symbol's mass, which gives 1 for a dedicated symbol.
    conditional_log_probs = log_counts - np.log10(vocabulary.symbol_masses).take(
        symbols
    )
    return batches.make_struct_array(
        tokens=np.diff(symbol_offsets),
        known=np.diff(offsets) - np.diff(oov_offsets) + (vocabulary.texts > 0),
        counted=sum_per_text(log_counts),
        modelled=sum_per_text(conditional_log_probs)
        + hmm.log10_likelihoods(symbols, symbol_offsets),
        unlisted=batches.lists(words.take(oov_indices), oov_offsets),
    )
