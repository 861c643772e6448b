import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from pagekeep.llm import queries
from pagekeep.llm.batches import lengths_to_offsets
from pagekeep.llm.hmm import HiddenMarkovModel
from pagekeep.llm.language_model import train_language_model
from tests.llm.corpus import (
    collect_by_doc_id,
    collect_rows,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
    make_doc_rows,
)

SEQUENCES = [[0, 1], [2], [3, 3, 0, 1, 2], [1, 0, 2]]


@pytest.fixture(scope="module")
def chain() -> HiddenMarkovModel:
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T
    )


def enumerate_path_probabilities(
    hmm: HiddenMarkovModel, symbols: list[int]
) -> dict[tuple, float]:
    return {
        path: hmm.start[path[0]]
        * math.prod(hmm.transitions[transition] for transition in pairwise(path))
        * math.prod(hmm.emissions[emission] for emission in zip(symbols, path))
        for path in product(range(3), repeat=len(symbols))
    }


def concat_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), lengths_to_offsets(
        np.array([len(sequence) for sequence in sequences])
    )


@pytest.mark.parametrize("span", [1, 2, 256])
def test_forward_algorithm_matches_path_enumeration(chain, span):
    expected = [
        math.log10(sum(enumerate_path_probabilities(chain, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert chain.log10_likelihoods(*concat_sequences(SEQUENCES), span) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("span", [1, 2, 256])
def test_expected_counts_match_path_enumeration(chain, span):
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        path_probs = enumerate_path_probabilities(chain, symbols)
        for path, probability in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(
                expected,
                (row_indices, [*path, *path]),
                probability / sum(path_probs.values()),
            )
    assert chain.expected_counts(*concat_sequences(SEQUENCES), span) == pytest.approx(
        expected
    )


def test_chunking_long_sequence_preserves_counts_and_likelihood(chain):
    sequences = concat_sequences(
        [*SEQUENCES, np.random.default_rng(2).integers(0, 4, 1_000), *SEQUENCES]
    )
    unchunked_counts = chain.expected_counts(*sequences, span=1_000)
    assert chain.expected_counts(*sequences) == pytest.approx(unchunked_counts, 1e-12)
    assert chain.in_single_precision().expected_counts(*sequences) == pytest.approx(
        unchunked_counts, 1e-4
    )
    assert chain.log10_likelihoods(*sequences) == pytest.approx(
        chain.log10_likelihoods(*sequences, span=1_000), 1e-12
    )


def test_scores_are_independent_of_word_length_and_broadcast_size(spark):
    def train_and_score(word: str, broadcast_words: int) -> list[float]:
        docs_df = create_docs_df(
            spark,
            make_doc_rows(
                [f"{word} {generate_text(seed, 30)} {word}" for seed in range(40)]
            ),
        )
        model = train_language_model(
            docs_df, 2, 12, shards=1, full_passes=0, broadcast_words=broadcast_words
        )
        return [
            row["score"] for row in collect_rows(model.score(docs_df).orderBy("doc_id"))
        ]

    assert train_and_score("x" * 64, 1 << 18) == pytest.approx(
        train_and_score("x" * 65, 0), 1e-5
    )


def test_edge_case_scores_are_exact_with_partially_broadcast_counts(
    odd_docs, passed_through
):
    docs_df = odd_docs.selectExpr("*", "text AS original")
    model = train_language_model(
        docs_df.filter("doc_id != 6"),
        4,
        20,
        shards=2,
        full_passes=1,
        broadcast_words=100,
    )
    training_texts = [
        row["text"] or ""
        for row in make_edge_case_rows()
        if row["doc_id"] not in (6, None)
    ]
    counts = Counter(
        token
        for text in training_texts
        for token in [*text.encode().lower().split(), None]
    )
    frequent_words = [word.encode() for word in model.vocabulary.words.to_pylist()[:20]]
    token_to_symbol = {None: 0} | {
        word: 257 + rank for rank, word in enumerate(frequent_words)
    }

    def get_symbol(token: bytes | None) -> int:
        return (
            token_to_symbol[token]
            if token in token_to_symbol
            else 1 + (31 * token[-1] + token[-2:][0]) % 256
        )

    symbol_totals = Counter(range(1, 257))
    for word, count in counts.items():
        symbol_totals[get_symbol(word)] += count + 1

    for row in passed_through(model.score(docs_df)):
        tokens = [*(row["original"] or "").encode().lower().split(), None]
        state_probs = model.chain.start
        expected_score = 0.0
        for token in tokens:
            state_probs = (
                state_probs
                * model.chain.emissions[get_symbol(token)]
                * (counts[token] + 1)
                / symbol_totals[get_symbol(token)]
            )
            expected_score += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.chain.transitions
        smoothed_total = counts.total() + len(counts) + 1
        assert row["score"] == pytest.approx(expected_score)
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )


def test_empty_input(spark, no_docs):
    model = train_language_model(no_docs, shards=1, full_passes=0)
    assert collect_rows(model.score(no_docs)) == []
    (row,) = collect_rows(
        model.score(create_docs_df(spark, make_doc_rows(["never seen"])))
    )
    assert (row["n_known"], row["base_score"], row["score"]) == (
        0,
        0,
        pytest.approx(3 * math.log10(1 / 257)),
    )


def test_unigram_baseline_matches_sql_and_model_outperforms_it_on_held_out_data(
    spark, sample_dir, matches_statement
):
    scored = collect_by_doc_id(queries.language_model_scores(spark, sample_dir))
    matches_statement("unigram_scores", scored)
    held_out = [row for row in scored.values() if row["held_out"]]
    gain_per_token = sum(row["score"] - row["base_score"] for row in held_out) / sum(
        row["n_tokens"] for row in held_out
    )
    assert gain_per_token > 0.15
