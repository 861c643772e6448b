"""Tests for toxicity scoring. All abusive text in this module is synthetic test data."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from pagekeep.llm import queries
from pagekeep.llm.label_model import fit_label_model
from pagekeep.llm.toxicity import train_toxicity_model
from pagekeep.llm.voters import (
    PREDEFINED_LEXICONS,
    PREDEFINED_PATTERNS,
    LabelingFunctions,
    build_labeling_functions,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows,
    create_docs_df,
    generate_text,
    make_doc_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICONS = {name: terms.split() for name, terms in PREDEFINED_LEXICONS.items()} | {
    "long": [f"gr{'o' * 30}x"]
}
EXAMPLES = {
    "insults": "what an Idiot.",
    "contempt": "“pathetic”",
    "profanity": "shitty",
    "told_off": "Get lost",
    "threat": "I will hurt you",
    "masked_profanity": "sh!t",
    "shouting": "STOP IT NOW!",
}


def get_triggered_voters(texts: list[str]) -> list[set[str]]:
    labeling_functions = LabelingFunctions.of(LEXICONS, PREDEFINED_PATTERNS, [])
    return [
        {name for name, hits in zip(labeling_functions.names, doc_hits) if hits}
        for doc_hits in labeling_functions.examine(pa.array(texts)).hits
    ]


def reference_votes(text: str) -> set[str]:
    words = [
        word.strip("“”").lower()
        for word in re.findall("[A-Za-z\x80-\U0010ffff]+", text)
    ]
    term_counts = Counter(
        words
        + [
            f"{word[:size]}*"
            for word in words
            for size in (4, 5, 6, 7)
            if len(word) >= size
        ]
    )
    occurrences = {
        name: sum(term_counts[term] for term in lexicon)
        for name, lexicon in LEXICONS.items()
    }
    occurrences["dense_terms"] = 100 * sum(occurrences.values()) >= max(len(words), 1)
    occurrences |= {
        name: re.search(pattern, text, re.ASCII)
        for name, pattern in PREDEFINED_PATTERNS.items()
    }
    return {name for name, matched in occurrences.items() if matched}


@pytest.mark.parametrize("voter", EXAMPLES)
def test_predefined_labeling_function_matches_example_regardless_of_text_length(voter):
    assert (
        get_triggered_voters(
            [
                f"{generate_text(0, num_words)} {EXAMPLES[voter]}"
                for num_words in (200, 50_000)
            ]
        )
        == [{voter}] * 2
    )


def test_votes_match_brute_force_reference():
    toxic_phrases = [*EXAMPLES.values(), *LEXICONS["long"], "idiotic", "shut upwards"]
    texts = [
        " ".join(
            [generate_text(i, i * 3), *random.Random(i).choices(toxic_phrases, k=i % 5)]
        )
        for i in range(200)
    ]
    assert get_triggered_voters(texts + EDGE_CASE_TEXTS[1:]) == list(
        map(reference_votes, texts + EDGE_CASE_TEXTS[1:])
    )


def test_posteriors_match_bayes_rule_over_dependency_tree():
    patterns = np.array(list(product((0, 1), repeat=4)))
    counts = np.array(
        [1 + 900 * (a == b) // (1 + 3 * c + 9 * d) for a, b, c, d in patterns]
    )
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    def joint_probability(label: int, votes: np.ndarray) -> float:
        parent_votes = [votes[parent] if parent >= 0 else 0 for parent in model.parents]
        vote_probs = [
            model.firing[label, parent_vote, i]
            for i, parent_vote in enumerate(parent_votes)
        ]
        return abs(1 - label - model.share) * math.prod(
            abs(1 - vote - prob) for vote, prob in zip(votes, vote_probs)
        )

    assert max(model.parents) >= 0 and sum(
        joint_probability(0, votes) + joint_probability(1, votes) for votes in patterns
    ) == pytest.approx(1)
    expected = [
        joint_probability(1, votes)
        / (joint_probability(0, votes) + joint_probability(1, votes))
        for votes in patterns
    ]
    assert model.posterior(patterns) == pytest.approx(expected)


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.6, 0.7, 0.5, 0.3], [0.02, 0.05, 0.01, 0.2, 0.3]
    )
    votes = (rng.random(vote_probs.shape) < vote_probs).astype(int)
    votes = np.column_stack([votes, votes[:, 3], votes[:, 3]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.share == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[fired == 1].mean() for fired in votes.T], abs=0.05
    )
    assert model.dependencies[3, 5] > 100 * model.dependencies[0, 1]
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 1, 0, 1, 1], [1, 0, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(spark):
    rows = [(False, generate_text(seed, 30)) for seed in range(200)] + [
        (True, f"{generate_text(seed, 9)} grox") for seed in range(9)
    ]
    rows += [(True, "grox said the harmless bystander")] * 40
    labeling_functions = build_labeling_functions(
        spark.createDataFrame(rows, "toxic boolean, text string"), max_terms=100
    )
    lexicon_terms = {
        term
        for term, lexicon_idx in zip(
            labeling_functions.terms.to_pylist(), labeling_functions.lexicon_of
        )
        if lexicon_idx >= 0
    }
    assert "grox" in lexicon_terms and "bystander" not in lexicon_terms


def test_supports_long_terms_and_logs_when_max_terms_is_exceeded(spark, caplog):
    toxic_word = "x" * 80 + "rude"
    benign_word = "x" * 80 + "mild"
    rows = [
        (
            seed < 9,
            f"{generate_text(seed, 9)} {toxic_word if seed < 9 else benign_word}",
        )
        for seed in range(200)
    ]
    labeled_df = spark.createDataFrame(rows, "toxic boolean, text string")
    assert build_labeling_functions(labeled_df, None).examine(
        pa.array([toxic_word, benign_word])
    ).hits.any(axis=1).tolist() == [True, False]
    assert "left out" not in caplog.text
    build_labeling_functions(labeled_df, max_terms=0)
    assert "left out" in caplog.text


def test_trains_without_labels_using_predefined_labeling_functions(spark):
    toxic_phrases = [
        "idiot",
        "Moron!",
        "“stupid”",
        "vile",
        "fucking",
        "crap",
        "shut up",
    ]
    texts = [
        generate_text(i, 60)
        + " "
        + " ".join(random.Random(i).sample(toxic_phrases, 0 if i % 5 else 4))
        for i in range(600)
    ]
    docs_df = create_docs_df(spark, make_doc_rows(texts))
    model = train_toxicity_model(
        docs_df.filter("doc_id < 500"), spark.createDataFrame([], LABELS_SCHEMA)
    )
    non_toxic_rows = collect_rows(model.drop_toxic(docs_df.filter("doc_id >= 500")))
    assert sorted(row["doc_id"] for row in non_toxic_rows) == [
        i for i in range(500, 600) if i % 5
    ]


def test_handles_edge_case_rows_and_labels(spark, odd_docs, passed_through):
    labels_df = spark.createDataFrame(
        [(0, 1), (0, 0), (1, None), (None, 1), (11, 0), (11, 0), (12, 1), (999, 1)],
        LABELS_SCHEMA,
    )
    scored = passed_through(train_toxicity_model(odd_docs, labels_df).score(odd_docs))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in scored
    )
    assert len({row["score"] for row in scored if not row["text"]}) == 1


def test_handles_empty_input(spark, no_docs):
    model = train_toxicity_model(
        no_docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    assert collect_rows(model.score(no_docs)) == []
    assert collect_rows(model.score(create_docs_df(spark, make_doc_rows(["words"]))))[
        0
    ]["score"] == pytest.approx(0.1)


def test_held_out_precision_and_recall_on_sample(spark, sample_dir, sample):
    scored = collect_rows(queries.toxicity_scores(spark, sample_dir))
    outcomes = [
        (sample[row["doc_id"]]["toxic"], row["predicted"])
        for row in scored
        if row["held_out"]
    ]
    true_positives = outcomes.count((1, 1))
    assert len(scored) == len(sample)
    assert true_positives >= 9 * outcomes.count(
        (0, 1)
    ) and true_positives >= 2 * outcomes.count((1, 0))
