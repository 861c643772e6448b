from collections import Counter

import pytest

from pagekeep.llm import queries
from pagekeep.llm.language_id import learn_language_profiles
from tests.llm.corpus import (
    collect_by_doc_id,
    collect_rows,
    create_docs_df,
    generate_text,
    make_doc_rows,
)


def reference_ngram_profile(texts: list[str], size: int) -> dict[str, int]:
    ngram_counts = Counter()
    for text in texts:
        for word in "".join(
            char.lower()[0] if char.isalpha() else " " for char in text
        ).split():
            padded = f" {word} "
            ngram_counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            )
    del ngram_counts[" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(ngram_counts, key=lambda ngram: (-ngram_counts[ngram], ngram))[:size]
        )
    }


def test_edge_case_predictions_minimize_out_of_place_distance(
    spark, odd_docs, passed_through
):
    training_texts = {
        lang: [generate_text(seed, 50, lang) for seed in range(9)]
        for lang in ("aa", "bb")
    }
    training_texts["twin"] = training_texts["aa"]
    rows = [
        row
        for lang, texts in training_texts.items()
        for row in make_doc_rows([*texts, None, "42"], lang=lang)
    ]
    model = learn_language_profiles(
        create_docs_df(spark, rows + make_doc_rows(["zzz zzz"], lang=None)), size=60
    )
    profiles = {
        lang: reference_ngram_profile(texts, 60)
        for lang, texts in training_texts.items()
    }

    for row in passed_through(model.identify(odd_docs)):
        doc_profile = reference_ngram_profile([row["text"] or ""], 60)
        distance, language = min(
            (
                sum(
                    abs(rank - ranks[ngram]) if ngram in ranks else 60
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        expected = (
            (language, pytest.approx(1 - distance / 60 / len(doc_profile)))
            if doc_profile
            else ("und", 0)
        )
        assert (row["lang_pred"], row["score"]) == expected


def test_multi_megabyte_text_is_not_truncated(spark):
    prefix = generate_text(1, 30, "aa") + " "
    suffix = generate_text(2, 90, "bb") + " "
    model = learn_language_profiles(
        create_docs_df(
            spark,
            make_doc_rows([prefix], lang="aa") + make_doc_rows([suffix], lang="bb"),
        ),
        size=60,
    )
    texts = ["", prefix + suffix, prefix * 3_000 + suffix * 3_000, None]
    predictions = collect_by_doc_id(
        model.identify(create_docs_df(spark, make_doc_rows(texts), partitions=1))
    )
    assert (predictions[2]["lang_pred"], predictions[2]["score"]) == (
        "bb",
        predictions[1]["score"],
    )


def test_supports_non_bmp_letters(spark):
    rows = make_doc_rows(["𐌰𐌱𐌲 𐌳𐌰"], lang="gothic") + make_doc_rows(
        ["abc da"], lang="latin"
    )
    predictions = collect_rows(
        learn_language_profiles(create_docs_df(spark, rows)).identify(
            create_docs_df(spark, rows)
        )
    )
    assert all(
        (row["lang_pred"], row["score"]) == (row["lang"], 1) for row in predictions
    )


def test_empty_input(spark, no_docs):
    model = learn_language_profiles(no_docs)
    assert collect_rows(model.identify(no_docs)) == []
    assert [
        row["lang_pred"]
        for row in collect_rows(
            model.identify(create_docs_df(spark, make_doc_rows(["words"])))
        )
    ] == ["und"]


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample):
    predictions = collect_rows(queries.language_predictions(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == sample[row["doc_id"]]["lang"]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(sample) and sum(is_correct) / len(is_correct) > 0.97
