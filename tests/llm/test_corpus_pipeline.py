"""Tests for the corpus pipeline. The abusive texts are synthetic test data."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    SCHEMA,
    collect_rows,
    make_edge_case_rows,
    generate_text,
    make_doc_rows,
)

PASSAGE = generate_text(999, 51).replace("\n", " ")


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write input tables that exercise every stage. Return their directory and the texts expected to reach packing."""
    cases = [
        (generate_text(seed, 100), generate_text(seed, 100)) for seed in range(150)
    ]
    cases += [
        (f"{generate_text(seed, 60)} grox blarg zonk", None) for seed in range(150, 190)
    ]
    cases += [
        (f"{generate_text(seed, 100)}\nall rights reserved", generate_text(seed, 100))
        for seed in range(190, 200)
    ]
    cases += [
        (generate_text(0, 100), None),
        (generate_text(1, 100).upper().replace(" ", "  "), None),
    ]
    cases += [
        (
            f"{generate_text(seed, 200)}{seed} {PASSAGE}",
            f"{generate_text(seed, 200)}{seed}",
        )
        for seed in (201, 202)
    ]
    cases += [(PASSAGE, None), ("all rights reserved", None)]
    tables_dir = tmp_path_factory.mktemp("planted")
    pq.write_table(
        pa.Table.from_pylist(make_doc_rows([text for text, _ in cases]), SCHEMA),
        tables_dir / "documents.parquet",
    )
    labels = [
        {"doc_id": doc_id, "toxic": int("grox" in text)}
        for doc_id, (text, _) in enumerate(cases)
        if doc_id % 2
    ]
    pq.write_table(pa.Table.from_pylist(labels), tables_dir / "labels.parquet")
    return str(tables_dir), {
        doc_id: expected_text
        for doc_id, (_, expected_text) in enumerate(cases)
        if expected_text
    }


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, planted, library_tokenizer
):
    tables_dir, expected_texts = planted
    tokens_by_doc = defaultdict(list)
    for piece in sorted(
        collect_rows(corpus_pipeline.run(spark, tables_dir)),
        key=lambda piece: piece["start"],
    ):
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    encode = library_tokenizer.encode
    assert tokens_by_doc == {
        doc_id: [*encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    "stage, lost",
    [
        ("toxicity", []),
        ("line_dedup", []),
        ("simhash_near_dedup", [1, 2, 16, None]),
        ("suffix_array_dedup", [8, 16, 16]),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_input_columns(
    spark, planted, odd_docs, stage, lost
):
    output_column_names = ["score", "removed", "removed_lines", "n_bytes", "others"]
    docs_df = odd_docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in output_column_names)
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, planted[0])
    assert result_df.dtypes == docs_df.dtypes
    rows = collect_rows(result_df)
    assert Counter([*lost, *(row["doc_id"] for row in rows)]) == Counter(
        row["doc_id"] for row in make_edge_case_rows()
    )
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES + output_column_names
    )
    if stage in ("line_dedup", "suffix_array_dedup"):
        assert all(
            row["n_chars"] == (None if row["text"] is None else len(row["text"]))
            for row in rows
        )
    else:
        assert all(
            {name: row[name] for name in SCHEMA.names} in make_edge_case_rows()
            for row in rows
        )


def test_packs_all_edge_case_rows(spark, planted, odd_docs):
    pieces = collect_rows(corpus_pipeline.pack_sequences(spark, odd_docs, planted[0]))
    assert sum(piece["start"] == 0 for piece in pieces) == len(make_edge_case_rows())


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_empty_input(spark, planted, no_docs, stage):
    assert (
        collect_rows(dict(corpus_pipeline.STAGES)[stage](spark, no_docs, planted[0]))
        == []
    )
