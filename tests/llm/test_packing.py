import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pagekeep.llm import queries
from pagekeep.llm.packing import Piece, assemble_sequences, pack_documents, place
from tests.llm.corpus import (
    collect_rows,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
    make_doc_rows,
)


def documents(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def get_sequence_lengths(pieces: list[dict]) -> dict[int, int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    return sequence_lengths


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(fill_levels: list[int]) -> int:
        return sum(
            count**2 for level, count in Counter(fill_levels).items() if 0 < level < 30
        )

    sequence_lengths = defaultdict(int)
    for piece, sequence_id, offset in place(
        documents(random.Random(3).choices(range(1, 31), k=300)), 30, close_gaps=False
    ):
        fill_levels, size = [
            0,
            *(level for level in sequence_lengths.values() if level < 30),
        ], piece.doc_tokens
        candidates = [
            [*fill_levels[:i], level + size, *fill_levels[i + 1 :]]
            for i, level in enumerate(fill_levels)
        ]
        assert (offset, len(piece.ids)) == (sequence_lengths[sequence_id], size)
        sequence_lengths[sequence_id] += size
        assert sum_of_squares(list(sequence_lengths.values())) == min(
            sum_of_squares(candidate)
            for candidate in candidates
            if max(candidate) <= 30
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 32), st.booleans())
def test_every_token_is_placed_once(lengths, capacity, close_gaps):
    sequence_lengths = defaultdict(int)
    tokens_by_doc = defaultdict(list)
    for piece, sequence_id, offset in place(documents(lengths), capacity, close_gaps):
        assert offset == sequence_lengths[sequence_id] and piece.ids[0] == piece.start
        sequence_lengths[sequence_id] += len(piece.ids)
        tokens_by_doc[piece.doc_id] += piece.ids.tolist()
    assert tokens_by_doc == {
        doc_id: list(range(length)) for doc_id, length in enumerate(lengths)
    }
    assert max(sequence_lengths.values(), default=0) <= capacity
    assert not close_gaps or len(sequence_lengths) == -(-sum(lengths) // capacity)


def test_close_gaps_splits_few_documents():
    lengths = [
        min(int(random.Random(seed).lognormvariate(6.3, 0.9)) + 1, 2048)
        for seed in range(20_000)
    ]
    assert len(list(place(documents(lengths), 2048, close_gaps=True))) < 1.05 * len(
        lengths
    )


def test_assembles_edge_case_rows_into_padded_sequences(
    odd_docs, tokenizer, library_tokenizer
):
    packed_df = pack_documents(odd_docs, tokenizer, end_id=1, capacity=100)
    pieces = collect_rows(packed_df)
    expected_ids = [
        [*library_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        for row in make_edge_case_rows()
    ]
    actual_ids = np.frombuffer(b"".join(piece["ids"] for piece in pieces), "<u4")
    assert Counter(actual_ids.tolist()) == Counter(
        token for ids in expected_ids for token in ids
    )

    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(assemble_sequences(packed_df, 100, pad_id=200))
    }
    assert {
        sequence_id: row["n_tokens"] for sequence_id, row in sequences.items()
    } == get_sequence_lengths(pieces)
    assert all(
        sequences[piece["sequence_id"]]["ids"].startswith(
            piece["ids"], 4 * piece["offset"]
        )
        for piece in pieces
    )
    for row in sequences.values():
        padding = 0 if row["n_tokens"].bit_count() == 1 else 100 - row["n_tokens"]
        assert (
            np.frombuffer(row["ids"], "<u4")[row["n_tokens"] :].tolist()
            == [200] * padding
        )


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer):
    docs_df = create_docs_df(
        spark,
        make_doc_rows([generate_text(seed, seed) for seed in range(40)]),
        partitions=1,
    )
    ascending_df, descending_df = (
        pack_documents(
            docs_df.sort("text", ascending=ascending).limit(99), tokenizer, 1, 64
        )
        for ascending in (1, 0)
    )
    assert collect_rows(ascending_df) == collect_rows(descending_df)


def test_empty_input(no_docs, tokenizer):
    assert collect_rows(assemble_sequences(pack_documents(no_docs, tokenizer, 1))) == []


def test_packs_sample_data_losslessly_with_high_utilization(
    spark, sample_dir, sample, library_tokenizer
):
    pieces = collect_rows(queries.sequence_packing(spark, sample_dir))
    encodings = library_tokenizer.encode_batch(
        [row["text"] for row in sample.values()], add_special_tokens=False
    )
    tokens_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(sample, encodings)
    }
    packed_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_lengths[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]].tobytes()
        )
        packed_lengths[piece["doc_id"]] += piece["length"]
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    sequence_lengths = get_sequence_lengths(pieces).values()
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )
