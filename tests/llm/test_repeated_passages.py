import hashlib
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pagekeep.llm import queries
from pagekeep.llm.batches import lengths_to_offsets
from pagekeep.llm.repeated_passages import (
    remove_repeated_passages,
    remove_repeated_word_passages,
)
from pagekeep.llm.suffix_sort import find_anchor_runs, sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    collect_rows,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
    make_doc_rows,
)

TWO_LETTER_TEXT_STRATEGY = st.text("ab", max_size=120).map(str.encode)


def reference_removed_spans(texts: list[str | None], depth: int) -> list[list[dict]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + depth])
        for data in encoded
        for i in range(len(data) - depth + 1)
    )
    result = []
    for data in encoded:
        covered = bytearray(len(data))
        for i in range(len(data) - depth + 1):
            if window_counts[hash(data[i : i + depth])] > 1:
                covered[i : i + depth] = b"x" * depth
        result.append(
            [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"x+", covered)
            ]
        )
    return result


def get_retained_segments(text: str | None, removed_spans: list[dict]) -> list[bytes]:
    data = (text or "").encode()
    starts = [0, *(span["end"] for span in removed_spans)]
    ends = [*(span["start"] for span in removed_spans), len(data)]
    return [data[start:end] for start, end in zip(starts, ends)]


def expected_rows(rows: list[dict], depth: int) -> Counter:
    expected = Counter()
    for row, removed_spans in zip(
        rows, reference_removed_spans([row["text"] for row in rows], depth)
    ):
        segments = get_retained_segments(row["text"], removed_spans)
        text = row["text"] and "".join(
            segment.decode(errors="ignore") for segment in segments
        )
        expected[row["doc_id"], str(removed_spans), b"".join(segments), text] += 1
    return expected


def reference_word_dedup(rows: list[dict], depth: int) -> Counter:
    """Return a multiset of (doc_id, *remaining words) after removing repeated word n-grams by brute force."""
    tokenized_texts = [(row["text"] or "").encode().split() for row in rows]
    window_hashes = [
        [hash(tuple(words[i : i + depth])) for i in range(len(words) - depth + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    remaining = Counter()
    for row, words, doc_hashes in zip(rows, tokenized_texts, window_hashes):
        covered = {
            i + offset
            for i, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
            for offset in range(depth)
        }
        remaining[
            row["doc_id"], *(word for i, word in enumerate(words) if i not in covered)
        ] += 1
    return remaining


def get_remaining_words(rows: list[dict], column: str = "text") -> Counter:
    return Counter(
        (row["doc_id"], *(row[column] or "").encode().split()) for row in rows
    )


def actual_rows(rows: list[dict]) -> Counter:
    return Counter(
        (row["doc_id"], str(row["removed"]), row["kept_bytes"], row["text"])
        for row in rows
    )


@settings(deadline=None)
@given(TWO_LETTER_TEXT_STRATEGY | st.binary(max_size=60), st.integers(1, 20))
def test_sort_suffixes_orders_windows_and_groups_duplicates(data, depth):
    starts = range(len(data) - depth + 1)
    sorted_starts, is_group_start = sort_suffixes(
        np.frombuffer(data, np.uint8), np.array(starts, int), depth
    )
    assert sorted_starts.tolist() == sorted(starts, key=lambda i: data[i : i + depth])
    windows = [data[i : i + depth] for i in sorted_starts]
    assert is_group_start.tolist() == [
        window != previous for window, previous in zip(windows, [None, *windows])
    ]


@settings(deadline=None)
@given(
    st.lists(TWO_LETTER_TEXT_STRATEGY, max_size=5),
    st.integers(1, 8),
    st.integers(0, 12),
)
def test_anchor_runs_cover_each_window_once_and_bucket_duplicates_together(
    texts, anchor_bytes, extra_bytes
):
    depth = anchor_bytes + extra_bytes
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    runs = find_anchor_runs(
        np.frombuffer(b"".join(texts), np.uint8), offsets, depth, anchor_bytes, seed=0
    )
    seen = []
    buckets_by_window = {}
    anchor_counts = Counter()
    for text_idx, start, size, bucket, num_anchors in zip(*runs):
        anchor_counts[bucket] += num_anchors
        for i in range(start, start + size - depth + 1):
            seen.append((text_idx, i))
            buckets_by_window.setdefault(texts[text_idx][i : i + depth], []).append(
                bucket
            )
    assert seen == [
        (text_idx, i)
        for text_idx, text in enumerate(texts)
        for i in range(len(text) - depth + 1)
    ]
    assert all(
        len(set(buckets)) == 1 and anchor_counts[buckets[0]] >= len(buckets)
        for buckets in buckets_by_window.values()
    )


def test_repeat_must_reach_min_bytes_within_one_document(spark):
    texts = [
        "<0123456789>",
        "(0123456789)",
        "[abcdefghi]",
        "{abcdefghi}",
        "ABCDE",
        "FGHIJ",
        "ABCDEFGHIJ",
        "z" * 11,
    ]
    actual = collect_by_doc_id(
        remove_repeated_passages(
            create_docs_df(spark, make_doc_rows([*texts, "y" * 10])), min_bytes=10
        )
    )
    assert [actual[i]["text"] for i in range(9)] == [
        "<>",
        "()",
        *texts[2:7],
        "",
        "y" * 10,
    ]


def test_drops_partial_utf8_characters_at_span_boundaries(spark):
    actual = collect_by_doc_id(
        remove_repeated_passages(
            create_docs_df(spark, make_doc_rows(["1é-common-è2", "3ĩ-common-ê4"])),
            min_bytes=10,
        )
    )
    assert (actual[0]["kept_bytes"], actual[0]["text"], actual[1]["text"]) == (
        b"1\xc3\xa82",
        "12",
        "34",
    )


def test_word_dedup_ignores_whitespace_differences(spark):
    texts = [
        " x a b c d\ny",
        "a\nb  c\td",
        "z a b c",
        "p q r s | 1 p q r s",
        " lone words ",
        None,
    ]
    actual = collect_by_doc_id(
        remove_repeated_word_passages(
            create_docs_df(spark, make_doc_rows(texts)), min_words=4
        )
    )
    assert [actual[i]["text"] for i in range(6)] == [
        " x y",
        "",
        "z a b c",
        "| 1 ",
        " lone words ",
        None,
    ]
    assert actual[3]["removed"] == [{"start": 0, "end": 4}, {"start": 6, "end": 10}]


def test_splits_skewed_buckets_without_missing_repeats(spark):
    """Texts share one passage and have paired endings, which mostly fall into different splits of its buckets."""
    passage = generate_text(0, 12, "bb")
    texts = [
        f"{generate_text(100 + i, 9)} {passage} {generate_text(1000 + i // 2, 4)}{i}"
        for i in range(300)
    ]
    rows = make_doc_rows(
        texts
        + [generate_text(7, 30)] * 150
        + ["a" * length for length in (59, 70, 9000)]
    )
    result_df = remove_repeated_passages(
        create_docs_df(spark, rows), min_bytes=60, part_bytes=2000
    )
    assert actual_rows(collect_rows(result_df)) == expected_rows(rows, 60)


def test_word_dedup_handles_skewed_buckets_and_hash_collisions(spark):
    texts = [
        f"{generate_text(100 + i, 9)} {generate_text(0, 14, 'bb')} {generate_text(1000 + i // 2, 4)} {i}"
        for i in range(300)
    ]
    # These two words have the same XXH32 hash.
    texts += [
        f"{generate_text(5, 6)} {word} {generate_text(6, 5)}"
        for word in ("6ba0bf4c", "a767b139")
    ]
    rows = make_doc_rows(
        texts
        + [generate_text(7, 30)] * 150
        + ["a " * length for length in (11, 13, 9000)]
    )
    actual = collect_by_doc_id(
        remove_repeated_word_passages(
            create_docs_df(spark, rows), min_words=12, part_words=400
        )
    )
    assert get_remaining_words(actual.values()) == reference_word_dedup(rows, 12)
    assert [actual[i]["text"] for i in (300, 301)] == texts[300:]


def reference_token_dedup(texts: list[Sequence], depth: int) -> list[list]:
    """Return each text's remaining tokens after removing every occurrence of an n-gram except the first."""
    seen, remaining = set(), []
    for tokens in texts:
        covered = set()
        for i in range(len(tokens) - depth + 1):
            if (window := tuple(tokens[i : i + depth])) in seen:
                covered.update(range(i, i + depth))
            seen.add(window)
        remaining.append([token for i, token in enumerate(tokens) if i not in covered])
    return remaining


def test_keep_first_retains_first_occurrence_even_in_skewed_buckets(spark):
    texts = [
        f"{generate_text(100 + i, 9)} {generate_text(0, 14, 'bb')} {generate_text(1000 + i % 150, 4)} {i}"
        for i in range(300)
    ]
    texts += [generate_text(7, 30)] * 150 + [
        f"{generate_text(8, 20)} | {generate_text(8, 20)}",
        "a " * 9000,
        *EDGE_CASE_TEXTS,
    ]
    rows = make_doc_rows(texts)
    encoded = [(text or "").encode() for text in texts]
    docs_df = create_docs_df(spark, [*rows[::-1], rows[0]])

    actual = collect_by_doc_id(
        remove_repeated_passages(
            docs_df, min_bytes=60, part_bytes=2000, keep_first=True
        )
    )
    assert [
        list(actual[i]["kept_bytes"]) for i in range(len(rows))
    ] == reference_token_dedup(encoded, 60)

    actual = collect_by_doc_id(
        remove_repeated_word_passages(
            docs_df, min_words=12, part_words=400, keep_first=True
        )
    )
    remaining_words = [
        (actual[i]["text"] or "").encode().split() for i in range(len(rows))
    ]
    assert remaining_words == reference_token_dedup(
        [text.split() for text in encoded], 12
    )
    assert [actual[i]["text"] for i in (0, 300, 301)] == [texts[0], texts[300], ""]


def test_word_dedup_handles_edge_case_rows(odd_docs, passed_through):
    assert get_remaining_words(
        passed_through(remove_repeated_word_passages(odd_docs))
    ) == reference_word_dedup(make_edge_case_rows(), 50)


def test_byte_dedup_handles_edge_case_rows(odd_docs, passed_through):
    assert actual_rows(
        passed_through(remove_repeated_passages(odd_docs))
    ) == expected_rows(make_edge_case_rows(), 400)


def test_handles_empty_input(no_docs):
    assert collect_rows(remove_repeated_passages(no_docs)) == []


def test_sample_matches_brute_force_reference(spark, sample_dir, sample):
    actual = collect_by_doc_id(queries.repeated_passage_removal(spark, sample_dir))
    for row, removed_spans in zip(
        sample.values(),
        reference_removed_spans([row["text"] for row in sample.values()], 400),
    ):
        size = len(row["text"].encode())
        retained_bytes = b"".join(get_retained_segments(row["text"], removed_spans))
        expected = [
            row["doc_id"],
            size,
            size - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        ]
        assert list(actual[row["doc_id"]].values())[:5] == expected
        decoded_segments = (
            segment.decode(errors="ignore")
            for segment in get_retained_segments(row["text"], removed_spans)
        )
        assert actual[row["doc_id"]]["text"] == "".join(decoded_segments)
    expected_words = reference_word_dedup(list(sample.values()), 50)
    assert (
        get_remaining_words(actual.values(), "text_without_repeated_words")
        == expected_words
    )
    for doc_id, *words in expected_words:
        assert actual[doc_id]["n_repeated_words"] == len(
            sample[doc_id]["text"].encode().split()
        ) - len(words)
