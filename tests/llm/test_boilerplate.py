import random
from collections import Counter

from pagekeep.llm import queries
from pagekeep.llm.boilerplate import remove_boilerplate_lines
from tests.llm.corpus import (
    collect_by_doc_id,
    collect_rows,
    create_docs_df,
    make_edge_case_rows,
    make_doc_rows,
)


def test_detects_boilerplate_by_page_ratio_per_host(spark):
    shop_pages = [
        "menu\nshoes\n\nhalf",
        " menu\t\r\nhats\n\nhalf\nmenu",
        "menu",
        "echo\necho\necho\n\nMenu",
    ]
    blog_pages = ["menu\nsoup", "menu\nstew", "bread", "", None]
    rows = (
        make_doc_rows(shop_pages, source="shop")
        + make_doc_rows(blog_pages, source="blog")
        + make_doc_rows(["only page"], source="tiny")
    )
    cleaned = collect_rows(
        remove_boilerplate_lines(
            create_docs_df(spark, rows), max_ratio=0.5, min_pages=2
        )
    )
    actual = {
        (row["source"], row["doc_id"]): (row["text"], row["removed_lines"])
        for row in cleaned
    }
    assert [actual["shop", doc_id] for doc_id in range(4)] == [
        ("shoes\n\nhalf", [0]),
        ("hats\n\nhalf", [0, 4]),
        ("", [0]),
        (shop_pages[3], []),
    ]
    assert [actual["blog", doc_id] for doc_id in range(5)] == [
        (text, []) for text in blog_pages
    ]
    assert actual["tiny", 0] == ("only page", [])


def test_removal_matches_brute_force_page_counts(spark):
    rng = random.Random(3)
    pages = [
        [
            rng.choice(["", " "]) + "x" * int(rng.expovariate(0.08))
            for _ in range(doc_id % 6)
        ]
        for doc_id in range(400)
    ]
    sources = rng.choices(["hot", "mid", "small", None], [60, 25, 3, 12], k=len(pages))
    page_counts = Counter(
        (source, line)
        for source, page in zip(sources, pages)
        for line in set(map(str.strip, page))
    )
    boilerplate_keys = {
        key
        for key, count in page_counts.items()
        if key[1] and count >= 3 and count / sources.count(key[0]) > 0.1
    }
    rows = [
        row | {"source": source}
        for row, source in zip(make_doc_rows(map("\n".join, pages)), sources)
    ]
    cleaned = collect_by_doc_id(
        remove_boilerplate_lines(
            create_docs_df(spark, rows), max_ratio=0.1, min_pages=3
        )
    )
    for doc_id, (source, page) in enumerate(zip(sources, pages)):
        assert cleaned[doc_id]["text"] == "\n".join(
            line for line in page if (source, line.strip()) not in boilerplate_keys
        )
    assert 10 < len(boilerplate_keys) < len(page_counts) / 2


def test_null_hosts_are_grouped_together(spark):
    docs_df = create_docs_df(
        spark, make_doc_rows([f"footer\n{i}" for i in range(5)], source=None)
    )
    assert sorted(
        row["text"] for row in collect_rows(remove_boilerplate_lines(docs_df))
    ) == list("01234")


def test_only_duplicated_edge_case_row_is_boilerplate(odd_docs, passed_through):
    cleaned = passed_through(remove_boilerplate_lines(odd_docs, min_pages=2))
    expected = [
        "" if make_edge_case_rows().count(row) > 1 else row["text"]
        for row in make_edge_case_rows()
    ]
    assert sorted(str(row["text"]) for row in cleaned) == sorted(map(str, expected))


def test_empty_input(no_docs):
    assert collect_rows(remove_boilerplate_lines(no_docs)) == []


def test_sample_data_matches_reference_sql(spark, sample_dir, matches_statement):
    cleaned = collect_by_doc_id(queries.boilerplate_removal(spark, sample_dir))
    matches_statement("texts_without_boilerplate", cleaned)
    assert any(row["n_removed"] for row in cleaned.values())
