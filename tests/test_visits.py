"""Test that sessionization counts distinct pages per visit and pre-aggregates pages before combining them with visits."""

from pagekeep.reports import history
from tests.support import to_multiset, create_df, get_shuffled_columns

CAPTURES_SCHEMA = "url_origin string, capture_time string, response string"


def test_sessionization_does_not_shuffle_page_column(spark):
    shuffled_columns = get_shuffled_columns(
        history.sessionize_crawl_visits(
            create_df(spark, CAPTURES_SCHEMA, [("h/a", "20010101000000", "200")])
        )
    )
    assert shuffled_columns and "page" not in shuffled_columns


def test_counts_distinct_pages_per_visit_ignoring_duplicate_and_invalid_rows(spark):
    valid_rows = [
        ("http://h/a", "20010101120000", "200"),
        ("http://www.H/a", " 20010101120000", None),
        ("http://h/b", "20010102120000", "404"),
        ("http://h/a", "20010103120000", "200"),
        ("http://h/a", "20010104120001", "200"),
        ("http://h:81/a", "19691231235959", "200"),
        ("http://h:81/a", "19700101000000", "200"),
    ]
    invalid_rows = [
        (None, "20010101120000", "200"),
        ("", "20010101120000", "200"),
        ("http://h/c", None, "200"),
    ]
    assert to_multiset(
        history.sessionize_crawl_visits(
            create_df(spark, CAPTURES_SCHEMA, valid_rows * 2 + invalid_rows)
        )
    ) == to_multiset(
        [
            ("h", "20010101120000", "20010103120000", 172_800, 4, 2),
            ("h", "20010104120001", "20010104120001", 0, 1, 1),
            ("h:81", "19691231235959", "19700101000000", 1, 2, 1),
        ]
    )
    assert not history.sessionize_crawl_visits(
        create_df(spark, CAPTURES_SCHEMA, invalid_rows)
    ).collect()
