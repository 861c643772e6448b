from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagekeep.learning import (
    host_kinds,
    logistic,
    page_change,
    site_category,
    soft_errors,
)
from pagekeep.queries import models
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.tables import load, load_tables
from tests import plain
from tests.support import to_multiset, collect_dicts, create_df


def roc_auc(rows: list[dict], label_col: str) -> float:
    pos_scores, neg_scores = (
        np.array(
            [r["score"] for r in rows if r["fold"] == "test" and r[label_col] is v]
        )
        for v in (True, False)
    )
    return (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2


def test_detects_soft_errors_in_held_out_files(spark, delivered):
    reviews_by_path = defaultdict(list)
    contents = delivered.contents()
    for row in delivered.rows("page_reviews"):
        reviews_by_path[row["file_path"]].append(row)
    expected = []
    for path, content in contents.items():
        votes = Counter(row["soft_error"] for row in reviews_by_path[path])
        if votes[True] != votes[False]:
            is_test = min(
                row["reviewed_at"] for row in reviews_by_path[path]
            ) >= datetime(2025, 5, 1, tzinfo=UTC)
            expected.append(
                (path, "test" if is_test else "train", votes[True] > votes[False])
            )
        elif content.startswith(b"<"):
            expected.append((path, "none", None))

    rows = collect_dicts(models.learn_soft_errors(spark, delivered.path))
    assert to_multiset(rows, "file_path", "fold", "label") == to_multiset(expected)
    assert all(0 <= row["score"] <= 1 for row in rows)
    scores = {(contents[row["file_path"]], row["score"]) for row in rows}
    assert len(scores) == len(dict(scores))
    assert roc_auc(rows, "label") >= 0.75


def test_held_out_labels_do_not_leak_into_saved_model(spark, odd, tmp_path):
    payloads, reviews = load_tables(spark, odd.path, "payloads", "page_reviews")
    labels = soft_errors.build_verdict_labels(reviews)
    output = VersionedOutput(spark, tmp_path)
    model = soft_errors.train(payloads, labels, output)
    soft_errors.train(
        payloads, labels.withColumn("label", F.expr("label != (fold = 'test')")), output
    )
    first, second = (
        soft_errors.score_pages(payloads, labels, m)
        for m in (model, logistic.load_model(output))
    )
    assert to_multiset(first) == to_multiset(second)


def test_roc_auc_counts_ties_as_half(spark):
    scored = create_df(
        spark, "label double, score double", [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)]
    )
    assert tuple(logistic.compute_roc_metrics(scored).first()) == (2, 2, 0.875)


def expected_change_labels(tables) -> list[tuple]:
    digests_by_page = defaultdict(dict)
    for row in plain.filter_valid_captures(tables.rows("captures"), "200"):
        if row["digest"] is not None:
            digests = digests_by_page[row["page"]]
            digests[row["capture_time"]] = min(
                row["digest"], digests.get(row["capture_time"], row["digest"])
            )
    return [
        (
            page,
            time,
            "train" if time < "2003" else "test",
            digests[time] != digests[prev_time],
        )
        for page, digests in digests_by_page.items()
        for prev_time, time in zip(sorted(digests), sorted(digests)[1:])
    ]


def test_predicts_page_changes_in_held_out_years(spark, delivered):
    rows = collect_dicts(models.learn_page_change(spark, delivered.path))
    assert to_multiset(rows, "page", "capture_time", "fold", "changed") == to_multiset(
        expected_change_labels(delivered)
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert roc_auc(rows, "changed") >= 0.7


def test_change_features_do_not_leak_current_or_future_digests(spark, odd):
    def collect_features(captures) -> dict:
        examples = (
            page_change.build_change_examples(captures)
            .filter(F.col("capture_time") <= cutoff)
            .collect()
        )
        return {(row.page, row.capture_time): list(row.features) for row in examples}

    captures = load(spark, odd.path, "captures")
    assert to_multiset(
        page_change.build_change_examples(captures).drop("features")
    ) == to_multiset(expected_change_labels(odd))
    cutoff = sorted(time for _, time, _, _ in expected_change_labels(odd))[
        len(expected_change_labels(odd)) // 2
    ]
    perturbed_df = captures.withColumn(
        "digest", F.expr(f"IF(trim(capture_time) >= '{cutoff}', md5(digest), digest)")
    )
    assert collect_features(perturbed_df) == collect_features(captures)


def test_trains_and_saves_site_category_model(spark, delivered, tmp_path):
    curated = delivered.rows("curated_urls")
    contents = delivered.contents()
    requests = plain.parse_requests(curated)
    votes = defaultdict(Counter)
    for row in curated:
        if row["archive_link"] in requests and plain.strip(row["category"]):
            votes[requests[row["archive_link"]][0].partition("/")[0]][
                plain.strip(row["category"]).lower()
            ] += 1
    expected = []
    for host in {
        r["host"]
        for r in plain.filter_valid_captures(delivered.rows("captures"), "200")
        if r["file_path"] in contents
    }:
        label = min(
            votes[host],
            key=lambda category: (-votes[host][category], category),
            default=None,
        )
        expected.append(
            (
                host,
                label
                and ("test" if plain.sha256_hex(host.encode()) < "4" else "train")
                or "none",
                label,
            )
        )

    output = VersionedOutput(spark, tmp_path)
    word_counts = site_category.count_host_words(
        *load_tables(spark, delivered.path, "captures", "payloads")
    )
    labels = site_category.build_host_labels(
        load(spark, delivered.path, "curated_urls"), link_prefix=plain.LINK_PREFIX
    )
    rows = collect_dicts(site_category.train_and_suggest(word_counts, labels, output))
    assert to_multiset(rows, "host", "fold", "label") == to_multiset(expected)
    assert {row["predicted"] for row in rows} <= {
        row["label"] for row in rows if row["fold"] == "train"
    }

    accuracy = np.mean(
        [row["predicted"] == row["label"] for row in rows if row["fold"] == "test"]
    )
    assert accuracy >= 0.4
    assert output.read("quality").first().accuracy == pytest.approx(accuracy)
    assert to_multiset(
        site_category.CategoryModel.load(output).predict(word_counts)
    ) == to_multiset(rows, "host", "predicted")


def test_count_host_words_handles_mixed_encodings_and_ignores_binary_content(spark):
    files = {
        "latin": b"Caf\xe9 au lait",
        "utf": "café".encode(),
        "image": b"GIF89a text",
        "zip": b"PK\0 x",
    }
    captures = create_df(
        spark,
        "captures",
        [(f"http://{name}/", "20010101000000", None, "200", name) for name in files],
    )
    word_counts = site_category.count_host_words(
        captures, create_df(spark, "payloads", files.items())
    )
    expected = [
        ("latin", "café"),
        ("latin", "au"),
        ("latin", "lait"),
        ("utf", "café"),
        ("image", None),
        ("zip", None),
    ]
    assert to_multiset(word_counts, "host", "word") == to_multiset(expected)


def within_cluster_sum_of_squares(points: np.ndarray, clusters: np.ndarray) -> float:
    return sum(
        ((points[clusters == n] - points[clusters == n].mean(axis=0)) ** 2).sum()
        for n in set(clusters)
    )


def test_host_clustering_is_near_optimal(spark, odd, tmp_path):
    media_types_by_host = defaultdict(list)
    for row in plain.filter_valid_captures(odd.rows("captures"), "200"):
        mime_type = (row["mimetype"] or "").lower()
        media_types_by_host[row["host"]].append(
            0
            if mime_type.startswith("text/html")
            else 1 if mime_type.startswith("image/") else 2
        )
    shares = [
        (host, *(type_ids.count(type_id) / len(type_ids) for type_id in range(3)))
        for host, type_ids in media_types_by_host.items()
    ]

    hosts = host_kinds.compute_media_shares(load(spark, odd.path, "captures"))
    output = VersionedOutput(spark, tmp_path)
    rows = collect_dicts(host_kinds.cluster(hosts, output, clusters=3))
    assert to_multiset(rows, "host", *host_kinds.SHARE_COLUMNS) == to_multiset(shares)
    assert to_multiset(
        host_kinds.assign_clusters(hosts, host_kinds.load_centroids(output))
    ) == to_multiset(rows)

    points = np.array(
        [[row[name] for name in host_kinds.SHARE_COLUMNS] for row in rows]
    )
    optimal_cost = min(
        within_cluster_sum_of_squares(points, np.array(clusters))
        for clusters in product(range(3), repeat=len(points))
    )
    assert (
        within_cluster_sum_of_squares(
            points, np.array([row["cluster_no"] for row in rows])
        )
        <= 1.3 * optimal_cost
    )


@pytest.mark.parametrize(
    "query",
    [
        models.learn_soft_errors,
        models.learn_site_category,
        models.learn_page_change,
        models.cluster_hosts,
    ],
)
def test_model_queries_return_no_rows_for_empty_input(spark, empty, query):
    assert query(spark, empty.path).count() == 0
