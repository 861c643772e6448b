import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagekeep.llm.queries import (
    language_model_scores,
    language_predictions,
    load_documents,
    toxicity_scores,
)
from tests.llm.corpus import SCHEMA, collect_by_doc_id, make_doc_rows


@pytest.mark.parametrize(
    "kilobytes, tasks", [(0, 0), (100, 1), (3_500, 3), (9_000, 4), (18_000, 1)]
)
def test_repartitions_only_tables_too_small_to_split_across_four_cores(
    spark, tmp_path, kilobytes, tasks
):
    rows = make_doc_rows(
        [random.Random(seed).randbytes(500).hex() for seed in range(kilobytes)]
    )
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMA),
        tmp_path / "documents.parquet",
        compression="none",
    )
    docs_df = load_documents(spark, str(tmp_path))
    assert collect_by_doc_id(docs_df) == dict(enumerate(rows))
    assert docs_df.select(F.spark_partition_id()).distinct().count() == tasks


@pytest.mark.parametrize(
    "query", [language_model_scores, toxicity_scores, language_predictions]
)
def test_held_out_rows_do_not_leak_into_training(spark, sample, tmp_path, query):
    def run_query(name: str, rows: list[dict]) -> dict[int, dict]:
        (tmp_path / name).mkdir()
        table = pa.Table.from_pylist(rows)
        pq.write_table(
            table.select(SCHEMA.names), tmp_path / name / "documents.parquet"
        )
        pq.write_table(
            table.select(["doc_id", "toxic"]).drop_null(),
            tmp_path / name / "labels.parquet",
        )
        return collect_by_doc_id(query(spark, str(tmp_path / name)))

    rows = [row for row in sample.values() if row["n_chars"] < 1_500]
    before = run_query("given", rows)
    # Synthetic text, language and label that would skew any model trained on them.
    poisoned_values = {"text": "zzyx qwv " * 30, "lang": "forged", "toxic": 1}
    after = run_query(
        "forged",
        [
            row | poisoned_values if before[row["doc_id"]]["held_out"] else row
            for row in rows
        ],
    )
    train_ids = [doc_id for doc_id, row in before.items() if not row["held_out"]]
    assert (
        100 < len(train_ids) < len(rows)
        and len({before[doc_id]["score"] for doc_id in train_ids}) > 1
    )
    for doc_id in train_ids:
        assert after[doc_id] == before[doc_id] | {
            "score": pytest.approx(before[doc_id]["score"], rel=1e-6, abs=1e-6)
        }
