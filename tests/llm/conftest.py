import os

import duckdb
import pytest
import tokenizers
from pyspark.sql import functions as F

from pagekeep.llm import queries
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents with extra columns that collide with internal column names and must be preserved."""
    return corpus.create_docs_df(spark, corpus.make_edge_case_rows()).withColumns(
        dict.fromkeys(corpus.CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )


@pytest.fixture(scope="session")
def passed_through():
    """Return a helper that collects a DataFrame derived from `odd_docs` and asserts its rows and extra columns are preserved."""

    def collect_and_validate(result_df) -> list[dict]:
        rows = corpus.collect_rows(result_df)
        assert sorted(str(row["doc_id"]) for row in rows) == sorted(
            str(row["doc_id"]) for row in corpus.make_edge_case_rows()
        )
        assert {
            row[name] for row in rows for name in corpus.CONFLICTING_COLUMN_NAMES
        } == {"mine"}
        return rows

    return collect_and_validate


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.create_docs_df(spark, [])


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> dict[int, dict]:
    """Sample documents joined with their labels, keyed by `doc_id`."""
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return corpus.collect_by_doc_id(docs_df.join(labels_df, "doc_id", "left"))


@pytest.fixture(scope="session")
def matches_statement(sample_dir):
    """Return a helper that compares rows keyed by `doc_id` with the output of a packaged SQL query on the sample data."""
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")

    def assert_matches_sql(query_name: str, rows_by_id: dict[int, dict]) -> None:
        expected = (
            connection.sql(queries.load_sql(query_name)).to_arrow_table().to_pylist()
        )
        assert len(expected) == len(rows_by_id)
        for row in expected:
            approx_floats = {
                column: pytest.approx(value, 1e-9)
                for column, value in row.items()
                if isinstance(value, float)
            }
            assert {
                column: rows_by_id[row["doc_id"]][column] for column in row
            } == row | approx_floats

    return assert_matches_sql


@pytest.fixture(scope="session")
def tokenizer():
    return queries.load_production_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
