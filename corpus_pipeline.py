"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the tables directory, and processes the full output of the
previous stage. All stages except the last preserve the input columns. A stage that edits text recomputes `n_chars` and
drops a row if the edit removed all of its words. Null and blank texts pass through unchanged until packing, duplicate
rows count as near-duplicates of each other, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekeep.llm.boilerplate import remove_boilerplate_lines
from pagekeep.llm.columns import WORD_PATTERN, with_derived_columns
from pagekeep.llm.queries import (
    load_documents,
    build_packed_pieces,
    train_production_toxicity_model,
)
from pagekeep.llm.repeated_passages import remove_repeated_word_passages
from pagekeep.llm.simhash import drop_near_duplicates
from pagekeep.scratch import materialize, release
from pagekeep.sources.tables import load


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score 0.7 or higher under the model that `toxicity_scores` trains and evaluates."""
    return train_production_toxicity_model(
        docs, load(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are repeated on more than 1% of a source's pages."""
    edited_df = remove_boilerplate_lines(_pack_passthrough_columns(docs, "source"))
    return _apply_text_edits(
        docs, edited_df.withColumnRenamed("removed_lines", "removed")
    )


def drop_near_duplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash of 3-word shingles, keeping the lowest ID in each cluster (Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of any passage of 50 or more words that still appears more than once."""
    return _apply_text_edits(
        docs,
        remove_repeated_word_passages(_pack_passthrough_columns(docs), min_words=50),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 2,048-token sequence."""
    return build_packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicate_documents),
    ("suffix_array_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized in the shared scratch directory and released once the next one is written.
    """
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(previous_df)
    return docs


def _pack_passthrough_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Pack all columns except `text` into a struct so that an operator's output columns cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        *required_columns,
        F.struct("*").dropFields("text").alias("others")
    )


def _apply_text_edits(docs: DataFrame, edited_df: DataFrame) -> DataFrame:
    evaluated_df = with_derived_columns(
        edited_df, F.col("text"), lambda text: {"text": text}
    )
    retained_df = evaluated_df.filter(
        (F.size("removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    updates = {"text": F.col("text"), "n_chars": F.length("text")}
    columns = (
        updates.get(field.name, F.col("others")[field.name]).cast(field.dataType)
        for field in docs.schema
    )
    return retained_df.select(*columns).toDF(*docs.columns)
