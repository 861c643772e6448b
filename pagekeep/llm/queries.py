"""Queries that run each operator with its production settings on a directory of Parquet tables.

The input tables are `documents`, `labels` (document labels), `embeddings`, and `benchmark` (benchmark items).
Models are trained on a subset of the documents, and the rest are flagged as `held_out` for evaluation.
Token ids are reported as digests.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekeep.llm import bpe
from pagekeep.llm.boilerplate import remove_boilerplate_lines
from pagekeep.llm.host_quality import with_host_verdicts, with_quality_metrics
from pagekeep.llm.language_id import learn_language_profiles
from pagekeep.llm.language_model import train_language_model
from pagekeep.llm.lexical_search import index_documents
from pagekeep.llm.mixing import mix_sources, assign_cyclic_weights, with_word_counts
from pagekeep.llm.packing import pack_documents
from pagekeep.llm.repeated_passages import (
    remove_byte_spans,
    remove_word_spans,
    find_repeated_bytes,
    find_repeated_words,
)
from pagekeep.llm.simhash import find_near_duplicate_groups
from pagekeep.llm.toxicity import ToxicityModel, train_toxicity_model
from pagekeep.llm.whitening import fit_whitening, quantize
from pagekeep.sources.storage import SparkFolder
from pagekeep.sources.tables import load

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Spark's minimum file split size, and the minimum amount of text that justifies a separate task.
_LEAST_SPLIT_BYTES = 4 << 20
_LEAST_TASK_BYTES = 1 << 20


def load_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the `documents` table.

    Text processing is expensive, so a table too small to give every core a split may be repartitioned for parallelism.
    """
    docs = load(spark, tables_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = SparkFolder(spark, tables_dir).size_of("documents.parquet")
    if size_bytes >= n_cores * _LEAST_SPLIT_BYTES:
        return docs
    n_partitions = min(n_cores, size_bytes // _LEAST_TASK_BYTES)
    return (
        docs.repartition(n_partitions, "doc_id")
        if n_partitions > len(docs.inputFiles())
        else docs
    )


def load_sql(name: str) -> str:
    """Read a DuckDB reference query from `sql/NAME.sql`. It assumes unique ids and may omit some output columns."""
    return resources.files(__package__).joinpath(f"sql/{name}.sql").read_text()


def load_production_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the tokenizer from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return bpe.Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def train_production_toxicity_model(
    docs: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train the toxicity model, excluding the texts and labels of held-out documents."""
    return train_toxicity_model(docs.filter(~_is_toxicity_holdout()), labels)


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences and return each piece with its `ids` and their CRC32 checksum."""
    return pack_documents(
        docs, load_production_tokenizer(), END_OF_DOCUMENT_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model and a unigram model."""
    docs = _load_texts(spark, tables_dir).withColumn("held_out", _in_fold(2, of=7))
    return train_language_model(docs.filter("NOT held_out")).score(docs)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 400 bytes and return the cleaned `text` with removal statistics.

    Many repeated 50-word passages are shorter than 400 bytes. The last two columns give the number of words removed
    and the remaining text when word-level deduplication is applied to the same input instead.
    """
    docs = _load_texts(spark, tables_dir)
    n_removed_sql = (
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    byte_deduped = remove_byte_spans(
        docs.withColumn("given", F.col("text")),
        find_repeated_bytes(docs, min_bytes=400),
    ).selectExpr(
        "doc_id",
        "given AS text",
        f"""struct(n_bytes, {n_removed_sql} AS n_removed, bigint(size(removed)) AS n_spans,
                   sha2(kept_bytes, 256) AS kept_sha256, text) AS by_bytes""",
    )
    return remove_word_spans(
        byte_deduped, find_repeated_words(docs, min_words=50)
    ).selectExpr(
        "doc_id",
        "by_bytes.*",
        f"{n_removed_sql} AS n_repeated_words",
        "text AS text_without_repeated_words",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document for toxicity."""
    docs = _load_texts(spark, tables_dir)
    scored = train_production_toxicity_model(
        docs, load(spark, tables_dir, "labels")
    ).score(docs)
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = load_documents(spark, tables_dir).withColumn("held_out", _in_fold(2, of=4))
    predictions = learn_language_profiles(docs.filter("NOT held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode(
        _load_texts(spark, tables_dir), load_production_tokenizer(), also_decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def boilerplate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that repeat on more than 1% of a source's pages."""
    cleaned = remove_boilerplate_lines(load_documents(spark, tables_dir))
    return cleaned.selectExpr(
        "doc_id",
        "source",
        "text",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality metrics, its source's failure rate, and whether it passes the filter."""
    docs = load_documents(spark, tables_dir).select("doc_id", "source", "text")
    evaluated = with_host_verdicts(with_quality_metrics(docs).drop("text"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reason_cols = [
        "host_failure_rate",
        "host_rejected",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    ]
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", *reason_cols)


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences. Packing depends on the table's input splits."""
    pieces = build_packed_pieces(
        load(spark, tables_dir, "documents").select("doc_id", "text")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_load_texts(spark, tables_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each embedding's whitened values on the first 16 principal components, with fit statistics."""
    vectors = quantize(
        load(spark, tables_dir, "embeddings").select("vec_id", "embedding"),
        scale=64,
        offset=1_000_000,
    )
    model = fit_whitening(vectors, components=16)
    exploded = model.apply(vectors).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    )
    return exploded.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(model.identity_error).alias("identity_error"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of sources.

    Source weights cycle through 3, 1, 2. The budget is 150% of the corpus, and each document is sampled at most twice.
    """
    docs = load_documents(spark, tables_dir).select("doc_id", "source", "text")
    mixed = mix_sources(
        with_word_counts(docs).drop("text"),
        assign_cyclic_weights(docs, (3, 1, 2)),
        budget=1.5,
        max_repeats=2,
    )
    output_cols = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
        "inclusion",
    )
    return mixed.selectExpr(*output_cols)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item."""
    return index_documents(_load_texts(spark, tables_dir)).search(
        load(spark, tables_dir, "benchmark"), k=10
    )


def _load_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_documents(spark, tables_dir).select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, where `of` is the number of folds. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, of=3)
