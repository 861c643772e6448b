"""Exact BM25 top-k search that uses sketch upper bounds to prune documents before scoring.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. Scores are integers,
so they don't depend on summation order. Given N documents with at least one term and L terms in total, a term with
document frequency df that occurs tf times in a document of n terms has

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    impact = 10^9 * tf div (1000 * tf + k1_tenths * (100 - b_percent + b_percent * n * N div L))

and a score is the sum of weight * impact over the query's terms, including repeated terms.

This is a forward index (one row per document) rather than an inverted index, so frequent terms don't become hot keys
and documents are never shuffled. Queries are broadcast in blocks of bounded size, and each task emits only its top
matches.

An index with many files is searched in *waves*: successive passes over geometrically growing subsets of the files.
Each wave uses the k-th best scores from earlier waves as thresholds, since no final match can score lower. Its tasks
therefore rescore and emit few documents overall, instead of each producing its own top k for every query.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagekeep.llm import batches, max_sketch
from pagekeep.llm.columns import valid_utf8_text
from pagekeep.operators.joins import skew_join
from pagekeep.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    temporary_table,
)
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.tables import create_empty_df

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_INDEX_SCHEMA = "doc_id long, terms string, impacts binary, sketch binary"
_MATCH_SCHEMA = "query long, doc_id long, score long"

# Approximate number of (query term, document) pairs that a task looks up at a time.
_LOOKUPS_PER_BATCH = 1 << 23

# Overhead per query term in a block, excluding the term's text.
_TERM_BYTES = 24
_BLOCKS_PER_GROUP = 64
_MERGE_LANES = 256
_WAVE_GROWTH = 16


@dataclass(frozen=True)
class SearchIndex:
    documents: DataFrame  # one row per document with terms: `doc_id`, distinct `terms`, their `impacts` and `sketch`
    frequencies: DataFrame  # document frequency (`documents`) of each `term`
    size: int

    def save(self, path: str) -> None:
        """Atomically publish the index to the directory `path`, replacing any previous version."""
        with VersionedOutput(self.documents.sparkSession, path).publish(
            "index", replace=True
        ) as part_path:
            self.documents.write.parquet(f"{part_path}/documents")
            self.frequencies.write.parquet(f"{part_path}/frequencies")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest index saved at `path`. It remains usable after a newer version is saved."""
        output = VersionedOutput(spark, path)
        parts = output.parts()
        documents, frequencies = (
            output.read(table, parts=parts) for table in ("documents", "frequencies")
        )
        return cls(documents, frequencies, documents.count())

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        key: str = "item_id",
        block_bytes: int = 2 << 20,
        wave_files: int = 128,
    ) -> DataFrame:
        """Return the top `k` documents scoring above 0 for each query `text`, as `key`, `rank`, `doc_id`, `score`.

        Ties are broken by ascending `doc_id`, nulls last. Duplicate queries are removed, while different texts that
        share a key (which may be null) are searched separately. A query with no indexed terms returns no rows. The
        index is scanned once per query block, and a block exceeds `block_bytes` by less than one query. The first wave
        reads up to about `wave_files` index files. Neither setting affects the results.
        """
        if min(k, block_bytes, wave_files) < 1:
            raise ValueError("k, block_bytes and wave_files must be positive")
        query_df = queries.select(
            F.col(key).alias("key"), valid_utf8_text().alias("text")
        ).distinct()
        query_df = materialize(
            query_df.withColumn("query", F.monotonically_increasing_id()), "queries"
        )
        match_dfs = [create_empty_df(queries.sparkSession, _MATCH_SCHEMA)]
        waves = self.waves(wave_files)
        for block in _iter_query_blocks(self._weighted_terms(query_df), block_bytes):
            matches = _search_wave(waves[0], block, k)
            for wave in waves[1:]:
                kth_scores = (
                    _top_k(matches, k, "query")
                    .filter(F.col("rank") == k)
                    .select("query", "score")
                )
                matches = matches.union(
                    _search_wave(wave, block.reaching(kth_scores.toArrow()), k)
                )
            match_dfs.append(matches)
        ranked = _top_k(reduce(DataFrame.union, match_dfs), k, "query").join(
            query_df.drop("text"), "query"
        )
        return ranked.select(F.col("key").alias(key), "rank", "doc_id", "score")

    def waves(self, first_wave_files: int) -> list[DataFrame]:
        """Split the documents by file into disjoint subsets of increasing size. Each reads only its own files."""
        ends = [len(self.documents.inputFiles())]
        while ends[0] > first_wave_files:
            ends.insert(0, math.ceil(ends[0] / _WAVE_GROWTH))
        if len(ends) == 1:
            return [self.documents]
        file_bucket = F.pmod(F.xxhash64("_metadata.file_name"), F.lit(ends[-1]))
        return [
            self.documents.filter(file_bucket.between(start, end - 1))
            for start, end in pairwise([0, *ends])
        ]

    def _weighted_terms(self, queries: DataFrame) -> DataFrame:
        """Return the query terms that can contribute to a score, with `weight` = IDF weight * count in the query."""
        lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
        terms = queries.select(
            "query",
            F.explode(F.regexp_extract_all(lowered, F.lit(_TERM_PATTERN), 0)).alias(
                "term"
            ),
        )
        indexed_terms = skew_join(
            terms.groupBy("query", "term").count(), self.frequencies, "term"
        )
        idf = F.floor(
            1000 * F.log((2.0 * self.size + 2) / (2 * F.col("documents") + 1))
        )
        return indexed_terms.select(
            "query", "term", (idf * F.col("count")).alias("weight")
        ).filter("weight > 0")


def index_documents(
    docs: DataFrame, k1_tenths: int = 8, b_percent: int = 75, cells_per_term: float = 4
) -> SearchIndex:
    """Build a full-text index. Duplicate rows are separate documents; documents with no terms are excluded entirely.

    Increasing `cells_per_term` gives larger sketches and tighter bounds without affecting search results.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100 or cells_per_term <= 0:
        raise ValueError(
            "k1_tenths can't be negative, b_percent must be from 0 to 100, and cells_per_term positive"
        )
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    partial_stats = batches.map_batches(
        texts.select("text"), _compute_corpus_stats, "documents long, terms long"
    )
    num_docs, total_terms = (
        total or 0
        for total in partial_stats.agg(F.sum("documents"), F.sum("terms")).first()
    )
    scoring = _BM25Scorer(num_docs, total_terms, k1_tenths, b_percent)
    documents = materialize(
        batches.map_batches(
            texts, partial(_index_partition, scoring, cells_per_term), _INDEX_SCHEMA
        ),
        "sketches",
    )
    partial_counts = batches.map_batches(
        documents.select("terms"), _count_terms, "term string, documents long"
    )
    frequencies = materialize(
        partial_counts.groupBy("term").agg(F.sum("documents").alias("documents")),
        "terms",
    )
    return SearchIndex(documents, frequencies, num_docs)


@dataclass(frozen=True)
class _BM25Scorer:
    documents: int
    terms: int
    k1_tenths: int
    b_percent: int

    def impacts(
        self, term_freqs: np.ndarray, doc_indices: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        scaled_lengths = (
            doc_lengths.astype(object) * (self.b_percent * self.documents) // self.terms
        ).astype(np.int64)
        length_norms = self.k1_tenths * (100 - self.b_percent + scaled_lengths)
        return 10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries as a CSR matrix: `offsets` delimit each query's `terms` (vocabulary indices) and `weights`."""

    queries: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    vocabulary: pa.Array
    hashes: np.ndarray
    least_scores: np.ndarray  # minimum score per query

    @classmethod
    def of(cls, query_terms: pa.Table) -> Self:
        queries, terms, weights = (
            column.combine_chunks() for column in query_terms.sort_by("query").columns
        )
        queries, counts = np.unique(queries.to_numpy(), return_counts=True)
        terms = terms.dictionary_encode()
        offsets = batches.lengths_to_offsets(counts)
        hashes = batches.hash_words(terms.dictionary)
        min_scores = np.ones(len(queries), np.int64)
        return cls(
            queries,
            offsets,
            terms.indices.to_numpy(),
            weights.to_numpy(),
            terms.dictionary,
            hashes,
            min_scores,
        )

    def reaching(self, scores: pa.Table) -> Self:
        """Return a copy of the block with the minimum score of each `query` in `scores` set to its `score`."""
        min_scores = self.least_scores.copy()
        min_scores[np.searchsorted(self.queries, scores["query"].to_numpy())] = scores[
            "score"
        ].to_numpy()
        return replace(self, least_scores=min_scores)

    def upper_bounds(self, sketches: pa.Array) -> np.ndarray:
        """Return score upper bounds per (query, document). Sums are integers far below 2^53, so floats are exact."""
        levels = max_sketch.lookup_upper_bounds(
            *batches.get_byte_buffers(sketches), self.hashes
        )
        weights = self.weights.astype(float)
        sums = [
            weights[start:end] @ levels[self.terms[start:end]]
            for start, end in pairwise(self.offsets)
        ]
        return np.array(sums, np.int64) * max_sketch.QUANTIZATION_STEP


class _ExactScorer:
    """Computes exact scores for (query, document) pairs, lazily decoding each document's terms on first use."""

    def __init__(self, block: _QueryBlock, documents: pa.RecordBatch):
        self._block, self._documents = block, documents
        self._impacts = np.zeros((len(documents), len(block.vocabulary)), np.int32)
        self._is_read = np.zeros(len(documents), bool)

    def __call__(self, queries: np.ndarray, documents: np.ndarray) -> np.ndarray:
        self._read(np.unique(documents[~self._is_read[documents]]))
        block = self._block
        lengths = np.diff(self._block.offsets)[queries]
        entries = batches.concat_ranges(block.offsets[queries], lengths)
        term_scores = (
            block.weights[entries]
            * self._impacts[np.repeat(documents, lengths), block.terms[entries]]
        )
        return np.add.reduceat(term_scores, batches.lengths_to_offsets(lengths)[:-1])

    def _read(self, documents: np.ndarray) -> None:
        terms, offsets = batches.split_words(self._documents["terms"].take(documents))
        impacts = batches.get_byte_buffers(self._documents["impacts"].take(documents))[
            0
        ].view(np.int32)
        term_ids = (
            pc.index_in(terms, value_set=self._block.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = term_ids >= 0
        self._impacts[
            np.repeat(documents, np.diff(offsets))[in_vocab], term_ids[in_vocab]
        ] = impacts[in_vocab]
        self._is_read[documents] = True


def _iter_query_blocks(
    query_terms: DataFrame, block_bytes: int
) -> Iterator[_QueryBlock]:
    """Collect queries one block at a time. Blocks are assigned by cumulative bytes within groups of bounded size."""
    term_bytes = F.octet_length("term") + _TERM_BYTES
    query_terms, metrics = materialize_with_metrics(
        query_terms, "query-terms", size=F.coalesce(F.sum(term_bytes), F.lit(1))
    )
    group = F.pmod(
        F.xxhash64("query"),
        F.lit(math.ceil(metrics["size"] / block_bytes / _BLOCKS_PER_GROUP)),
    )
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("query")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    block_index = F.floor(
        F.coalesce(F.sum(term_bytes).over(preceding_window), F.lit(0)) / block_bytes
    )
    with_block_ids = query_terms.withColumn("group", group).withColumn(
        "block", F.shiftleft("group", 32) + block_index
    )
    with temporary_table(
        with_block_ids, "query-blocks", partition_by=["block"]
    ) as blocks:
        release(query_terms)
        for (block_id,) in blocks.select("block").distinct().collect():
            yield _QueryBlock.of(
                blocks.filter(F.col("block") == block_id)
                .select("query", "term", "weight")
                .toArrow()
            )


def _search_wave(documents: DataFrame, block: _QueryBlock, k: int) -> DataFrame:
    """Materialize a superset of each query's top `k` matches that meet its minimum score."""
    broadcast_block = batches.share(documents.sparkSession, block)
    matches = batches.map_batches(
        documents, partial(_search_partition, broadcast_block, k), _MATCH_SCHEMA
    )
    # Duplicate documents tie, so every task can emit k matches per query. Reduce them first with a salted top-k.
    salted = matches.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id"), F.lit(_MERGE_LANES))
    )
    candidates = materialize(
        _top_k(salted, k, "query", "lane").select(matches.columns), "matches"
    )
    broadcast_block.destroy()
    return candidates


def _top_k(matches: DataFrame, k: int, *keys: str) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _normalize_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A to Z and replace term delimiters with spaces, returning the bytes and per-text offsets."""
    table = bytes(
        byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
    ).lower()
    data, offsets = batches.get_byte_buffers(texts)
    return np.frombuffer(data.tobytes().translate(table), np.uint8), offsets


def _compute_corpus_stats(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms and documents with terms by detecting term starts, without extracting the terms."""
    for batch in rows:
        for chunk in batches.slice_texts(batch["text"]):
            data, offsets = _normalize_text_bytes(batch["text"][chunk])
            in_term = data != ord(" ")
            doc_starts = offsets[:-1][np.diff(offsets) > 0]
            is_term_start = in_term & ~np.roll(in_term, 1)
            is_term_start[doc_starts] = in_term[doc_starts]
            num_docs = np.count_nonzero(
                np.logical_or.reduceat(is_term_start, doc_starts)
            )
            yield pa.record_batch(
                {"documents": [num_docs], "terms": [np.count_nonzero(is_term_start)]}
            )


def _index_partition(
    scoring: _BM25Scorer, cells_per_term: float, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for chunk in batches.slice_texts(batch["text"]):
            words, word_offsets = batches.split_words(
                batches.to_binary_array(
                    *_normalize_text_bytes(batch["text"][chunk])
                ).view(pa.string())
            )
            if not len(words):
                continue
            words = words.dictionary_encode()
            doc_term_keys = np.sort(
                batches.offsets_to_segment_ids(word_offsets) << 32
                | words.indices.to_numpy()
            )
            run_starts = batches.find_run_starts(doc_term_keys)
            doc_indices = doc_term_keys[run_starts] >> 32
            term_ids = doc_term_keys[run_starts] & 0xFFFFFFFF
            impacts = scoring.impacts(
                np.diff(run_starts, append=len(doc_term_keys)),
                doc_indices,
                np.diff(word_offsets),
            )
            offsets = np.append(batches.find_run_starts(doc_indices), len(doc_indices))
            sketches = max_sketch.build_sketches(
                batches.hash_words(words.dictionary)[term_ids],
                impacts,
                offsets,
                cells_per_term,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices[offsets[:-1]]),
                    "terms": pc.binary_join(
                        batches.lists(words.dictionary.take(term_ids), offsets), " "
                    ),
                    "impacts": batches.to_binary_array(
                        impacts.astype(np.int32), offsets
                    ),
                    "sketch": batches.to_binary_array(*sketches),
                }
            )


def _count_terms(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for chunk in batches.slice_texts(batch["terms"], 3 * batches.SLICE_BYTES):
            counts = pc.value_counts(batches.split_words(batch["terms"][chunk])[0])
            yield pa.record_batch(counts.flatten(), ["term", "documents"])


def _search_partition(
    shared: Broadcast, k: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top `k` matches per query. Thresholds rise across batches, pruning more documents."""
    block = shared.value
    top_k = max_sketch.TopKMatches(block.least_scores, k)
    # In addition to the term lookups, each document needs several 8-byte values per query.
    cost_per_doc = len(block.terms) + 16 * len(block.queries)
    for batch in rows:
        sizes = (
            pc.binary_length(batch["sketch"]).to_numpy().astype(np.int64) + cost_per_doc
        )
        for chunk in batches.slice_by_size(sizes, _LOOKUPS_PER_BATCH):
            documents = batch[chunk]
            doc_ids = batch["doc_id"][chunk]
            doc_ids = np.ma.array(
                doc_ids.fill_null(0).to_numpy(),
                mask=doc_ids.is_null().to_numpy(zero_copy_only=False),
            )
            top_k.search(
                block.upper_bounds(documents["sketch"]),
                doc_ids,
                _ExactScorer(block, documents),
            )
    query, score, is_null_id, doc_id = (
        top_k.matches[name].copy() for name in ("query", "score", "no_id", "doc_id")
    )
    yield pa.record_batch(
        {
            "query": block.queries[query],
            "doc_id": pa.array(doc_id, mask=is_null_id),
            "score": score,
        }
    )
