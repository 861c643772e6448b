"""An inverted index of the downloaded pages for full-text word and phrase search.

It has two tables, both sharded by word hash and sorted by word, so a search reads only one shard for each word in the
query:

* `postings/`: the 1-based `positions` of each `word` in each copy that contains it
* `words/`: the document frequency (`word_copies`) of each `word`

Each file is tokenized once, however many copies share it. The postings of a common word are spread over many tasks.
"""

import json
import math
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.functions import html
from pagekeep.operators.balancing import Payloads, prefilter_payloads
from pagekeep.operators.captures import with_columns_evaluated_once
from pagekeep.operators.joins import skew_join
from pagekeep.operators.records import COPY_KEY, get_stored_copies
from pagekeep.scratch import materialize_with_metrics, scratch_scope
from pagekeep.sources.outputs import VersionedOutput
from pagekeep.sources.storage import SparkFolder
from pagekeep.sources.tables import create_empty_df

_SCHEMAS = {
    "postings": "word string, page string, capture_time string, positions array<int>",
    "words": "word string, word_copies bigint",
}
_LAYOUT_FILE = "layout.json"
_POSTINGS_PER_SHARD = 20_000_000
_MIN_SHARDS = 8
_WORDS_PER_TASK = 250_000


class TextIndex:
    """The full-text index currently published in `output`."""

    def __init__(self, output: VersionedOutput):
        if not output.parts():
            raise ValueError(f"no index has been written to {output.uri}")
        self._spark = output.spark
        self._part = SparkFolder(output.spark, output.parts()[-1])
        self._shards = json.loads(self._part.read_text(_LAYOUT_FILE))["shards"]

    @classmethod
    def build(
        cls, manifest: DataFrame, payloads: Payloads, output: VersionedOutput
    ) -> Self:
        """Index the text (`html.html_to_text`) of stored markup copies, without stemming or stop word removal."""
        with scratch_scope(), output.publish(replace=True) as part:
            copies, metrics = materialize_with_metrics(
                get_stored_copies(manifest, payloads), "copies", n=F.count("*")
            )
            words_by_file = _tokenize_files(
                prefilter_payloads(payloads, copies, metrics["n"])
            )
            words_by_copy, metrics = materialize_with_metrics(
                skew_join(copies, words_by_file, "file_path").select(
                    *COPY_KEY, "words"
                ),
                "copy-words",
                words=F.expr("coalesce(sum(size(words)), 0)"),
                postings=F.expr("coalesce(sum(size(array_distinct(words))), 0)"),
            )
            num_shards = max(
                math.ceil(metrics["postings"] / _POSTINGS_PER_SHARD), _MIN_SHARDS
            )

            _write_shards(
                _build_postings(words_by_copy, metrics["words"]),
                f"{part}/postings",
                num_shards,
            )
            postings = output.spark.read.schema(_SCHEMAS["postings"]).parquet(
                f"{part}/postings"
            )
            _write_shards(
                postings.groupBy("word").agg(F.count("*").alias("word_copies")),
                f"{part}/words",
                num_shards,
            )
            SparkFolder(output.spark, part).write_text(
                _LAYOUT_FILE, json.dumps({"shards": num_shards})
            )
        return cls(output)

    def entries(self) -> DataFrame:
        """Return all postings, each with its word's document frequency (`word_copies`)."""
        return skew_join(self._read("postings"), self._read("words"), "word")

    def search(self, phrase: str) -> DataFrame:
        """Return the copies that contain `phrase` (case-insensitive), with the start `positions` of the matches."""
        query_words = self._spark.range(1).select(
            F.explode(html.tokenize_for_search(F.lit(phrase))).alias("word")
        )
        words = query_words.select("word", _shard_id(self._shards)).collect()
        if not words:
            return create_empty_df(self._spark, _SCHEMAS["postings"]).drop("word")

        def get_candidate_starts(offset: int, word: str, shard: int) -> DataFrame:
            postings = self._read("postings", f"shard={shard}").filter(
                F.col("word") == word
            )
            return postings.select(
                *COPY_KEY,
                F.transform("positions", lambda pos: pos - offset).alias("positions"),
            )

        def intersect_positions(left: DataFrame, right: DataFrame) -> DataFrame:
            joined = left.join(right.withColumnRenamed("positions", "others"), COPY_KEY)
            return joined.selectExpr(
                *COPY_KEY, "array_intersect(positions, others) AS positions"
            )

        starts = (
            get_candidate_starts(offset, *word) for offset, word in enumerate(words)
        )
        return reduce(intersect_positions, starts).filter("size(positions) > 0")

    def _read(self, table: str, shard: str = "") -> DataFrame:
        if not self._part.has(f"{table}/{shard}"):
            return create_empty_df(self._spark, _SCHEMAS[table])
        return (
            self._spark.read.schema(_SCHEMAS[table])
            .parquet(f"{self._part.uri}/{table}/{shard}")
            .drop("shard")
        )


def _tokenize_files(files: DataFrame) -> DataFrame:
    pages = files.filter(html.is_markup(F.col("content")))
    words = html.tokenize_for_search(html.html_to_text(F.col("content")))
    return with_columns_evaluated_once(pages, words=words).select("file_path", "words")


def _build_postings(words_by_copy: DataFrame, total_words: int) -> DataFrame:
    """Return the `positions` of each word in each copy. `total_words` is the word count across all copies.

    Exploding to one row per word takes far more memory than the text, so partitions are sized by word count, not bytes.
    """
    return (
        words_by_copy.repartition(
            max(math.ceil(total_words / _WORDS_PER_TASK), 1), *COPY_KEY
        )
        .select(*COPY_KEY, F.posexplode("words").alias("earlier", "word"))
        .groupBy("word", *COPY_KEY)
        .agg(F.sort_array(F.collect_list(F.col("earlier") + 1)).alias("positions"))
    )


def _write_shards(df: DataFrame, path: str, num_shards: int) -> None:
    sharded = df.withColumn("shard", _shard_id(num_shards)).hint("rebalance", "shard")
    sharded.sortWithinPartitions("shard", "word").write.parquet(
        path, partitionBy="shard"
    )


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(num_shards))
