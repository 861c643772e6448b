"""Fingerprint texts as multisets of paragraphs, using only built-in DataFrame functions.

Each paragraph's SHA-512 digest is mapped to a 128-lane vector, and a fingerprint is the sum of these vectors modulo
2^32 (based on Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997). Fingerprints therefore depend
on paragraph multiplicity but not order, and a paragraph can be inserted or deleted without rehashing the rest.

Each lane uses four bits of the digest, centred on zero. Vectors of different paragraphs are thus nearly orthogonal, so
two fingerprints can also be used to estimate the fraction of paragraphs that their texts share.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.llm.columns import WORD_PATTERN, let

NUM_LANES = 128
_MODULUS = 1 << 32
_HEX_DIGITS_PER_WORD = 15


def fingerprint(text: Column, separator: str = "\n") -> Column:
    """Hash `text` to signed integer lanes, ignoring blank paragraphs. Null, empty or blank text gives all zeros."""

    def sum_digests(digests: Column) -> Column:
        def sum_lane(word_index: Column, shift: Column) -> Column:
            def add_digit(acc: Column, words: Column) -> Column:
                return acc + F.call_function(
                    "shiftright", F.get(words, word_index), shift
                ).bitwiseAND(15)

            # Map each hex digit d to the odd number 2d - 15 to centre it on zero.
            total = F.aggregate(digests, F.lit(0).cast("long"), add_digit)
            count = F.size(digests).cast("long")
            return _wrap_to_int32(2 * total - 15 * count)

        word_indices = _literal_array(
            lane // _HEX_DIGITS_PER_WORD for lane in range(NUM_LANES)
        )
        shifts = _literal_array(
            4 * (_HEX_DIGITS_PER_WORD - 1 - lane % _HEX_DIGITS_PER_WORD)
            for lane in range(NUM_LANES)
        )
        return F.zip_with(word_indices, shifts, sum_lane)

    paragraphs = F.filter(
        F.split(F.coalesce(text, F.lit("")), separator),
        lambda paragraph: paragraph.rlike(WORD_PATTERN),
    )
    return let(F.transform(paragraphs, _digest_words), sum_digests)


def with_fingerprints(docs: DataFrame, separator: str = "\n") -> DataFrame:
    """Add a `fingerprint` column, splitting each text into paragraphs on the regex `separator`."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), separator))


def compare_texts(
    docs: DataFrame, *other_cols: str, separator: str = "\n"
) -> DataFrame:
    """Compare `text` with each text column in `other_cols`, such as revisions of the same document.

    Adds `fingerprint`, plus `NAME_fingerprint` and `near_NAME` (from `estimate_similarity`) for each compared column.
    """
    other_fingerprints = {
        f"{name}_fingerprint": fingerprint(F.col(name), separator)
        for name in other_cols
    }
    similarities = {
        f"near_{name}": estimate_similarity(
            F.col("fingerprint"), F.col(f"{name}_fingerprint")
        )
        for name in other_cols
    }
    return (
        with_fingerprints(docs, separator)
        .withColumns(other_fingerprints)
        .withColumns(similarities)
    )


def insert(base: Column, delta: Column) -> Column:
    """Return the fingerprint `base` with the paragraphs of the fingerprint `delta` added."""
    return F.zip_with(base, delta, lambda x, y: _wrap_to_int32(x.cast("long") + y))


def delete(base: Column, delta: Column) -> Column:
    """Return the fingerprint `base` with the paragraphs of `delta` removed. They must all be present in `base`."""
    return F.zip_with(base, delta, lambda x, y: _wrap_to_int32(x.cast("long") - y))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of shared paragraphs (0 to 1, accurate to about 0.09). Equal fingerprints give 1."""

    def squared_norm(lanes: Column) -> Column:
        return F.aggregate(
            lanes, F.lit(0.0), lambda acc, lane: acc + lane.cast("double") * lane
        )

    squared_distance = squared_norm(
        F.zip_with(left, right, lambda x, y: x.cast("long") - y)
    )
    return F.greatest(
        1
        - squared_distance
        / F.greatest(squared_norm(left) + squared_norm(right), F.lit(1.0)),
        F.lit(0.0),
    )


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string with eight digits per lane."""
    digits = F.transform(
        lanes, lambda lane: F.lpad(F.hex(F.pmod(lane, F.lit(_MODULUS))), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _digest_words(paragraph: Column) -> Column:
    """Return the SHA-512 digest as longs of `_HEX_DIGITS_PER_WORD` hex digits, right-padding the last with zeros."""

    def parse(digest: Column) -> Column:
        chunks = (
            F.substring(digest, pos, _HEX_DIGITS_PER_WORD)
            for pos in range(1, NUM_LANES + 1, _HEX_DIGITS_PER_WORD)
        )
        return F.array(
            *(F.conv(chunk.cast("string"), 16, 10).cast("long") for chunk in chunks)
        )

    return let(
        F.concat(F.sha2(paragraph, 512), F.lit("0" * _HEX_DIGITS_PER_WORD)).cast(
            "binary"
        ),
        parse,
    )


def _literal_array(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")


def _wrap_to_int32(value: Column) -> Column:
    return (F.pmod(value + _MODULUS // 2, F.lit(_MODULUS)) - _MODULUS // 2).cast("int")
