"""Archive size estimates computed in a single pass over the index using fixed-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagekeep.functions.media import media_type
from pagekeep.functions.times import extract_year
from pagekeep.operators.captures import filter_valid_captures

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14
_SKETCH_COLUMNS = {"pages": "page", "digests": "digest"}


def build_yearly_sketches(captures: DataFrame) -> DataFrame:
    """Compute each year's row count and mergeable HyperLogLog sketches of its distinct `pages` and `digests`."""
    sketch_aggregates = (
        F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    )
    captures_by_year = filter_valid_captures(captures).groupBy(
        extract_year("capture_time").alias("capture_year")
    )
    return captures_by_year.agg(F.count("*").alias("index_rows"), *sketch_aggregates)


def estimate_growth(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct page and digest counts from the output of `build_yearly_sketches`."""
    # There is only one row per year, so this unpartitioned window is small.
    cumulative_window = Window.orderBy("capture_year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "capture_year",
        "index_rows",
        *(F.hll_sketch_estimate(name).alias(name) for name in _SKETCH_COLUMNS),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_so_far"
            )
            for name in _SKETCH_COLUMNS
        ),
    )


def estimate_year_range(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return one row with the estimated distinct page and digest counts for an inclusive range of years."""
    return sketches.filter(F.col("capture_year").between(first_year, last_year)).agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _SKETCH_COLUMNS
        )
    )


def estimate_size_quantiles(
    captures: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum body size per media type."""
    return (
        captures.filter("byte_count >= 0")
        .groupBy(media_type("mimetype").alias("media_type"))
        .agg(
            F.count("*").alias("row_count"),
            F.max("byte_count").alias("max_bytes"),
            F.percentile_approx(
                "byte_count", [0.5, 0.9, 0.99], int(1 / relative_error)
            ).alias("sizes"),
        )
        .selectExpr(
            "* EXCEPT (sizes)", "sizes[0] AS p50", "sizes[1] AS p90", "sizes[2] AS p99"
        )
    )


def find_dominant_hosts(captures: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the hosts that account for at least `min_share` of the valid rows.

    Partial aggregation emits one row per host in each task, so exact counts cost no more than a sketch would.
    """
    counts = (
        filter_valid_captures(captures)
        .groupBy("host")
        .agg(F.count("*").alias("est_rows"))
    )
    return counts.withColumn(
        "total_rows", counts.agg(F.sum("est_rows")).scalar()
    ).filter(F.col("est_rows") / F.col("total_rows") >= min_share)
