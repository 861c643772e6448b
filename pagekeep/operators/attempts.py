"""Derive each address's retry history from a table of failed archive requests.

Attempts start at 1 and continue until one succeeds, so an address's failed attempts are those before the first gap in
its `try_no` values. This takes one aggregation of the faults and one join, regardless of the retry limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.operators.joins import skew_join
from pagekeep.sources.tables import require_columns


def collect_failures_by_address(faults: DataFrame, max_attempts: int) -> DataFrame:
    """Collect the consecutive failures of each `address`, from attempt 1 up to `max_attempts`, into `refusals`.

    Each element is the highest `http_status` for that attempt, or null for a connection error.
    """
    require_columns(faults, "the fault table", "address", "try_no", "http_status")
    if max_attempts < 1:
        raise ValueError("an address must be tried at least once")
    return (
        faults.filter(F.col("try_no").between(1, max_attempts))
        .groupBy("address", "try_no")
        .agg(F.max("http_status").cast("bigint").alias("refusal"))
        .groupBy("address")
        .agg(
            F.sort_array(F.collect_list(F.struct("try_no", "refusal"))).alias("faults")
        )
        .selectExpr(
            "address",
            "filter(faults, (fault, earlier) -> fault.try_no = earlier + 1).refusal AS refusals",
        )
    )


def with_retry_outcome(
    requests: DataFrame, failures: DataFrame, max_attempts: int
) -> DataFrame:
    """Add `refusals`, `last_refusal`, `tries` (the attempt count) and `outcome` for each `address`.

    The outcome is `answered`, or `given_up` if all attempts fail. `failures` comes from `collect_failures_by_address`.
    """
    num_failures = F.size("refusals")
    return (
        skew_join(requests, failures, "address", "left")
        .withColumn("refusals", F.coalesce("refusals", F.array()))
        .withColumns(
            {
                "tries": F.least(num_failures + 1, F.lit(max_attempts)).cast("bigint"),
                "outcome": F.when(num_failures < max_attempts, "answered").otherwise(
                    "given_up"
                ),
                "last_refusal": F.get("refusals", num_failures - 1),
            }
        )
    )


def build_attempt_log(attempts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per attempt, with `extra_cols`, `address`, `try_no`, `answered` and `refusal`."""
    exploded = attempts.select(
        *extra_cols,
        "address",
        "refusals",
        F.explode(F.sequence(F.lit(1), "tries")).alias("try_no")
    )
    result_exprs = (
        "try_no > size(refusals) AS answered",
        "get(refusals, int(try_no) - 1) AS refusal",
    )
    return exploded.selectExpr(*extra_cols, "address", "try_no", *result_exprs)
