"""Time-ordered operations per key that avoid processing a key's entire history in a single task.

A window over all captures of a popular page would run in one task. These operators first reduce the rows to at most
one per key and second and divide time into *slices*. Each window partition then holds either one row per second of a
slice or one summary row per slice, so its size is bounded by the time range rather than the data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagekeep.operators.joins import skew_join

# A slice spans about 48 days, which limits a window partition to 4.2 million rows.
_SLICE_BITS = 22
SLICE_SECONDS = 1 << _SLICE_BITS

_FRAME_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)


def _with_time_slice(df: DataFrame) -> DataFrame:
    return df.withColumn("time_slice", F.expr(f"shiftright(epoch, {_SLICE_BITS})"))


def with_lag_and_running_sums(
    df: DataFrame,
    key: str,
    *,
    latest: dict[str, Column] | None = None,
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Add lagged values and running sums per `key`. `df` must have one row per key and `epoch`.

    Each column in `latest` gets its value from the previous row, and each column in `sums` gets the total over all
    preceding rows, excluding the current one. The values of `latest` must not be null.
    """
    latest, sums = latest or {}, sums or {}
    df = _with_time_slice(df)
    slice_window = Window.partitionBy(key, "time_slice").orderBy("epoch")
    cross_slice_window = Window.partitionBy(key).orderBy("time_slice")

    def build_window_columns(
        values: dict[str, Column | str], window: Window
    ) -> dict[str, Column]:
        return {
            name: (
                F.lag(value).over(window)
                if name in latest
                else F.sum(value).over(window.rowsBetween(*_FRAME_BEFORE_CURRENT_ROW))
            )
            for name, value in values.items()
        }

    slice_summaries = df.groupBy(key, "time_slice").agg(
        *(F.max_by(value, "epoch").alias(name) for name, value in latest.items()),
        *(F.sum(value).alias(name) for name, value in sums.items()),
    )
    carryover_columns = build_window_columns(
        {name: name for name in (*latest, *sums)}, cross_slice_window
    )
    carryover_df = slice_summaries.select(
        key,
        "time_slice",
        *(value.alias(f"carried_{name}") for name, value in carryover_columns.items()),
    )
    return (
        df.withColumns(build_window_columns({**latest, **sums}, slice_window))
        .join(carryover_df, [key, "time_slice"])
        .withColumns({name: F.coalesce(name, f"carried_{name}") for name in latest})
        .withColumns(
            {
                name: F.expr(f"coalesce({name}, 0) + coalesce(carried_{name}, 0)")
                for name in sums
            }
        )
        .drop("time_slice", *(f"carried_{name}" for name in carryover_columns))
    )


def collapse_runs(df: DataFrame, key: str, value: str) -> DataFrame:
    """Collapse consecutive rows with the same non-null `value` into one row per run (gaps and islands).

    `df` must have one row per key and `epoch`. Each run has a 1-based `run_no`, `first_epoch`, `last_epoch`,
    `run_rows`, and the `next_epoch` at which the following run starts.
    """
    slice_window = Window.partitionBy(key, "time_slice").orderBy("epoch")
    cross_slice_window = Window.partitionBy(key).orderBy("time_slice")
    change_count = F.count_if(F.col(value) != F.lag(value).over(slice_window))
    sliced_df = _with_time_slice(df.select(key, "epoch", value)).withColumns(
        {
            "changes": change_count.over(
                slice_window.rowsBetween(*_FRAME_THROUGH_CURRENT_ROW)
            ),
            "next_epoch": F.lead("epoch").over(slice_window),
        }
    )
    starts_new_run = (
        ~F.col("first_value").eqNullSafe(F.lag("last_value").over(cross_slice_window))
    ).cast("bigint")
    cumulative_runs = F.sum(starts_new_run + F.col("changes")).over(
        cross_slice_window.rowsBetween(*_FRAME_THROUGH_CURRENT_ROW)
    )
    slice_summaries = (
        sliced_df.groupBy(key, "time_slice")
        .agg(
            F.min("epoch").alias("first_epoch"),
            F.min_by(value, "epoch").alias("first_value"),
            F.max_by(value, "epoch").alias("last_value"),
            F.max("changes").alias("changes"),
        )
        .select(
            key,
            "time_slice",
            (cumulative_runs - F.col("changes")).alias("first_run_no"),
            F.lead("first_epoch").over(cross_slice_window).alias("next_slice_epoch"),
        )
    )
    return (
        sliced_df.join(slice_summaries, [key, "time_slice"])
        .groupBy(key, F.expr("first_run_no + changes AS run_no"), value)
        .agg(
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
            F.expr(
                "max_by(coalesce(next_epoch, next_slice_epoch), epoch) AS next_epoch"
            ),
            F.count("*").alias("run_rows"),
        )
    )


def join_nearest(df: DataFrame, lookup: DataFrame, key: str, value: str) -> DataFrame:
    """As-of join each row to the `lookup` row with the same key and nearest `epoch`, adding `value` and `nearest_epoch`.

    Ties are broken by earliest epoch, then minimum value. Both columns are null if `lookup` has no non-null value for
    the key.
    """
    points = _with_time_slice(
        lookup.selectExpr(key, "epoch", value, "false AS probed")
        .unionByName(
            df.selectExpr(key, "epoch", "true AS probed"), allowMissingColumns=True
        )
        .groupBy(key, "epoch")
        .agg(F.min(value).alias(value), F.max("probed").alias("probed"))
        .selectExpr(
            key,
            "epoch",
            "probed",
            f"IF({value} IS NOT NULL, struct(epoch, {value}), NULL) AS mark",
        )
    )

    def build_neighbour_columns(
        window: Window, order_by: str, frame: tuple[int, int], before: str, after: str
    ) -> dict[str, Column]:
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort order instead.
        return {
            "before": F.last(before, ignorenulls=True).over(
                window.orderBy(order_by).rowsBetween(*frame)
            ),
            "after": F.last(after, ignorenulls=True).over(
                window.orderBy(F.desc(order_by)).rowsBetween(*frame)
            ),
        }

    # Copy the nearest lookup rows from earlier and later slices into each slice that contains a row of `df`.
    boundary_points = (
        points.groupBy(key, "time_slice")
        .agg(
            F.min("mark").alias("first_mark"),
            F.max("mark").alias("last_mark"),
            F.max("probed").alias("probed"),
        )
        .withColumns(
            build_neighbour_columns(
                Window.partitionBy(key),
                "time_slice",
                _FRAME_BEFORE_CURRENT_ROW,
                "last_mark",
                "first_mark",
            )
        )
        .filter("probed")
        .selectExpr(key, "time_slice", "explode(array(before, after)) AS mark")
        .filter("mark IS NOT NULL")
        .selectExpr("*", "mark.epoch", "false AS probed")
    )
    nearest_expr = "IF(before IS NULL OR after.epoch - epoch < epoch - before.epoch, after, before)"
    nearest_matches = (
        points.unionByName(boundary_points)
        .withColumns(
            build_neighbour_columns(
                Window.partitionBy(key, "time_slice"),
                "epoch",
                _FRAME_THROUGH_CURRENT_ROW,
                "mark",
                "mark",
            )
        )
        .filter("probed")
        .selectExpr(
            key,
            "epoch",
            f"{nearest_expr}.epoch AS nearest_epoch",
            f"{nearest_expr}.{value} AS {value}",
        )
    )
    return skew_join(df, nearest_matches, [key, "epoch"], "left")


def session_slot(time: str, gap: int) -> Column:
    """Bucket `time` into slots too short to contain inactivity longer than `gap`, so a slot's rows share a session."""
    return F.expr(
        f"coalesce(({time} - pmod({time}, {gap + 1})) div {gap + 1}, 0) AS slot"
    )


def with_session_start(intervals: DataFrame, key: str, gap: int) -> DataFrame:
    """Add `session_start` to each interval (`first_at`, `last_at`). Inactivity longer than `gap` starts a new session.

    Callers pre-aggregate to one interval per `session_slot`, so the row count per key is bounded by its time range.
    """
    window = Window.partitionBy(key).orderBy("first_at", "last_at")
    return (
        intervals.withColumn(
            "reached",
            F.max("last_at").over(window.rowsBetween(*_FRAME_BEFORE_CURRENT_ROW)),
        )
        .withColumn(
            "opening",
            F.expr(
                f"IF(reached IS NULL OR first_at - reached > {gap}, first_at, NULL)"
            ),
        )
        .withColumn(
            "session_start",
            F.max("opening").over(window.rowsBetween(*_FRAME_THROUGH_CURRENT_ROW)),
        )
        .drop("reached", "opening")
    )
