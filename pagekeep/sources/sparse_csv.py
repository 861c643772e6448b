"""Write CSV files with any number of sparsely populated columns.

Each row's sparse values are stored in one header-to-value map and expanded only at write time, so neither the query
plan nor driver memory grows with the number of columns.
"""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.operators.joins import skew_join
from pagekeep.scratch import temporary_table
from pagekeep.sources.csv_files import write_csv
from pagekeep.sources.files import iter_batch_rows, num_tasks_for_bytes, write_files
from pagekeep.sources.storage import Folder, qualify_path

# Use Spark's native CSV writer for up to this many sparse columns. The files read back the same either way.
_MAX_PROJECTED_COLUMNS = 200

_HEADER_FILE = "_header"


def write_sparse_csv(
    df: DataFrame, map_column: str, headers: DataFrame, path: str
) -> None:
    """Write `df` as CSV to a new folder, expanding `map_column` into one column per `header` in `headers`.

    The headers must be distinct. The expanded columns follow the other columns of `df`, sorted by code point.
    """
    dense_columns = df.drop(map_column).columns
    sparse_headers = sorted(
        row.header for row in headers.take(_MAX_PROJECTED_COLUMNS + 1)
    )
    if len(sparse_headers) <= _MAX_PROJECTED_COLUMNS:
        sparse_values = (
            F.try_element_at(map_column, F.lit(header)) for header in sparse_headers
        )
        write_csv(
            df.select(*dense_columns, *sparse_values).toDF(
                *dense_columns, *sparse_headers
            ),
            path,
        )
        return

    with temporary_table(
        headers.agg(F.sort_array(F.collect_list("header")).alias("rare")), "headers"
    ) as sorted_headers:
        header_line = F.concat_ws(
            ",", F.transform(F.concat(F.lit(dense_columns), "rare"), _quote_csv_field)
        )
        header_file = sorted_headers.select(
            F.lit(_HEADER_FILE), F.concat(header_line, F.lit("\n"))
        )
        write_files(header_file.toDF("file_name", "content"), path)
        num_sparse_columns = sorted_headers.select(F.size("rare")).first()[0]
        with_positions = _with_column_positions(
            df,
            map_column,
            sorted_headers.select(F.posexplode("rare").alias("place", "header")),
        )
        repartitioned = with_positions.repartition(
            num_tasks_for_bytes(df.sparkSession, df.count() * num_sparse_columns)
        )
        lines = repartitioned.select(
            _format_csv_line(dense_columns, map_column, num_sparse_columns).alias(
                "line"
            )
        )
        _write_lines_with_header(lines, Folder(qualify_path(df.sparkSession, path)))


def _with_column_positions(
    df: DataFrame, map_column: str, header_positions: DataFrame
) -> DataFrame:
    """Add `places`, the sparse column index of each key in `map_column`, looked up once per distinct key list."""
    df = df.withColumn("filled", F.coalesce(F.map_keys(map_column), F.array()))
    position_lookup = (
        df.select("filled")
        .distinct()
        .select("filled", F.posexplode("filled").alias("number", "header"))
        .join(header_positions, "header")
        .groupBy("filled")
        .agg(F.expr("sort_array(collect_list(struct(number, place))).place AS places"))
    )
    return skew_join(df, position_lookup, "filled", "left")


def _format_csv_line(
    dense_columns: list[str], map_column: str, num_sparse_columns: int
) -> Column:
    def append_field(acc: Column, field: Column) -> Column:
        text = F.concat(
            acc["text"],
            F.repeat(F.lit(","), field["place"] - acc["place"]),
            _quote_csv_field(field["value"]),
        )
        return F.struct(text.alias("text"), field["place"].alias("place"))

    def finish_line(acc: Column) -> Column:
        return F.concat(
            acc["text"],
            F.repeat(F.lit(","), num_sparse_columns - 1 - acc["place"]),
            F.lit("\n"),
        )

    dense_prefix = F.concat_ws(
        ",",
        *(
            F.coalesce(_quote_csv_field(F.col(name)), F.lit(""))
            for name in dense_columns
        ),
    )
    sparse_fields = F.zip_with(
        "places",
        F.map_values(map_column),
        lambda position, value: F.struct(position.alias("place"), value.alias("value")),
    )
    sorted_fields = F.coalesce(F.sort_array(sparse_fields), F.array())
    return F.aggregate(
        sorted_fields,
        F.struct(dense_prefix.alias("text"), F.lit(-1).alias("place")),
        append_field,
        finish_line,
    )


def _quote_csv_field(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[",\r\n]'), quoted).otherwise(value)


def _write_lines_with_header(lines: DataFrame, folder: Folder) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.csv"
        folder.write(
            file_name,
            chain(
                folder.pieces(_HEADER_FILE),
                (line.encode() for (line,) in iter_batch_rows(batches)),
            ),
        )
        yield pa.record_batch({"name": [file_name]})

    lines.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
    folder.discard(_HEADER_FILE)
