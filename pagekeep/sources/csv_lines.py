"""Assemble the lines of large CSV files into rows, where a quoted cell may span any number of lines and input splits.

Whether a line starts inside a quoted cell depends on all preceding text. Each line's ending quote state is therefore
computed for both possible starting states and aggregated per block of lines. A window over the blocks then resolves
their actual starting states (based on Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics",
2019). These steps shuffle no text. Most lines are already complete rows, so only the *special* ones (see
`_find_special_lines`) are grouped.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagekeep.scratch import materialize

# Each block uses a 64-bit mask to record which of its lines open a quoted cell.
BLOCK_LINES = 64

_BLOCK = ["file_name", "split", "block"]
_LINE = ["file_name", "number"]


def assemble_data_rows(lines: DataFrame, separator: str) -> DataFrame:
    """Assemble the output of `file_lines` into (`file_name`, `row`) records, skipping headers and empty lines."""
    unclosed_quote_pattern = (
        rf'\A(?:[^"]++|(?<=[^{re.escape(separator)}])"|"(?:[^"]++|"")*+")*+"'
    )
    line = F.col("line")
    has_quote = F.col("line").contains('"')
    metadata_cols = {
        "line_bytes": F.octet_length(line) + 1,
        "is_filled": ~line.isin("", "\r"),
        "block": F.expr(f"number DIV {BLOCK_LINES}"),
        "if_plain": has_quote & line.rlike(unclosed_quote_pattern),
        "if_quoted": ~has_quote
        | F.concat(F.lit('"'), line).rlike(unclosed_quote_pattern),
    }
    lines = materialize(lines.withColumns(metadata_cols), "lines")
    special_lines = materialize(
        _find_special_lines(lines.drop("line")), "special-lines"
    )
    single_line_rows = lines.join(special_lines, _LINE, "left_anti").select(
        "file_name", _strip_trailing_cr(line).alias("row")
    )
    return single_line_rows.union(
        _merge_multiline_rows(lines.join(special_lines, _LINE))
    ).filter("row != ''")


def _find_special_lines(lines: DataFrame) -> DataFrame:
    """Find the lines that are part of a multiline row, a header, or a final line with no trailing newline."""
    candidates = lines.join(_find_special_blocks(lines), _BLOCK)
    flag_exprs = (
        "starts_quoted",
        "ends_quoted",
        "number <=> header_line AS is_header",
        "number <=> unended AS is_unended",
    )
    flagged_lines = _with_quote_state(
        candidates, _BLOCK, ["number"], F.col("block_starts_quoted")
    ).selectExpr(*_LINE, *flag_exprs)
    return flagged_lines.filter(
        "starts_quoted OR ends_quoted OR is_header OR is_unended"
    )


def _find_special_blocks(lines: DataFrame) -> DataFrame:
    blocks = lines.groupBy(*_BLOCK, "file_bytes").agg(
        F.expr(
            f"max(int(number % {BLOCK_LINES})) FILTER (WHERE if_plain = if_quoted) AS last_settling"
        ),
        F.expr(
            f"bit_or(shiftleft(bigint(if_plain), int(number % {BLOCK_LINES}))) AS opening"
        ),
        F.expr("min(number) FILTER (WHERE is_filled) AS first_filled"),
        F.expr("max(number) AS last"),
        F.expr("sum(line_bytes) AS bytes"),
    )
    blocks = blocks.withColumn(
        "if_plain", F.expr("bit_count(opening >>> nvl(last_settling, 0)) % 2 = 1")
    )
    blocks = blocks.withColumn(
        "if_quoted", F.expr("if_plain = (last_settling IS NOT NULL)")
    )
    file_window = Window.partitionBy("file_name").orderBy("split", "block")
    # With a trailing newline, the line sizes add up to the file size, minus three bytes if there is a byte order mark.
    remaining_bytes = F.col("file_bytes") - F.sum("bytes").over(file_window)
    lacks_trailing_newline = F.lead("last").over(
        file_window
    ).isNull() & ~remaining_bytes.isin(0, 3)
    return (
        _with_quote_state(blocks, ["file_name"], ["split", "block"], F.lit(False))
        .select(
            *_BLOCK,
            F.col("starts_quoted").alias("block_starts_quoted"),
            F.when(
                F.count("first_filled").over(file_window) == 1, F.col("first_filled")
            ).alias("header_line"),
            F.when(lacks_trailing_newline, F.col("last")).alias("unended"),
            "opening",
        )
        .filter(
            "block_starts_quoted OR opening != 0 OR header_line IS NOT NULL OR unended IS NOT NULL"
        )
    )


def _with_quote_state(
    transitions: DataFrame, group: list[str], order_by: list[str], initial_state: Column
) -> DataFrame:
    """Add `starts_quoted` and `ends_quoted` to each line or block, given the `initial_state` of its group.

    When `if_plain` equals `if_quoted`, the ending state is independent of the starting state. Every other line or
    block either preserves or toggles the state.
    """
    group_window = Window.partitionBy(*group).orderBy(*order_by)
    is_toggled = (
        F.count_if("if_plain").over(
            Window.partitionBy(*group, "settled").orderBy(*order_by)
        )
        % 2
        == 1
    )
    return (
        transitions.withColumn(
            "settled", F.count_if(F.expr("if_plain = if_quoted")).over(group_window)
        )
        .withColumn(
            "ends_quoted", is_toggled != ((F.col("settled") == 0) & initial_state)
        )
        .withColumn(
            "starts_quoted",
            F.coalesce(F.lag("ends_quoted").over(group_window), initial_state),
        )
    )


def _merge_multiline_rows(lines: DataFrame) -> DataFrame:
    """Merge lines within each block, then merge partial rows (at most two per block) across each file's blocks."""
    text = (
        F.when(F.col("is_unended"), F.col("line"))
        .when(F.col("ends_quoted"), F.concat("line", F.lit("\n")))
        .otherwise(_strip_trailing_cr(F.col("line")))
    )
    parts = _merged(lines.withColumn("text", text), _BLOCK)
    merge_key = F.expr("IF(starts_quoted OR ends_quoted, NULL, block)")
    rows = _merged(parts.withColumn("home", merge_key), ["file_name", "home"])
    return rows.filter("NOT is_header").selectExpr("file_name", "text AS row")


def _merged(parts: DataFrame, group: list[str]) -> DataFrame:
    """Append the `text` of each part that starts inside a quoted cell to the preceding part in its group."""
    row_number = F.count_if(~F.col("starts_quoted")).over(
        Window.partitionBy(*group).orderBy("split", "number")
    )
    fields = ("split", "number", "starts_quoted", "is_header")
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(*fields, "ends_quoted", "text"))
    ).alias("parts")
    return (
        parts.withColumn("row_no", row_number)
        .groupBy(*group, "row_no")
        .agg(sorted_parts)
        .selectExpr(
            *group,
            *(f"parts[0].{field} AS {field}" for field in fields if field not in group),
            "element_at(parts, -1).ends_quoted AS ends_quoted",
            "array_join(parts.text, '') AS text",
        )
    )


def _strip_trailing_cr(line: Column) -> Column:
    stripped = F.substr(line.cast("binary"), F.lit(1), F.octet_length(line) - 1).cast(
        "string"
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)
