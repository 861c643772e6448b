"""Helpers for building small test inputs and comparing results regardless of row order."""

import re
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from pagekeep.queries.statements import load_statement
from pagekeep.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in `schema` order, or from dicts that may omit columns."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark, schema: str, rows):
    return spark.createDataFrame(create_arrow_table(SCHEMAS.get(schema, schema), rows))


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.timestamp()
    return float(f"{value:.9f}") if isinstance(value, float) else value


def to_multiset(rows, *columns: str) -> Counter:
    """Convert a DataFrame, or an iterable of dicts or tuples, to a multiset for order-independent comparison."""
    if hasattr(rows, "toArrow"):
        rows = collect_dicts(rows.select(*columns) if columns else rows)
    projected_rows = (
        [row[name] for name in columns or row] if isinstance(row, dict) else row
        for row in rows
    )
    return Counter(tuple(map(_normalize_value, row)) for row in projected_rows)


@contextmanager
def override_spark_conf(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_final_plan(df) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def collect_scan_metrics(df, column: str) -> Counter:
    """Execute `df` and sum `numFiles` and `numOutputRows` over the file scans that read `column`."""
    df = df.select("*")
    df.collect()
    totals = Counter()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif (
            node_type == "FileSourceScanExec"
            and column in node.requiredSchema().fieldNames()
        ):
            totals.update(
                {
                    name: node.metrics().apply(name).value()
                    for name in ("numFiles", "numOutputRows")
                }
            )
    return totals


def get_shuffled_columns(df) -> set[str]:
    """Return the names of all columns that pass through a shuffle in the plan of `df`."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return {
        name
        for line in re.findall(r"\) Exchange\nInput.*", plan)
        for name in re.findall(r"(\w+)#", line)
    }


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


@dataclass(frozen=True)
class Tables:
    folder: Path

    @classmethod
    def write(cls, folder: Path, rows_by_table: dict[str, list]) -> "Tables":
        for table_name, schema in SCHEMAS.items():
            pq.write_table(
                create_arrow_table(schema, rows_by_table.get(table_name, [])),
                folder / f"{table_name}.parquet",
            )
        return cls(folder)

    @property
    def path(self) -> str:
        return str(self.folder)

    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{table_name}.parquet").to_pylist()

    def contents(self) -> dict[str, bytes]:
        return {row["file_path"]: row["content"] for row in self.rows("payloads")}

    def lay_out(self, table_name: str, folder: Path) -> str:
        """Write each row of a file table to disk as a file under `folder`."""
        for row in self.rows(table_name):
            file = folder / next(iter(row.values()))
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(
                row["content"].encode()
                if isinstance(row["content"], str)
                else row["content"]
            )
        return str(folder)

    def expected(self, query_name: str) -> pa.Table:
        return self.sql(load_statement(query_name))

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table_name in SCHEMAS:
                connection.register(
                    table_name, pq.read_table(self.folder / f"{table_name}.parquet")
                )
            return connection.sql(statement).to_arrow_table()

    def check(self, query_name: str, result) -> None:
        """Assert that `result` has the same columns and rows as the output of the query's reference SQL."""
        actual = result if isinstance(result, pa.Table) else result.toArrow()
        expected = self.expected(query_name)
        assert actual.column_names == expected.column_names
        assert to_multiset(actual.to_pylist()) == to_multiset(expected.to_pylist())
