"""Helpers for comparing Spark results against DuckDB results and expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.schemas import Schema, ddl


def create_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl(schema)))
    records = [dict(zip(schema, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps as timezone-naive UTC."""
    table = _to_normalized_table(result)
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], rel=1e-9
) -> None:
    """Assert that a result has the expected rows, ignoring order and within a float tolerance."""
    actual_rows = to_sorted_rows(result)
    expected_rows = _sort_rows(map(tuple, expected))
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right), f"{left} != {right}"
        assert all(
            _is_close(a, b, rel) for a, b in zip(left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_results_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same schema and rows."""
    result = _to_normalized_table(result)
    expected = _to_normalized_table(expected)
    assert result.schema == expected.schema, f"{result.schema}\n!=\n{expected.schema}"
    assert_rows_equal(result, to_sorted_rows(expected))


def _to_normalized_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _is_close(left: object, right: object, rel: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=rel, abs_tol=rel / 1000)
    return left == right
