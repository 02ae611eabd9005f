"""Compare DataFrames with expected rows, and jobs with their SQL definitions."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import OrderTables
from starmart.queries.definitions import sql_definition

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_line_read_counter(
    tables: OrderTables, column: str
) -> tuple[OrderTables, Callable[[], float]]:
    """Return instrumented tables and a function giving the scan count of an order line column."""
    rows_read = tables.spark.sparkContext.accumulator(0)
    lines = tables.lines
    counting_udf = F.udf(
        lambda value: rows_read.add(1) or value, lines.schema[column].dataType
    )
    instrumented_tables = tables.replace(
        lines=lines.withColumn(column, counting_udf(column))
    )
    return instrumented_tables, lambda: rows_read.value / lines.count()


def run_sql(sql: str, tables_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query `tables_dir` with DuckDB and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*ary_*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so that floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        non_numeric = [
            repr(value) for value in row if not isinstance(value, int | float)
        ]
        integers = [value for value in row if isinstance(value, int)]
        return (
            non_numeric,
            integers,
            [float(f"{v:.9g}") for v in row if isinstance(v, float)],
            repr(row),
        )

    normalized = (
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    )
    return sorted(normalized, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts, ignoring order."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} instead of {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_definition(
    query: Callable, spark: SparkSession, tables_dir: str
) -> None:
    expected_dtypes, expected_rows = run_sql(sql_definition(query), tables_dir)
    result_df = query(spark, tables_dir)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} instead of {expected_dtypes}"
    assert_rows(result_df, expected_rows)
