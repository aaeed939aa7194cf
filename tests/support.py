"""Helpers shared by the tests."""

import contextlib
import datetime
import io
import math
import os
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.tables import SCHEMAS


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits half a batch."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(len(batch) // 2)
                raise OSError("executor lost")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``tables_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(tables_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(tables_dir, sql).to_pandas()


def make_input_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build an input table from dict rows, filling omitted columns with null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    assert all(set(row) <= set(columns) for row in rows)
    return create_inline_dataframe(
        spark, [[row.get(column) for column in columns] for row in rows], SCHEMAS[name]
    )


def write_tables(spark: SparkSession, folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        make_input_table(spark, name, rows).coalesce(2).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def _normalise_value(value):
    if isinstance(value, datetime.datetime):
        return (
            value.astimezone(datetime.UTC).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with exact values first, so floating-point error in other columns cannot change the order."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [value for value in row if isinstance(value, float)], repr(row)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return left == right or (
            len(left) == len(right)
            and all(_is_close(a, b, tolerance) for a, b in zip(left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as plain tuples, converting timestamps to timezone-naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        _normalise_value(row)
        for row in zip(
            *(table[name].to_pylist() for name in columns or table.column_names)
        )
    ]


def assert_rows(
    actual: DataFrame | list, expected: list, tolerance: float = 1e-8
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual = sorted(
        (
            collect_rows(actual)
            if isinstance(actual, DataFrame)
            else map(_normalise_value, actual)
        ),
        key=_sort_key,
    )
    expected = sorted(map(_normalise_value, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(
    df: DataFrame, tables_dir: str, sql: str, tolerance: float = 1e-7
) -> None:
    expected = run_sql(tables_dir, sql)
    assert sorted(df.columns) == sorted(expected.column_names)
    assert_rows(df, collect_rows(expected, *df.columns), tolerance)
