"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

import glob
import os

import duckdb
import pandas as pd
import pyarrow as pa

from ridemeter.duckdb_sql import with_typed_tables


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in glob.glob(f"{data_dir}/*.parquet"):
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(file_pattern).create_view(
                os.path.basename(path).removesuffix(".parquet")
            )
        return pa.table(connection.sql(statement))


def query_typed_tables(data_dir, query):
    """Run a query against the typed tables and return a pandas DataFrame."""
    return to_pandas(run_sql(data_dir, with_typed_tables(query)))


def read_non_null_rides(data_dir, table_name, *required_columns):
    """Read a typed table into a pandas DataFrame, dropping rows with nulls in ``required_columns``."""
    return (
        query_typed_tables(data_dir, f"FROM {table_name}")
        .dropna(subset=required_columns)
        .reset_index(drop=True)
    )


def to_pandas(data):
    """Convert a Spark DataFrame or Arrow table to pandas, with timezone-naive UTC timestamps."""
    return _to_normalized_arrow(data).to_pandas(integer_object_nulls=True)


def to_tuples(df):
    """Collect a Spark DataFrame as tuples, with timezone-naive UTC timestamps."""
    return [tuple(row.values()) for row in _to_normalized_arrow(df).to_pylist()]


def assert_same_rows(actual, expected):
    """Assert that both tables have the same columns, types and rows."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert actual.schema == expected.schema
    assert_same_frames(to_pandas(actual), to_pandas(expected))


def assert_rows(actual, expected):
    """Assert that a Spark DataFrame contains exactly the ``expected`` tuples."""
    actual = _to_normalized_arrow(actual)
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema))


def assert_same_frames(actual, expected):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    pd.testing.assert_frame_equal(
        actual, expected, rtol=1e-8, atol=1e-6, check_dtype=False
    )


def _to_normalized_arrow(data):
    table = data if isinstance(data, pa.Table) else data.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_rows(pdf):
    float_columns = list(pdf.select_dtypes("float").columns)
    sort_columns = [
        name for name in pdf.columns if name not in float_columns
    ] + float_columns
    return pdf.loc[
        pdf.round({name: 5 for name in float_columns}).sort_values(sort_columns).index
    ].reset_index(drop=True)
