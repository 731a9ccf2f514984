"""Helpers for comparing query results with each other and with DuckDB."""

import math
from datetime import UTC, datetime

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugewell.sources.extract import TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the extract in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to a pandas DataFrame with UTC timestamps."""
    return _to_arrow(data).to_pandas()


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return deterministically sorted tuples of `columns` (default: all) with UTC timestamps."""
    table = _to_arrow(data)
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted((tuple(map(_to_utc, row)) for row in zip(*values)), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""
    actual = _to_arrow(actual)
    if not isinstance(expected, list):
        expected = _to_arrow(expected)
        assert _column_types(actual) == _column_types(expected)
        expected = to_sorted_tuples(expected)
    assert actual.num_rows == len(expected)
    for row, expected_row in zip(
        to_sorted_tuples(actual), sorted(expected, key=_sort_key)
    ):
        assert all(_is_close(*pair) for pair in zip(row, expected_row, strict=True)), (
            row,
            expected_row,
        )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve from score ranks, averaging ties."""
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _to_utc(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:024.9f}" for value in row if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
