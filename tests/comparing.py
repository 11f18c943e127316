"""Helpers for order-insensitive result comparison with floating-point tolerance."""

import contextlib
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from placewise.queries.sql import load_statement
from tests.building import SCHEMAS


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only `columns` if given."""
    return _sort_rows((df.select(*columns) if columns else df).toArrow().to_pylist())


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual, expected = (
        collect_sorted_rows(r) if isinstance(r, DataFrame) else _sort_rows(r)
        for r in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(
            got, wanted
        ), f"\n     got {got}\nexpected {wanted}"


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str, condition: str = "true"
) -> None:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        expected = connection.sql(load_statement(query_name)).filter(condition)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def _to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_tuples, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (1, float(f"{value:.9g}"))
    return (0,) if value is None else (1, value)


def _sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(_to_tuples, rows), key=_sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
