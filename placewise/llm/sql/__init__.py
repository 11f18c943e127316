"""Brute-force DuckDB SQL reference implementations of the exact corpus queries, used by tests to check results."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the named built-in query. It expects views named after the input tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
