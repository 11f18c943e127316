"""Reference DuckDB SQL statements that the tests use to verify query results.

`<query>.sql` reads the input tables as views of the same name. A first line `-- uses: a, b` includes
`shared/a.sql` and `shared/b.sql` as common table expressions (CTEs). The statements favour easily verified
correctness over performance, and use all-pairs comparisons where the library avoids them.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses: "


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Return the complete SQL statement for a query, including its shared CTEs."""
    ctes: dict[str, str] = {}
    body = _read_with_dependencies(_SQL_DIR / f"{name}.sql", ctes)
    if not ctes:
        return body
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})"


def _read_with_dependencies(path: Path, ctes: dict[str, str]) -> str:
    """Return a file's SQL, recursively adding the CTEs it uses to `ctes` in dependency order."""
    sql = path.read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        for cte_name in sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(", "):
            if cte_name not in ctes:
                ctes[cte_name] = _read_with_dependencies(
                    _SQL_DIR / "shared" / f"{cte_name}.sql", ctes
                )
    if "$typed_columns" in sql:
        sql = sql.replace(
            "$typed_columns",
            _read_with_dependencies(_SQL_DIR / "shared" / "typed_columns.sql", ctes),
        )
    return sql
