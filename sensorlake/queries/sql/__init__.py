"""Reference implementations of the queries in plain DuckDB SQL over a snapshot's tables.

The statements favour clarity over scalability, and the tests compare the Spark results against them. A file may begin
with `-- uses: a, b AS c` to declare other files that it reads as relations. The first binding of an alias takes
precedence, which lets the same chain of rules be applied to different sets of files.
"""

from __future__ import annotations

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Return `<name>.sql` as a self-contained statement, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    body = _read(name, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"


def _read(name: str, ctes: dict[str, str]) -> str:
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    dependencies, _, body = sql.removeprefix(_USES_DIRECTIVE).partition("\n")
    for dependency in dependencies.split(","):
        source, *_, alias = dependency.split() * 2
        if alias not in ctes:
            ctes[alias] = _read(source, ctes)
    return body
