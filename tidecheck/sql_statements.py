"""DuckDB SQL definitions of the job results, independent of the Spark implementation.

Each ``.sql`` file in the package is one ``SELECT`` over the input tables, named after its result.
It may reference the results of the files listed in its ``-- uses:`` lines. The placeholder
``{name: step=other}`` expands to the query for ``name`` with the CTE ``step`` replaced by ``other``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> set[str]:
    """Return the names of all results that have a SQL definition."""
    return set(_find_sql_files())


def build_statement(name: str, **overrides: str) -> str:
    """Build a self-contained SQL statement for a result, with its dependencies as CTEs."""
    ctes = {
        cte_name: f"SELECT * FROM {replacement}\n"
        for cte_name, replacement in overrides.items()
    }
    _add_step(name, ctes)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _add_step(name: str, ctes: dict[str, str]) -> None:
    """Add a file's SQL to ``ctes``, recursively adding its dependencies first."""
    if name in ctes:
        return
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _add_step(dependency, ctes)
    ctes[name] = re.sub(r"\{(\w+): ([\w=, ]+)\}", _render_variant, sql)


def _render_variant(placeholder: re.Match) -> str:
    overrides = dict(pair.split("=") for pair in placeholder[2].split(", "))
    return f"({build_statement(placeholder[1], **overrides)})"
