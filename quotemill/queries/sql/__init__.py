"""DuckDB SQL reference implementations, used to verify the query results independently.

``{query}.sql`` runs against views named after the data lake tables. A leading ``-- uses: a, b`` line declares
other SQL files in this package to include as CTEs, and ``${name}`` inlines another file's contents.
"""

import re
from importlib.resources import files
from string import Template

_SQL_FOLDER = files(__name__)
_USES_PATTERN = re.compile(r"-- uses: (.*)")


def has_statement(query_name: str) -> bool:
    """Return whether the query has a SQL file. Recursive, approximate and fitted-forest queries have none."""
    return (_SQL_FOLDER / f"{query_name}.sql").is_file()


def build_statement(query_name: str, sql_override: str | None = None) -> str:
    """Build a self-contained statement from the query's SQL file, or from ``sql_override`` in the same format."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        body = _render_template(name, sql_override if name == query_name else None)
        if uses_match := _USES_PATTERN.match(body):
            for dependency in uses_match[1].split(", "):
                add_cte(dependency)
        ctes.setdefault(name, f"{name} AS (\n{body}\n)")

    add_cte(query_name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {query_name}"


def _render_template(name: str, sql_override: str | None = None) -> str:
    template = Template(
        sql_override
        or (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8").strip()
    )
    return template.substitute(
        {
            placeholder: _render_template(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
