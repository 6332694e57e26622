"""Reference SQL implementations of the named queries, in the DuckDB dialect.

Each ``sql/<name>.sql`` file named after a query is a straightforward single-node implementation of
it. The other files contain shared fragments and the fixed parts of results that cannot be fully
expressed in SQL. In any statement, ``$name`` expands to the contents of that file in parentheses.
The tests validate the Spark results against these statements.
"""

from functools import cache
from importlib.resources import files
from string import Template

from tendermill.catalog import QUERY_PACKAGES, all_queries


@cache
def _load_statements() -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in ("sources", *QUERY_PACKAGES)
        for entry in (files(f"tendermill.{package}") / "sql").iterdir()
    }


def expand_includes(statement: str) -> str:
    """Recursively replace each ``$name`` placeholder with that file's SQL in parentheses."""
    template = Template(statement)
    includes = template.get_identifiers()
    return template.substitute(
        {name: f"(\n{expand_includes(_load_statements()[name])})" for name in includes}
    )


def equivalent_sql() -> dict[str, str]:
    """Map query names to self-contained SQL that reads views named after the dataset's tables."""
    return {
        name: expand_includes(_load_statements()[name])
        for name in all_queries()
        if name in _load_statements()
    }
