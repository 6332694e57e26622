"""Reference SQL implementations of selected corpus queries, in the DuckDB dialect."""

from importlib.resources import files


def equivalent_sql(query_name: str) -> str:
    """Load a query's straightforward reference SQL, which reads views named after the tables."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
