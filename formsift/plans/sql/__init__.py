"""Reference implementations of the queries in DuckDB SQL, using the same table names.

``<name>.sql`` implements the query of that name. A ``$name`` placeholder expands to a parenthesized
subquery, either another query or one of the shared steps in ``steps/``.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the SQL for a query or step, expanding its placeholders recursively."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {key: f"(\n{load_statement(key)})" for key in template.get_identifiers()}
    )
