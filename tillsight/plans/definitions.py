"""Reference SQL queries for validating jobs with exact results against a second engine.

Each query lives in ``sql/<job>.sql``, uses the DuckDB dialect and reads views named after the input tables.
A ``$name`` placeholder expands to another job's query or to the fragment ``sql/shared/<name>.sql``.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def _read_sql_files(folder) -> dict[str, str]:
    sql_files = (entry for entry in folder.iterdir() if entry.name.endswith(".sql"))
    return {
        entry.name.removesuffix(".sql"): entry.read_text().strip()
        for entry in sql_files
    }


def load_sql_definitions() -> dict[str, str]:
    """Load the available reference queries with placeholders expanded, keyed by job name."""
    queries = _read_sql_files(_SQL_FOLDER)
    templates = queries | _read_sql_files(_SQL_FOLDER / "shared")

    def expand(name: str) -> str:
        return re.sub(r"\$(\w+)", lambda match: expand(match[1]), templates[name])

    return {name: expand(name) for name in sorted(queries)}
