"""DuckDB reference SQL that the tests use to verify query results.

``<query>.sql`` defines a query over views named after the tables. A ``{{name}}`` placeholder
expands to the contents of ``name.sql`` in parentheses. ``shared/`` contains reusable subqueries.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the SQL for a query, recursively expanding ``{{name}}`` placeholders."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )
