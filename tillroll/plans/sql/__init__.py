"""Independent DuckDB SQL reference implementations of the jobs, over views named after the source tables.

The statements favour readability over scalability. Each file is named after its job, and a ``$name`` placeholder
expands to the statement of that name, from this package or ``parts``, as a subquery.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the jobs that have a SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its ``$name`` placeholders into subqueries."""
    file = files(__name__) / f"{name}.sql"
    template = (
        file if file.is_file() else files(__name__) / "parts" / file.name
    ).read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{render_statement(match[1])})", template
    )
