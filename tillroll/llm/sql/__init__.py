"""Brute-force DuckDB SQL reference implementations that give the expected results of some queries on the same tables."""

from importlib.resources import files


def load_statement(query_name: str) -> str:
    """Load the reference SQL statement for the named query function."""
    return files(__name__).joinpath(f"{query_name}.sql").read_text("utf-8")
