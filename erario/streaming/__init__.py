"""Structured Streaming jobs over arriving movement extracts."""

from pathlib import Path

from erario.sqlref import load_sql

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over tables named as the extracts."""
    return load_sql(_HERE, name)
