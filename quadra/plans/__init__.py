"""End-to-end jobs: each function takes a Spark session and a folder of tables
and returns the job's result as a DataFrame, reading only the tables it needs."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named like the tables."""
    return resources.files("quadra.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files("quadra.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
