"""Pipelines of the four domains, as DataFrame functions and jobs over a folder of tables.

Each module offers the DataFrame-level function (tables in, result out) and a
``*_job(spark, root, ...)`` wrapper that reads the tables stored as
``<root>/<name>.parquet``.  Reference SQL that states a query's result
independently lives in ``sql/<query>.sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name`` (DuckDB dialect, tables as views under their names)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
