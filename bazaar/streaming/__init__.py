"""Streaming jobs and their building blocks.

Beside some jobs lies a ``<name>.sql`` file stating, in plain SQL over the
raw tables (DuckDB dialect), the table a job holds once its whole feed has
streamed; the test suite checks the streaming result against it.
"""

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text that states what streaming job ``name`` ends with."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    """Names of the streaming jobs that have an SQL statement beside them."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
