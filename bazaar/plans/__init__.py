"""Jobs: each builds one table or report as a DataFrame plan.

Beside some jobs lies a ``<name>.sql`` file: an independent statement of what
the job returns, written in plain SQL over the raw tables (DuckDB dialect),
used by the test suite to check the Spark result.
"""

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text that states what job ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    """Names of the jobs that have an SQL statement beside them."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
