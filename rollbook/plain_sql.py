"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each ``.sql`` file is stored next to its job and favours clarity over speed. It computes the same
result independently, for the tests and for anyone who has to verify a report on an extract.
A ``${name}`` placeholder is replaced with the contents of ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the job has a reference SQL statement."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load a job's SQL statement, expanding placeholders recursively.

    The statement expects tables or views with the same names as the loan book's tables.
    """
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {key: load_statement(key) for key in template.get_identifiers()}
    )
